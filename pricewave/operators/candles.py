"""Daily candles of live prices: each asset's opening, highest, lowest and closing price of a UTC day.

The first and last price keep their instants, so two sets of candles merge in
any order, and merging the same prices again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewave.functions.parse import price_is_readable
from pricewave.sources.snapshots import message_assets, usable_messages

CANDLES = (
    "id string, day date, open struct<at: long, price: double>, high double, low double, "
    "close struct<at: long, price: double>"
)


def live_prices(rows: DataFrame, at: str) -> DataFrame:
    """id, at (epoch microseconds) and price of every row with an id and a readable, finite priceUsd."""
    price = F.when(price_is_readable("priceUsd"), F.trim("priceUsd").try_cast("double"))
    found = rows.select("id", F.unix_micros(at).alias("at"), price.alias("price"))
    return found.where(F.col("id").isNotNull() & (F.abs("price") < float("inf")))


def message_prices(log: DataFrame) -> DataFrame:
    """The live prices of every usable snapshot message."""
    return live_prices(message_assets(usable_messages(log), ("timestamp",)), "timestamp")


def daily_candles(prices: DataFrame) -> DataFrame:
    """One candle per asset and UTC day; prices of one instant are ordered by price."""
    day = F.date_from_unix_date(F.floor(F.col("at") / 86_400_000_000).cast("int"))
    point = F.struct("at", "price")
    return prices.groupBy("id", day.alias("day")).agg(
        F.min(point).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"), F.max(point).alias("close")
    )


def merge_candles(candles: DataFrame) -> DataFrame:
    """One candle per asset and day from several of them."""
    return candles.groupBy("id", "day").agg(
        F.min("open").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"), F.max("close").alias("close")
    )
