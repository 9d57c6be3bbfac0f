"""Calendar-day views of the price history: gapless closes, risk figures and missing days.

All three first reduce the history to one entry per asset and day, with partial
aggregation before the shuffle. After that an asset holds at most one row per
calendar day, so per-asset windows stay small even for an intraday series.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewave.functions.parse import price_is_readable
from pricewave.operators.clean import DEFAULT_AS_OF, _epoch_ms, reject_reason

DAY_MS = 86_400_000


def utc_day(date: str = "date") -> Column:
    """The UTC calendar day of a valid instant text, whatever the session time zone."""
    return F.substring(date, 1, 10).try_cast("date")


def daily_closes(typed: DataFrame) -> DataFrame:
    """One row per asset and calendar day from its first to its last clean row.

    ``close`` is the day's last price by date text, then price; days without
    clean rows carry the close before them and have ``n_rows`` 0.
    """
    held = typed.groupBy("crypto", utc_day().alias("day")).agg(
        F.max_by("priceUsd", F.struct("date", "priceUsd")).alias("close"), F.count(F.lit(1)).alias("n_rows")
    )
    following = held.withColumn("next_day", F.lead("day").over(Window.partitionBy("crypto").orderBy("day")))
    until = F.coalesce(F.date_sub("next_day", 1), F.col("day"))
    filled = following.select("crypto", "close", "n_rows", F.posexplode(F.sequence("day", until)).alias("offset", "day"))
    return filled.select("crypto", "day", "close", F.when(F.col("offset") == 0, F.col("n_rows")).otherwise(0).alias("n_rows"))


def risk_profile(daily: DataFrame) -> DataFrame:
    """Per asset with two or more days: volatility, total return and deepest fall from a peak.

    Days whose close is 0 or less are left out. An asset with a single daily
    return has a null volatility.
    """
    by_day = Window.partitionBy("crypto").orderBy("day")
    closes = daily.where(F.col("close") > 0).select("crypto", "day", F.col("close").cast("double").alias("close"))
    moves = closes.withColumn("return", F.col("close") / F.lag("close").over(by_day) - 1).withColumn(
        "peak", F.max("close").over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    )
    profile = moves.groupBy("crypto").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.stddev_samp("return").alias("volatility"),
        (F.max_by("close", "day") / F.min_by("close", "day") - 1).alias("total_return"),
        F.max((F.col("peak") - F.col("close")) / F.col("peak")).alias("max_drawdown"),
    )
    return profile.where(F.col("n_days") >= 2)


def missing_days(rows: DataFrame, as_of: str | datetime = DEFAULT_AS_OF, days: int = 3650) -> DataFrame:
    """Requests that would fill an asset's gaps: each run of days without a clean row.

    Only the UTC days in [as_of - days, as_of) count, from the asset's first
    held day on; an asset without any held day lacks the whole lookback. The
    bounds are epoch milliseconds, the end exclusive.
    """
    end = -(-_epoch_ms(as_of) // DAY_MS)
    start = end - days
    day = F.unix_date(utc_day())
    held_day = F.when(reject_reason().isNull() & (day >= start) & (day < end), day)
    # At most ``days`` distinct values per asset, also inside each task before the shuffle.
    held = (
        rows.where(F.col("crypto").isNotNull())
        .groupBy("crypto")
        .agg(F.array_sort(F.collect_set(held_day)).alias("held"))
    )
    after_each = F.when(F.size("held") == 0, F.array(F.lit(start))).otherwise(F.transform("held", lambda d: d + 1))
    next_held = F.concat(F.slice("held", 2, days), F.array(F.lit(end)))
    gaps = held.select("crypto", F.inline(F.arrays_zip(after_each.alias("first"), next_held.alias("stop"))))
    return gaps.toDF("crypto", "first", "stop").where(F.col("stop") > F.col("first")).select(
        "crypto",
        (F.col("first").cast("long") * DAY_MS).alias("start_ms"),
        (F.col("stop").cast("long") * DAY_MS).alias("end_ms"),
        (F.col("stop") - F.col("first")).cast("long").alias("n_days"),
    )


def days_from_reports(
    rows: DataFrame, reports: DataFrame, as_of: str | datetime = DEFAULT_AS_OF, days: int = 3650
) -> DataFrame:
    """Price rows for the missing days on which a live price was published.

    The day's last published price counts. An asset that the history lacks gets no rows.
    """
    day = F.floor(F.unix_millis("snapshot_at") / DAY_MS).cast("int")
    seen = (
        reports.where(price_is_readable("priceUsd"))
        .groupBy(F.col("id"), day.alias("day"))
        .agg(F.max_by("priceUsd", F.struct("snapshot_at", "snapshot_offset")).alias("priceUsd"))
        .withColumn("time", F.col("day").cast("long") * DAY_MS)
    )
    gaps = missing_days(rows, as_of, days)
    inside = (F.col("id") == F.col("crypto")) & (F.col("time") >= F.col("start_ms")) & (F.col("time") < F.col("end_ms"))
    date = F.concat(F.date_from_unix_date("day").cast("string"), F.lit("T00:00:00.000Z"))
    return seen.join(gaps, inside).select("crypto", date.alias("date"), "priceUsd", "time")
