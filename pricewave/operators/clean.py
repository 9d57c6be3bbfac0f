"""Typing, cleaning, indexing and profiling of daily price rows."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewave.functions.parse import epoch_seconds, instant_is_valid, price_is_readable, price_value
from pricewave.operators.joins import lookup_join, materialize
from pricewave.operators.ordering import dense_index

DEFAULT_AS_OF = "2026-12-01T00:00:00Z"


def _epoch_ms(instant: str | datetime) -> int:
    if isinstance(instant, str):
        instant = datetime.fromisoformat(instant.replace("Z", "+00:00"))
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    return int(instant.timestamp() * 1000)


def lookback(rows: DataFrame, as_of: str | datetime = DEFAULT_AS_OF, days: int = 3650) -> DataFrame:
    """Rows whose epoch-ms ``time`` lies in [as_of - days, as_of).

    The bounds are literals, so the predicate is pushed into the Parquet scan
    and row groups outside the window are skipped.
    """
    end_ms = _epoch_ms(as_of)
    start_ms = end_ms - days * 86_400_000
    return rows.where((F.col("time") >= F.lit(start_ms)) & (F.col("time") < F.lit(end_ms)))


def reject_reason(
    crypto: str = "crypto", date: str = "date", price: str = "priceUsd"
) -> Column:
    """Why cleaning drops a row: null_field, bad_price or bad_date; null when kept."""
    return (
        F.when(F.col(crypto).isNull() | F.col(date).isNull() | F.col(price).isNull(), "null_field")
        .when(~price_is_readable(price), "bad_price")
        .when(~instant_is_valid(date), "bad_date")
    )


def typed_rows(rows: DataFrame, *extra: Column) -> DataFrame:
    """Clean rows typed for modelling: crypto, date, priceUsd (float), timestamp (double).

    The price is the trimmed decimal text rounded to a 32-bit float and the
    timestamp the whole epoch seconds of the UTC date. The time column plays
    no part; repeated rows stay. ``extra`` columns come last.
    """
    # Both are null for texts that cleaning drops.
    typed = rows.select(
        "crypto",
        "date",
        price_value("priceUsd").alias("priceUsd"),
        epoch_seconds("date").alias("timestamp"),
        *extra,
    )
    return typed.where(F.col("crypto").isNotNull() & F.col("priceUsd").isNotNull() & F.col("timestamp").isNotNull())


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Every row cleaning drops, unchanged, with its reason."""
    reason = reject_reason()
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "crypto", "date", "priceUsd", "time", "reason"
    )


def _asset_counts(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("crypto").isNotNull()).groupBy("crypto").agg(F.count(F.lit(1)).alias("n_rows"))


def index_assets(rows: DataFrame) -> DataFrame:
    """Code every asset by its row count as read, most rows first, ties by id.

    Counts include repeated and dirty rows. The ordering is numbered with a
    range-partitioned index, never a single-partition window over an
    unbounded table.
    """
    return fitted_index(rows)[0]


def index_assets_from_counts(counts: DataFrame) -> DataFrame:
    """Code assets from a (crypto, n_rows) table: most rows first, ties by id."""
    return dense_index(counts, [F.col("n_rows").desc(), F.col("crypto").asc()], "crypto_index")


def fitted_index(rows: DataFrame) -> tuple[DataFrame, int]:
    """The asset index with its row count.

    The counts are staged in the shared folder, so the index takes its
    partition count from their size and not from the size of the scan.
    """
    counts, n_assets = materialize(_asset_counts(rows), "asset_counts")
    return index_assets_from_counts(counts), n_assets


def clean_history(rows: DataFrame, index: DataFrame | None = None, index_rows: int | None = None) -> DataFrame:
    """Typed clean rows with their asset's crypto_index.

    ``index`` defaults to one fitted on ``rows`` themselves; pass a saved index
    to code assets as they were coded at training time. With a saved index of
    n assets, those it has not seen share the one extra code n. ``index_rows``
    is n if the caller knows it; otherwise the index is counted.
    """
    if index is None:
        index, index_rows = fitted_index(rows)
    elif index_rows is None:
        index_rows = index.count()
    coded = lookup_join(typed_rows(rows), index.select("crypto", "crypto_index"), "crypto", "left", index_rows)
    coded = coded.withColumn("crypto_index", F.coalesce("crypto_index", F.lit(float(index_rows))))
    return coded.select("crypto", "date", "priceUsd", "crypto_index", "timestamp")


def describe_history(clean: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min and max of each numeric column, in one pass."""
    cols = ["priceUsd", "crypto_index", "timestamp"]
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__sd"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = clean.agg(*aggs)
    stack = ", ".join(
        f"'{c}', `{c}__n`, `{c}__mean`, `{c}__sd`, `{c}__min`, `{c}__max`" for c in cols
    )
    return wide.select(
        F.expr(f"stack({len(cols)}, {stack}) as (column, n, mean, stddev, min, max)")
    ).select(
        "column",
        F.col("n").cast("bigint").alias("n"),
        F.col("mean").cast("double").alias("mean"),
        F.col("stddev").cast("double").alias("stddev"),
        F.col("min").cast("double").alias("min"),
        F.col("max").cast("double").alias("max"),
    )


def distinct_assets(typed: DataFrame) -> DataFrame:
    """Number of distinct assets among clean rows."""
    return typed.agg(F.count_distinct("crypto").cast("bigint").alias("n_assets"))


def approx_distinct_assets(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct assets over all rows as read.

    Mergeable sketches aggregate map-side, so only one small sketch per
    partition crosses the network whatever the table size.
    """
    return rows.agg(F.approx_count_distinct("crypto", rsd).cast("bigint").alias("n_assets"))


def price_range(typed: DataFrame) -> DataFrame:
    """One min and max over every clean price."""
    p = F.col("priceUsd").cast("double")
    return typed.agg(F.min(p).alias("lo"), F.max(p).alias("hi"))


def clean_row_counts(typed: DataFrame) -> DataFrame:
    """Clean rows per asset."""
    return typed.groupBy("crypto").agg(F.count(F.lit(1)).alias("n_rows"))


def require_history(typed: DataFrame, min_rows: int = 30) -> DataFrame:
    """Assets with at least ``min_rows`` clean rows, with their clean row count."""
    return clean_row_counts(typed).where(F.col("n_rows") >= min_rows)


def sample_counts(typed: DataFrame, n_in: int = 30, n_out: int = 30) -> DataFrame:
    """Clean rows per asset and the number of unsplit training samples they yield."""
    return clean_row_counts(typed).withColumn(
        "n_samples", F.greatest(F.col("n_rows") - F.lit(n_in + n_out), F.lit(0)).cast("bigint")
    )
