"""Rebuilding the price tables from raw feed responses."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewave.config import run_dir
from pricewave.operators.clean import DEFAULT_AS_OF, lookback
from pricewave.schemas import PRICE_ROWS
from pricewave.sources.feed import bounded_entries, failed_responses
from pricewave.sources.published import PART, RETAIN_SECONDS, EmptyResult, publish_parts, read_parts
from pricewave.sources.sinks import write_history

# Parts that the responses and the prices made from them are dealt to.
ASSET_PARTS = 64


def asset_part() -> Column:
    """The part that an asset's responses and refreshed prices belong to, from its place in the listing."""
    return F.pmod(F.xxhash64("asset_pos"), F.lit(ASSET_PARTS)).cast("string")


def refresh_history(responses: DataFrame, place: str, on_error: str = "skip") -> DataFrame:
    """Rebuild a price table from the responses and publish it at ``place``.

    The retry per asset is resolved, failed responses are quarantined with
    asset and reason beside the table, and only entries inside each request's
    [start_ms, end_ms) are kept. ``stop`` keeps only assets listed before the
    first failure. An empty result leaves the published table alone and is
    returned as no rows.
    """
    spark = responses.sparkSession
    if on_error == "skip":
        failed_responses(responses).select("asset_pos", "crypto", "attempt", "status", "reason").write.mode(
            "errorifexists"
        ).parquet(f"{run_dir(spark, 'refresh_history')}/quarantine")
    return publish_entries(responses, place, on_error)


def publish_entries(
    responses: DataFrame, place: str, on_error: str = "skip", replaced: Iterable[str] | None = None, once: str = ""
) -> DataFrame:
    """Publish the price rows of the usable responses at ``place``, unless the table would be empty.

    With ``replaced`` they take the place of those asset parts only. Returns the
    published table, or no rows if there was nothing to publish.
    """
    spark = responses.sparkSession
    entries = bounded_entries(responses, on_error, keep=("asset_pos",))
    try:
        publish_parts(entries.withColumn(PART, asset_part()).drop("asset_pos"), place, replaced, once, RETAIN_SECONDS)
    except EmptyResult:
        return spark.createDataFrame([], PRICE_ROWS)
    return read_parts(spark, place, PRICE_ROWS)


def refresh_long_history(history: DataFrame, place: str, as_of: str = DEFAULT_AS_OF, days: int = 3650) -> DataFrame:
    """Keep the last ``days`` of the long history and publish it at ``place``."""
    write_history(lookback(history, as_of, days), place)
    return read_parts(history.sparkSession, place, PRICE_ROWS)
