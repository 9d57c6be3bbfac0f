"""Writing the price tables and the report CSV, and reading them back."""

from __future__ import annotations

from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewave.operators.joins import BROADCAST_ROWS
from pricewave.schemas import ASSET_FIELDS, CSV_PREDICTION_HEADERS, PREDICTION_COLUMNS, PRICE_ROWS, PUBLISHED_REPORTS, REPORT
from pricewave.sources.published import PART, RETAIN_SECONDS, publish, publish_parts, read_parts, versions


def month_part() -> Column:
    """The part of a price table that a row belongs to: its month, or ``other`` without a date that starts with one."""
    return F.when(F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}"), F.substring("date", 1, 7)).otherwise("other")


def _price_rows() -> list[Column]:
    return [F.col(f.name).cast(f.dataType) for f in PRICE_ROWS.fields]


def write_history(rows: DataFrame, place: str) -> None:
    """Publish a whole price table at ``place``, cut by month.

    An empty result is never written: a feed outage must not wipe a table.
    """
    publish_parts(rows.select(*_price_rows(), month_part().alias(PART)), place, retain_seconds=RETAIN_SECONDS)


def merge_into_history(recent: DataFrame, place: str) -> DataFrame:
    """Upsert recent rows into the price table at ``place`` and return the whole table.

    Only the months that the recent rows lie in are read and written again.
    """
    spark = recent.sparkSession
    # At most one row per month.
    months = [r[0] for r in recent.select(month_part()).distinct().collect()]
    merged = merge_recent(read_parts(spark, place, PRICE_ROWS, months), recent)
    if months:
        publish_parts(merged.withColumn(PART, month_part()), place, months, retain_seconds=RETAIN_SECONDS)
    return read_parts(spark, place, PRICE_ROWS)


def append_reports(place: str, reports: DataFrame) -> DataFrame:
    """Add reports to the lasting table at ``place`` and return the whole table.

    Each call adds one complete part and never touches earlier ones; a part
    that a failed run left unfinished is not listed, so readers never see it.
    """
    spark = reports.sparkSession
    publish(spark, place, reports.write.parquet)
    return report_table(spark, place)


def report_table(spark: SparkSession, place: str) -> DataFrame:
    """All reports appended at ``place``."""
    folders = [f"{place}/{version.name}" for version in versions(spark, place)]
    return spark.read.schema(PUBLISHED_REPORTS).parquet(*folders) if folders else spark.createDataFrame([], PUBLISHED_REPORTS)


def merge_recent(history: DataFrame, recent: DataFrame, recent_rows: int | None = None) -> DataFrame:
    """Upsert recent rows into the long history by (crypto, date).

    Every recent row is kept, and every long-history row that none of them
    replaces. Dates match exactly as text. A row without a date has no day to
    be replaced by; only a recent row equal to it in all columns replaces it, so
    merging the same rows again changes nothing. The recent keys are broadcast
    when their count is known to be small, otherwise the anti join shuffles,
    where intraday rows of a hot asset spread over many keys.
    """
    cols = ["crypto", "date", "priceUsd", "time"]
    undated = F.col("date").isNull()
    key = [F.col("crypto"), F.col("date"), F.when(undated, F.col("priceUsd")), F.when(undated, F.col("time"))]
    names = ["_crypto", "_date", "_price", "_time"]
    keys = recent.select(*[c.alias(n) for c, n in zip(key, names)]).distinct()
    if recent_rows is not None and recent_rows <= BROADCAST_ROWS:
        keys = F.broadcast(keys)
    same = reduce(and_, [c.eqNullSafe(F.col(n)) for c, n in zip(key, names)])
    return recent.select(*cols).unionByName(history.join(keys, same, "left_anti").select(*cols))


# Standard CSV: quote with ", double inner quotes, keep spaces, nulls as empty fields.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_report_csv(report: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the report as CSV with a header, predictions under their report names.

    The report has one row per snapshot element (at most a few thousand), so
    it is written as a single file.
    """
    renamed = report.select(
        *ASSET_FIELDS,
        *[F.col(p).alias(h) for p, h in zip(PREDICTION_COLUMNS, CSV_PREDICTION_HEADERS)],
    )
    renamed.repartition(1).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def publish_report(report: DataFrame, place: str) -> str:
    """Publish the report as CSV at ``place`` and return its folder; replaced ones expire."""
    return publish(report.sparkSession, place, partial(write_report_csv, report), retain_seconds=RETAIN_SECONDS)


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a report CSV back with declared types; quoted fields may span lines."""
    return (
        spark.read.schema(REPORT)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("enforceSchema", "true")
        .csv(path)
    )
