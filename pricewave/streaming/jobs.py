"""Structured Streaming jobs over the snapshot log and the price tables.

Sources are read as file streams with declared schemas; every query keeps its
progress in a checkpoint under the shared folder, so a restart neither loses
nor repeats input. The functions run the stream to completion with
``trigger(availableNow=True)`` and return the final result; ``start_*``
variants hand back the running query for a continuously polled deployment.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricewave.config import passing_runs, published_dir, run_dir
from pricewave.operators.candles import CANDLES, daily_candles, live_prices, merge_candles, message_prices
from pricewave.operators.clean import index_assets_from_counts, rejected_rows, typed_rows
from pricewave.operators.forecaster import newest_forecaster
from pricewave.operators.joins import stage
from pricewave.operators.report import symbol_totals
from pricewave.plans.ingest import asset_part, publish_entries
from pricewave.plans.serving import report_for_messages
from pricewave.schemas import REPORT, SYMBOL_TOTALS, TABLE_SCHEMAS
from pricewave.sources import sinks
from pricewave.sources.feed import bounded_entries, failed_responses, standing_responses
from pricewave.sources.published import (
    PART,
    RETAIN_SECONDS,
    current,
    is_published,
    publish,
    publish_parts,
    published,
    read_parts,
)
from pricewave.sources.snapshots import decode_snapshots, is_usable
from pricewave.sources.tables import read_table, table_path

DEFAULT_TRIGGER = "60 seconds"
# Files that a job takes in at once if each batch rebuilds what it publishes: a backlog then needs one rebuild.
BACKLOG_FILES = 10_000


def read_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int = 1) -> DataFrame:
    """A file stream over one of the market tables, with its declared schema."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(_stream_path(tables_dir, name))
    )


def _stream_path(tables_dir: str, name: str) -> str:
    # A table may be a single Parquet file or a folder of them; a glob covers both.
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def _run(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=DEFAULT_TRIGGER)
    return w.start()


def _finish(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


# ------------------------------------------------------------ snapshot log


def start_snapshot_log(log: DataFrame, out: str, available_now: bool = True) -> list[StreamingQuery]:
    """Copy usable messages into a clean log and quarantine the rest, exactly once."""
    ok = log.where(is_usable("value"))
    bad = log.where(~is_usable("value"))
    return [
        _run(ok.writeStream.format("parquet").option("path", f"{out}/log"), f"{out}/_chk/log", available_now),
        _run(
            bad.writeStream.format("parquet").option("path", f"{out}/quarantine"),
            f"{out}/_chk/quarantine",
            available_now,
        ),
    ]


def stream_snapshot_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable snapshot messages moved continuously into a clean log."""
    out = run_dir(spark, "stream_snapshot_log")
    _finish(*start_snapshot_log(read_stream(spark, tables_dir, "snapshot_log"), out))
    return spark.read.schema(TABLE_SCHEMAS["snapshot_log"]).parquet(f"{out}/log")


def _replace_each_batch(place: str, shape: Callable[[DataFrame], DataFrame] = lambda batch: batch):
    """A batch function that publishes ``shape(batch)`` at ``place``, once per batch; readers always find a whole table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch.sparkSession, place, shape(batch).write.parquet, f"batch-{batch_id}", RETAIN_SECONDS)

    return write


def start_latest_snapshot(log: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Per partition, the newest usable message's offset and asset count.

    The state holds one small struct per partition, not the messages.
    """
    usable = log.where(is_usable("value")).select(
        "partition", "offset", F.size(F.from_json("value", "struct<data:array<string>>")["data"]).alias("n")
    )
    newest = usable.groupBy("partition").agg(F.max_by(F.struct("offset", "n"), "offset").alias("m"))
    current = newest.select(
        "partition", F.col("m.offset").alias("offset"), F.col("m.n").cast("int").alias("n_assets")
    )
    writer = current.writeStream.outputMode("complete").foreachBatch(_replace_each_batch(f"{out}/current"))
    return _run(writer, f"{out}/_chk", available_now)


def stream_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest usable message of every partition, kept current."""
    out = run_dir(spark, "stream_latest_snapshot")
    _finish(start_latest_snapshot(read_stream(spark, tables_dir, "snapshot_log"), out))
    return spark.read.parquet(published(spark, f"{out}/current"))


def start_decoded_snapshots(log: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Decode usable messages to one row per listed asset into an append-only table."""
    decoded = decode_snapshots(log)
    writer = decoded.writeStream.format("parquet").option("path", f"{out}/assets")
    return _run(writer, f"{out}/_chk", available_now)


def stream_decoded_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable snapshot message decoded to one row per listed asset, continuously."""
    out = run_dir(spark, "stream_decoded_snapshots")
    _finish(start_decoded_snapshots(read_stream(spark, tables_dir, "snapshot_log"), out))
    return spark.read.parquet(f"{out}/assets")


def _newest_partition0(log: DataFrame) -> DataFrame:
    usable = log.where((F.col("partition") == 0) & is_usable("value"))
    newest = usable.groupBy("partition").agg(F.max_by(F.struct("offset", "value"), "offset").alias("m"))
    return newest.select("partition", F.col("m.offset").alias("offset"), F.col("m.value").alias("value"))


def _start_report_job(
    log: DataFrame, tables_dir: str, out: str, place: str, write: Callable[[DataFrame, str], None], available_now: bool
) -> StreamingQuery:
    """Publish ``write(report, folder)`` at ``place`` whenever a newer usable partition-0 message arrives.

    The 31-day table and the model are reread in every batch, so the report
    follows their latest versions. A batch repeated after a restart is not
    published again. Tables staged on the way are deleted with the batch, and
    versions an hour after they were replaced, so disk use stays bounded.
    """

    def rebuild(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with passing_runs(spark):
            # At most one message; each use of the batch itself would run the stream's aggregation again.
            message = stage(batch, "message")
            if not message.isEmpty():
                recent = read_table(spark, tables_dir, "recent_prices")
                model = newest_forecaster(read_table(spark, tables_dir, "forecaster_weights"))
                report = report_for_messages(recent, message, model)
                publish(spark, place, partial(write, report), f"batch-{batch_id}", RETAIN_SECONDS)

    return _run(_newest_partition0(log).writeStream.outputMode("update").foreachBatch(rebuild), f"{out}/_chk", available_now)


def start_forecast_report(
    log: DataFrame, tables_dir: str, out: str, available_now: bool = True
) -> StreamingQuery:
    """Rebuild the report, as CSV and as Parquet, whenever a newer usable partition-0 message arrives."""

    def write(report: DataFrame, folder: str) -> None:
        report.write.parquet(f"{folder}/rows")
        sinks.write_report_csv(report.sparkSession.read.parquet(f"{folder}/rows"), f"{folder}/csv")

    return _start_report_job(log, tables_dir, out, f"{out}/report", write, available_now)


def stream_forecast_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast report, rebuilt per new snapshot message."""
    out = run_dir(spark, "stream_forecast_report")
    _finish(start_forecast_report(read_stream(spark, tables_dir, "snapshot_log", BACKLOG_FILES), tables_dir, out))
    return _newest_rows(spark, f"{out}/report", REPORT)


def _newest_rows(spark: SparkSession, place: str, schema: T.StructType) -> DataFrame:
    """The rows published last at ``place``; none if no message has been usable yet."""
    if not is_published(spark, place):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{published(spark, place)}/rows")


def start_symbol_totals(log: DataFrame, tables_dir: str, out: str, available_now: bool = True) -> StreamingQuery:
    """Replace the dashboard's per-symbol totals whenever a newer usable message arrives."""

    def write(report: DataFrame, folder: str) -> None:
        symbol_totals(report).write.parquet(f"{folder}/rows")

    return _start_report_job(log, tables_dir, out, f"{out}/totals", write, available_now)


def stream_symbol_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's per-symbol totals for ranks 1 to 20, replaced per new snapshot message."""
    out = run_dir(spark, "stream_symbol_totals")
    _finish(start_symbol_totals(read_stream(spark, tables_dir, "snapshot_log", BACKLOG_FILES), tables_dir, out))
    return _newest_rows(spark, f"{out}/totals", SYMBOL_TOTALS)


def update_candles(prices: DataFrame, place: str, once: str = "") -> None:
    """Bring the daily candles at ``place`` up to date with some live prices; only their months are written again."""
    spark = prices.sparkSession
    month = F.date_format("day", "yyyy-MM")
    with passing_runs(spark):
        new = stage(daily_candles(prices), "candles")
        months = [r[0] for r in new.select(month).distinct().collect()]
        if months:
            seen = read_parts(spark, place, new.schema, months).unionByName(new)
            publish_parts(merge_candles(seen).withColumn(PART, month), place, months, once, RETAIN_SECONDS)


def start_daily_candles(log: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Keep the candles at ``out``/candles current; a repeated batch or a late message does no harm."""

    def update(batch: DataFrame, batch_id: int) -> None:
        update_candles(message_prices(batch), f"{out}/candles", f"batch-{batch_id}")

    return _run(log.writeStream.foreachBatch(update), f"{out}/_chk", available_now)


def stream_daily_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each asset's daily opening, highest, lowest and closing live price, from published reports and arriving messages."""
    out = run_dir(spark, "stream_daily_candles")
    update_candles(live_prices(read_table(spark, tables_dir, "published_reports"), "snapshot_at"), f"{out}/candles", "reports")
    _finish(start_daily_candles(read_stream(spark, tables_dir, "snapshot_log", BACKLOG_FILES), out))
    candles = read_parts(spark, f"{out}/candles", T.StructType.fromDDL(CANDLES))
    return candles.select("id", "day", F.col("open.price").alias("open"), "high", "low", F.col("close.price").alias("close"))


# ------------------------------------------------------------ price tables


def start_clean_history(rows: DataFrame, out: str, available_now: bool = True) -> list[StreamingQuery]:
    """Type newly landed rows into a clean table and quarantine the rejects."""
    clean = typed_rows(rows)
    rejects = rejected_rows(rows)
    return [
        _run(clean.writeStream.format("parquet").option("path", f"{out}/clean"), f"{out}/_chk/clean", available_now),
        _run(
            rejects.writeStream.format("parquet").option("path", f"{out}/rejects"),
            f"{out}/_chk/rejects",
            available_now,
        ),
    ]


def stream_clean_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """31-day rows cleaned as they land."""
    out = run_dir(spark, "stream_clean_history")
    _finish(*start_clean_history(read_stream(spark, tables_dir, "recent_prices"), out))
    return spark.read.parquet(f"{out}/clean")


def start_recent_prices(responses: DataFrame, out: str, place: str, available_now: bool = True) -> StreamingQuery:
    """Bring the 31-day table at ``place`` up to date with every batch of feed responses.

    The standing response of every asset is kept under ``out``. Responses and
    prices lie in the same asset parts, and a batch rewrites only those that its
    assets belong to. The whole table is written if something else was published
    at ``place`` meanwhile. Merging a batch a second time changes nothing, so a
    restart may repeat it. Each batch's failed responses are set aside with
    their asset and reason.
    """
    standing = f"{out}/standing"
    # Marks the versions that this stream published.
    mine = hashlib.sha256(out.encode()).hexdigest()[:16]

    def update(batch: DataFrame, batch_id: int) -> None:
        spark, once = batch.sparkSession, f"{mine}-{batch_id}"
        failed = failed_responses(batch).select("asset_pos", "crypto", "attempt", "status", "reason")
        publish(spark, f"{out}/quarantine/{batch_id}", failed.write.parquet, once)
        touched = [r[0] for r in batch.select(asset_part()).distinct().collect()]
        if not touched:
            return
        seen = read_parts(spark, standing, batch.schema, touched).unionByName(batch)
        kept = standing_responses(seen).dropDuplicates(["asset_pos"])
        publish_parts(kept.withColumn(PART, asset_part()), standing, touched, once, RETAIN_SECONDS)
        newest = current(spark, place)
        if newest is not None and newest.once.startswith(mine):
            publish_entries(read_parts(spark, standing, batch.schema, touched), place, "skip", touched, once)
        else:
            publish_entries(read_parts(spark, standing, batch.schema), place, "skip", None, once)

    return _run(responses.writeStream.foreachBatch(update), f"{out}/_chk", available_now)


def stream_recent_prices_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 31-day price table, rebuilt as feed responses land."""
    out = run_dir(spark, "stream_recent_prices_refresh")
    responses = read_stream(spark, tables_dir, "history_responses", BACKLOG_FILES)
    _finish(start_recent_prices(responses, out, published_dir(spark, "recent_prices")))
    return bounded_entries(read_parts(spark, f"{out}/standing", TABLE_SCHEMAS["history_responses"]))


def start_asset_row_counts(rows: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Row counts per asset in checkpointed state; each batch republishes the asset index."""
    counts = rows.where(F.col("crypto").isNotNull()).groupBy("crypto").agg(F.count(F.lit(1)).alias("n_rows"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        _replace_each_batch(f"{out}/index", index_assets_from_counts)
    )
    return _run(writer, f"{out}/_chk", available_now)


def stream_asset_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-asset row counts of the long history and the asset index they define."""
    out = run_dir(spark, "stream_asset_row_counts")
    _finish(start_asset_row_counts(read_stream(spark, tables_dir, "price_history", BACKLOG_FILES), out))
    return spark.read.parquet(published(spark, f"{out}/index"))
