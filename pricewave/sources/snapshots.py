"""The market snapshot log: validating, decoding, picking and re-encoding messages.

Each message is one whole-market JSON document ``{"data": [asset, ...]}``.
The newest usable message replaces every earlier one entirely.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewave.functions.parse import json_data
from pricewave.schemas import ASSET_FIELDS, SNAPSHOT_ASSET

# Producer-side cap on one message's size, in bytes.
MAX_MESSAGE_BYTES = 10_000_000


def parsed_data(value: Column | str = "value") -> Column:
    """The data array of a message as structs of the 12 asset fields, all text.

    JSON numbers keep their literal text; extra fields are ignored, and an
    element that is not an object has only null fields.
    """
    return F.transform(json_data(value), lambda asset: F.from_json(asset, SNAPSHOT_ASSET))


def is_usable(value: Column | str = "value") -> Column:
    """True when the value parses as a JSON object whose data is a non-empty array."""
    return F.coalesce(F.size(json_data(value)) > 0, F.lit(False))


def usable_messages(log: DataFrame) -> DataFrame:
    """Usable messages with their four columns unchanged."""
    return log.where(is_usable("value"))


def unusable_messages(log: DataFrame) -> DataFrame:
    """The messages a consumer must skip: null, non-JSON, truncated, error or empty data."""
    return log.where(~is_usable("value"))


def _explode_assets(messages: DataFrame, keep: list[str]) -> DataFrame:
    exploded = messages.select(*keep, F.posexplode(parsed_data("value")).alias("asset_pos", "a"))
    return exploded.select(
        *keep,
        F.col("asset_pos").cast("int").alias("asset_pos"),
        *[F.col("a")[f].alias(f) for f in ASSET_FIELDS],
    )


def message_assets(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One row per listed asset of the given messages, with the messages' ``keep`` columns."""
    return _explode_assets(messages, list(keep))


def decode_snapshots(log: DataFrame) -> DataFrame:
    """One row per listed asset of every usable message, fields as text."""
    return _explode_assets(usable_messages(log), ["partition", "offset"])


def newest_usable(log: DataFrame, partition: int | None = 0, candidates: int = 2) -> DataFrame:
    """The newest usable message of one partition, or of every partition when None.

    Messages are large and the log only grows, so it is searched backward from
    each partition's end: first its ``candidates`` newest offsets, then twice as
    many before them, and so on until a usable message appears. The offset
    bounds are pushed into the scan, which skips older row groups, so about
    twice as many messages are parsed as lie behind the usable one.
    """
    scoped = log if partition is None else log.where(F.col("partition") == F.lit(partition))
    # One row per log partition (a topic has few), so the bounds come to the driver.
    ends = scoped.groupBy("partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).collect()
    ahead = {r["partition"]: (r["first"], r["last"]) for r in ends}
    found: dict[int, int] = {}
    while ahead:
        ranges = {p: (max(first, last - candidates + 1), last) for p, (first, last) in ahead.items()}
        newest = usable_messages(_between(scoped, ranges)).groupBy("partition").agg(F.max("offset").alias("offset"))
        found |= {r["partition"]: r["offset"] for r in newest.collect()}
        ahead = {p: (ahead[p][0], low - 1) for p, (low, _) in ranges.items() if p not in found and low > ahead[p][0]}
        candidates *= 2
    chosen = _between(scoped, {p: (offset, offset) for p, offset in found.items()})
    return chosen.select("partition", "offset", "value").dropDuplicates(["partition", "offset"])


def _between(log: DataFrame, ranges: dict[int, tuple[int, int]]) -> DataFrame:
    """The messages of each partition whose offsets lie in its range, ends included."""
    inside = [(F.col("partition") == F.lit(p)) & F.col("offset").between(low, high) for p, (low, high) in ranges.items()]
    return log.where(reduce(or_, inside, F.lit(False)))


def latest_snapshot(log: DataFrame, partition: int = 0) -> DataFrame:
    """The whole newest usable snapshot of a partition, one row per listed asset."""
    return _explode_assets(newest_usable(log, partition), ["partition", "offset"])


def latest_snapshot_per_partition(log: DataFrame) -> DataFrame:
    """The newest usable snapshot of every partition, one row per listed asset."""
    return _explode_assets(newest_usable(log, None), ["partition", "offset"])


def asset_catalog(log: DataFrame, partition: int = 0) -> DataFrame:
    """Asset ids of the newest listing in feed order: asset_pos and crypto."""
    assets = latest_snapshot(log, partition)
    return assets.where(F.col("id").isNotNull()).select("asset_pos", F.col("id").alias("crypto"))


def encode_snapshots(log: DataFrame) -> DataFrame:
    """Re-encode every usable message as {"data": [...]} with exactly the 12 fields.

    The parsed array keeps the original element order, so no explode and
    regroup is needed; null fields are written as JSON null.
    """
    usable = usable_messages(log)
    doc = F.struct(parsed_data("value").alias("data"))
    return usable.select(
        "partition",
        "offset",
        F.to_json(doc, {"ignoreNullFields": "false"}).alias("value"),
    )


def message_fits(value: Column | str = "value", max_bytes: int = MAX_MESSAGE_BYTES) -> Column:
    """True when a message is under the size cap, in bytes."""
    v = F.col(value) if isinstance(value, str) else value
    return F.octet_length(v) < F.lit(max_bytes)


def publish_snapshots(messages: DataFrame, log_dir: str, max_bytes: int = MAX_MESSAGE_BYTES) -> int:
    """Append messages under the size cap to a file-backed log; oversize ones are set aside.

    Returns the number of messages published.
    """
    fits = message_fits("value", max_bytes)
    messages.where(~fits).write.mode("append").parquet(f"{log_dir}/_oversize")
    ok = messages.where(fits)
    ok.write.mode("append").parquet(f"{log_dir}/messages")
    return messages.sparkSession.read.parquet(f"{log_dir}/messages").count()


def kafka_log(
    spark,
    bootstrap_servers: str,
    topic: str,
    streaming: bool = True,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """The snapshot log read from a Kafka topic, in the file log's four columns.

    Needs Spark's Kafka connector on the classpath. The result feeds every
    function here and the ``start_*`` streams unchanged.
    """
    reader = spark.readStream if streaming else spark.read
    raw = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp"),
        F.col("value").cast("string").alias("value"),
    )


def publish_to_kafka(
    messages: DataFrame, bootstrap_servers: str, topic: str, max_bytes: int = MAX_MESSAGE_BYTES
) -> DataFrame:
    """Append unkeyed messages under the size cap to a Kafka topic and return the oversize ones (batch write)."""
    (
        messages.where(message_fits("value", max_bytes))
        .select(F.col("value").cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("kafka.max.request.size", str(max_bytes))
        .option("topic", topic)
        .save()
    )
    return messages.where(~message_fits("value", max_bytes))
