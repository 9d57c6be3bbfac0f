"""Series kept as long rows, so that samples are cut without sorting steps again.

A block holds consecutive steps of one series as arrays. Steps are shuffled and
sorted once, range by range, so an asset with a large share of all rows spreads
over many blocks. Samples that start in one block and end in a later one need the
first steps of those after it: these few are worked out once and joined to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewave.config import partitions_for
from pricewave.operators.clean import typed_rows
from pricewave.operators.joins import lookup_join, materialize, stage
from pricewave.operators.scaling import Ranges
from pricewave.schemas import FEATURES, N_IN, N_OUT

# A sample starts at a step if so many follow it: each series' last complete sample is left out.
SPAN = N_IN + N_OUT


def instant_ms() -> F.Column:
    """The milliseconds of a clean row's date, which order rows as their date texts do."""
    return (F.col("timestamp") * 1000 + F.substring("date", 21, 3).cast("int")).cast("long")


def typed_in_order(history: DataFrame) -> DataFrame:
    """Clean rows of a price table, typed after they were dealt into ranges of asset and date.

    Ranges are drawn from a sample, for which all columns are worked out once
    more, so only the texts as read go through the shuffle. Every row also has
    the number of its range: Spark would otherwise move the parsing before the
    shuffle again, and parse each text twice to drop rows first.
    """
    dealt = history.select("crypto", "date", "priceUsd").repartitionByRange(partitions_for(history), "crypto", "date")
    return typed_rows(dealt, F.spark_partition_id().alias("range"))


def lay_out_blocks(clean: DataFrame, group_cols: list[str], era: int = 0) -> DataFrame:
    """Series of clean rows (``group_cols``, ms, timestamp, priceUsd) in the order of ms, then price, cut into blocks.

    Returns ``group_cols``, timestamps and prices, and era and block, which order
    the blocks of a series. Later rows can be laid out by themselves as a later era.
    Rows of ``typed_in_order`` stay in their ranges.
    """
    order = [*group_cols, "ms", "priceUsd"]
    if "range" in clean.columns:
        dealt = clean.select(*order, "timestamp", "range")
    else:
        dealt = clean.select(*order, "timestamp").repartitionByRange(partitions_for(clean), *order)
    ordered = dealt.sortWithinPartitions(*order)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            codes = np.stack([np.asarray(batch[c].dictionary_encode().indices) for c in group_cols])
            first = np.flatnonzero(np.r_[True, (codes[:, 1:] != codes[:, :-1]).any(axis=0)])
            ends = pa.array(np.r_[first, batch.num_rows], pa.int32())
            keys = [batch[c].take(pa.array(first)) for c in group_cols]
            steps = [pa.ListArray.from_arrays(ends, batch[c]) for c in ("timestamp", "priceUsd")]
            yield pa.RecordBatch.from_arrays([*keys, *steps], [*group_cols, "timestamps", "prices"])

    kept = ", ".join(f"{c} string" for c in group_cols)
    blocks = ordered.mapInArrow(cut, f"{kept}, timestamps array<double>, prices array<float>")
    return stage(blocks.withColumn("era", F.lit(era)).withColumn("block", F.monotonically_increasing_id()), "blocks")


def link_blocks(blocks: DataFrame, group_cols: list[str]) -> DataFrame:
    """Add start, the position of a block's first step, and next_timestamps and next_prices, up to 60 steps that follow."""
    series = Window.partitionBy(*group_cols).orderBy("era", "block")
    # One row per block, with its first steps only.
    heads = blocks.select(
        *group_cols, "era", "block", F.size("prices").alias("rows"), *[F.slice(c, 1, SPAN).alias(c) for c in ("timestamps", "prices")]
    )
    after = [
        F.slice(F.flatten(F.collect_list(c).over(series.rowsBetween(1, SPAN))), 1, SPAN).alias(f"next_{c}") for c in ("timestamps", "prices")
    ]
    start = F.coalesce(F.sum("rows").over(series.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start")
    # Most series lie in one block, so few rows are left.
    linked = heads.select("era", "block", start, *after).where((F.col("start") > 0) | (F.size("next_prices") > 0))
    places, n = materialize(linked, "block_places")
    return lookup_join(blocks, places, ["era", "block"], "left", n).withColumn("start", F.coalesce("start", F.lit(0)))


def edge_steps(blocks: DataFrame, n: int, newest: bool) -> DataFrame:
    """Each asset's ``n`` newest or oldest steps as timestamps and prices, oldest first; assets with fewer give none."""
    first = F.greatest(F.size("prices") - F.lit(n - 1), F.lit(1)) if newest else F.lit(1)
    steps = F.struct("era", "block", *[F.slice(c, first, F.lit(n)).alias(c) for c in ("timestamps", "prices")])
    found = blocks.groupBy("crypto").agg(F.array_sort(F.collect_list(steps)).alias("s"))
    found = found.select("crypto", *[F.flatten(F.col(f"s.{c}")).alias(c) for c in ("timestamps", "prices")]).where(F.size("prices") >= n)
    return found.select("crypto", *[F.slice(c, -n if newest else 1, n).alias(c) for c in ("timestamps", "prices")])


def sample_count() -> F.Column:
    """The number of samples that start in a block."""
    steps = F.size("prices")
    after = F.when(F.col("next_prices").isNotNull(), F.size("next_prices")).otherwise(0)
    return F.greatest(F.least(steps, steps + after - SPAN), F.lit(0))


def map_block_samples(
    blocks: DataFrame,
    work: Callable[[Iterator[tuple[dict, np.ndarray, np.ndarray]]], Iterator[pa.RecordBatch]],
    schema: str,
    columns: list[F.Column | str],
) -> DataFrame:
    """Run ``work`` in every task over the samples of blocks that have a crypto_index.

    ``work`` gets, block by block, ``columns``, the flattened inputs and the targets of all samples that start there.
    """
    steps = ["timestamps", "prices", "next_timestamps", "next_prices"]
    rows = blocks.where(sample_count() > 0).select(*steps, "crypto_index", *columns)

    def samples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
        for batch in batches:
            kept = batch.select(batch.schema.names[4:]).to_pylist()
            for i, row in enumerate(kept):
                times, prices, *after = (batch[c][i].values for c in steps)
                own = len(prices)
                times, prices = (
                    np.concatenate([a, b]) if b is not None else np.asarray(a) for a, b in zip((times, prices), after)
                )
                flat = np.column_stack([np.full(len(prices), row["crypto_index"]), times, prices]).astype(float).ravel()
                n = min(own, len(prices) - SPAN)
                inputs = np.lib.stride_tricks.sliding_window_view(flat, 3 * N_IN)[::3][:n]
                targets = np.lib.stride_tricks.sliding_window_view(flat[2::3], N_OUT)[N_IN : N_IN + n]
                yield row, inputs, targets

    return rows.mapInArrow(lambda batches: work(samples(batches)), schema)


def block_samples(blocks: DataFrame, group_cols: list[str]) -> DataFrame:
    """The samples of blocks as rows, as ``cut_samples`` gives them."""

    def rows(samples):
        for row, x, y in samples:
            n = len(x)
            steps = pa.ListArray.from_arrays(pa.array(np.arange(n * N_IN + 1) * 3, pa.int32()), pa.array(x.ravel()))
            inputs = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * N_IN, pa.int32()), steps)
            targets = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * N_OUT, pa.int32()), pa.array(y.ravel()))
            first = pa.array(row["start"] + np.arange(n), pa.int32())
            yield pa.RecordBatch.from_arrays([*[pa.repeat(row[c], n) for c in group_cols], first, inputs, targets], names)

    names = [*group_cols, "window_idx", "x", "y"]
    kept = ", ".join(f"{c} string" for c in group_cols)
    return map_block_samples(blocks, rows, f"{kept}, window_idx int, x array<array<double>>, y array<double>", [*group_cols, "start"])


def sample_ranges(blocks: DataFrame) -> DataFrame:
    """Per asset with samples their number ``m`` and each feature's range over their inputs (``<feature>__lo`` and ``__hi``)."""
    inputs = sample_count() + (N_IN - 1)
    ends = []
    for feature, steps in (("timestamp", "timestamps"), ("priceUsd", "prices")):
        # Inputs of the block's last samples may lie among the steps that follow it.
        own, after = F.slice(steps, F.lit(1), inputs), F.slice(f"next_{steps}", F.lit(1), F.greatest(inputs - F.size(steps), F.lit(0)))
        ends += [F.min(F.least(F.array_min(own), F.array_min(after)).cast("double")).alias(f"{feature}__lo")]
        ends += [F.max(F.greatest(F.array_max(own), F.array_max(after)).cast("double")).alias(f"{feature}__hi")]
    index = F.min("crypto_index")
    found = blocks.where(sample_count() > 0).groupBy("crypto")
    return found.agg(F.sum(sample_count()).alias("m"), index.alias("crypto_index__lo"), index.alias("crypto_index__hi"), *ends)


def input_ranges(assets: DataFrame) -> Ranges:
    """Each feature's range over all assets of ``sample_ranges``."""
    ends = [(F.min(f"{f}__lo"), F.max(f"{f}__hi")) for f in FEATURES]
    found = assets.agg(*[c for pair in ends for c in pair]).first()
    return Ranges(tuple(float(v or 0.0) for v in found[::2]), tuple(float(v or 0.0) for v in found[1::2]))
