"""Per-asset series, sliding windows, supervised samples and splits.

A series is an asset's clean rows ordered by date text, then price; frames
count rows, not calendar days. Positions come from ``number_rows``, which
stays balanced when one asset holds a large share of all rows.

Windows are then cut inside fixed-size position chunks: every row belongs to
chunk ``pos // chunk_rows`` and is also copied to each earlier chunk whose
frames reach it (the first ``span - 1`` rows of a chunk go to the chunk
before it). A window partitioned by (asset, chunk)
therefore sees every frame whole while no task holds more than
``chunk_rows + span - 1`` rows of one asset.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewave.functions.parse import hash_bucket
from pricewave.operators.clean import _epoch_ms
from pricewave.operators.ordering import number_rows
from pricewave.schemas import N_IN, N_OUT

CHUNK_ROWS = 100_000

SPLIT_SEED = "42"
TRAIN_PERCENT = 80


def step_column() -> F.Column:
    """A model input step: [crypto_index, timestamp, price] as doubles."""
    return F.array(
        F.col("crypto_index").cast("double"),
        F.col("timestamp").cast("double"),
        F.col("priceUsd").cast("double"),
    )


def series_positions(
    clean: DataFrame, group_cols: list[str] | None = None, n_groups: int | None = None, reread: bool = False
) -> DataFrame:
    """Add pos (0-based position in its series) and n (series length)."""
    groups = list(group_cols or ["crypto"])
    return number_rows(
        clean,
        [F.col("date").asc(), F.col("priceUsd").asc()],
        groups,
        pos_col="pos",
        size_col="n",
        n_groups=n_groups,
        reread=reread,
    )


def hash_split(clean: DataFrame, seed: str = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Add split: 'train' when md5(seed|crypto|date) falls in the first train_percent buckets.

    The split depends only on the row's values, so identical rows share it and
    it does not change with data order or partitioning.
    """
    bucket = hash_bucket(F.lit(seed), F.col("crypto"), F.col("date"))
    return clean.withColumn(
        "split", F.when(bucket < F.lit(train_percent), F.lit("train")).otherwise(F.lit("test"))
    )


def time_split(clean: DataFrame, cutoff: str | datetime = "2025-12-01T00:00:00Z") -> DataFrame:
    """Add split: 'train' for rows dated before the cutoff, 'test' otherwise."""
    cutoff_s = _epoch_ms(cutoff) // 1000
    return clean.withColumn(
        "split",
        F.when(F.col("timestamp") < F.lit(float(cutoff_s)), F.lit("train")).otherwise(F.lit("test")),
    )


def _in_chunks(positioned: DataFrame, span: int, chunk_rows: int) -> DataFrame:
    """Each row once for every chunk (``_chunk``) whose frames reach it; ``_home`` is its own."""
    halo = span - 1
    chunk = F.floor(F.col("pos") / F.lit(chunk_rows)).cast("long")
    # Every chunk whose frames reach this row: usually just its own and, for the
    # first span - 1 rows of a chunk, the one before.
    first = F.greatest(F.floor((F.col("pos") - F.lit(halo)) / F.lit(chunk_rows)).cast("long"), F.lit(0).cast("long"))
    return positioned.withColumn("_home", chunk).withColumn("_chunk", F.explode(F.sequence(first, chunk)))


def _frames(positioned: DataFrame, group_cols: list[str], span: int, chunk_rows: int) -> DataFrame:
    """Each row with ``frame``: the steps of rows pos .. pos+span-1 of its series."""
    placed = _in_chunks(positioned, span, chunk_rows)
    w = Window.partitionBy(*group_cols, "_chunk").orderBy("pos").rowsBetween(0, span - 1)
    framed = placed.withColumn("frame", F.collect_list(step_column()).over(w))
    return framed.where(F.col("_home") == F.col("_chunk")).drop("_home", "_chunk")


def cut_samples(
    positioned: DataFrame,
    group_cols: list[str],
    n_in: int = N_IN,
    n_out: int = N_OUT,
    keep_last: bool = False,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Supervised samples: x = steps i..i+n_in-1, y = prices of the next n_out rows.

    Sample i runs from 0 to n - n_in - n_out - 1, so each series' last complete
    sample is left out unless ``keep_last``; short series give none.
    """
    last_start = F.col("n") - F.lit(n_in + n_out) - F.lit(0 if keep_last else 1)
    long_enough = positioned.where(last_start >= 0)
    # Rows past last_start are still needed inside frames, so filter after framing.
    framed = _frames(long_enough, group_cols, n_in + n_out, chunk_rows)
    framed = framed.where(F.col("pos") <= last_start)
    return framed.select(
        *group_cols,
        F.col("pos").cast("int").alias("window_idx"),
        F.slice("frame", 1, n_in).alias("x"),
        F.transform(F.slice("frame", n_in + 1, n_out), lambda s: s[2]).alias("y"),
    )


def map_samples(
    positioned: DataFrame,
    group_cols: list[str],
    work: Callable[[Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]], Iterator[pa.RecordBatch]],
    schema: str,
    columns: dict[str, F.Column] | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Run ``work`` in every task over the samples that ``cut_samples`` gives, without a row per sample.

    ``work`` gets batches of samples: a table with ``columns`` of each sample's
    first row, the flattened inputs and the targets. Steps travel once and
    windows are cut where they are used, which takes a fraction of the time.
    """
    span, columns = N_IN + N_OUT, columns or {}
    placed = _in_chunks(positioned.where(F.col("n") > span), span, chunk_rows)
    starts = (F.col("_home") == F.col("_chunk")) & (F.col("pos") < F.col("n") - F.lit(span))
    keys = [*group_cols, "_chunk"]
    ordered = placed.repartition(*keys).sortWithinPartitions(*keys, "pos")
    steps = {f"_step{i}": F.get(step_column(), F.lit(i)) for i in range(3)}
    step_names, kept = list(steps), list(columns)
    rows = ordered.select(starts.alias("_starts"), *[c.alias(name) for name, c in (steps | columns).items()])

    def samples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = (pa.concat_tables([held, table]) if held is not None else table).combine_chunks()
            # The rows of a started sample follow one another; the last ones may go on in the next batch.
            whole = max(0, table.num_rows - span + 1)
            first = np.flatnonzero(np.asarray(table["_starts"])[:whole])
            if len(first):
                values = np.column_stack([np.asarray(table[name]) for name in step_names])
                frames = values[first[:, None] + np.arange(span)]
                yield table.select(kept).take(pa.array(first)), frames[:, :N_IN].reshape(len(first), -1), frames[:, N_IN:, 2]
            held = table.slice(whole)

    return rows.mapInArrow(lambda batches: work(samples(batches)), schema)


def input_windows(
    positioned: DataFrame, group_cols: list[str], n_in: int = N_IN, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Sliding input windows with stride 1: window i holds steps i..i+n_in-1."""
    framed = _frames(positioned.where(F.col("n") >= n_in), group_cols, n_in, chunk_rows)
    framed = framed.where(F.col("pos") <= F.col("n") - F.lit(n_in))
    return framed.select(
        *group_cols, F.col("pos").cast("int").alias("window_idx"), F.col("frame").alias("x")
    )


def newest_rows(clean: DataFrame, n_in: int = N_IN) -> DataFrame:
    """Each asset's newest n_in clean rows (by date, then price), without numbering whole series.

    ``row_number() <= n_in`` is planned as a per-group top-k that runs partially
    before the shuffle, so even a hot asset sends at most n_in rows per input
    partition across the network.
    """
    newest_first = Window.partitionBy("crypto").orderBy(F.col("date").desc(), F.col("priceUsd").desc())
    return clean.withColumn("_rn", F.row_number().over(newest_first)).where(F.col("_rn") <= n_in).drop("_rn")


def serving_windows(clean: DataFrame, n_in: int = N_IN) -> DataFrame:
    """Each asset's last n_in steps, oldest first, for assets with at least n_in clean rows.

    An asset has n_in or more clean rows exactly when all n_in of its newest
    rows exist, so no separate count is needed.
    """
    rows = newest_rows(clean, n_in).select(
        "crypto", F.struct("date", "priceUsd", step_column().alias("step")).alias("s")
    )
    grouped = rows.groupBy("crypto").agg(F.array_sort(F.collect_list("s")).alias("s"))
    full = grouped.where(F.size("s") == n_in)
    return full.select("crypto", F.transform("s", lambda e: e["step"]).alias("x"))


def latest_steps(positioned: DataFrame, n_in: int = N_IN) -> DataFrame:
    """The rows of each asset's serving window: its last n_in rows, if it has n_in or more."""
    return positioned.where((F.col("n") >= n_in) & (F.col("pos") >= F.col("n") - F.lit(n_in)))


def latest_windows(positioned: DataFrame, n_in: int = N_IN) -> DataFrame:
    """Each asset's last n_in steps, oldest first; assets with fewer rows give none.

    Only the last n_in rows of an asset are grouped, so no group is large.
    """
    steps = latest_steps(positioned, n_in).select(
        "crypto", F.struct(F.col("pos"), step_column().alias("step")).alias("s")
    )
    grouped = steps.groupBy("crypto").agg(F.array_sort(F.collect_list("s")).alias("s"))
    return grouped.select("crypto", F.transform("s", lambda e: e["step"]).alias("x"))
