"""Joins against per-asset tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewave.config import run_dir

# Per-asset tables up to this many rows are shipped whole to every task.
BROADCAST_ROWS = 1_000_000


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table as Parquet under the shared folder and read it back.

    This cuts the lineage like a checkpoint, so later stages neither recompute
    it nor lose it with an executor, but it is computed once (a checkpoint
    computes its input a second time to write it) and read back columnar,
    with column pruning and filter pushdown.
    """
    path = f"{run_dir(df.sparkSession, 'stage')}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str = "table") -> tuple[DataFrame, int]:
    """Stage a small derived table and count it; the count is the size proof
    used to choose between a broadcast and a shuffle join."""
    saved = stage(df, name)
    return saved, saved.count()


def lookup_join(
    big: DataFrame, small: DataFrame, on, how: str = "inner", small_rows: int | None = None
) -> DataFrame:
    """Join ``big`` with a keyed lookup table.

    The lookup is broadcast when its row count is known and below
    ``BROADCAST_ROWS``; otherwise Spark plans a shuffle join and adaptive
    execution splits skewed keys.
    """
    if small_rows is not None and small_rows <= BROADCAST_ROWS:
        small = F.broadcast(small)
    return big.join(small, on, how)
