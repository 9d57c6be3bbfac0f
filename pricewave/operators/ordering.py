"""Ordered numbering of rows, within groups or over a whole table.

A window like ``row_number().over(Window.partitionBy('crypto').orderBy(...))``
sends every row of one asset to one task. Price series are skewed (one asset
may hold a large share of all rows), so these helpers never put a whole group
in one task:

1. ``repartitionByRange`` on (group, order) spreads the rows evenly over
   partitions; a hot group simply spans several partitions.
2. Inside each partition, rows are sorted and numbered by
   ``monotonically_increasing_id`` (no shuffle, no Python).
3. A span table, one row per (partition, group) touched, holds each span's
   first local number and row count. It has at most partitions + groups - 1
   rows. A running sum over it gives every span's offset within its group.
   The numbered rows are written once and both sides read that copy: a second
   range partitioning could draw other bounds.
4. Offsets are joined back by (partition, group). The join is a broadcast
   when the span table is provably small, and a balanced shuffle join
   otherwise (no (partition, group) key holds more than one partition's rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewave.config import partitions_for
from pricewave.operators.joins import stage

# Spans at or below this many rows are broadcast to every task.
BROADCAST_SPAN_ROWS = 2_000_000

_LOCAL_MASK = (1 << 33) - 1


def _sort_col(c: Column | str) -> Column:
    return F.col(c).asc() if isinstance(c, str) else c


def _ordered_layout(
    df: DataFrame, group_cols: list[str], order: list[Column], num_partitions: int
) -> DataFrame:
    keys = [F.col(g).asc() for g in group_cols] + order
    # Remaining columns break ties, so the numbering is the same on recompute.
    extra = [F.col(c).asc() for c in df.columns if c not in group_cols]
    ranged = df.repartitionByRange(num_partitions, *keys).sortWithinPartitions(*(keys + extra))
    numbered = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK))
    )
    return stage(numbered, "ordered")


def number_rows(
    df: DataFrame,
    order: list[Column | str],
    group_cols: list[str] | None = None,
    pos_col: str = "pos",
    size_col: str | None = None,
    num_partitions: int | None = None,
    n_groups: int | None = None,
    reread: bool = False,
) -> DataFrame:
    """Add ``pos_col``: each row's 0-based position in ``order`` within its group.

    With no ``group_cols`` the position is over the whole table. ``size_col``,
    when given, receives the group's row count. ``n_groups`` is an upper
    bound on the number of groups, used to decide whether the span table may
    be broadcast; it is counted when not given. For a result that is read many
    times, ``reread`` works the offsets out once instead of with every reading.
    """
    group_cols = list(group_cols or [])
    order_cols = [_sort_col(c) for c in order]
    n_parts = num_partitions or partitions_for(df)

    laid_out = _ordered_layout(df, group_cols, order_cols, n_parts)
    spans = laid_out.groupBy("_pid", *group_cols).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    running = Window.partitionBy(*group_cols).orderBy("_pid")
    offsets = spans.withColumn(
        "_before", F.sum("_cnt").over(running.rowsBetween(Window.unboundedPreceding, -1))
    )
    offsets = offsets.withColumn("_before", F.coalesce(F.col("_before"), F.lit(0)))
    if size_col:
        offsets = offsets.withColumn(
            "_size", F.sum("_cnt").over(Window.partitionBy(*group_cols))
        )

    if group_cols:
        if n_groups is None:
            n_groups = df.select(*group_cols).distinct().count()
        span_bound = n_parts + n_groups
    else:
        span_bound = n_parts
    # Fresh names on the span side keep the self-join unambiguous.
    renamed = {g: f"_g{i}" for i, g in enumerate(group_cols)}
    offsets = offsets.select(
        F.col("_pid").alias("_opid"),
        *[F.col(g).alias(renamed[g]) for g in group_cols],
        "_first",
        "_before",
        *(["_size"] if size_col else []),
    )
    if reread:
        offsets = stage(offsets, "offsets")
    if span_bound <= BROADCAST_SPAN_ROWS:
        offsets = F.broadcast(offsets)

    # Null group keys must still find their span, hence the null-safe match.
    cond = [F.col("_pid") == F.col("_opid")] + [
        F.col(g).eqNullSafe(F.col(renamed[g])) for g in group_cols
    ]
    joined = laid_out.join(offsets, cond, "inner")
    pos = (F.col("_before") + F.col("_local") - F.col("_first")).cast("long")
    out_cols = [F.col(c) for c in df.columns] + [pos.alias(pos_col)]
    if size_col:
        out_cols.append(F.col("_size").cast("long").alias(size_col))
    return joined.select(*out_cols)


def running_total(
    df: DataFrame, order: list[Column | str], value_col: str, out_col: str, num_partitions: int | None = None
) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over all rows before this one in ``order``.

    Same layout as ``number_rows``: range partitions, a running sum inside each
    partition, and partition totals (one row per partition) turned into offsets.
    """
    order_cols = [_sort_col(c) for c in order]
    n_parts = num_partitions or partitions_for(df)
    laid_out = _ordered_layout(df, [], order_cols, n_parts)
    inside = Window.partitionBy("_pid").orderBy("_local").rowsBetween(Window.unboundedPreceding, -1)
    local = laid_out.withColumn("_run", F.coalesce(F.sum(value_col).over(inside), F.lit(0)))
    totals = laid_out.groupBy("_pid").agg(F.sum(value_col).alias("_tot"))
    offsets = totals.select(
        F.col("_pid").alias("_opid"),
        F.coalesce(
            F.sum("_tot").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    # One row per partition: a proven small broadcast.
    joined = local.join(F.broadcast(offsets), F.col("_pid") == F.col("_opid"), "inner")
    return joined.select(*[F.col(c) for c in df.columns], (F.col("_off") + F.col("_run")).alias(out_col))


def carry_forward(
    df: DataFrame, order: list[Column | str], group: str, value: Column, out_col: str, num_partitions: int | None = None
) -> DataFrame:
    """Add ``out_col``: the last value that isn't null among this row and those before it in its group's ``order``.

    Same layout as ``number_rows``: a hot group spans several range partitions.
    Values are carried inside each of them first, and each span of a group then
    starts with the last value of the spans before it.
    """
    laid_out = _ordered_layout(df.withColumn("_value", value), [group], [_sort_col(c) for c in order], num_partitions or partitions_for(df))
    held = F.when(F.col("_value").isNotNull(), F.col("_local"))
    # At most partitions + groups rows.
    spans = laid_out.groupBy("_pid", group).agg(F.max_by("_value", held).alias("_last"))
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select(
        F.col("_pid").alias("_opid"), F.col(group).alias("_ogroup"), F.last("_last", ignorenulls=True).over(earlier).alias("_carried")
    )
    inside = Window.partitionBy("_pid", group).orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
    local = laid_out.withColumn("_inside", F.last("_value", ignorenulls=True).over(inside))
    joined = local.join(carried, (F.col("_pid") == F.col("_opid")) & F.col(group).eqNullSafe(F.col("_ogroup")))
    return joined.select(*[F.col(c) for c in df.columns], F.coalesce("_inside", "_carried").alias(out_col))


def dense_index(
    df: DataFrame, order: list[Column | str], index_col: str, num_partitions: int | None = None
) -> DataFrame:
    """Code the rows 0.0, 1.0, ... in ``order`` over the whole table."""
    numbered = number_rows(df, order, None, "_ix", num_partitions=num_partitions)
    return numbered.withColumn(index_col, F.col("_ix").cast("double")).drop("_ix")
