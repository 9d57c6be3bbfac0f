"""Exact links inside groups of any size, and the components that links form.

A group can hold a large share of all rows, so it never meets in one task as a
whole: its members are dealt into parts, and every pair of parts is compared
in a block of its own. A block returns one row per member, its number of links
and the smallest member it is connected to there, instead of the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewave.operators.joins import stage


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of successive rows with one ``key``, across batch borders."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        keys = table.column(key).to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for first, last in zip([0, *cuts[:-1]], cuts, strict=False):
            yield table.slice(first, last - first)
        rest = table.slice(cuts[-1] if len(cuts) else 0)
    if rest is not None and rest.num_rows:
        yield rest


def _smallest_connected(linked: np.ndarray) -> np.ndarray:
    """For every row of a symmetric link matrix the first row it is connected to, itself included."""
    root = np.arange(len(linked))
    joined = linked | np.eye(len(linked), dtype=bool)
    while True:
        lower = np.where(joined, root, len(root)).min(1)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def links_in_groups(
    members: DataFrame, group: str, payload: str, compare: Callable[[pa.Array], np.ndarray], part_rows: int
) -> DataFrame:
    """Count each member's links within its groups: id, n_links and root, one row per member and block.

    ``members`` has a long ``id``, the ``group`` column and ``payload``, which
    ``compare`` turns into a symmetric matrix of links between the rows it is
    given. Weighted members (column ``weight``) count as that many links.
    Every pair of a group is compared exactly once; members without links are
    left out.
    """
    sizes = members.groupBy(F.col(group).alias("_group")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    parts = F.ceil(F.col("_n") / part_rows).cast("int")
    dealt = (
        members.join(sizes, F.col(group) == F.col("_group"))
        .withColumn("_parts", parts)
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("_parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        .select(
            F.xxhash64(group, F.least("part", "other"), F.greatest("part", "other")).alias("block"),
            "id",
            "weight",
            "part",
            (F.col("part") == F.col("other")).alias("whole"),
            payload,
        )
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        rows = 0

        def flush() -> pa.RecordBatch:
            columns = [pa.array(np.concatenate(c)) for c in zip(*held, strict=True)]
            return pa.RecordBatch.from_arrays(columns, ["id", "n_links", "root"])

        for table in _runs(batches, "block"):
            if table.num_rows < 2:
                continue
            table = table.sort_by("id")
            linked = compare(table.column(payload).combine_chunks())
            np.fill_diagonal(linked, False)
            if not table.column("whole")[0].as_py():
                # Pairs within a part are compared in the part's own block.
                part = table.column("part").to_numpy()
                linked &= part[:, None] != part
            some = linked.any(1)
            if some.any():
                ids = table.column("id").to_numpy()
                n_links = linked @ table.column("weight").to_numpy()
                held.append((ids[some], n_links[some], ids[_smallest_connected(linked)][some]))
                rows += int(some.sum())
            if rows >= 10_000:
                yield flush()
                held, rows = [], 0
        if held:
            yield flush()

    spread = dealt.repartition("block").sortWithinPartitions("block")
    return spread.mapInArrow(count, "id long, n_links long, root long")


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: id and component.

    ``edges`` has long columns a and b. Each round hangs every id's larger
    neighbours, then its smaller ones, on the smallest id among them, which
    ends in one star per component after a few rounds. Ids without an edge to
    another id are left out. Every round is written to the shared folder, so
    a lost executor costs one round at most.
    """
    ordered = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, mark = stage(ordered.distinct(), "edges"), None
    while True:
        found = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == mark:
            return current.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct()
            )
        mark = found
        both = current.union(current.select("b", "a"))
        nearest = both.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("_low"))
        larger = (
            both.where("b > a")
            .join(nearest, F.col("a") == F.col("_a"))
            .select(F.col("b").alias("a"), F.least("a", "_low").alias("b"))
            .union(current.join(nearest, F.col("a") == F.col("_a")).where("b = _low").select("a", "b"))
            .distinct()
        )
        lowest = larger.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("_low"))
        smaller = larger.join(lowest, F.col("a") == F.col("_a"))
        hung = smaller.where("b <> _low").select(F.col("b").alias("a"), F.col("_low").alias("b"))
        current = stage(hung.union(lowest).distinct(), "edges")
