"""Mix sources to target weights by exact word budgets.

For each source the wanted number of words is met in three steps:

1. whole passes over the source, as many as fit into its target;
2. for what is left, the same share of the documents of every exact length,
   so that the selection keeps the source's length profile;
3. for the last few documents, a bounded-knapsack dynamic programme over the
   lengths still available, which usually meets the target exactly.

Only counts by exact length take part in the fit. The documents themselves are
then picked by a seeded hash within their length.

Defined results: null texts count 0 words; a null source is a source of its
own and comes last; repeated rows are documents of their own; an empty table
gives an empty table; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewave.operators.joins import stage

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
SEED = 20240607

# Documents given back at a time to leave a choice for the last words, and the least choice.
GIVEN_BACK = 8
LEAST_CHOICE = 32
# Documents that the dynamic programme tries one by one before it turns to whole lengths.
SINGLE_DOCUMENTS = 256
# Bits that the dynamic programme may hold in all its steps over whole lengths.
KNAPSACK_BITS = 1 << 29
# Documents of one source and length ranked together; larger groups are split.
RANKED_TOGETHER = 5_000


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size (number of words) of every document."""
    size = F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(WORD)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"))


def cycling_weights(sources: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weights for a table of distinct sources: ``cycle`` repeated in code-point order, null last.

    The numbering sorts one narrow row per source.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.select("*", F.get(weights, position % len(cycle)).alias("weight"))


def share_targets(sources: DataFrame, total: float, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``: shares of ``total`` by weight, none above max_repeats times source_size.

    What a capped source cannot take is shared again among the others, until
    none is above its cap. That leaves every source at min(cap, level * weight)
    for one common level, which is found by raising it; each pass aggregates
    the sources to a few sums.
    """
    cap = F.col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        full = cap <= F.col("weight") * level
        capped, open_weight = sources.agg(
            F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        raised = (total - capped) / open_weight if open_weight else level
        if raised <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(cap, F.col("weight") * level))
        level = raised


def _draw(counts: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
    """Lengths (as positions in ``counts``) of up to n different documents, drawn with equal chances."""
    ends = np.cumsum(counts)
    return np.searchsorted(ends, rng.choice(ends[-1], min(n, int(ends[-1])), replace=False), "right")


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int | list[int] = SEED) -> np.ndarray:
    """How many documents of each length to take so that their words meet ``budget``.

    ``lengths`` are distinct and ascending; the budget is at most the words of
    all documents. The result is within the counts and its words never exceed
    the budget.
    """
    words = int((lengths * counts).sum())
    take = np.zeros_like(counts)
    if budget <= 0 or words == 0:
        return take
    rng = np.random.default_rng(seed)
    # Shares are rounded in running total, so rare lengths get their turn and the
    # words are off by less than the longest document.
    ends = np.floor(np.cumsum(counts) * (budget / words) + rng.random()).astype(np.int64)
    take = np.minimum(counts, np.diff(ends, prepend=0))
    left = budget - int((take * lengths).sum())
    # A few documents are given back, so that there is a choice for the last words.
    while True:
        given = _draw(np.where(lengths > 0, take, 0), GIVEN_BACK, rng)
        np.subtract.at(take, given, 1)
        left += int(lengths[given].sum())
        if left >= 0 and (counts - take)[lengths > 0].sum() >= LEAST_CHOICE or not take[lengths > 0].any():
            break
    while True:
        spare = np.where((lengths > 0) & (lengths <= left), counts - take, 0)
        if int(np.ceil(np.log2(spare + 1)).sum()) * left <= KNAPSACK_BITS:
            break
        one = _draw(spare, 1, rng)[0]
        take[one] += 1
        left -= int(lengths[one])

    # Bit s of ``reached`` says that some choice of spare documents has s words.
    # Single documents in random order usually suffice; then come all others,
    # their counts split into powers of two, so that each step is one shift.
    singles = _draw(spare, SINGLE_DOCUMENTS, rng)
    np.subtract.at(spare, singles, 1)
    mask, reached, steps = (1 << (left + 1)) - 1, 1, []

    def choices() -> Iterator[tuple[int, int]]:
        yield from ((i, 1) for i in singles)
        for i in rng.permutation(np.flatnonzero(spare)):
            rest, chunk = int(spare[i]), 1
            while rest > 0 and int(lengths[i]) * chunk <= left:
                chunk = min(chunk, rest)
                yield i, chunk
                rest -= chunk
                chunk *= 2

    for i, chunk in choices():
        if reached >> left & 1:
            break
        steps.append((i, chunk, reached))
        reached |= reached << (int(lengths[i]) * chunk) & mask
    at = reached.bit_length() - 1
    for i, chunk, before in reversed(steps):
        if not before >> at & 1:
            take[i] += chunk
            at -= int(lengths[i]) * chunk
    return take


def _fit_source(histogram: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Whole passes and extra documents of every length, for one source's length histogram."""
    histogram = histogram.sort_values("size")
    lengths, counts = histogram["size"].to_numpy(np.int64), histogram["n"].to_numpy(np.int64)
    words, target = int((lengths * counts).sum()), round(histogram["target"].iloc[0])
    passes = target // words if words else 0
    histogram["passes"] = passes
    # Sources are rounded independently of each other.
    own_seed = [seed % (1 << 64), crc32(str(histogram["source"].iloc[0]).encode())]
    histogram["extra"] = fit_lengths(lengths, counts, target - passes * words, own_seed)
    return histogram[["source", "size", "n", "source_size", "target", "passes", "extra"]]


def mix_to_weights(
    sizes: DataFrame, weights: DataFrame, total: float | None = None, max_repeats: int = MAX_REPEATS, seed: int = SEED
) -> DataFrame:
    """Choose how often each document enters the mix.

    ``sizes`` has doc_id, source and size; ``weights`` has one row per source
    with its weight and source_size. ``total`` words are shared (default: as
    many as the sources hold). Returns doc_id, size, source_size, target, taken
    (the document's words in the mix), source and copies (how often it is taken).
    """
    if total is None:
        total = float(weights.agg(F.sum("source_size")).first()[0] or 0)
    targets = share_targets(weights, total, max_repeats).withColumnRenamed("source", "_source")
    histogram = sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    plan = stage(
        histogram.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .select("source", "size", "n", "source_size", "target")
        .groupBy("source")
        .applyInPandas(
            lambda histogram: _fit_source(histogram, seed),
            "source string, size long, n long, source_size long, target double, passes long, extra long",
        ),
        "length_plan",
    )

    def same(*pairs: tuple[str, str]) -> Column:
        conditions = [F.col(a).eqNullSafe(F.col(b)) for a, b in pairs]
        return conditions[0] if len(conditions) == 1 else conditions[0] & same(*pairs[1:])

    lengths = plan.withColumnsRenamed({"source": "_source", "size": "_size"})
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"))
    parts = F.ceil(F.col("n") / RANKED_TOGETHER)
    drawn = (
        sizes.join(lengths, same(("source", "_source"), ("size", "_size")))
        .drop("_source", "_size")
        .withColumn("draw", draw)
        # Slices of the hash range, in order, so that ranks can be added up over them.
        .withColumn("part", F.floor((F.shiftrightunsigned("draw", 33) / F.lit(2.0**31)) * parts))
    )
    slices = drawn.groupBy("source", "size", "part").agg(F.count(F.lit(1)).alias("in_part"))
    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        F.col("source").alias("_source"),
        F.col("size").alias("_size"),
        F.col("part").alias("_part"),
        F.coalesce(F.sum("in_part").over(earlier), F.lit(0)).alias("before"),
    )
    rank = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("draw", "doc_id"))
    copies = F.col("passes") + (F.col("before") + F.col("rank") <= F.col("extra")).cast("long")
    return (
        drawn.withColumn("rank", rank)
        .join(slices, same(("source", "_source"), ("size", "_size"), ("part", "_part")))
        .withColumn("copies", copies)
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """Mix all documents, sources weighing 1, 2, 3 and so on in turn, to as many words as they hold."""
    sizes = stage(document_sizes(docs), "document_sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    return mix_to_weights(sizes, stage(cycling_weights(sources), "source_weights"))
