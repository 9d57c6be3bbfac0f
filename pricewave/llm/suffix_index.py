"""Exact removal of repeated byte strings with a logarithmic family of suffix arrays.

A byte goes when a MATCH_BYTES string over it also starts earlier in the corpus.

**Sampled suffixes.** Of the suffixes that start inside each MATCH_BYTES window,
the one whose first GRAM_BYTES bytes hash lowest is indexed. Equal windows pick
the same suffix, so about one suffix in forty finds every repeat. An entry
stands for a run of windows that pick the same suffix and holds two hashes:
``key`` of the suffix's first bytes and ``reach`` of all bytes of its windows.

**Levels.** Each batch of documents becomes one array of entries sorted by key.
It is merge-scanned with the existing levels; then levels of equal size merge,
so that n batches leave at most log2(n) + 1 levels.

**Matches.** An entry whose reach was seen before is a repeat as a whole.
Entries that share a key but not the reach are compared window by window,
with their bytes fetched from the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewave.llm.ngram_features import byte_hashes
from pricewave.llm.text_arrays import flat_bytes, text_blocks
from pricewave.operators.joins import stage

MATCH_BYTES = 100
GRAM_BYTES = 20
# Batches that a whole table is indexed in.
BATCHES = 2
# Low bits of a sampling value that hold the position.
POSITION_BITS = 28

ENTRY = "key long, reach long, doc_id long, start int, windows int, settled boolean"


def sampled_suffixes(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Entries of some texts: key, reach, text number, first window and number of windows."""
    last = np.maximum(np.diff(bounds) - MATCH_BYTES + 1, 0)
    if not last.sum():
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = byte_hashes(flat)
    n = len(flat) - GRAM_BYTES + 1
    # Slices instead of positions: the hashes of all places without copies of the tables behind them.
    grams = hashes(slice(0, n), slice(GRAM_BYTES, n + GRAM_BYTES))
    position = np.uint64((1 << POSITION_BITS) - 1)
    lowest, width, span = (grams & ~position) | (np.arange(n, dtype=np.uint64) & position), 1, MATCH_BYTES - GRAM_BYTES + 1
    while 2 * width <= span:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[: n - span + 1], lowest[span - width : n - width + 1])
    # Windows that lie within one text.
    owner = np.repeat(np.arange(len(last)), last)
    window = np.arange(len(owner)) - np.repeat(np.cumsum(last) - last, last) + bounds[owner]
    picked = (window & ~int(position)) | (lowest[window] & position).astype(np.int64)
    picked = np.where(picked < window, picked + int(position) + 1, picked)
    first = np.flatnonzero(np.concatenate([[True], (picked[1:] != picked[:-1]) | (owner[1:] != owner[:-1])]))
    windows = np.diff(np.concatenate([first, [len(owner)]]))
    start, suffix = window[first], picked[first]
    reach = hashes(start, start + windows + MATCH_BYTES - 1) + grams[suffix] * (suffix - start + 1).astype(np.uint64)
    return grams[suffix].view(np.int64), reach.view(np.int64), owner[first], start - bounds[owner[first]], windows


def suffix_entries(docs: DataFrame) -> DataFrame:
    """The sampled suffixes of all documents (doc_id, text).

    Repeats among the texts that a task holds at once are settled there. They
    get keys of their own, so that a passage found everywhere sends one entry
    per block of text to its key instead of all of them.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, done = batch.column(0).to_numpy(), 0
            for flat, bounds in text_blocks(batch.column(1)):
                key, reach, owner, start, windows = sampled_suffixes(flat, bounds)
                doc_id = ids[owner + done]
                by_place = np.lexsort((start, doc_id))
                settled = np.ones(len(key), bool)
                settled[by_place[np.unique((key ^ reach)[by_place], return_index=True)[1]]] = False
                own = (doc_id * 0x5851F42D4C957F2D + start) * 0x14057B7EF767814F
                columns = [np.where(settled, own, key), reach, doc_id, start.astype(np.int32), windows.astype(np.int32), settled]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in columns], ["key", "reach", "doc_id", "start", "windows", "settled"]
                )
                done += len(bounds) - 1

    return docs.select("doc_id", "text").mapInArrow(extract, ENTRY)


class SuffixIndex:
    """Levels of sorted entries, kept as tables in the shared folder.

    Batches are added in order: every doc_id of a batch is larger than those
    of the batches before.
    """

    def __init__(self) -> None:
        # (batches in the level, its table), largest first.
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, docs: DataFrame, keep: bool = True) -> DataFrame:
        """Scan a batch against the index and itself, then index it unless ``keep`` is false.

        Returns the entries that matter for removal, with ``repeated`` true if
        all their windows occur earlier and false if they share a key with
        entries of another reach and need a closer look.
        """
        batch = suffix_entries(docs)
        known = batch
        for _, level in self.levels:
            known = known.union(level.withColumn("settled", F.lit(False)))
        same_reach = Window.partitionBy("key").orderBy("reach", "doc_id", "start")
        same_key = Window.partitionBy("key").orderBy("reach").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        scanned = (
            known.repartition("key")
            .withColumn("repeated", F.col("settled") | F.coalesce(F.lag("reach").over(same_reach) == F.col("reach"), F.lit(False)))
            .withColumn("contested", F.first("reach").over(same_key) != F.last("reach").over(same_key))
        )
        found = scanned.where("repeated OR contested").select("key", "doc_id", "start", "windows", "repeated")
        found = stage(found, "matches")
        if keep:
            self._insert(batch.where("NOT settled").drop("settled"))
        return found

    def _insert(self, entries: DataFrame) -> None:
        size = 1
        while self.levels and self.levels[-1][0] == size:
            entries, size = entries.union(self.levels.pop()[1]), 2 * size
        # One entry per reach is enough to find later repeats: the earliest.
        earliest = entries.groupBy("key", "reach").agg(F.min(F.struct("doc_id", "start", "windows")).alias("e"))
        level = earliest.select("key", "reach", "e.*").sortWithinPartitions("key", "reach")
        self.levels.append((size, stage(level, "suffix_level")))


def _repeated_windows(texts: DataFrame, contested: DataFrame) -> DataFrame:
    """Spans (doc_id, first, last) of windows among the contested entries that also start earlier."""
    wanted = contested.groupBy("doc_id").agg(F.collect_set(F.struct("key", "start", "windows")).alias("entries"))
    fetched = (
        texts.join(wanted, "doc_id")
        .select("doc_id", F.encode("text", "utf-8").alias("bytes"), F.explode("entries").alias("e"))
        .select("e.key", "doc_id", "e.start", F.expr(f"substr(bytes, e.start + 1, e.windows + {MATCH_BYTES - 1})").alias("bytes"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, seen = None, np.zeros(0, np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            flat, bounds = flat_bytes(batch.column(3))
            keys, ids, starts = (batch.column(i).to_numpy() for i in range(3))
            counts = np.diff(bounds) - MATCH_BYTES + 1
            row = np.repeat(np.arange(len(counts)), counts)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            window = byte_hashes(flat)(bounds[row] + offset, bounds[row] + offset + MATCH_BYTES)
            # Rows come sorted by key, document and start, so the first of equal windows is the earliest.
            code = window + keys.view(np.uint64)[row]
            repeated = np.ones(len(code), bool)
            repeated[np.unique(code, return_index=True)[1]] = False
            if keys[0] == last_key:
                repeated |= np.isin(code, seen)
            tail = np.unique(code[keys[row] == keys[-1]])
            seen = np.union1d(seen, tail) if keys[-1] == last_key else tail
            last_key = keys[-1]
            hit = np.flatnonzero(repeated)
            new = np.concatenate([[True], (np.diff(hit) != 1) | (row[hit[1:]] != row[hit[:-1]])])[: len(hit)]
            first = hit[new]
            end = hit[np.concatenate([new[1:], [True]])[: len(hit)]]
            columns = [ids[row[first]], starts[row[first]] + offset[first], starts[row[end]] + offset[end] + MATCH_BYTES]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["doc_id", "first", "last"])

    ordered = fetched.repartition("key").sortWithinPartitions("key", "doc_id", "start")
    return ordered.mapInArrow(compare, "doc_id long, first long, last long")


def _cut(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Merge each document's spans and cut them out of its bytes; ``kept`` takes the place of the text."""
    others = [c for c in docs.columns if c not in ("text", "n_bytes", "removed", "kept")]
    by_doc = spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept, sizes = [], [], []
            for text, found in zip(batch.column(0), batch.column(1), strict=True):
                data = (text.as_py() or "").encode()
                merged: list[list[int]] = []
                for span in sorted((s["first"], s["last"]) for s in found.as_py() or []):
                    if merged and span[0] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], span[1])
                    else:
                        merged.append(list(span))
                edges = [0, *(edge for span in merged for edge in span), len(data)]
                sizes.append(len(data))
                removed.append([{"first": a, "last": b} for a, b in merged])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            spans_type = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
            columns = [pa.array(sizes, pa.int64()), pa.array(removed, spans_type), pa.array(kept, pa.binary())]
            names = [*others, "n_bytes", "removed", "kept"]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], *columns], names)

    span = T.StructType([T.StructField("first", T.LongType()), T.StructField("last", T.LongType())])
    added = [("n_bytes", T.LongType()), ("removed", T.ArrayType(span)), ("kept", T.BinaryType())]
    schema = T.StructType(docs.select(others).schema.fields + [T.StructField(*column) for column in added])
    found = by_doc.select(F.col("doc_id").alias("_doc_id"), F.col("spans").alias("_spans"))
    joined = docs.join(found, F.col("doc_id") == F.col("_doc_id"), "left")
    return joined.select("text", "_spans", *others).mapInArrow(cut, schema)


def remove_repeats(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Replace each text by n_bytes, removed (merged byte spans) and kept (the remaining bytes).

    ``docs`` has a unique long doc_id and text. A byte is removed when a
    100-byte string that covers it also starts earlier: in a document with a
    smaller doc_id, or earlier in the same one. Strings are judged on the
    input, overlaps count, and no match crosses documents. Null texts are
    empty. Cuts can split a character, so ``kept`` is binary. An empty table
    gives an empty table. Other columns stay, except those named like the new
    ones.
    """
    texts = docs.select("doc_id", "text")
    cuts = texts.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01) if batches > 1 else []
    index, found = SuffixIndex(), []
    edges = [None, *sorted(set(cuts)), None]
    for i, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        batch = texts
        if low is not None:
            batch = batch.where(F.col("doc_id") > int(low))
        if high is not None:
            batch = batch.where(F.col("doc_id") <= int(high))
        found.append(index.add(batch, keep=i < len(edges) - 2))
    matches = found[0]
    for more in found[1:]:
        matches = matches.union(more)
    whole = matches.where("repeated").select(
        "doc_id",
        F.col("start").cast("long").alias("first"),
        (F.col("start") + F.col("windows") + MATCH_BYTES - 1).cast("long").alias("last"),
    )
    partly = _repeated_windows(texts, matches.where("NOT repeated"))
    return _cut(docs, whole.union(partly))


def removal_digest(docs: DataFrame) -> DataFrame:
    """Per document: bytes, removed bytes, removed runs and the SHA-256 of what is left."""
    return remove_repeats(docs.select("doc_id", "text")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
