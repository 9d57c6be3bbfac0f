"""Near-duplicate texts: an n-gram Jaccard join with banded MinHash signatures.

1. Equal texts are joined first and go on as one.
2. Each text's set of word 5-grams is summarised by TREES signatures of
   MAX_DEPTH minimum hashes. Texts that share the first hashes of a signature
   are candidates. How many must be equal is the same for all texts: the most
   at which pairs at the least similarity are found with the target recall.
3. Among texts that share them, pairs whose signatures agree too little are
   dropped, which the recall allows for; the others connect texts to candidate
   clusters.
4. The 5-gram sets of each cluster are compared exactly. Large clusters are
   split into blocks, and blocks return link counts instead of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewave.llm.clusters import connected_components, links_in_groups
from pricewave.llm.ngram_features import IS_SPACE, Words
from pricewave.llm.text_arrays import padded, text_blocks
from pricewave.operators.joins import stage

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
TARGET_RECALL = 0.998
TREES = 12
MAX_DEPTH = 6
# Share of equal minimum hashes below which a candidate pair is dropped: four
# standard errors under the least similarity.
MIN_AGREEMENT = 0.61
SIGNATURE_PART_ROWS = 1024
TEXT_PART_ROWS = 128
# Columns of the incidence matrix multiplied at once.
MATRIX_COLUMNS = 8192

_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def prefix_depth(similarity: float, trees: int = TREES, max_depth: int = MAX_DEPTH, recall: float = TARGET_RECALL) -> int:
    """The longest prefix at which a pair of this similarity is found with the wanted probability.

    It is missed if it meets in no tree or if too few of its hashes agree.
    """
    hashes, depth = trees * max_depth, max_depth
    disagreeing = sum(comb(hashes, k) * similarity**k * (1 - similarity) ** (hashes - k) for k in range(ceil(MIN_AGREEMENT * hashes)))
    while depth > 1 and 1 - (1 - similarity**depth) ** trees - disagreeing < recall:
        depth -= 1
    return depth


def shingle_sets(flat: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word n-grams with their text number, in text order.

    A text of fewer than ``size`` words has one n-gram of all its words.
    """
    data, owner = padded(flat, bounds, 1)
    words = Words.of(data, owner, ~IS_SPACE)
    hashes, n = words.hashes(), len(words.starts)
    first = np.concatenate([[True], words.owner[1:] != words.owner[:-1]])[:n]
    code = np.zeros(n, np.uint64)
    for ahead in range(size):
        same = np.zeros(n, bool)
        same[: max(0, n - ahead)] = words.owner[ahead:] == words.owner[: max(0, n - ahead)]
        following = np.zeros(n, np.uint64)
        following[: max(0, n - ahead)] = hashes[ahead:]
        code = (code ^ (code >> np.uint64(31))) * _MULTIPLIER + np.where(same, following, np.uint64(0))
    code = (code ^ (code >> np.uint64(32))) * _MULTIPLIER
    whole = same | first
    return code[whole] ^ (code[whole] >> np.uint64(29)), words.owner[whole]


def _signatures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Minimum hashes of every text with a word, and the rows of those texts."""
    rng = np.random.default_rng(5)
    factors = rng.integers(0, 2**63, TREES * MAX_DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    rows, parts, done = [], [], 0
    for flat, bounds in text_blocks(texts):
        codes, owner = shingle_sets(flat, bounds)
        if len(codes):
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            lows = [np.minimum.reduceat(codes * f, starts) >> np.uint64(32) for f in factors]
            parts.append(np.stack(lows, 1).astype(np.uint32))
            rows.append(owner[starts] + done)
        done += len(bounds) - 1
    if not rows:
        return np.zeros((0, len(factors)), np.uint32), np.zeros(0, np.int64)
    return np.concatenate(parts), np.concatenate(rows)


def text_signatures(docs: DataFrame) -> DataFrame:
    """doc_id, copy_key and signature (binary) of every text with at least one word."""
    keyed = docs.select("doc_id", F.array(F.xxhash64(F.lit(1), "text"), F.xxhash64(F.lit(2), "text")).alias("copy_key"), "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures, rows = _signatures(batch.column(2))
            kept = batch.take(pa.array(rows))
            columns = [kept.column(0), kept.column(1), pa.array([s.tobytes() for s in signatures], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "copy_key", "signature"])

    return keyed.mapInArrow(sign, "doc_id long, copy_key array<long>, signature binary")


def _trie_nodes(texts: DataFrame, depth: int) -> DataFrame:
    """One row per text and tree with the trie node at the end of its path prefix."""
    path = F.expr(f"substr(signature, tree * {4 * MAX_DEPTH} + 1, {4 * depth})")
    trees = texts.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))))
    return trees.select("id", "weight", "signature", F.xxhash64("tree", path).alias("node"))


def _agreeing(signatures: pa.Array) -> np.ndarray:
    values = np.frombuffer(b"".join(signatures.to_pylist()), np.uint32).reshape(len(signatures), -1)
    equal = np.zeros((len(values), len(values)), np.uint8)
    for column in values.T:
        equal += column[:, None] == column
    return equal >= MIN_AGREEMENT * values.shape[1]


def similar_texts(texts: pa.Array, min_similarity: float = MIN_SIMILARITY) -> np.ndarray:
    """Matrix of the pairs whose n-gram sets have at least the given Jaccard similarity."""
    codes, owners, done = [], [], 0
    for flat, bounds in text_blocks(texts):
        code, owner = shingle_sets(flat, bounds)
        codes.append(code)
        owners.append(owner + done)
        done += len(bounds) - 1
    pairs = np.unique(np.rec.fromarrays([np.concatenate(codes), np.concatenate(owners)], names="code,owner"))
    sizes = np.bincount(pairs.owner, minlength=len(texts)).astype(np.float64)
    new = np.concatenate([[True], pairs.code[1:] != pairs.code[:-1]])
    column = np.cumsum(new) - 1
    # Only n-grams of two texts or more add to an intersection.
    shared = np.bincount(column) > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], pairs.owner[shared[column]]
    common = np.zeros((len(texts), len(texts)))
    for first in range(0, int(shared.sum()), MATRIX_COLUMNS):
        a, b = np.searchsorted(column, [first, first + MATRIX_COLUMNS])
        present = np.zeros((len(texts), MATRIX_COLUMNS), np.float32)
        present[owner[a:b], column[a:b] - first] = 1
        common += present @ present.T
    union = sizes[:, None] + sizes - common
    return (common >= min_similarity * union - 1e-9) & (union > 0)


def join_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id, n_links, component_id and kept.

    ``docs`` has a unique long doc_id and text. Two documents link when the
    Jaccard similarity of their sets of word 5-grams is 0.8 or more; a text
    of one to four words has one n-gram of all of them. class_id is the
    smallest doc_id with the same text, n_links the number of linked
    documents (copies included), component_id the smallest doc_id reachable by
    links, and kept marks that document. Null texts and texts without a word
    link with nothing and are kept. An empty table gives an empty table; extra
    columns are ignored.
    """
    signed = stage(text_signatures(docs), "signatures")
    classes = stage(
        signed.groupBy("copy_key").agg(
            F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("weight"), F.first("signature").alias("signature")
        ),
        "text_classes",
    )
    nodes = _trie_nodes(classes, prefix_depth(MIN_SIMILARITY))
    candidates = links_in_groups(nodes, "node", "signature", _agreeing, SIGNATURE_PART_ROWS)
    clusters = connected_components(candidates.select(F.col("id").alias("a"), F.col("root").alias("b")))
    clustered = stage(clusters.join(classes.select("id", "weight"), "id"), "clusters")
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(clustered, "id")
    links = stage(links_in_groups(texts, "component", "text", similar_texts, TEXT_PART_ROWS), "links")
    components = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("id").agg(F.sum("n_links").alias("others"))
    resolved = (
        classes.select("copy_key", "id", "weight")
        .join(counts, "id", "left")
        .join(components, "id", "left")
        .select(
            "copy_key",
            F.col("id").alias("class_id"),
            (F.coalesce("others", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    linked = signed.select("doc_id", "copy_key").join(resolved, "copy_key").drop("copy_key")
    return (
        docs.select("doc_id")
        .join(linked, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
        )
    )
