"""The best matching documents for each of a set of texts, by a ranked comparison of their terms.

Documents lie in an index of slabs. In a slab, every term has a posting list
whose documents are clustered by similarity and cut into blocks. Each block
stores, for every term, the highest impact that any of its documents reaches.
Weighed by the terms of a query, these maxima bound the score of every document
in the block, so a block is skipped exactly if its bound stays below the scores
already found.

Terms are numbered from the heaviest (rarest) to the lightest. A document is
looked for in the list of its heaviest query term only, so a block's summary
needs no heavier terms than its own: lists of frequent words, which hold most
postings, get short summaries and low bounds.

All scores are whole numbers, so results don't depend on the order of sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewave.config import partitions_for
from pricewave.llm.ngram_features import LOWER, WORD, Words
from pricewave.llm.text_arrays import flat_bytes, padded, text_blocks
from pricewave.operators.joins import stage

BEST = 20
# Documents of a posting list under one summary.
BLOCK = 64
# A slab's documents times the terms asked for: 32 MB of impacts.
SLAB_CELLS = 1 << 23
# Query text that one pass over the documents answers.
QUERY_BYTES = 1 << 22
# Blocks looked at first, so that the others meet a high bar.
OPENING_BLOCKS = 8

_SIGNS = np.uint64(0x9E3779B97F4A7C15) * np.arange(1, 64, 2, dtype=np.uint64)


def _terms(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a block of texts, and the text that each stands in."""
    data, owner = padded(flat, bounds, 1)
    words = Words.of(LOWER[data], owner, WORD)
    return words.hashes(), words.owner


def _counted(keys: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys as (key // width, key % width) and how often each occurs."""
    distinct, counts = np.unique(keys, return_counts=True)
    return distinct // width, distinct % width, counts


def _starts(owner: np.ndarray, n: int) -> np.ndarray:
    """Bounds of the rows of each of ``n`` owners in an ascending ``owner`` array."""
    return np.searchsorted(owner, np.arange(n + 1))


def _lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))


def _similarity(bounds: np.ndarray, terms: np.ndarray, amounts: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """A code per document from the signs of random projections of its terms; similar documents sort together."""
    code = np.zeros(len(bounds) - 1, np.int64)
    for plane in signs.T:
        total = np.concatenate([[0.0], np.cumsum(np.where(plane[terms], amounts, -amounts))])
        code = 2 * code + (total[bounds[1:]] > total[bounds[:-1]])
    return code


@dataclass
class Queries:
    """Query texts as term numbers: ``terms[i]`` occur ``counts[i]`` times in the text of ``ids[i]``."""

    ids: list
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> Queries:
        flat, bounds = flat_bytes(pa.array(texts, pa.string()))
        hashes, owner = _terms(flat, bounds)
        vocabulary, numbers = np.unique(hashes, return_inverse=True)
        text, term, count = _counted(owner * len(vocabulary) + numbers, max(1, len(vocabulary)))
        cuts = _starts(text, len(ids))[1:-1]
        return cls(ids, vocabulary, np.split(term, cuts), np.split(count, cuts))


def count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document its number of terms, how often each term of the vocabulary occurs, and a similarity code."""
    signs = (vocabulary[:, None] * _SIGNS[:12]) >> np.uint64(63) > 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for flat, bounds in text_blocks(batch.column(1)):
                n = len(bounds) - 1
                hashes, owner = _terms(flat, bounds)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                asked = vocabulary[at] == hashes
                text, term, count = _counted(owner[asked] * len(vocabulary) + at[asked], len(vocabulary))
                rows = _starts(text, n)
                columns = [batch.column(0).slice(done, n), pa.array(np.bincount(owner, minlength=n), pa.int64())]
                columns += [_lists(term, rows, pa.int32()), _lists(count, rows, pa.int64())]
                columns.append(pa.array(_similarity(rows, term, np.ones(len(term)), signs), pa.int64()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "counts", "code"])
                done += n

    schema = "doc_id long, n_terms long, terms array<int>, counts array<long>, code long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


@dataclass
class Weights:
    """What the scores need to know of all documents. ``rank`` numbers the terms from the heaviest on."""

    n_docs: int
    n_terms: int
    weight: np.ndarray
    rank: np.ndarray

    @classmethod
    def of(cls, counted: DataFrame, n_vocabulary: int) -> Weights:
        total = counted.where("n_terms > 0").agg(F.count(F.lit(1)).alias("docs"), F.sum("n_terms").alias("terms")).first()
        # At most one row per term of the vocabulary, which comes from the bounded query texts.
        held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
        docs = np.zeros(n_vocabulary, np.int64)
        docs[held["term"]] = held["count"]
        weight = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * df + 1))) for df in docs.tolist()], np.int64)
        order, rank = np.argsort(-weight, kind="stable"), np.zeros(n_vocabulary, np.int64)
        rank[order] = np.arange(n_vocabulary)
        return cls(total.docs, total.terms or 0, weight[order], rank)

    def impacts(self, counts: np.ndarray, n_terms: np.ndarray) -> np.ndarray:
        """What a term adds to a document's score for each unit of its weight; long documents count for less."""
        length = 100 - 25 + 25 * n_terms * self.n_docs // max(1, self.n_terms)
        return 1_000_000_000 * counts // (1000 * counts + 12 * length)


# One row per slab, each column an array as plain bytes: documents and their terms, then posting lists, their blocks and
# the blocks' maxima. Each ``*_at`` holds the bounds of one row's part in the arrays that follow it.
SLAB = {
    "doc_ids": np.int64, "terms_at": np.int32, "terms": np.int32, "impacts": np.int32,
    "blocks_at": np.int32, "members_at": np.int32, "members": np.int32,
    "maxima_at": np.int32, "max_terms": np.int32, "maxima": np.int32,
}
SLAB_SCHEMA = ", ".join(f"{name} binary" for name in SLAB)


def _dense(rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    table = np.zeros(shape, np.int32)
    table[rows, terms] = impacts
    return table


def _slab(doc_ids: np.ndarray, bounds: np.ndarray, terms: np.ndarray, impacts: np.ndarray, weight: np.ndarray, signs: np.ndarray) -> dict[str, np.ndarray]:
    """Posting lists of some documents: clustered by similarity, cut into blocks, each with its maxima."""
    # Documents in the order of their similarity codes, so that every posting list is clustered.
    order = np.argsort(_similarity(bounds, terms, (impacts * weight[terms]).astype(float), signs), kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    rows = np.repeat(place, np.diff(bounds))
    by_doc, by_term = np.lexsort((terms, rows)), np.lexsort((rows, terms))
    table = _dense(rows, terms, impacts, (len(order), len(weight)))
    lists = _starts(terms[by_term], len(weight))
    members = rows[by_term]
    blocks_at, members_at, maxima_at, max_terms, maxima = [0], [0], [0], [], []
    for term, (first, last) in enumerate(zip(lists[:-1].tolist(), lists[1:].tolist(), strict=True)):
        starts = np.arange(0, last - first, BLOCK)
        if len(starts):
            highest = np.maximum.reduceat(table[members[first:last], term:], starts, axis=0)
            block, lighter = np.nonzero(highest)
            max_terms.append(lighter + term)
            maxima.append(highest[block, lighter])
            maxima_at += (maxima_at[-1] + _starts(block, len(starts))[1:]).tolist()
            members_at += [*(first + starts[1:]).tolist(), last]
        blocks_at.append(len(members_at) - 1)
    return {
        "doc_ids": doc_ids[order], "terms_at": _starts(rows[by_doc], len(order)), "terms": terms[by_doc], "impacts": impacts[by_doc],
        "blocks_at": np.array(blocks_at), "members_at": np.array(members_at), "members": members,
        "maxima_at": np.array(maxima_at), "max_terms": np.concatenate(max_terms), "maxima": np.concatenate(maxima),
    }


def build_index(counted: DataFrame, weights: Weights) -> DataFrame:
    """The index of counted documents, one row per slab; documents without a term of the vocabulary aren't in it."""
    n_vocabulary = len(weights.weight)
    signs = np.random.default_rng(5).integers(0, 2, (n_vocabulary, 16)).astype(bool)
    most = max(BLOCK, SLAB_CELLS // max(1, n_vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _regrouped(batches, most):
            doc_ids, n_terms, terms, counts = batch.columns
            bounds = np.asarray(terms.offsets, np.int64) - terms.offsets[0].as_py()
            n_terms = np.repeat(np.asarray(n_terms), np.diff(bounds))
            impacts = weights.impacts(np.asarray(counts.flatten()), n_terms)
            slab = _slab(np.asarray(doc_ids), bounds, weights.rank[np.asarray(terms.flatten())], impacts, weights.weight, signs)
            stored = [pa.array([slab[c].astype(kind).tobytes()], pa.binary()) for c, kind in SLAB.items()]
            yield pa.RecordBatch.from_arrays(stored, list(SLAB))

    found = counted.where(F.size("terms") > 0)
    # Similar documents meet in a slab; copies beyond a partition's share go on in the next one.
    dealt = found.repartitionByRange(2 * partitions_for(found), "code", "doc_id").sortWithinPartitions("code", "doc_id")
    return dealt.select("doc_id", "n_terms", "terms", "counts").mapInArrow(run, SLAB_SCHEMA)


def _regrouped(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``most``; only the last one may be smaller."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, most - sum(b.num_rows for b in held))
            held.append(part)
            batch = batch.slice(part.num_rows)
            if sum(b.num_rows for b in held) == most:
                yield pa.concat_batches(held)
                held = []
    if held:
        yield pa.concat_batches(held)


@dataclass
class Slab:
    """A slab read back from the index."""

    parts: dict[str, np.ndarray]
    n_vocabulary: int

    def __post_init__(self) -> None:
        self.doc_ids = self.parts["doc_ids"]
        rows = np.repeat(np.arange(len(self.doc_ids)), np.diff(self.parts["terms_at"]))
        self._table = _dense(rows, self.parts["terms"], self.parts["impacts"], (len(self.doc_ids), self.n_vocabulary))

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The blocks of the terms' lists and a bound for each: no document looked for there scores higher."""
        at, starts = self.parts["blocks_at"], self.parts["maxima_at"]
        by_term = np.zeros(self.n_vocabulary, np.int64)
        by_term[terms] = weights
        blocks, bounds = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for first, last in zip(at[terms].tolist(), at[terms + 1].tolist(), strict=True):
            if first < last:
                some = slice(starts[first], starts[last])
                amounts = by_term[self.parts["max_terms"][some]] * self.parts["maxima"][some]
                blocks.append(np.arange(first, last))
                bounds.append(np.add.reduceat(amounts, starts[first:last] - starts[first]))
        return np.concatenate(blocks), np.concatenate(bounds)

    def members(self, blocks: np.ndarray) -> np.ndarray:
        """The distinct documents of some blocks, as rows of the slab."""
        at, members = self.parts["members_at"], self.parts["members"]
        inside = np.zeros(len(self.doc_ids), bool)
        for first, last in zip(at[blocks].tolist(), at[blocks + 1].tolist(), strict=True):
            inside[members[first:last]] = True
        return np.flatnonzero(inside)

    def scores(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return self._table[np.ix_(rows, terms)].astype(np.int64) @ weights


@dataclass
class Best:
    """The highest scores found so far for one query; ties go to the smaller doc_id."""

    most: int
    scores: np.ndarray
    doc_ids: np.ndarray

    @property
    def bar(self) -> int:
        """The least score that can still change the result."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        good = scores >= self.bar
        scores, doc_ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.doc_ids, doc_ids[good]])
        order = np.lexsort((doc_ids, -scores))[: self.most]
        self.scores, self.doc_ids = scores[order], doc_ids[order]


def search_slab(slab: Slab, terms: np.ndarray, weights: np.ndarray, best: Best) -> int:
    """Bring the best documents of one query up to date with a slab; returns how many documents were scored."""
    blocks, bounds = slab.bounds(terms, weights)
    order = np.argsort(-bounds, kind="stable")
    seen = np.zeros(len(slab.doc_ids), bool)
    for part in (order[:OPENING_BLOCKS], order[OPENING_BLOCKS:]):
        rows = slab.members(blocks[part[bounds[part] >= best.bar]])
        rows = rows[~seen[rows]]
        seen[rows] = True
        best.add(slab.scores(rows, terms, weights), slab.doc_ids[rows])
    return int(seen.sum())


def search_index(index: DataFrame, queries: Queries, weights: Weights, item_type: str, most: int = BEST) -> DataFrame:
    """The best documents of every query: item_id, rank, doc_id and score."""
    asked = []
    for terms, counts in zip(queries.terms, queries.counts, strict=True):
        ranks = weights.rank[terms]
        asked.append((ranks, weights.weight[ranks] * counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [Best(most, none, none) for _ in asked]
        for batch in batches:
            for row in range(batch.num_rows):
                parts = {c: np.frombuffer(batch.column(c)[row].as_buffer(), kind) for c, kind in SLAB.items()}
                slab = Slab(parts, len(weights.weight))
                for (terms, amounts), found in zip(asked, best, strict=True):
                    search_slab(slab, terms, amounts, found)
        for number, found in enumerate(best):
            if len(found.scores):
                columns = [pa.array([number] * len(found.scores), pa.int64()), pa.array(found.doc_ids), pa.array(found.scores)]
                yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    # Each task's best documents hold the best of all.
    found = index.mapInArrow(run, "item long, doc_id long, score long")
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)
    names = index.sparkSession.createDataFrame(list(enumerate(queries.ids)), f"item long, item_id {item_type}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, most: int = BEST) -> DataFrame:
    """The ``most`` highest-scoring documents for each item: item_id, rank, doc_id and score.

    Terms are runs of ASCII letters (in lower case), digits and characters above
    ASCII in the whole text. A document's score adds up, over the terms of the item
    and their repeats, the term's weight times an impact that grows with the
    term's count and shrinks with the document's length. Only scores above 0
    count; equal scores are ranked by doc_id.

    Null and empty texts have no terms: such items get no rows, and such
    documents count nowhere. An item that occurs several times with one text is
    ranked once; rows that share an item_id but not the text are ranked each on
    its own. Repeated documents are ranked each on its own. Empty tables give
    an empty result, and other columns are ignored.
    """
    spark = docs.sparkSession
    asked = items.select("item_id", "text").where("text IS NOT NULL").distinct()
    item_type = items.schema["item_id"].dataType.simpleString()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // QUERY_BYTES)
    results = []
    for number in range(passes):
        # About QUERY_BYTES of query text, which bounds what the driver and every task hold of it.
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toArrow()
        queries = Queries.of(part.column(0).to_pylist(), part.column(1).to_pylist())
        if not len(queries.vocabulary):
            continue
        counted = stage(count_terms(docs, queries.vocabulary), "term_counts")
        weights = Weights.of(counted, len(queries.vocabulary))
        index = stage(build_index(counted, weights), "term_index")
        results.append(search_index(index, queries, weights, item_type, most))
    if not results:
        return spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, results)
