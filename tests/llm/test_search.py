"""Ranked search against scoring every document. All texts are made up."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from pricewave.llm import ranked_search
from pricewave.llm.ranked_search import search_documents


def _terms(text):
    return "".join(c if c.isalnum() or ord(c) > 127 else " " for c in (text or "").lower()).split()


def _ranked(rows, items, most=20):
    docs = [(i, Counter(_terms(text))) for i, text in rows]
    docs = [(i, counts, sum(counts.values())) for i, counts in docs if counts]
    n_docs, n_terms = len(docs), sum(n for _, _, n in docs)
    held = Counter(term for _, counts, _ in docs for term in counts)
    found = []
    for item_id, text in items:
        scored = []
        for doc_id, counts, n in docs:
            length = 100 - 25 + 25 * n * n_docs // n_terms
            score = 0
            for term in _terms(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1)))
                score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 12 * length))
            if score > 0:
                scored.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:most], 1)]
    return sorted(found)


@pytest.mark.parametrize(("block", "cells"), [(64, 1 << 24), (3, 1)])
def test_matches_scoring_every_document(spark, documents, monkeypatch, block, cells):
    # Small blocks and slabs make many bounds decide.
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    monkeypatch.setattr(ranked_search, "SLAB_CELLS", cells)
    rng = random.Random(7)
    words = [f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(4000)] + ["é", "Ünder", "5"]
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(0, 80)))) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(60)] + [(2000, None), (2001, "..."), (2002, "w1 " * 100_000)]
    items = [(i, " ".join(rng.choice(words) for _ in range(12)).upper().replace("É", "é").replace("Ü", "ü")) for i in range(25)]
    items += [(90, None), (91, ""), (92, "unheard of"), (93, rows[0][1])]
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string").selectExpr("*", "'x' AS score", "1 AS rank")
    found = search_documents(documents(*rows), asked)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == _ranked(rows, items)


def test_queries_in_several_passes(spark, documents, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 8)
    rows = [(1, "one two"), (2, "two three"), (3, "four"), (3, "four"), (5, "five six")]
    items = [(1, "two"), (2, "one four"), (3, "six")]
    found = search_documents(documents(*rows), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == _ranked(rows, items)


def test_bounds_hold():
    rng = np.random.default_rng(0)
    n, vocabulary = 200, 40
    terms = [np.flatnonzero(rng.random(vocabulary) < 0.2) for _ in range(n)]
    bounds = np.cumsum([0, *map(len, terms)])
    impacts = rng.integers(1, 1000, bounds[-1])
    weight = np.sort(rng.integers(1, 50, vocabulary))[::-1].astype(np.int64)
    signs = rng.random((vocabulary, 8)) < 0.5
    parts = ranked_search._slab(np.arange(n), bounds, np.concatenate(terms), impacts, weight, signs)
    slab = ranked_search.Slab(parts, vocabulary)
    asked = np.array([3, 9, 20, 31])
    blocks, highest = slab.bounds(asked, weight[asked])
    scores = slab.scores(np.arange(n), asked, weight[asked])
    reached = np.zeros(n, np.int64)
    for block, bound in zip(blocks, highest, strict=True):
        rows = slab.members(np.array([block]))
        reached[rows] = np.maximum(reached[rows], bound)
    assert (reached >= scores).all() and (scores > 0).any()


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "x")], "item_id long, text string")
    assert search_documents(documents((1, "x")).where("false"), items).count() == 0
    assert search_documents(documents((1, "x")), items.where("false")).count() == 0
    assert search_documents(documents((1, None)), items).count() == 0
