"""Near-duplicate texts, repeated passages and embedding links against brute force. All texts are made up."""

from __future__ import annotations

import random
from math import comb

import numpy as np
import pyarrow as pa
import pytest

from pricewave.llm.clusters import connected_components
from pricewave.llm.embedding_links import link_embeddings
from pricewave.llm.near_duplicates import MAX_DEPTH, TARGET_RECALL, TREES, _agreeing, join_near_duplicates, prefix_depth
from pricewave.llm.suffix_index import MATCH_BYTES, SuffixIndex, remove_repeats


def _text(rng, words):
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(words))


def _corpus():
    rng = random.Random(4)
    passage, base = _text(rng, 40), _text(rng, 150)
    texts = [None, "", " \n", "one", "one", "three words here", "a" * 900, base, base, _text(rng, 4000)]
    for _ in range(25):
        words = base.split()
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(len(words))] = "new" + str(rng.randrange(99))
        texts.append(" ".join(words))
        texts.append(f"{_text(rng, 60)}\n{passage}\n{_text(rng, 30)} {passage}")
    return list(enumerate(texts))


def _similar(a, b):
    sets = []
    for text in (a, b):
        words = (text or "").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    return bool(sets[0] and sets[1]) and len(sets[0] & sets[1]) >= 0.8 * len(sets[0] | sets[1]) - 1e-9


def test_near_duplicates_match_brute_force(documents):
    rows = _corpus()
    expected = {i: sum(_similar(a, b) for j, b in rows if i != j) for i, a in rows}
    found = {r.doc_id: r for r in join_near_duplicates(documents(*rows)).collect()}
    assert {i: r.n_links for i, r in found.items()} == expected
    assert found[8].class_id == 7 and found[8].component_id == 7 and not found[8].kept
    assert all(found[i].kept for i in range(4))


def test_prefixes_shorten_until_the_recall_is_met():
    assert prefix_depth(0.99) == 6
    assert prefix_depth(0.8) == 4
    assert prefix_depth(0.3) == 1


def test_dropped_pairs_count_in_the_recall():
    hashes = TREES * MAX_DEPTH
    # Row k agrees with the last one in k hashes.
    rows = [np.where(np.arange(hashes) < k, 0, k + 1).astype(np.uint32).tobytes() for k in range(hashes + 1)]
    dropped = np.flatnonzero(~_agreeing(pa.array(rows, pa.binary()))[-1])
    lost = sum(comb(hashes, k) * 0.8**k * 0.2 ** (hashes - k) for k in dropped.tolist())
    unmet = (1 - 0.8 ** prefix_depth(0.8)) ** TREES
    assert 1 - lost - unmet >= TARGET_RECALL


def _without_repeats(rows):
    seen, kept = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        drop = bytearray(len(data))
        for i in range(len(data) - MATCH_BYTES + 1):
            window = data[i : i + MATCH_BYTES]
            if window in seen:
                drop[i : i + MATCH_BYTES] = b"\1" * MATCH_BYTES
            seen.add(window)
        kept[doc_id] = bytes(b for b, gone in zip(data, drop, strict=True) if not gone)
    return kept


@pytest.mark.parametrize("batches", [1, 2, 5])
def test_repeated_passages_match_brute_force(documents, batches):
    rows = _corpus()
    found = remove_repeats(documents(*rows), batches).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == _without_repeats(rows)
    assert all(r.n_bytes - sum(s["last"] - s["first"] for s in r.removed) == len(r.kept) for r in found)


def test_equal_levels_merge(documents):
    index, sizes = SuffixIndex(), []
    for i in range(5):
        index.add(documents((i, f"{i} " * 200)))
        sizes.append([size for size, _ in index.levels])
    assert sizes == [[1], [2], [2, 1], [4], [4, 1]]


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[i % 12] + rng.normal(size=16) * 0.1).tolist() for i in range(240)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, vectors[0][:8]]
    rows = [(i, v, i % 12 % 5) for i, v in enumerate(vectors)] + [(900 + i, v, 1) for i, v in enumerate(odd)] + [(990, vectors[0], None)]
    found = {r.vec_id: r for r in link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([row[2] for row in rows[:240]])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    assert linked.sum() > 500
    missed = sum(abs(found[i].n_links - (linked[i].sum() - 1)) for i in range(240))
    assert missed <= 0.01 * linked.sum()
    assert all(found[i].n_links == 0 and found[i].kept for i in found if i >= 900)


def test_components_of_random_graphs(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(1000, 1060)]
    root = {v: v for e in edges for v in e}
    for _ in range(len(root)):
        lower = {a: min(root[a], *(root[y] for x, y in edges + [(d, c) for c, d in edges] if x == a)) for a in root}
        if lower == root:
            break
        root = lower
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    loops = {a for a in root if all(x == y for x, y in edges if a in (x, y))}
    assert found == {a: r for a, r in root.items() if a not in loops}


def test_empty_tables(spark, documents):
    empty = documents((1, "x")).where("false")
    assert join_near_duplicates(empty).count() == 0
    assert remove_repeats(empty).count() == 0
    assert link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
