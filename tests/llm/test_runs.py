"""Periodic runs against brute force. All texts are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from pricewave.llm.periodic_runs import SquareCatcher, find_runs, run_digest


def _runs(words):
    """Every maximal stretch whose smallest period fits into it four times, of six words or more."""
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                part = words[start : start + length]
                if not any(part[d:] == part[:-d] for d in range(1, period)):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _periodic(rng, letters="abcd"):
    words = []
    for _ in range(rng.randint(0, 6)):
        root = [rng.choice(letters) for _ in range(rng.randint(1, 15))]
        words += (root * 8)[: rng.randint(0, 7 * len(root))]
    return words


@pytest.mark.parametrize("appended", [1, 5, 10_000])
def test_runs_do_not_depend_on_how_words_arrive(appended):
    rng = random.Random(appended)
    for _ in range(150):
        words = _periodic(rng, rng.choice(["ab", "abcdefg"]))
        codes = np.array([ord(w) for w in words], np.uint64)
        catcher = SquareCatcher(max(1, len(words) // 4))
        for at in range(0, len(codes), appended):
            catcher.append(codes[at : at + appended])
        assert [tuple(r) for r in catcher.runs().tolist()] == _runs(words)


def test_squares_are_reported_once_they_are_complete():
    catcher = SquareCatcher(8)
    found = [catcher.append(np.array([code], np.uint64)) for code in (1, 2, 3, 4, 5, 1, 2, 3, 4, 5, 1, 2, 3, 4, 5)]
    assert sum(found) > 0 and not any(found[:10])


def test_texts_match_brute_force(documents):
    rng = random.Random(9)
    texts = [None, "", " \n\t", "a " * 5, "a " * 6, "Na na\x0bna  na na na na", "é é " * 40_000]
    texts += ["\n".join(_periodic(rng)) for _ in range(120)] + ["x y " * 9] * 3
    rows = list(enumerate(texts))
    found = {r.doc_id: r for r in find_runs(documents(*rows)).collect()}
    digests = {r.doc_id: r for r in run_digest(documents(*rows)).collect()}
    for i, text in rows:
        words = (text or "").encode().split()
        runs = _runs(words) if len(words) < 5_000 else [(0, len(words), 1)]
        assert [(r.start, r.length, r.period) for r in found[i].runs] == runs
        dropped = {w for start, length, period in runs for w in range(start + period, start + length)}
        left = b" ".join(w for k, w in enumerate(words) if k not in dropped)
        assert found[i].collapsed.encode() == left
        top = min(((-length, start, period) for start, length, period in runs), default=None)
        shown = (top[1], -top[0], top[2], -1000 * top[0] // top[2]) if top else (None,) * 4
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        assert tuple(digests[i])[1:] == (len(runs), *shown, *(hashlib.sha256(b).hexdigest() for b in (lines.encode(), left)))


def test_empty_table(documents):
    assert find_runs(documents((1, "x")).where("false")).count() == 0
