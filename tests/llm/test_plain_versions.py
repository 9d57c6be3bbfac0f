"""Operators against plain Python or against the loss that they minimise. All texts and turns are made up."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from pricewave.llm.chat_format import format_conversations
from pricewave.llm.mixing import fit_lengths
from pricewave.llm.quality_classifier import COST, hinge_weights, predict_quality
from pricewave.llm.quality_rules import text_statistics
from pricewave.llm.toxicity import COUNTERFACTUAL_WEIGHT, RIDGE, fit_logistic, predict_toxicity


def test_text_statistics(documents):
    rng = random.Random(1)
    pieces = ["a", "b", "c", "#x", "<|", "é", " ", "\t", "\n", "\n\n", " "]
    texts = [None, "", *("".join(rng.choice(pieces) + rng.choice([" ", ""]) for _ in range(rng.randint(0, 60))) for _ in range(300))]
    found = {r.doc_id: tuple(r)[1:] for r in text_statistics(documents(*enumerate(texts)), ["doc_id"]).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = [w.decode() for w in text.encode().split()]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {at + k for at, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        symbols = sum(text.count(c) for c in "#*$%&|<>")
        assert found[i] == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated))


def test_chat_format(spark):
    rng = random.Random(2)
    parts = ["hi", "<|im_end|>", "<|", "\\", "\n", "<\\|", "é", ""]
    rows = [(c, t, rng.choice(["user", "assistant", "system"]), "".join(rng.choice(parts) for _ in range(4))) for c in range(80) for t in range(c % 7 + 1)]
    plain = {}
    for conv_id, _, role, text in rows:
        safe = text.replace("\\", "\\\\").replace("<|", "<\\|")
        done, last = plain.get(conv_id, ("", None))
        if role == last:
            done = done.removesuffix("<|im_end|>\n") + f"<|im_sep|>{safe}<|im_end|>\n"
        else:
            done += f"<|im_start|>{role}\n{safe}<|im_end|>\n"
        plain[conv_id] = done, role
    rng.shuffle(rows)
    found = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: r.formatted for r in found} == {c: done for c, (done, _) in plain.items()}
    for r in found:
        assert "".join(s.text for s in r.segments) == r.formatted


def test_mixes_of_few_documents_are_the_best_possible():
    rng = np.random.default_rng(3)
    for _ in range(60):
        documents = rng.integers(1, 60, rng.integers(1, 8))
        lengths, counts = np.unique(documents, return_counts=True)
        budget = int(rng.integers(0, documents.sum() + 1))
        best = max(s for k in range(len(documents) + 1) for some in combinations(documents.tolist(), k) if (s := sum(some)) <= budget)
        assert (fit_lengths(lengths, counts, budget) * lengths).sum() == best


def _no_step_helps(loss, at, rng, tolerance):
    """A convex loss is least where no small step lowers it."""
    steps = [rng.normal(0, size, at.shape) for size in (0.1, 0.01, 0.001) for _ in range(200)]
    return all(loss(at + step) >= loss(at) * (1 - tolerance) for step in steps)


def test_quality_weights_minimise_the_hinge_loss():
    rng = np.random.default_rng(4)
    # More features than texts, as with n-grams; every text is a unit vector.
    x = (rng.random((80, 400)) < 0.1) * rng.normal(1, 0.3, (80, 400))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    signs = np.where(x[:, :40].sum(1) > np.median(x[:, :40].sum(1)), 1.0, -1.0)
    rows = [np.flatnonzero(r) for r in x]
    found = hinge_weights(rows, [r[i] for r, i in zip(x, rows, strict=True)], signs)
    assert not found[400:].any()
    assert _no_step_helps(lambda w: w @ w / 2 + COST * np.maximum(0, 1 - signs * (x @ w)).sum(), found[:400], rng, 1e-6)


def test_toxicity_weights_minimise_the_penalised_loss():
    rng = np.random.default_rng(5)
    x = (rng.random((120, 10)) < 0.4).astype(np.int8)
    labels = (x[:, 0] + rng.random(120) > 0.8).astype(float)
    weight = rng.uniform(0.5, 2, 120)
    changes = (rng.integers(-1, 2, (30, 10)) * (np.arange(10) < 3)).astype(np.int8)

    def loss(beta):
        margins = x @ beta[:-1] + beta[-1]
        fit = (weight * (np.logaddexp(0, margins) - labels * margins)).sum()
        swaps = COUNTERFACTUAL_WEIGHT * len(x) / len(changes) * ((changes @ beta[:-1]) ** 2).sum()
        return fit + (RIDGE * (beta[:-1] ** 2).sum() + swaps) / 2

    found = np.append(*fit_logistic(x, labels, weight, changes, COUNTERFACTUAL_WEIGHT))
    assert _no_step_helps(loss, found, rng, 1e-6)


@pytest.mark.parametrize(("predict", "label"), [(predict_quality, "quality"), (predict_toxicity, "toxic")])
def test_without_labels_every_text_scores_one_half(spark, documents, predict, label):
    labels = spark.createDataFrame([], f"doc_id long, {label} int")
    docs = documents((1, "some text"), (2, None), (2, "again"))
    assert {r.score for r in predict(docs, labels).collect()} == {0.5}
    assert predict(docs.where("false"), labels).count() == 0
