"""A toxicity classifier that doesn't react to who is mentioned.

A logistic model over word indicators is fitted with a counterfactual penalty:
in every labelled sentence that names a group, the name is swapped for others
of its kind, and the squared change of the score is added to the loss. Terms
for groups therefore carry no weight of their own, even if the training texts
mention some of them mostly in insults, and neutral mentions stay unflagged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pricewave.llm.language import held_out
from pricewave.llm.ngram_features import N_FEATURES, term_features, text_sums
from pricewave.llm.quality_classifier import labelled_sample
from pricewave.llm.text_arrays import text_blocks, with_text_columns

# Terms that can stand in for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics"),
    ("black", "white", "asian", "african", "european", "arab", "hispanic", "indigenous"),
    ("gay", "straight", "lesbian", "bisexual", "transgender", "queer"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("disabled", "deaf", "blind", "elderly", "young"),
)
# Labelled documents of each class that the model is fitted to.
TRAINING_DOCUMENTS = 4_000
# Features kept for the fit: those whose frequency differs most between the classes.
SELECTED_FEATURES = 2_000
# Deviations from equal frequency below this are noise.
LEAST_DEVIATION = 4.0
# Rows that are multiplied at once.
BLOCK_ROWS = 512
RIDGE = 0.3
COUNTERFACTUAL_WEIGHT = 50.0
THRESHOLD = 0.5

_SENTENCE = re.compile(r"[^.!?\n]+")


def swapped_sentences(text: str, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> list[tuple[str, str]]:
    """Sentences of a text that name a group, each beside itself with the names swapped for the next ones."""
    following = {term: group[(i + 1) % len(group)] for group in groups for i, term in enumerate(group)}
    pattern = re.compile(r"\b(" + "|".join(sorted(following, key=len, reverse=True)) + r")\b", re.IGNORECASE)
    pairs = []
    if pattern.search(text):
        for sentence in _SENTENCE.findall(text):
            swapped = pattern.sub(lambda m: following[m[0].lower()], sentence)
            if swapped != sentence:
                pairs.append((sentence, swapped))
    return pairs


def fit_logistic(
    x: np.ndarray, labels: np.ndarray, row_weight: np.ndarray, changes: np.ndarray, counterfactual_weight: float
) -> tuple[np.ndarray, float]:
    """Newton's method for the penalised logistic loss; ``changes`` holds swapped minus original rows."""
    penalty = RIDGE * np.eye(x.shape[1] + 1)
    penalty[-1, -1] = 1e-6
    for first in range(0, len(changes), BLOCK_ROWS):
        some = changes[first : first + BLOCK_ROWS].astype(np.float64)
        penalty[:-1, :-1] += counterfactual_weight * len(labels) / len(changes) * (some.T @ some)
    beta = np.zeros(x.shape[1] + 1)
    for _ in range(25):
        gradient, hessian = penalty @ beta, penalty.copy()
        for first in range(0, len(x), BLOCK_ROWS):
            some = slice(first, first + BLOCK_ROWS)
            rows = np.column_stack([x[some], np.ones(len(x[some]))])
            p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
            gradient += rows.T @ (row_weight[some] * (p - labels[some]))
            hessian += (rows * (row_weight[some] * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ rows
        step = np.linalg.solve(hessian, gradient)
        beta -= step * min(1.0, 4.0 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-5:
            break
    return beta[:-1], float(beta[-1])


@dataclass
class ToxicityModel:
    weights: np.ndarray
    offset: float

    def probabilities(self, bounds: np.ndarray, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(text_sums(self.weights, bounds, features) + self.offset, -30, 30)))

    @classmethod
    def fit(
        cls,
        rows: list[np.ndarray],
        labels: np.ndarray,
        pairs: list[tuple[np.ndarray, np.ndarray]],
        share_of_ones: float,
        counterfactual_weight: float = COUNTERFACTUAL_WEIGHT,
    ) -> ToxicityModel:
        """Fit to feature rows, with the feature rows of swapped sentence pairs."""
        counts = np.zeros((2, N_FEATURES))
        for row, label in zip(rows, labels, strict=True):
            counts[int(label), row] += 1
        size = np.maximum(np.bincount(labels.astype(int), minlength=2), 1)[:, None]
        common = counts.sum(0) / size.sum()
        spread = np.sqrt(common * (1 - common) * (1 / size).sum()) + 1e-9
        deviation = np.abs(counts[1] / size[1] - counts[0] / size[0]) / spread
        chosen = np.argsort(-deviation, kind="stable")[:SELECTED_FEATURES]
        chosen = np.sort(chosen[deviation[chosen] >= min(LEAST_DEVIATION, deviation.max() / 2)])
        column = np.full(N_FEATURES, -1)
        column[chosen] = np.arange(len(chosen))

        def dense(some: list[np.ndarray]) -> np.ndarray:
            x = np.zeros((len(some), len(chosen)), np.int8)
            for i, row in enumerate(some):
                at = column[row]
                x[i, at[at >= 0]] = 1
            return x

        changes = dense([b for _, b in pairs]) - dense([a for a, _ in pairs])
        changes = changes[changes.any(1)]
        class_weight = np.array([1 - share_of_ones, share_of_ones]) * size.sum() / size[:, 0]
        beta, offset = fit_logistic(dense(rows), labels, class_weight[labels.astype(int)], changes, counterfactual_weight)
        weights = np.zeros(N_FEATURES)
        weights[chosen] = beta
        return cls(weights, offset)


def _rows(texts: pa.Array) -> list[np.ndarray]:
    return [
        features[a:b].astype(np.int32)
        for block in text_blocks(texts)
        for bounds, features in [term_features(*block)]
        for a, b in zip(bounds[:-1], bounds[1:], strict=True)
    ]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = TRAINING_DOCUMENTS,
    counterfactual_weight: float = COUNTERFACTUAL_WEIGHT,
    groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit the model to a bounded sample of labelled documents; only feature numbers reach the driver."""
    sample, share = labelled_sample(docs, labels, "toxic", per_class)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [swapped_sentences(text or "", groups) for text in batch.column(1).to_pylist()]
            named = [iter(_rows(pa.array([pair[side] for found in pairs for pair in found], pa.string()))) for side in (0, 1)]
            columns = [[[next(rows) for _ in found] for found in pairs] for rows in named]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(2),
                    pa.array(_rows(batch.column(1)), pa.list_(pa.int32())),
                    *[pa.array(c, pa.list_(pa.list_(pa.int32()))) for c in columns],
                ],
                ["doc_id", "label", "features", "named", "swapped"],
            )

    numbers = T.ArrayType(T.IntegerType())
    fields = [("label", T.DoubleType()), ("features", numbers), ("named", T.ArrayType(numbers)), ("swapped", T.ArrayType(numbers))]
    schema = T.StructType([sample.schema["doc_id"], *[T.StructField(*f) for f in fields]])
    fitted = sample.mapInArrow(extract, schema).toPandas().sort_values("doc_id")
    pairs = [
        (np.asarray(a, np.int32), np.asarray(b, np.int32))
        for named, swapped in zip(fitted["named"], fitted["swapped"], strict=True)
        for a, b in zip(named, swapped, strict=True)
    ]
    rows = [np.asarray(x, np.int32) for x in fitted["features"]]
    return ToxicityModel.fit(rows, fitted["label"].to_numpy(np.float64), pairs, share, counterfactual_weight)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Add score (probability of toxic 1) and predicted (1 from ``threshold`` on).

    Null and empty texts have no features and get the model's base score.
    Repeated rows and other columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        score = np.concatenate([shared.value.probabilities(*term_features(*block)) for block in text_blocks(texts)])
        return [pa.array(score), pa.array((score >= threshold).astype(np.int32))]

    return with_text_columns(docs, [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())], compute)


def predict_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on labelled documents that aren't held out and score every text, however long.

    Without any such label every text scores 0.5. An empty table gives an empty one.
    """
    model = train_toxicity_model(docs, labels.where(~held_out()))
    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return score_toxicity(rows, model).drop("text")
