"""A quality classifier that joins naive Bayes and a support vector machine.

Binary n-gram indicators are scaled by their class log-count ratios,

    r = log((smoothing + documents of class 1) / norm) - log((smoothing + documents of class 0) / norm),

each text's vector is scaled to length 1, and a linear model with hinge loss is
fitted to it by dual coordinate descent. A logistic curve fitted on texts that
the model has not seen turns margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewave.llm.language import held_out
from pricewave.llm.ngram_features import N_FEATURES, style_features, text_sums
from pricewave.llm.text_arrays import bounded_sample, text_blocks, with_text_columns

SMOOTHING = 1.0
COST = 1.0
PASSES = 20
# Labelled documents of each class that the model is fitted to.
TRAINING_DOCUMENTS = 3_000
THRESHOLD = 0.3


def hinge_weights(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, seed: int = 0) -> np.ndarray:
    """Minimise |w|^2 / 2 + COST * sum of hinge losses over sparse rows by dual coordinate descent."""
    weights, duals = np.zeros(N_FEATURES), np.zeros(len(rows))
    lengths = np.array([v @ v for v in values])
    rng = np.random.default_rng(seed)
    for _ in range(PASSES):
        for i in rng.permutation(len(rows)):
            if lengths[i] == 0:
                continue
            gradient = signs[i] * (weights[rows[i]] @ values[i]) - 1
            dual = min(max(duals[i] - gradient / lengths[i], 0.0), COST)
            if dual != duals[i]:
                weights[rows[i]] += (dual - duals[i]) * signs[i] * values[i]
                duals[i] = dual
    return weights


def logistic_curve(margins: np.ndarray, labels: np.ndarray, sample_weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the probability of label 1 by margin, slightly regularised."""
    x, beta = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (sample_weight * (p - labels)) + 1e-2 * beta
        hessian = (x * (sample_weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        beta -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


@dataclass
class QualityModel:
    """``ratios`` scale the indicators, ``weights`` apply to the scaled unit vectors."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def margins(self, bounds: np.ndarray, features: np.ndarray) -> np.ndarray:
        lengths = np.sqrt(text_sums(self.ratios**2, bounds, features))
        return text_sums(self.ratios * self.weights, bounds, features) / np.where(lengths > 0, lengths, 1.0)

    def probabilities(self, bounds: np.ndarray, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(bounds, features) + self.offset, -30, 30)))

    @classmethod
    def fit(cls, rows: list[np.ndarray], labels: np.ndarray, share_of_ones: float) -> QualityModel:
        """Fit to feature rows; every fifth row only shapes the logistic curve."""
        curve = np.arange(len(rows)) % 5 == 0
        fit = np.flatnonzero(~curve)
        counts = np.full((2, N_FEATURES), SMOOTHING)
        for i in fit:
            counts[int(labels[i]), rows[i]] += 1
        logs = np.log(counts / counts.sum(1, keepdims=True))
        ratios = logs[1] - logs[0]

        def scaled(i: int) -> np.ndarray:
            value = ratios[rows[i]]
            return value / (np.linalg.norm(value) or 1.0)

        weights = hinge_weights([rows[i] for i in fit], [scaled(i) for i in fit], 2 * labels[fit] - 1)
        margins = np.array([weights[rows[i]] @ scaled(i) for i in np.flatnonzero(curve)])
        seen = labels[curve]
        # The sample is balanced; the curve is for the classes' true shares.
        class_share = np.array([1 - share_of_ones, share_of_ones])
        found = np.maximum(np.bincount(seen.astype(int), minlength=2), 1)
        slope, offset = logistic_curve(margins, seen, (class_share / found)[seen.astype(int)] * len(seen))
        return cls(ratios, weights, slope, offset)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[DataFrame, float]:
    """Whole texts with their label: about ``per_class`` documents of each class, and the share of label 1.

    ``labels`` has doc_id and ``label``; values other than 0 and 1 are left out.
    """
    usable = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("double").alias("label"))
    share = usable.agg(F.avg("label")).first()[0]
    # At most about 2 * per_class narrow rows: small enough for every task.
    chosen = F.broadcast(bounded_sample(usable, "label", per_class))
    return docs.select("doc_id", "text").join(chosen, "doc_id"), share if share is not None else 0.5


def train_quality_model(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit the model to a bounded sample of labelled documents; only their feature numbers reach the driver."""
    sample, share = labelled_sample(docs, labels, "quality", per_class)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                features[a:b].astype(np.int32)
                for block in text_blocks(batch.column(1))
                for bounds, features in [style_features(*block)]
                for a, b in zip(bounds[:-1], bounds[1:], strict=True)
            ]
            columns = [batch.column(0), batch.column(2), pa.array(rows, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "label", "features"])

    schema = T.StructType([sample.schema["doc_id"], T.StructField("label", T.DoubleType()), T.StructField("features", T.ArrayType(T.IntegerType()))])
    fitted = sample.mapInArrow(extract, schema).toPandas().sort_values("doc_id")
    return QualityModel.fit([np.asarray(x, np.int32) for x in fitted["features"]], fitted["label"].to_numpy(np.float64), share)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Add score (probability of quality 1) and predicted (1 from ``threshold`` on).

    Null and empty texts have hardly any features, so they score near the
    share of label 1. Repeated rows and other columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        scores = [shared.value.probabilities(*style_features(*block)) for block in text_blocks(texts)]
        score = np.concatenate(scores)
        return [pa.array(score), pa.array((score >= threshold).astype(np.int32))]

    return with_text_columns(docs, [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())], compute)


def predict_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on labelled documents that aren't held out and score every text, however long.

    Without any such label every text scores 0.5. An empty table gives an empty one.
    """
    model = train_quality_model(docs, labels.where(~held_out()))
    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return score_quality(rows, model).drop("text")
