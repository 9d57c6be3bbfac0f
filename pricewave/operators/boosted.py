"""A nonlinear forecaster: boosted trees over the shape of the last 30 prices.

The trees see how a window's prices relate to its last one, never the prices
themselves, so one model serves assets of any price. They predict the
relative change from the last price to the price some days ahead, with the
number of days as one of their inputs.

Changes are told apart by levels, as trees would bin them anyway. Samples that
agree in all levels are one row for the trees, which weighs as much as they do
together and has their mean change: the trees fit every sample, and the rows
that each round reads again are far fewer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewave.config import partitions_for
from pricewave.operators.blocks import map_block_samples
from pricewave.operators.joins import stage
from pricewave.schemas import HORIZONS, N_IN, N_OUT

# Steps back from the last price whose change is an input.
LOOK_BACK = (1, 2, 3, 7, 14, 29)
MAX_CHANGE = 10.0
MAX_ROUNDS = 20
MAX_DEPTH = 4
# Trees are added until the validation error improves by less than this share.
LEAST_GAIN = 0.001
# Changes between two of these, or their negatives, are of one level.
LEVEL_ENDS = np.array([0.01, 0.02, 0.05, 0.1, 0.2, 0.5, 1.0])
N_SHAPE = len(LOOK_BACK) + 3
DAYS = [days for days, _, _ in HORIZONS]


def _change(to: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Relative change between prices, within MAX_CHANGE; 0 from a price of 0 or less."""
    change = np.divide(to, start, out=np.ones(np.broadcast_shapes(to.shape, start.shape)), where=start > 0) - 1
    return np.clip(change, -MAX_CHANGE, MAX_CHANGE)


def _shape(prices: np.ndarray) -> np.ndarray:
    """What the trees see of windows, one per row: the levels of N_SHAPE changes."""
    last = prices[:, -1]
    changes = [_change(last, prices[:, N_IN - 1 - back]) for back in LOOK_BACK]
    spread = np.sqrt((_change(prices[:, 1:], prices[:, :-1]) ** 2).sum(axis=1) / (N_IN - 1))
    ends = [_change(end(axis=1), last) for end in (prices.min, prices.max)]
    return np.searchsorted(np.r_[-LEVEL_ENDS[::-1], LEVEL_ENDS], np.column_stack([*changes, spread, *ends]))


SUMS = "held boolean, shape long, n long, " + ", ".join(f"change_{days} double" for days in DAYS)


def _sums(samples: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Number and summed changes of the samples of each shape, from (held out, prices, targets)."""
    for held, prices, targets in samples:
        # Four bits for each level and one for those held out.
        codes = (_shape(prices) << 4 * np.arange(N_SHAPE)).sum(axis=1) * 2 + held
        found, place, n = np.unique(codes, return_inverse=True, return_counts=True)
        changes = [np.bincount(place, _change(targets[:, days - 1], prices[:, -1]), len(found)) for days in DAYS]
        yield pa.RecordBatch.from_arrays(
            [pa.array(found % 2 == 1), pa.array(found // 2), pa.array(n), *map(pa.array, changes)],
            ["held", "shape", "n", *[f"change_{days}" for days in DAYS]],
        )


def _fit(sums: DataFrame, max_rounds: int) -> GBTRegressionModel:
    total = sums.groupBy("held", "shape").agg(*[F.sum(c).alias(c) for c in sums.columns[2:]])
    total = stage(total, "shapes")
    levels = F.array(*[F.shiftright("shape", 4 * i).bitwiseAND(F.lit(15)).cast("double") for i in range(N_SHAPE)])
    horizons = F.explode(F.array(*[F.struct(F.lit(days).alias("days"), (F.col(f"change_{days}") / F.col("n")).alias("change")) for days in DAYS]))
    rows = total.repartition(partitions_for(total)).select("held", F.col("n").cast("double").alias("n"), levels.alias("shape"), horizons.alias("h"))
    regressor = GBTRegressor(
        featuresCol="inputs", labelCol="change", predictionCol="predicted", validationIndicatorCol="held", weightCol="n",
        maxIter=max_rounds, maxDepth=MAX_DEPTH, validationTol=LEAST_GAIN, stepSize=0.2, seed=42,
    )
    return regressor.fit(rows.select(_inputs(F.col("h.days")), "h.change", "held", "n"))


def _inputs(days: Column) -> Column:
    return array_to_vector(F.concat("shape", F.array(days.cast("double")))).alias("inputs")


def fit_boosted(samples: DataFrame, validation: str = "is_val", max_rounds: int = MAX_ROUNDS) -> GBTRegressionModel:
    """Fit the trees to every sample at the report's horizons.

    ``validation`` names the boolean column of samples that are held out: their
    error decides when to stop adding trees.
    """
    rows = samples.select(F.col(validation).alias("held"), F.transform("x", lambda step: step[2]).alias("prices"), "y")

    def arrays(batches):
        for batch in batches:
            if batch.num_rows:
                yield np.asarray(batch["held"]), *(np.stack(batch[c].to_pandas().to_numpy()) for c in ("prices", "y"))

    return _fit(rows.mapInArrow(lambda batches: _sums(arrays(batches)), SUMS), max_rounds)


def fit_boosted_on_blocks(blocks: DataFrame, held_from: Column) -> GBTRegressionModel:
    """``fit_boosted`` on the samples of series blocks, held out from a block's sample number ``held_from`` on."""

    def sums(samples):
        return _sums((np.arange(len(x)) >= row["held_from"], np.ascontiguousarray(x[:, 2::3]), y) for row, x, y in samples)

    return _fit(map_block_samples(blocks, sums, SUMS, [held_from.alias("held_from")]), MAX_ROUNDS)


def score_boosted(samples: DataFrame, model: GBTRegressionModel, keys: list[str]) -> DataFrame:
    """``keys``, ``y`` and ``yhat`` (the next 30 prices) of every sample; a day has the change of the nearest horizon."""

    @F.pandas_udf("array<double>")
    def shape(prices: pd.Series) -> pd.Series:
        return pd.Series(list(_shape(np.stack(prices.to_numpy())).astype(float)) if len(prices) else [], dtype=object)

    prices = F.transform("x", lambda step: step[2])
    scored = samples.select(*keys, "y", F.element_at(prices, -1).alias("last"), shape(prices).alias("shape"))
    model = model.copy().setFeaturesCol("inputs")
    for days in DAYS:
        scored = model.setPredictionCol(f"after_{days}").transform(scored.withColumn("inputs", _inputs(F.lit(days)))).drop("inputs")
    price = {days: F.col("last") * (1 + F.greatest(f"after_{days}", F.lit(-1.0))) for days in DAYS}
    nearest = [min(DAYS, key=lambda days: abs(days - day)) for day in range(1, N_OUT + 1)]
    return scored.select(*keys, "y", F.array(*[price[days] for days in nearest]).alias("yhat"))
