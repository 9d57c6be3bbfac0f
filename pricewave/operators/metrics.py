"""Forecast error metrics over scored samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewave.operators.blocks import map_block_samples
from pricewave.operators.windows import map_samples


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sample_rmse(y: Column | str, yhat: Column | str) -> Column:
    """RMSE of one sample over its positions: sqrt(mean((yhat - y)^2))."""
    sq = F.zip_with(_c(y), _c(yhat), lambda a, b: (b - a) * (b - a))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, v: acc + v) / F.size(_c(y)))


def sample_mse(y: Column | str, yhat: Column | str) -> Column:
    """Mean squared error of one sample over its positions."""
    sq = F.zip_with(_c(y), _c(yhat), lambda a, b: (b - a) * (b - a))
    return F.aggregate(sq, F.lit(0.0), lambda acc, v: acc + v) / F.size(_c(y))


def window_rmse(scored: DataFrame) -> DataFrame:
    """Per scored sample: crypto, window_idx and its RMSE."""
    return scored.select("crypto", "window_idx", sample_rmse("y", "yhat").alias("rmse"))


def mean_rmse(scored: DataFrame, by: str = "split") -> DataFrame:
    """Per group: sample count and the unweighted mean of per-sample RMSEs (not a pooled RMSE)."""
    return scored.groupBy(by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_samples"),
        F.avg(sample_rmse("y", "yhat")).alias("mean_rmse"),
    )


def mean_error_of_series(
    positioned: DataFrame, group_cols: list[str], by: Column, error: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> DataFrame:
    """Per group ``grp`` the number ``n`` of samples of positioned series and their mean ``error``.

    ``by`` gives a sample's group from its first row. ``error`` gets flattened
    inputs and targets, a sample per row, and returns one number for each.
    """

    def errors(samples):
        for table, x, y in samples:
            sums = table.append_column("error", pa.array(error(x, y))).group_by("grp").aggregate([("error", "count"), ("error", "sum")])
            yield from sums.select(["grp", "error_count", "error_sum"]).rename_columns(["grp", "n", "total"]).to_batches()

    sums = map_samples(positioned, group_cols, errors, "grp string, n long, total double", {"grp": by.cast("string")})
    return sums.groupBy("grp").agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("error"))


def mean_rmse_of_series(positioned: DataFrame, group_cols: list[str], predict: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``mean_rmse`` per split of the samples of positioned series, forecast by a function of their flattened inputs."""
    found = mean_error_of_series(positioned, group_cols, F.col("split"), lambda x, y: np.sqrt(np.mean((predict(x) - y) ** 2, axis=1)))
    return found.toDF("split", "n_samples", "mean_rmse")


def mean_rmse_of_blocks(blocks: DataFrame, predict: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``mean_rmse`` per split of the samples of series blocks, forecast by a function of their flattened inputs."""

    def errors(samples):
        for row, x, y in samples:
            total = float(np.sqrt(np.mean((predict(x) - y) ** 2, axis=1)).sum())
            yield pa.RecordBatch.from_pydict({"split": [row["split"]], "n": [len(x)], "total": [total]})

    sums = map_block_samples(blocks, errors, "split string, n long, total double", ["split"])
    return sums.groupBy("split").agg(F.sum("n").alias("n_samples"), (F.sum("total") / F.sum("n")).alias("mean_rmse"))


def persistence_forecast(x: Column | str = "x", n_out: int = 30) -> Column:
    """Repeat the last input price for every horizon: the bar a model must beat."""
    last_price = F.element_at(_c(x), -1)[2]
    return F.array_repeat(last_price, n_out)


def residuals_long(scored: DataFrame) -> DataFrame:
    """One actual and predicted value per sample and position 1..30."""
    exploded = scored.select(
        "crypto", "window_idx", F.posexplode(F.arrays_zip("y", "yhat")).alias("p", "yy")
    )
    return exploded.select(
        "crypto",
        "window_idx",
        (F.col("p") + 1).cast("int").alias("pos"),
        F.col("yy.y").alias("actual"),
        F.col("yy.yhat").alias("predicted"),
    )


def accuracy_by_horizon(scored: DataFrame, x: str = "x") -> DataFrame:
    """Per horizon 1..30: sample count, MAE and RMSE of the model and of repeating the last price.

    Shows at which horizons the forecaster stops beating the naive bar. The
    samples are exploded to one row per horizon and aggregated map-side
    into 30 groups.
    """
    last = F.element_at(F.col(x), -1)[2]
    exploded = scored.select(
        last.alias("last"), F.posexplode(F.arrays_zip("y", "yhat")).alias("p", "yy")
    )
    err = F.col("yy.yhat") - F.col("yy.y")
    base = F.col("last") - F.col("yy.y")
    return exploded.groupBy((F.col("p") + 1).cast("int").alias("horizon")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_samples"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(base)).alias("baseline_mae"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse"),
    )
