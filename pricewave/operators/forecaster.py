"""A linear multi-horizon forecaster: fit, save, load and score.

The model maps a scaled 30 x 3 input window, flattened so that element
3*s + f is step s and feature f, to 30 scaled outputs:
``yhat[h] = bias[h] + weights[h] . x``.

Scoring runs in Arrow batches: scaling, the 90 x 30 product and unscaling
are one vectorised NumPy step per batch (measured about 8x faster than the
same arithmetic as Spark higher-order functions, which are interpreted
row by row). The weights travel with the function; their size is fixed by
the model's shape, not by the data. Fitting accumulates the normal
equations' sufficient statistics (X'X, X'Y, Y'Y, n) per partition the same
way, sums them with a distributed aggregation and solves the small 91 x 91
system on the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewave.operators.blocks import map_block_samples
from pricewave.operators.scaling import Ranges
from pricewave.schemas import FORECASTER_WEIGHTS, N_IN, N_OUT

N_INPUTS = N_IN * 3


def _feature_scaling(ranges) -> tuple[np.ndarray, np.ndarray]:
    """Per-input (lo, span) for a flattened window, element 3*s + f using feature f."""
    lo = np.tile(np.asarray(ranges.lo, dtype=float), N_IN)
    span = np.tile(np.asarray(ranges.hi, dtype=float) - np.asarray(ranges.lo, dtype=float), N_IN)
    return lo, span


def apply_scaling(m: np.ndarray, lo: np.ndarray, span: np.ndarray) -> np.ndarray:
    flat = span == 0
    if not flat.any():
        return (m - lo) / span
    return np.where(flat, 0.0, (m - lo) / np.where(flat, 1.0, span))


@dataclass
class LinearForecaster:
    bias: np.ndarray  # (n_out,)
    weights: np.ndarray  # (n_out, n_inputs)
    version: int = 1
    trained_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    @property
    def n_out(self) -> int:
        return int(self.bias.shape[0])

    def score(
        self,
        x: Column | str,
        feature_ranges,
        out_lo: np.ndarray | float = 0.0,
        out_hi: np.ndarray | float = 1.0,
    ) -> Column:
        """Forecasts for one raw 30 x 3 window per row, as array<double>.

        Inputs are min-max scaled per feature with ``feature_ranges`` (a zero
        range scales to 0), passed through the model, and mapped back as
        ``s * (out_hi - out_lo) + out_lo`` per output. The defaults return
        scaled outputs.
        """
        x = F.col(x) if isinstance(x, str) else x
        predict = self.predictor(feature_ranges, out_lo, out_hi)

        @F.pandas_udf(T.ArrayType(T.DoubleType()))
        def forecast(windows: pd.Series) -> pd.Series:
            if len(windows) == 0:
                return pd.Series([], dtype=object)
            return pd.Series(list(predict(np.stack(windows.to_numpy()).astype(float))))

        return forecast(F.flatten(x))

    def predictor(
        self, feature_ranges, out_lo: np.ndarray | float = 0.0, out_hi: np.ndarray | float = 1.0
    ) -> Callable[[np.ndarray], np.ndarray]:
        """``score`` as a function of an array with one flattened window per row."""
        lo, span = _feature_scaling(feature_ranges)
        o_lo = np.broadcast_to(np.asarray(out_lo, dtype=float), (self.n_out,)).copy()
        o_span = np.broadcast_to(np.asarray(out_hi, dtype=float), (self.n_out,)) - o_lo
        w_t, b = self.weights.T.copy(), self.bias.copy()

        return lambda m: (apply_scaling(m, lo, span) @ w_t + b) * o_span + o_lo

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (self.version, h + 1, self.trained_at, float(self.bias[h]), [float(v) for v in self.weights[h]])
            for h in range(self.n_out)
        ]
        return spark.createDataFrame(rows, FORECASTER_WEIGHTS)


def newest_forecaster(weights: DataFrame) -> LinearForecaster:
    """The highest model_version of a weights table, one row per horizon.

    One aggregation keeps, per horizon, its newest row; only those rows (as
    many as the model has horizons) reach the driver. The newest version
    must hold every horizon, which is checked before use.
    """
    newest = weights.groupBy("horizon").agg(
        F.max_by(F.struct("model_version", "trained_at", "bias", "weights"), "model_version").alias("m")
    )
    rows = sorted(newest.limit(N_OUT + 1).collect(), key=lambda r: r["horizon"])
    if not rows:
        raise ValueError("the weights table holds no model")
    top = max(r["m"]["model_version"] for r in rows)
    if [r["horizon"] for r in rows] != list(range(1, N_OUT + 1)) or any(
        r["m"]["model_version"] != top for r in rows
    ):
        raise ValueError(f"model version {top} does not have exactly horizons 1..{N_OUT}")
    bias = np.array([r["m"]["bias"] for r in rows], dtype=float)
    w = np.array([r["m"]["weights"] for r in rows], dtype=float)
    if w.shape != (N_OUT, N_INPUTS):
        raise ValueError(f"model version {top} has weights of shape {w.shape}")
    return LinearForecaster(bias, w, int(top), rows[0]["m"]["trained_at"])


# ---------------------------------------------------------------- fitting

STATS_SCHEMA = "grp string, v array<double>, lo array<double>, hi array<double>"
# Tasks that add up the statistics of all others before the driver sees them.
SUMMING_TASKS = 16
# Added to a window's last scaled price before its inverse becomes the sample's weight.
PRICE_FLOOR = 1e-4
# Samples whose statistics are worked out at once.
SLICE_SAMPLES = 256


def _partition_stats(samples, x_lo, x_span):
    """Per-partition X'WX, X'WY, Y'WY and target ranges: one row of numbers per group.

    ``samples`` gives batches of (group, whether weighed by price, inputs, targets), each of one group.
    Targets are prices, so they are scaled like the inputs' prices here.
    """
    acc: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
    for grp, by_price, inputs, targets in samples:
        # Small slices stay in the processor's cache.
        for i in range(0, len(inputs), SLICE_SAMPLES):
            x, raw = inputs[i : i + SLICE_SAMPLES], targets[i : i + SLICE_SAMPLES]
            xb = np.hstack([np.ones((len(x), 1)), apply_scaling(x, x_lo, x_span)])
            y = (raw - x_lo[-1]) / (x_span[-1] or 1.0)
            w = np.where(by_price[i : i + SLICE_SAMPLES], 1 / (np.maximum(xb[:, -1], 0.0) + PRICE_FLOOR), 1.0)
            weighted = (xb * w[:, None]).T
            sums = np.concatenate([(weighted @ xb).ravel(), (weighted @ y).ravel(), w @ (y * y)])
            new = (sums, raw.min(0), raw.max(0))
            acc[grp] = _added(acc[grp], new) if grp in acc else new
    for grp, (sums, lo, hi) in acc.items():
        yield pd.DataFrame({"grp": [grp], "v": [sums], "lo": [lo], "hi": [hi]})


def _added(a, b):
    return a[0] + b[0], np.minimum(a[1], b[1]), np.maximum(a[2], b[2])


def _group_totals(batches) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The statistics of each group put together over all rows."""
    total: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
    rows = [
        (grp, *(np.array(part) for part in row)) for pdf in batches for grp, *row in zip(pdf["grp"], pdf["v"], pdf["lo"], pdf["hi"])
    ]
    # Rows arrive in any order; a fixed one gives the same sums to the last digit.
    for grp, *row in sorted(rows, key=lambda r: (r[0], r[1].tobytes())):
        total[grp] = _added(total[grp], row) if grp in total else tuple(row)
    return total


def _sum_stats(batches):
    for grp, (sums, lo, hi) in _group_totals(batches).items():
        yield pd.DataFrame({"grp": [grp], "v": [sums], "lo": [lo], "hi": [hi]})


@dataclass
class NormalStats:
    xtx: np.ndarray
    xty: np.ndarray
    yty: np.ndarray
    n: float

    @classmethod
    def of(cls, sums: np.ndarray, price_lo: float, price_span: float, targets: Ranges) -> NormalStats:
        """From the sums of one group, with the targets rescaled from the price range to their own ranges."""
        d = N_INPUTS + 1
        xtx = sums[: d * d].reshape(d, d)
        xty = sums[d * d : d * d + d * N_OUT].reshape(d, N_OUT)
        yty = sums[d * d + d * N_OUT :]
        lo, span = np.array(targets.lo), np.array(targets.hi) - np.array(targets.lo)
        safe = np.where(span == 0, 1.0, span)
        # y becomes slope * y + shift; the first row of X'WY is the weighted sum of Y.
        slope = np.where(span == 0, 0.0, (price_span or 1.0) / safe)
        shift = np.where(span == 0, 0.0, (price_lo - lo) / safe)
        n = float(xtx[0, 0])
        return cls(
            xtx,
            xty * slope + xtx[:, :1] * shift,
            yty * slope**2 + 2 * slope * shift * xty[0] + n * shift**2,
            n,
        )


def normal_statistics(
    samples: DataFrame, feature_ranges: Ranges, group: Column | None = None, by_price: Column | None = None
) -> tuple[dict[str, NormalStats], Ranges]:
    """Sufficient statistics of a least-squares fit on scaled samples per group, and all samples' target ranges.

    ``samples`` has raw windows ``x`` and targets ``y``. Inputs are min-max scaled
    inside the Arrow batches; the targets' ranges come out of the same pass, and
    the sums are rescaled to them afterwards. Samples for which ``by_price`` holds
    (all by default) weigh the inverse of their last scaled price: errors grow
    with the price, so a few expensive assets would otherwise decide the fit.
    The others weigh 1. Every task sends one row per group to a few summing
    tasks, and those send one row per group to the driver.
    """
    x_lo, x_span = _feature_scaling(feature_ranges)
    grp = (group if group is not None else F.lit("all")).cast("string")
    by_price = by_price if by_price is not None else F.lit(True)
    feed = samples.select(
        grp.alias("grp"), F.flatten("x").alias("xs"), F.col("y").alias("ys"), by_price.alias("by_price")
    )

    def arrays(batches):
        for pdf in batches:
            if len(pdf):
                x, y = (np.stack(pdf[c].to_numpy()).astype(float) for c in ("xs", "ys"))
                groups, weighed = pdf["grp"].to_numpy(), pdf["by_price"].to_numpy()
                for grp in np.unique(groups):
                    own = groups == grp
                    yield grp, weighed[own], x[own], y[own]

    return _fitted_totals(feed.mapInPandas(lambda b: _partition_stats(arrays(b), x_lo, x_span), STATS_SCHEMA), x_lo, x_span)


def series_statistics(
    blocks: DataFrame, held_from: Column | None = None, *, feature_ranges: Ranges
) -> tuple[dict[str, NormalStats], Ranges]:
    """``normal_statistics`` of the samples of series blocks, without a row per sample.

    From a block's sample number ``held_from`` on (none by default) samples are
    held out: they weigh 1 and form the group ``true``, the others ``false``.
    """
    x_lo, x_span = _feature_scaling(feature_ranges)
    held_from = (held_from if held_from is not None else F.lit(None)).cast("long").alias("held_from")

    def stats(samples):
        def arrays():
            for row, x, y in samples:
                fitted = len(x) if row["held_from"] is None else min(max(row["held_from"], 0), len(x))
                yield "false", np.full(fitted, True), x[:fitted], y[:fitted]
                yield "true", np.full(len(x) - fitted, False), x[fitted:], y[fitted:]

        for row in _partition_stats(arrays(), x_lo, x_span):
            yield pa.RecordBatch.from_pandas(row, preserve_index=False)

    return _fitted_totals(map_block_samples(blocks, stats, STATS_SCHEMA, [held_from]), x_lo, x_span)


def _fitted_totals(parts: DataFrame, x_lo: np.ndarray, x_span: np.ndarray) -> tuple[dict[str, NormalStats], Ranges]:
    """Statistics per group and target ranges from those of all tasks."""
    totals = _group_totals([parts.repartition(SUMMING_TASKS).mapInPandas(_sum_stats, STATS_SCHEMA).toPandas()])
    if not totals:
        return {}, Ranges((0.0,) * N_OUT, (0.0,) * N_OUT)
    lo = np.min([t[1] for t in totals.values()], axis=0)
    hi = np.max([t[2] for t in totals.values()], axis=0)
    targets = Ranges(tuple(lo.tolist()), tuple(hi.tolist()))
    return {g: NormalStats.of(t[0], x_lo[-1], x_span[-1], targets) for g, t in totals.items()}, targets


def _as_model(beta: np.ndarray, version: int) -> LinearForecaster:
    return LinearForecaster(beta[0].copy(), beta[1:].T.copy(), version)


def scaled_loss(stats: NormalStats, beta: np.ndarray) -> float:
    """Weighted mean squared scaled error over samples and outputs, from the statistics alone."""
    if stats.n == 0:
        return float("nan")
    quad = np.einsum("io,ij,jo->", beta, stats.xtx, beta)
    cross = np.einsum("io,io->", beta, stats.xty)
    sse = quad - 2 * cross + stats.yty.sum()
    return float(max(sse, 0.0) / (stats.n * beta.shape[1]))


def persistence_prior(feature_ranges, target_ranges, n_out: int = N_OUT) -> np.ndarray:
    """Coefficients (bias row first) of "repeat the last input price" in scaled units.

    With the last price scaled by the price feature's range and each target
    by its own range, the repeated price is linear in the scaled window:
    ``s_h = a_h * x[3*29 + 2] + b_h``. Shrinking a fit toward these
    coefficients instead of toward zero makes a strongly regularised model
    fall back to the naive forecast rather than to a constant.
    """
    d = N_INPUTS + 1
    prior = np.zeros((d, n_out))
    f_lo, f_hi = float(feature_ranges.lo[2]), float(feature_ranges.hi[2])
    last = 1 + 3 * (N_IN - 1) + 2
    for h in range(n_out):
        t_lo, t_hi = float(target_ranges.lo[h]), float(target_ranges.hi[h])
        span = t_hi - t_lo
        if span == 0:
            continue
        prior[0, h] = (f_lo - t_lo) / span
        prior[last, h] = (f_hi - f_lo) / span
    return prior


def _ridge_toward(stats: NormalStats, prior: np.ndarray, reg: float) -> np.ndarray:
    """argmin ||Y - X b||^2 + reg * ||D (b - prior)||^2 from X'X and X'Y, D being the lengths of X's columns."""
    penalty = np.diag(np.diag(stats.xtx)) * reg
    rhs = stats.xty - stats.xtx @ prior
    return prior + np.linalg.lstsq(stats.xtx + penalty, rhs, rcond=None)[0]


def fit_ridge(
    stats: NormalStats, reg: float = 0.1, version: int = 1, prior: np.ndarray | None = None
) -> LinearForecaster:
    """Closed-form multi-output ridge fit, shrunk toward ``prior`` (zero by default).

    Some regularisation is needed: the asset index repeats in every step and
    the timestamps are evenly spaced, so X'X is rank deficient.
    """
    if prior is None:
        prior = np.zeros(stats.xty.shape)
    return _as_model(_ridge_toward(stats, prior, reg), version)


@dataclass
class RoundLog:
    round: int
    val_loss: float


def fit_in_rounds(
    fit: NormalStats,
    val: NormalStats,
    prior: np.ndarray | None = None,
    max_rounds: int = 100,
    patience: int = 10,
    start_reg: float = 10.0,
    decay: float = 0.6,
    version: int = 1,
) -> tuple[LinearForecaster, list[RoundLog], int]:
    """Rounds along a shrinking-regularisation path, with early stopping.

    Round k solves the ridge problem with strength ``start_reg * decay**(k-1)``
    toward ``prior``, so each round trusts the data a little more than the
    last, and records the validation loss. Training stops after ``patience``
    rounds without a lower validation loss, or after ``max_rounds``; the best
    round's weights are returned. All rounds work on the summed statistics, so
    no round rereads the data.
    """
    if prior is None:
        prior = np.zeros(fit.xty.shape)
    best_beta, best_loss, best_round = prior.copy(), float("inf"), 0
    log: list[RoundLog] = []
    for k in range(1, max_rounds + 1):
        beta = _ridge_toward(fit, prior, start_reg * decay ** (k - 1))
        loss = scaled_loss(val, beta)
        log.append(RoundLog(k, loss))
        if loss < best_loss:
            best_beta, best_loss, best_round = beta, loss, k
        elif k - best_round >= patience:
            break
    return _as_model(best_beta, version), log, best_round
