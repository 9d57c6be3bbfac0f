"""Training and evaluation over the long history.

The clean, split rows are the one large intermediate, and every step reads them
in one of two forms. Fitting and scoring read them as blocks of consecutive
steps and cut samples inside the tasks that use them. What returns or checks
single rows and samples reads each row with its position in its series.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from operator import add

import numpy as np
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewave.functions.parse import instant_is_valid
from pricewave.operators.blocks import block_samples, edge_steps, input_ranges, instant_ms, lay_out_blocks, link_blocks, sample_ranges, typed_in_order
from pricewave.operators.boosted import fit_boosted_on_blocks, score_boosted
from pricewave.operators.clean import clean_history, fitted_index, index_assets_from_counts, typed_rows
from pricewave.operators.forecaster import (
    LinearForecaster,
    apply_scaling,
    fit_in_rounds,
    fit_ridge,
    newest_forecaster,
    persistence_prior,
    series_statistics,
)
from pricewave.operators.joins import lookup_join, stage
from pricewave.operators.metrics import mean_error_of_series, mean_rmse, mean_rmse_of_blocks, mean_rmse_of_series, persistence_forecast
from pricewave.operators.ordering import running_total
from pricewave.operators.scaling import (
    Ranges,
    collect_ranges,
    input_rows_of_samples,
    ranges_frame,
    step_ranges_frame,
    target_ranges,
    target_ranges_frame,
)
from pricewave.operators.windows import cut_samples, hash_split, series_positions, time_split
from pricewave.schemas import FEATURES, N_IN, N_OUT

SAMPLE_KEYS = ["split", "crypto"]


@dataclass
class SplitSeries:
    """The long history, cleaned and split once rows or blocks of it are asked for."""

    history: DataFrame
    split: Callable[[DataFrame], DataFrame]
    index: DataFrame
    n_assets: int

    @cached_property
    def rows(self) -> DataFrame:
        """Clean rows with their asset's crypto_index and their split."""
        # Parsed and split once and read back columnar: whatever orders the rows samples
        # them before shuffling, which would otherwise do all that twice more.
        return stage(self.split(clean_history(self.history, self.index, self.n_assets)), "clean_rows")

    @cached_property
    def positioned(self) -> DataFrame:
        """The rows with their series position and series length."""
        return series_positions(self.rows, SAMPLE_KEYS, n_groups=2 * self.n_assets, reread=True)

    @cached_property
    def blocks(self) -> DataFrame:
        """The series as blocks of consecutive steps, with their asset's crypto_index."""
        # By asset first: its id tells most rows apart when they are sorted.
        keys = ["crypto", "split"]
        # Clean rows are read again if they were written anyway.
        clean = self.rows if "rows" in vars(self) else self.split(typed_in_order(self.history))
        blocks = link_blocks(lay_out_blocks(clean.withColumn("ms", instant_ms()), keys), keys)
        return lookup_join(blocks, self.index.select("crypto", "crypto_index"), "crypto", "inner", self.n_assets)

    @cached_property
    def train_assets(self) -> DataFrame:
        """Per asset with train samples their number ``m`` and each feature's range over their inputs, in one pass."""
        return stage(sample_ranges(self.blocks.where(F.col("split") == "train")), "train_assets")

    @cached_property
    def train_features(self) -> Ranges:
        """Feature ranges over every input step of the train samples."""
        return input_ranges(self.train_assets)


def split_series(history: DataFrame, by: str = "hash", cutoff: str | None = None) -> SplitSeries:
    """Index the long history, to be cleaned and split."""
    if by == "hash":
        split = hash_split
    elif by == "time":
        split = partial(time_split, cutoff=cutoff) if cutoff else time_split
    else:
        raise ValueError("by must be 'hash' or 'time'")
    index, n_assets = fitted_index(history)
    return SplitSeries(history, split, stage(index, "asset_index"), n_assets)


def split_samples(series: SplitSeries, keep_last: bool = False) -> DataFrame:
    """split, crypto, window_idx, x, y for every sample of every (split, asset) series."""
    return cut_samples(series.positioned, SAMPLE_KEYS, keep_last=keep_last)


def split_feature_ranges(series: SplitSeries, split: str) -> Ranges:
    """Feature ranges over every input step of one split's samples."""
    rows = input_rows_of_samples(series.positioned.where(F.col("split") == split))
    return collect_ranges(step_ranges_frame(rows), "feature", FEATURES)


def split_target_ranges(series: SplitSeries, split: str) -> Ranges:
    """Per-position target ranges over one split's samples."""
    return target_ranges(series.positioned.where(F.col("split") == split))


def train_feature_ranges_frame(series: SplitSeries) -> DataFrame:
    """Feature ranges of the train samples as a (feature, lo, hi) table."""
    rows = input_rows_of_samples(series.positioned.where(F.col("split") == "train"))
    return step_ranges_frame(rows)


def train_target_ranges_frame(series: SplitSeries) -> DataFrame:
    """Target ranges of the train samples as a (pos, lo, hi) table."""
    return target_ranges_frame(series.positioned.where(F.col("split") == "train"))


# ------------------------------------------------------------ validation tail


def validation_offsets(series: SplitSeries, fraction: float = 0.2) -> tuple[DataFrame, int, int]:
    """Per train asset, the number of train samples of assets before it in id order.

    Returns that table, its row count and the first held-out position
    floor((1 - fraction) * N) over the N train samples in (crypto, window) order.
    """
    before = running_total(series.train_assets.select("crypto", "m"), [F.col("crypto").asc()], "m", "before")
    before = stage(before, "validation_offsets")
    stats = before.agg(F.sum("m").alias("total"), F.count(F.lit(1)).alias("assets")).first()
    total = int(stats["total"] or 0)
    threshold = math.floor((1.0 - fraction) * total)
    return before.select("crypto", "before"), int(stats["assets"]), threshold


def train_rows_with_tail(series: SplitSeries, fraction: float = 0.2) -> tuple[DataFrame, Column]:
    """Train rows, and whether the sample that starts at a row is among the last ``fraction``."""
    train = series.positioned.where(F.col("split") == "train")
    before, n, threshold = validation_offsets(series, fraction)
    rows = lookup_join(train, before, "crypto", "inner", n)
    return rows, (F.col("before") + F.col("pos")) >= F.lit(threshold)


# ------------------------------------------------------------ model state


@dataclass
class TrainedState:
    model: LinearForecaster
    feature_ranges: Ranges
    target_ranges: Ranges


def save_forecaster(spark: SparkSession, state: TrainedState, index: DataFrame, path: str) -> None:
    """Write the weights, the asset index and the scaling ranges together under one folder."""
    state.model.to_frame(spark).coalesce(1).write.mode("errorifexists").parquet(f"{path}/weights")
    index.select("crypto", "n_rows", "crypto_index").write.mode("errorifexists").parquet(f"{path}/asset_index")
    ranges = ranges_frame(spark, state.feature_ranges, "feature").unionByName(
        ranges_frame(spark, state.target_ranges, "target")
    )
    ranges.coalesce(1).write.mode("errorifexists").parquet(f"{path}/ranges")


def load_forecaster(spark: SparkSession, path: str) -> tuple[TrainedState, DataFrame]:
    """Reload a saved forecaster: its state and its asset index."""
    model = newest_forecaster(spark.read.parquet(f"{path}/weights"))
    ranges = spark.read.parquet(f"{path}/ranges").collect()
    feats = sorted((r for r in ranges if r["kind"] == "feature"), key=lambda r: r["pos"])
    targs = sorted((r for r in ranges if r["kind"] == "target"), key=lambda r: r["pos"])
    state = TrainedState(
        model,
        Ranges(tuple(r["lo"] for r in feats), tuple(r["hi"] for r in feats)),
        Ranges(tuple(r["lo"] for r in targs), tuple(r["hi"] for r in targs)),
    )
    return state, spark.read.parquet(f"{path}/asset_index")


def train_ranges(series: SplitSeries) -> tuple[Ranges, Ranges]:
    """Feature and target ranges of the train samples, as saved with a trained model."""
    return split_feature_ranges(series, "train"), split_target_ranges(series, "train")


def fit_on_train(series: SplitSeries, reg: float = 0.1, version: int = 1) -> TrainedState:
    """Closed-form ridge fit on every train sample, scaled with train ranges and
    shrunk toward repeating the last input price."""
    return fit_on_blocks(series.blocks.where(F.col("split") == "train"), series.train_features, reg, version)


def fit_on_blocks(blocks: DataFrame, feat: Ranges, reg: float = 0.1, version: int = 1) -> TrainedState:
    """``fit_on_train`` on every sample of the given blocks."""
    stats, targ = series_statistics(blocks, feature_ranges=feat)
    if "false" not in stats:
        raise ValueError("no train samples to fit")
    return TrainedState(fit_ridge(stats["false"], reg, version, persistence_prior(feat, targ)), feat, targ)


def train_blocks_with_tail(series: SplitSeries, fraction: float = 0.2) -> tuple[DataFrame, Column]:
    """Train blocks, and from which of a block's samples on they are among the last ``fraction``."""
    before, n, threshold = validation_offsets(series, fraction)
    blocks = lookup_join(series.blocks.where(F.col("split") == "train"), before, "crypto", "inner", n)
    return blocks, F.lit(threshold) - F.col("before") - F.col("start")


def fit_with_validation(
    series: SplitSeries, max_rounds: int = 100, patience: int = 10, version: int = 1
) -> tuple[TrainedState, list, int]:
    """Rounds of refinement on non-held-out train samples, judged on the validation tail.

    One pass over the samples gives their target ranges and all that the
    rounds need to know of them.
    """
    feat = series.train_features
    stats, targ = series_statistics(*train_blocks_with_tail(series), feature_ranges=feat)
    if "false" not in stats or "true" not in stats:
        raise ValueError("both fitted and validation samples are needed")
    prior = persistence_prior(feat, targ)
    model, log, best = fit_in_rounds(stats["false"], stats["true"], prior, max_rounds, patience, version=version)
    return TrainedState(model, feat, targ), log, best


def score(samples: DataFrame, state: TrainedState) -> DataFrame:
    """Add yhat in price units: scale with training ranges, predict, unscale per horizon."""
    yhat = state.model.score("x", state.feature_ranges, state.target_ranges.lo, state.target_ranges.hi)
    return samples.withColumn("yhat", yhat)


def evaluate(series: SplitSeries, state: TrainedState) -> DataFrame:
    """n_samples and mean per-sample RMSE, in price units, per split."""
    predict = state.model.predictor(state.feature_ranges, state.target_ranges.lo, state.target_ranges.hi)
    return mean_rmse_of_blocks(series.blocks, predict)


# ------------------------------------------------------------ backtest


def backtest(history: DataFrame, *cutoffs: str) -> DataFrame:
    """Per cutoff and asset, the 30 prices after it with the forecast of a model trained only on rows before it.

    Returns cutoff, crypto, y, yhat and naive (the last price before the
    cutoff, repeated). Assets with fewer than 30 clean rows on either side are
    left out; yhat is null if no asset has enough rows for a training sample.
    The rows are parsed once, and those between two cutoffs are sorted once.
    """
    cutoffs = sorted(set(cutoffs))
    bounds = [F.unix_seconds(F.lit(f"{cutoff}T00:00:00Z").cast("timestamp")) for cutoff in cutoffs]
    # Valid dates are in order as text.
    dated = history.where(F.col("crypto").isNotNull() & instant_is_valid("date"))
    before = [F.count_if(F.col("date") < f"{cutoff}T00:00:00.000Z").alias(f"before_{i}") for i, cutoff in enumerate(cutoffs)]
    counts = stage(dated.groupBy("crypto").agg(*before), "asset_counts")
    passed = reduce(add, [(F.col("timestamp") >= bound).cast("int") for bound in bounds])
    typed = stage(typed_rows(history).select("crypto", "priceUsd", "timestamp", instant_ms().alias("ms"), passed.alias("era")), "clean_rows")
    eras = [lay_out_blocks(typed.where(F.col("era") == era), ["crypto"], era) for era in range(len(cutoffs) + 1)]
    scored = []
    for i, cutoff in enumerate(cutoffs):
        # Index, scaling and fit see nothing but the rows before the cutoff.
        known = counts.where(F.col(f"before_{i}") > 0).select("crypto", F.col(f"before_{i}").alias("n_rows"))
        index = stage(index_assets_from_counts(known), "asset_index").select("crypto", "crypto_index")
        past = reduce(DataFrame.unionByName, eras[: i + 1])
        blocks = lookup_join(link_blocks(past, ["crypto"]), index, "crypto", "inner", index.count())
        step = F.zip_with("timestamps", "prices", lambda t, p: F.array("crypto_index", t, p.cast("double")))
        windows = edge_steps(past, N_IN, newest=True).join(index, "crypto").select("crypto", step.alias("x"))
        following = edge_steps(reduce(DataFrame.unionByName, eras[i + 1 :]), N_OUT, newest=False)
        pairs = windows.join(following.select("crypto", F.col("prices").cast("array<double>").alias("y")), "crypto")
        assets = stage(sample_ranges(blocks), "train_assets")
        if assets.isEmpty():
            forecast = pairs.withColumn("yhat", F.lit(None).cast("array<double>"))
        else:
            forecast = score(pairs, fit_on_blocks(blocks, input_ranges(assets)))
        naive = persistence_forecast("x", N_OUT).alias("naive")
        scored.append(stage(forecast.select(F.lit(cutoff).cast("date").alias("cutoff"), "crypto", "y", "yhat", naive), "backtest"))
    return reduce(DataFrame.unionByName, scored)


# ------------------------------------------------------------ candidates


@dataclass
class Candidate:
    """A trained forecaster: how it scores samples and how it is saved."""

    name: str
    score: Callable[[DataFrame], DataFrame]
    save: Callable[[str], None]


def train_candidates(series: SplitSeries) -> list[Candidate]:
    """A linear and a nonlinear forecaster, trained on the train samples with the validation tail held out."""
    spark = series.index.sparkSession
    state, _log, _best = fit_with_validation(series)
    trees = fit_boosted_on_blocks(*train_blocks_with_tail(series))

    def save_trees(path: str) -> None:
        trees.write().save(f"{path}/trees")
        # The trees need neither the index nor the ranges, but whoever reads the folder finds them either way.
        save_forecaster(spark, state, series.index, path)

    return [
        Candidate("linear", partial(score, state=state), partial(save_forecaster, spark, state, series.index)),
        Candidate("nonlinear", partial(score_boosted, model=trees, keys=[*SAMPLE_KEYS, "window_idx"]), save_trees),
    ]


def load_candidate(spark: SparkSession, name: str, path: str) -> Callable[[DataFrame], DataFrame]:
    """The scoring function of a saved candidate."""
    if name == "linear":
        return partial(score, state=load_forecaster(spark, path)[0])
    trees = GBTRegressionModel.load(f"{path}/trees")
    return partial(score_boosted, model=trees, keys=[*SAMPLE_KEYS, "window_idx"])


def compare_candidates(series: SplitSeries, candidates: list[Candidate]) -> list[tuple[str, int, float, float, bool]]:
    """Each candidate's name, test samples, mean RMSE, that of repeating the last price, and whether it is the choice.

    The choice has the lowest RMSE and beats repeating the last price; the
    first candidate wins a tie, and there may be no choice.
    """
    test = block_samples(series.blocks.where(F.col("split") == "test"), SAMPLE_KEYS)
    naive = mean_rmse(test.withColumn("yhat", persistence_forecast("x", N_OUT)), "split").first()
    if naive is None:
        return []
    errors = [mean_rmse(c.score(test), "split").first()["mean_rmse"] for c in candidates]
    best = errors.index(min(errors)) if min(errors) < naive["mean_rmse"] else None
    return [
        (c.name, naive["n_samples"], error, naive["mean_rmse"], i == best)
        for i, (c, error) in enumerate(zip(candidates, errors))
    ]


# --------------------------------------------- per-split refitted scaling


def split_refit_scores(series: SplitSeries, model: LinearForecaster, splits: list[str] | None = None) -> DataFrame:
    """Scores with scaling refitted on each split, as the classic evaluation computes them.

    Inputs are scaled with ranges refitted on each split's own samples and
    outputs unscaled with the test split's target ranges, for both splits.
    """
    splits = splits or ["train", "test"]
    test_targets = split_target_ranges(series, "test")
    parts = []
    for s in splits:
        feat = split_feature_ranges(series, s)
        samples = cut_samples(series.positioned.where(F.col("split") == s), SAMPLE_KEYS)
        parts.append(
            samples.withColumn("yhat", model.score("x", feat, test_targets.lo, test_targets.hi))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def evaluate_refit(series: SplitSeries, model: LinearForecaster) -> DataFrame:
    """n_samples and mean per-sample RMSE per split, with scaling as in ``split_refit_scores``."""
    targets = split_target_ranges(series, "test")
    parts = []
    for split in ("train", "test"):
        predict = model.predictor(split_feature_ranges(series, split), targets.lo, targets.hi)
        parts.append(mean_rmse_of_series(series.positioned.where(F.col("split") == split), SAMPLE_KEYS, predict))
    return parts[0].unionByName(parts[1])


def scaled_mse_of(series: SplitSeries, model: LinearForecaster) -> DataFrame:
    """Mean squared scaled error of a model on train samples, split by the validation tail."""
    feat, targ = train_ranges(series)
    rows, is_val = train_rows_with_tail(series)
    predict, lo, hi = model.predictor(feat), np.array(targ.lo), np.array(targ.hi)

    def error(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.mean((predict(x) - apply_scaling(y, lo, hi - lo)) ** 2, axis=1)

    found = mean_error_of_series(rows, SAMPLE_KEYS, is_val, error)
    return found.select(F.col("grp").cast("boolean").alias("is_val"), "n", F.col("error").alias("mse"))
