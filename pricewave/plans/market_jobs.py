"""Runnable jobs over a folder of market tables.

Every function takes a SparkSession and the folder holding the tables
(price_history, recent_prices, history_responses, snapshot_log,
forecaster_weights, published_reports, each ``<name>.parquet``) and returns a DataFrame. Jobs
that publish tables or models write them into a fresh run folder under the
session's shared checkpoint folder and return what they wrote, read back.

Jobs over the split long history take an optional ``series``. Prepare it once
with ``training.split_series`` and pass it to several jobs, or each prepares its own.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewave.config import published_dir, run_dir
from pricewave.operators import clean as C
from pricewave.operators import daily as D
from pricewave.operators import metrics as M
from pricewave.operators import report as R
from pricewave.operators.correlation import daily_returns, most_correlated
from pricewave.operators.forecaster import newest_forecaster
from pricewave.operators.joins import lookup_join, stage
from pricewave.operators.ordering import number_rows
from pricewave.operators.track_record import (
    add_ranges,
    due_forecasts,
    followed_forecasts,
    picks_return,
    track_record,
    usual_misses,
)
from pricewave.operators.windows import (
    cut_samples,
    hash_split,
    input_windows as cut_input_windows,
    serving_windows,
    series_positions as number_series,
)
from pricewave.plans import ingest, serving, training
from pricewave.plans.training import SplitSeries
from pricewave.sources import feed, snapshots
from pricewave.sources import sinks
from pricewave.sources.published import RETAIN_SECONDS, publish, read_parts
from pricewave.sources.tables import read_table
from pricewave.schemas import N_IN, N_OUT, PRICE_ROWS


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _weights_model(spark, tables_dir):
    return newest_forecaster(_t(spark, tables_dir, "forecaster_weights"))


# ------------------------------------------------------------------ feed


def asset_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset ids of the newest market listing, in feed order."""
    return snapshots.asset_catalog(_t(spark, tables_dir, "snapshot_log"))


def limit_assets(spark: SparkSession, tables_dir: str, n: int = feed.MAX_ASSETS) -> DataFrame:
    """The first ``n`` listed assets of the history requests."""
    return feed.limit_assets(_t(spark, tables_dir, "history_responses"), n)


def resolve_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standing response per asset after the single rate-limit retry."""
    return feed.resolve_retries(_t(spark, tables_dir, "history_responses"))


def drop_failed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which assets' standing responses are usable, with the failure reason."""
    return feed.response_status(_t(spark, tables_dir, "history_responses"))


def drop_failed_responses_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable responses listed before the first failure."""
    usable = feed.usable_responses(_t(spark, tables_dir, "history_responses"), "stop")
    return usable.select("asset_pos", "crypto")


def flatten_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of every usable response as price rows, unbounded."""
    return feed.flatten_history(_t(spark, tables_dir, "history_responses"))


def infer_feed_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field names and JSON kinds of the feed entries, with counts."""
    return feed.infer_feed_schema(_t(spark, tables_dir, "history_responses"))


def refresh_recent_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the 31-day table from the responses, skipping failed assets."""
    responses = _t(spark, tables_dir, "history_responses")
    return ingest.refresh_history(responses, published_dir(spark, "recent_prices"), "skip")


def refresh_recent_history_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the 31-day table, ending at the first failed asset."""
    responses = _t(spark, tables_dir, "history_responses")
    return ingest.refresh_history(responses, published_dir(spark, "recent_prices"), "stop")


# ----------------------------------------------------------- price tables


def lookback_long(spark: SparkSession, tables_dir: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """The last 3,650 days of the long history before ``as_of``."""
    return C.lookback(_t(spark, tables_dir, "price_history"), as_of, days=3650)


def lookback_recent(spark: SparkSession, tables_dir: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """The last 31 days of the long history before ``as_of``."""
    return C.lookback(_t(spark, tables_dir, "price_history"), as_of, days=31)


def history_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """31-day rows cleaning drops, with reasons; written beside the clean table."""
    recent = _t(spark, tables_dir, "recent_prices")
    out = run_dir(spark, "history_rejects")
    C.typed_rows(recent).write.mode("errorifexists").parquet(f"{out}/clean")
    C.rejected_rows(recent).write.mode("errorifexists").parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/rejects")


def merge_recent_into_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long history with the 31-day table upserted by (crypto, date), written and read back."""
    place = f"{run_dir(spark, 'merge_recent_into_history')}/prices"
    sinks.write_history(_t(spark, tables_dir, "price_history"), place)
    return sinks.merge_into_history(_t(spark, tables_dir, "recent_prices"), place)


def index_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset codes of the 31-day table by descending row count."""
    return C.index_assets(_t(spark, tables_dir, "recent_prices"))


def clean_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, indexed clean rows of the 31-day table."""
    return C.clean_history(_t(spark, tables_dir, "recent_prices"))


def describe_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the cleaned 31-day table."""
    return C.describe_history(C.clean_history(_t(spark, tables_dir, "recent_prices")))


def distinct_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct assets with clean rows in the long history."""
    return C.distinct_assets(C.typed_rows(_t(spark, tables_dir, "price_history")))


def approx_distinct_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of the distinct assets of the long history."""
    return C.approx_distinct_assets(_t(spark, tables_dir, "price_history"))


def sort_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean 31-day rows numbered in (crypto, date, price) order."""
    typed = C.typed_rows(_t(spark, tables_dir, "recent_prices")).select("crypto", "date", "priceUsd")
    numbered = number_rows(typed, ["crypto", "date", "priceUsd"])
    return numbered.select("pos", "crypto", "date", "priceUsd")


def series_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-asset series of the clean long history with position and length."""
    typed = stage(C.typed_rows(_t(spark, tables_dir, "price_history")).select("crypto", "date", "priceUsd"), "typed")
    numbered = number_series(typed)
    return numbered.select(
        "crypto", "date", "priceUsd", F.col("pos").cast("int").alias("pos"), F.col("n").cast("int").alias("n")
    )


def price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min and max clean price of the 31-day table."""
    return C.price_range(C.typed_rows(_t(spark, tables_dir, "recent_prices")))


def require_history(spark: SparkSession, tables_dir: str, min_rows: int = N_IN) -> DataFrame:
    """Assets of the 31-day table with at least ``min_rows`` clean rows."""
    return C.require_history(C.typed_rows(_t(spark, tables_dir, "recent_prices")), min_rows)


def sample_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows and unsplit sample counts per asset of the long history."""
    return C.sample_counts(C.typed_rows(_t(spark, tables_dir, "price_history")))


def split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean long-history row with its hash split."""
    typed = C.typed_rows(_t(spark, tables_dir, "price_history"))
    return hash_split(typed).select("crypto", "date", "priceUsd", "split")


def daily_price_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One close per asset and calendar day of the long history, gaps carried forward."""
    return D.daily_closes(C.typed_rows(_t(spark, tables_dir, "price_history")))


def asset_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volatility, total return and deepest fall from a peak of every asset of the long history."""
    return D.risk_profile(daily_price_series(spark, tables_dir))


def correlated_assets(spark: SparkSession, tables_dir: str, k: int = 5, min_days: int = 365) -> DataFrame:
    """The ``k`` assets whose daily returns moved most like each asset's own."""
    returns = stage(daily_returns(daily_price_series(spark, tables_dir)), "daily_returns")
    return most_correlated(returns, k, min_days)


def history_backfill_requests(
    spark: SparkSession, tables_dir: str, as_of: str = C.DEFAULT_AS_OF, days: int = 3650
) -> DataFrame:
    """The feed requests that would fill the gaps of the long history."""
    return D.missing_days(_t(spark, tables_dir, "price_history"), as_of, days)


def fill_history_from_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing days of the long history taken from published live prices, which saves requests to the feed.

    The extended history and the requests that remain are written as well.
    """
    history, out = _t(spark, tables_dir, "price_history"), run_dir(spark, "fill_history_from_reports")
    filled = stage(D.days_from_reports(history, _t(spark, tables_dir, "published_reports")), "filled_days")
    sinks.write_history(history.unionByName(filled), f"{out}/prices")
    D.missing_days(read_parts(spark, f"{out}/prices", PRICE_ROWS)).write.parquet(f"{out}/requests")
    return filled


# ------------------------------------------------------------ windows


def _indexed_positions(rows: DataFrame, group_cols=None) -> DataFrame:
    index, n = C.fitted_index(rows)
    clean = stage(C.clean_history(rows, index, n), "clean_rows")
    return number_series(clean, group_cols, n_groups=n * (2 if group_cols else 1))


def input_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding 30-step input windows of every 31-day series."""
    positioned = _indexed_positions(_t(spark, tables_dir, "recent_prices"))
    return cut_input_windows(positioned, ["crypto"], N_IN)


def training_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unsplit 30-in, 30-out samples of the long history, last complete one left out."""
    positioned = _indexed_positions(_t(spark, tables_dir, "price_history"))
    return cut_samples(positioned, ["crypto"], N_IN, N_OUT, keep_last=False)


def training_samples_keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unsplit samples of the long history including each series' last complete one."""
    positioned = _indexed_positions(_t(spark, tables_dir, "price_history"))
    return cut_samples(positioned, ["crypto"], N_IN, N_OUT, keep_last=True)


def split_training_samples(spark: SparkSession, tables_dir: str, series: SplitSeries | None = None) -> DataFrame:
    """Train and test samples cut after the hash split."""
    return training.split_samples(series or training.split_series(_t(spark, tables_dir, "price_history")))


def time_split_samples(spark: SparkSession, tables_dir: str, cutoff: str | None = None) -> DataFrame:
    """Train and test samples split by a date cutoff."""
    series = training.split_series(_t(spark, tables_dir, "price_history"), by="time", cutoff=cutoff)
    return training.split_samples(series)


def validation_tail(spark: SparkSession, tables_dir: str, series: SplitSeries | None = None) -> DataFrame:
    """Train samples flagged is_val for the last 20% in (crypto, window) order."""
    series = series or training.split_series(_t(spark, tables_dir, "price_history"))
    keys = series.positioned.where(
        (F.col("split") == "train") & (F.col("pos") <= F.col("n") - F.lit(N_IN + N_OUT + 1))
    ).select("crypto", F.col("pos").cast("int").alias("window_idx"))
    before, n, threshold = training.validation_offsets(series)
    flagged = lookup_join(keys, before, "crypto", "inner", n)
    return flagged.select(
        "crypto", "window_idx", ((F.col("before") + F.col("window_idx")) >= F.lit(threshold)).alias("is_val")
    )


def latest_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each asset's last 30 clean steps of the 31-day table."""
    return serving_windows(C.clean_history(_t(spark, tables_dir, "recent_prices")))


def feature_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature min and max over the serving windows of the 31-day table."""
    inputs = serving.serving_inputs(_t(spark, tables_dir, "recent_prices"))
    return serving.feature_ranges_frame(inputs)


def scale_latest_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving windows scaled to the unit range feature by feature."""
    inputs = serving.serving_inputs(_t(spark, tables_dir, "recent_prices"))
    return serving.scaled_latest_windows(inputs)


def train_feature_ranges(spark: SparkSession, tables_dir: str, series: SplitSeries | None = None) -> DataFrame:
    """Feature min and max over the inputs of all train samples of the long history."""
    series = series or training.split_series(_t(spark, tables_dir, "price_history"))
    return training.train_feature_ranges_frame(series)


def target_ranges(spark: SparkSession, tables_dir: str, series: SplitSeries | None = None) -> DataFrame:
    """Min and max of each target position over all train samples of the long history."""
    series = series or training.split_series(_t(spark, tables_dir, "price_history"))
    return training.train_target_ranges_frame(series)


# ------------------------------------------------------------ forecasting


def forecast_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30 forecasts per asset with a full 31-day window, from the newest saved model."""
    forecasts, _ = serving.forecast_assets(_t(spark, tables_dir, "recent_prices"), _weights_model(spark, tables_dir))
    return forecasts.select("crypto", "yhat", "day_1", "days_3", "week_1", "month_1")


def attach_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every asset with clean 31-day rows and its own four horizon forecasts, by key."""
    recent = _t(spark, tables_dir, "recent_prices")
    forecasts, inputs = serving.forecast_assets(recent, _weights_model(spark, tables_dir))
    assets = inputs.clean.select("crypto").distinct()
    return R.attach_forecasts(assets, forecasts, inputs.n_assets)


def forecast_with_training_ranges(spark: SparkSession, tables_dir: str, series: SplitSeries | None = None) -> DataFrame:
    """Serving forecasts scaled with the ranges of the long history's train samples."""
    series = series or training.split_series(_t(spark, tables_dir, "price_history"))
    feat, targ = training.train_ranges(series)
    forecasts, _ = serving.forecast_assets(
        _t(spark, tables_dir, "recent_prices"), _weights_model(spark, tables_dir), feat, targ
    )
    return forecasts.select("crypto", "yhat")


def persist_forecaster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the newest model with its index and ranges, reload, and score the serving windows."""
    recent = _t(spark, tables_dir, "recent_prices")
    model = _weights_model(spark, tables_dir)
    inputs = serving.serving_inputs(recent)
    price = training.Ranges(
        tuple([inputs.price_lo] * model.n_out), tuple([inputs.price_hi] * model.n_out)
    )
    path = f"{run_dir(spark, 'persist_forecaster')}/model"
    training.save_forecaster(spark, training.TrainedState(model, inputs.feature_ranges, price), inputs.index, path)
    state, index = training.load_forecaster(spark, path)
    forecasts, _ = serving.forecast_assets(
        recent, state.model, state.feature_ranges, state.target_ranges, index, inputs.n_assets
    )
    return forecasts.select("crypto", "yhat")


def _report(spark, tables_dir, mode="add", keep_pos=False, recent=None, model=None) -> DataFrame:
    recent = recent if recent is not None else _t(spark, tables_dir, "recent_prices")
    model = model or _weights_model(spark, tables_dir)
    return serving.snapshot_report(recent, _t(spark, tables_dir, "snapshot_log"), model, mode, keep_pos)


def forecast_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest snapshot with live price plus 1, 3, 7 and 30-day forecasts."""
    return _report(spark, tables_dir)


def forecast_report_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest snapshot with the forecast price levels themselves."""
    return _report(spark, tables_dir, mode="level")


def enrich_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest snapshot left-joined to the four horizon forecasts."""
    forecasts, inputs = serving.forecast_assets(
        _t(spark, tables_dir, "recent_prices"), _weights_model(spark, tables_dir)
    )
    latest = snapshots.latest_snapshot(_t(spark, tables_dir, "snapshot_log"))
    return R.enrich_snapshot(latest, forecasts, inputs.n_assets)


def write_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report written as CSV and read back with declared types."""
    report = _report(spark, tables_dir)
    path = sinks.publish_report(report, published_dir(spark, "forecast_report"))
    return sinks.read_report_csv(spark, path)


def top_ranked(spark: SparkSession, tables_dir: str, max_rank: int = 20) -> DataFrame:
    """Report rows ranked ``max_rank`` or better."""
    return R.top_ranked(_report(spark, tables_dir), max_rank)


def select_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report unpivoted to one value per asset and chart metric."""
    return R.select_metric(_report(spark, tables_dir))


def metric_by_symbol(spark: SparkSession, tables_dir: str, metric: str = "priceUsd") -> DataFrame:
    """Total of one metric per symbol over the top-20 report rows."""
    return R.metric_by_symbol(_report(spark, tables_dir), metric)


def dashboard_symbol_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, totals of the seven chart metrics over ranks 1 to 20."""
    return R.symbol_totals(_report(spark, tables_dir))


def report_page(spark: SparkSession, tables_dir: str, page: int = 0) -> DataFrame:
    """One page of twelve report rows in feed order."""
    return R.report_page(_report(spark, tables_dir, keep_pos=True), page, 12)


def daily_refresh_and_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the 31-day table from the responses, then write and return the report."""
    responses = _t(spark, tables_dir, "history_responses")
    recent = ingest.refresh_history(responses, published_dir(spark, "recent_prices"), "skip")
    report = stage(_report(spark, tables_dir, recent=recent), "daily_report")
    sinks.publish_report(report, published_dir(spark, "forecast_report"))
    return report


def forecast_track_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of every published forecast that came due, per asset and horizon; the scored forecasts are written."""
    return track_record(stage(due_forecasts(_t(spark, tables_dir, "published_reports")), "scored_forecasts"))


def forecast_picks_return(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Whether following the forecasts would have paid: returns of each report's ``k`` best picks and of all its assets."""
    return picks_return(followed_forecasts(_t(spark, tables_dir, "published_reports")), k)


def forecast_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's price levels with the ranges in which the prices should end up, judged by past misses."""
    misses = usual_misses(due_forecasts(_t(spark, tables_dir, "published_reports")))
    return add_ranges(forecast_report_level(spark, tables_dir), misses)


def report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published reports plus one for every usable partition-0 message without a report yet.

    Reports made here are appended to a lasting table that belongs to the tables
    folder; a rerun adds only what is missing. The published reports are read
    where they lie, so rows added to them later are there at once, and a report
    published under the same offset and time takes the place of one made here.
    """
    folder = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    place = published_dir(spark, f"report_history/{folder}")
    reports = _t(spark, tables_dir, "published_reports")
    known = reports.select("snapshot_offset", "snapshot_at").distinct()
    made = sinks.report_table(spark, place)
    log = _t(spark, tables_dir, "snapshot_log").where("partition = 0")
    taken = known.union(made.select("snapshot_offset", "snapshot_at").distinct())
    named = (F.col("offset") == F.col("snapshot_offset")) & (F.col("timestamp") == F.col("snapshot_at"))
    missing = log.join(taken, named, "left_anti")
    if not snapshots.usable_messages(missing).isEmpty():
        recent = _t(spark, tables_dir, "recent_prices")
        made = sinks.append_reports(place, serving.dated_reports(recent, missing, _weights_model(spark, tables_dir)))
    return reports.unionByName(made.join(known, ["snapshot_offset", "snapshot_at"], "left_anti"))


def full_market_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the recent prices, merge them into the long history, retrain, and publish the newest report.

    Each step reads what the one before it published. A step without rows
    leaves the version published earlier in place.
    """
    recent = refresh_recent_history(spark, tables_dir)
    place = published_dir(spark, "price_history")
    sinks.write_history(sinks.merge_recent(_t(spark, tables_dir, "price_history"), recent, recent.count()), place)
    series = training.split_series(read_parts(spark, place, PRICE_ROWS))
    state, _log, _best = training.fit_with_validation(series)
    save = partial(training.save_forecaster, spark, state, series.index)
    saved = publish(spark, published_dir(spark, "forecaster"), save, retain_seconds=RETAIN_SECONDS)
    loaded, _ = training.load_forecaster(spark, saved)
    report = stage(_report(spark, tables_dir, recent=recent, model=loaded.model), "cycle_report")
    if not report.isEmpty():
        sinks.publish_report(report, published_dir(spark, "forecast_report"))
    return report


# ------------------------------------------------------------ training


def _train_and_save(spark: SparkSession, series: SplitSeries, job: str):
    state, _log, _best = training.fit_with_validation(series)
    path = f"{run_dir(spark, job)}/model"
    training.save_forecaster(spark, state, series.index, path)
    loaded, _ = training.load_forecaster(spark, path)
    return loaded


def train_forecaster(spark: SparkSession, tables_dir: str, series: SplitSeries | None = None) -> DataFrame:
    """Train on the long history, save, reload, and report mean RMSE per split."""
    series = series or training.split_series(_t(spark, tables_dir, "price_history"))
    return training.evaluate(series, _train_and_save(spark, series, "train_forecaster"))


def weekly_refresh_and_retrain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the 3,650-day table, retrain on it and report mean RMSE per split."""
    long = ingest.refresh_long_history(_t(spark, tables_dir, "price_history"), published_dir(spark, "price_history"))
    series = training.split_series(long)
    return training.evaluate(series, _train_and_save(spark, series, "weekly_refresh_and_retrain"))


def retrain_and_forecast(spark: SparkSession, tables_dir: str, series: SplitSeries | None = None) -> DataFrame:
    """Retrain on the long history, then report the newest snapshot with the new model."""
    series = series or training.split_series(_t(spark, tables_dir, "price_history"))
    loaded = _train_and_save(spark, series, "retrain_and_forecast")
    return _report(spark, tables_dir, model=loaded.model)


def fit_forecaster(spark: SparkSession, tables_dir: str, series: SplitSeries | None = None) -> DataFrame:
    """Fit one ridge model on train samples, save and reload it, and score the test samples."""
    series = series or training.split_series(_t(spark, tables_dir, "price_history"))
    test = cut_samples(series.positioned.where(F.col("split") == "test"), training.SAMPLE_KEYS)
    state = training.fit_on_train(series)
    path = f"{run_dir(spark, 'fit_forecaster')}/model"
    training.save_forecaster(spark, state, series.index, path)
    loaded, _ = training.load_forecaster(spark, path)
    return training.score(test, loaded).select("crypto", "window_idx", "yhat")


def fit_with_validation(spark: SparkSession, tables_dir: str, series: SplitSeries | None = None) -> DataFrame:
    """Validation loss per round of early-stopped training; the best round is saved."""
    series = series or training.split_series(_t(spark, tables_dir, "price_history"))
    state, log, best = training.fit_with_validation(series)
    training.save_forecaster(spark, state, series.index, f"{run_dir(spark, 'fit_with_validation')}/model")
    rows = [(r.round, float(r.val_loss), r.round == best) for r in log]
    return spark.createDataFrame(rows, "round int, val_loss double, is_best boolean")


def walk_forward_backtest(
    spark: SparkSession, tables_dir: str, cutoffs: tuple[str, ...] = ("2023-12-01", "2024-12-01", "2025-12-01")
) -> DataFrame:
    """Error of forecasters retrained as of past dates on the prices that followed, beside repeating the last price."""
    return training.backtest(_t(spark, tables_dir, "price_history"), *cutoffs).groupBy("cutoff").agg(
        F.count(F.lit(1)).alias("n_assets"),
        F.avg(M.sample_rmse("y", "yhat")).alias("model_rmse"),
        F.avg(M.sample_rmse("y", "naive")).alias("naive_rmse"),
    )


def choose_forecaster(spark: SparkSession, tables_dir: str, cutoff: str | None = None) -> DataFrame:
    """Compare a linear and a nonlinear forecaster on the samples after ``cutoff`` and publish the better one.

    Nothing is published unless it beats repeating the last price. The fixed
    place holds a folder per candidate name, of which the last one published counts.
    """
    series = training.split_series(_t(spark, tables_dir, "price_history"), by="time", cutoff=cutoff)
    rows = []
    if not series.train_assets.isEmpty():
        candidates = training.train_candidates(series)
        rows = training.compare_candidates(series, candidates)
        for candidate, row in zip(candidates, rows):
            if row[-1]:
                token = f"{candidate.name}-{uuid.uuid4().hex}"
                publish(spark, published_dir(spark, "chosen_forecaster"), candidate.save, token, RETAIN_SECONDS)
    return spark.createDataFrame(
        rows, "candidate string, n_samples bigint, model_rmse double, naive_rmse double, chosen boolean"
    )


def _split_refit_scores(spark, tables_dir, splits, series=None):
    series = series or training.split_series(_t(spark, tables_dir, "price_history"))
    return training.split_refit_scores(series, _weights_model(spark, tables_dir), splits)


def score_samples(spark: SparkSession, tables_dir: str, series: SplitSeries | None = None) -> DataFrame:
    """Test samples scored by the newest saved model, in price units."""
    return _split_refit_scores(spark, tables_dir, ["test"], series).select("crypto", "window_idx", "y", "yhat")


def window_rmse(spark: SparkSession, tables_dir: str, series: SplitSeries | None = None) -> DataFrame:
    """RMSE of each scored test sample."""
    return M.window_rmse(_split_refit_scores(spark, tables_dir, ["test"], series))


def residuals_long(spark: SparkSession, tables_dir: str, series: SplitSeries | None = None) -> DataFrame:
    """Scored test samples flattened to one actual and predicted value per row."""
    return M.residuals_long(_split_refit_scores(spark, tables_dir, ["test"], series))


def forecast_accuracy_by_horizon(spark: SparkSession, tables_dir: str, series: SplitSeries | None = None) -> DataFrame:
    """Per-horizon error of the newest saved model on test samples, next to the persistence bar."""
    return M.accuracy_by_horizon(_split_refit_scores(spark, tables_dir, ["test"], series))


def evaluate_forecaster(spark: SparkSession, tables_dir: str, series: SplitSeries | None = None) -> DataFrame:
    """Mean per-sample RMSE of the newest saved model per split."""
    series = series or training.split_series(_t(spark, tables_dir, "price_history"))
    return training.evaluate_refit(series, _weights_model(spark, tables_dir))


def scaled_mse(spark: SparkSession, tables_dir: str, series: SplitSeries | None = None) -> DataFrame:
    """Scaled training and validation loss of the newest saved model."""
    series = series or training.split_series(_t(spark, tables_dir, "price_history"))
    return training.scaled_mse_of(series, _weights_model(spark, tables_dir))


def persistence_baseline_rmse(spark: SparkSession, tables_dir: str, series: SplitSeries | None = None) -> DataFrame:
    """Mean per-sample RMSE of repeating the last input price, per split."""
    samples = training.split_samples(series or training.split_series(_t(spark, tables_dir, "price_history")))
    return M.mean_rmse(samples.withColumn("yhat", M.persistence_forecast("x", N_OUT)), "split")


# ------------------------------------------------------------ snapshots


def valid_snapshot_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable snapshot messages, unchanged; the unusable ones are quarantined beside them."""
    log = _t(spark, tables_dir, "snapshot_log")
    snapshots.unusable_messages(log).write.mode("errorifexists").parquet(
        f"{run_dir(spark, 'valid_snapshot_messages')}/quarantine"
    )
    return snapshots.usable_messages(log)


def decode_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable message decoded to one row per listed asset."""
    return snapshots.decode_snapshots(_t(spark, tables_dir, "snapshot_log"))


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest usable snapshot of partition 0, one row per asset."""
    return snapshots.latest_snapshot(_t(spark, tables_dir, "snapshot_log"))


def latest_snapshot_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest usable snapshot of every partition, one row per asset."""
    return snapshots.latest_snapshot_per_partition(_t(spark, tables_dir, "snapshot_log"))


def encode_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable messages re-encoded with exactly the twelve asset fields, appended to a log."""
    encoded = stage(snapshots.encode_snapshots(_t(spark, tables_dir, "snapshot_log")), "encoded")
    # The log takes messages under the size cap; the result holds them all.
    snapshots.publish_snapshots(encoded, run_dir(spark, "encode_snapshots"))
    return encoded
