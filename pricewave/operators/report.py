"""The forecast report and the dashboard queries over it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewave.operators.joins import BROADCAST_ROWS, lookup_join
from pricewave.schemas import ASSET_FIELDS, CHART_METRICS, CSV_PREDICTION_HEADERS, HORIZONS, PREDICTION_COLUMNS

FORECAST_COLUMNS = [fc for _, fc, _ in HORIZONS]


def pick_horizons(forecasts: DataFrame) -> DataFrame:
    """Add day_1, days_3, week_1 and month_1: elements 1, 3, 7 and 30 of yhat."""
    out = forecasts
    for day, name, _ in HORIZONS:
        out = out.withColumn(name, F.get(F.col("yhat"), day - 1))
    return out


def attach_forecasts(assets: DataFrame, forecasts: DataFrame, forecast_rows: int | None = None) -> DataFrame:
    """Pair each asset with its own horizon forecasts by key; assets without one get nulls."""
    per_asset = forecasts.select("crypto", *FORECAST_COLUMNS)
    return lookup_join(assets, per_asset, "crypto", "left", forecast_rows)


def enrich_snapshot(
    snapshot: DataFrame, forecasts: DataFrame, forecast_rows: int | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Left-join snapshot assets to horizon forecasts on id = crypto; every element stays, with its ``keep`` columns."""
    per_asset = forecasts.select(F.col("crypto").alias("_fid"), *FORECAST_COLUMNS)
    if forecast_rows is not None and forecast_rows <= BROADCAST_ROWS:
        per_asset = F.broadcast(per_asset)
    joined = snapshot.join(per_asset, F.col("id") == F.col("_fid"), "left")
    return joined.select(*keep, "asset_pos", *ASSET_FIELDS, *FORECAST_COLUMNS)


def forecast_report(
    enriched: DataFrame, mode: str = "add", keep_pos: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """The 16-column report: twelve snapshot fields and four predictions.

    ``add`` states each prediction as live price plus forecast, the
    report's classic form; ``level`` gives the forecast price itself. The
    ``keep`` columns come first.
    """
    live = F.col("priceUsd").try_cast("double")
    preds = []
    for _, fc, report in HORIZONS:
        if mode == "add":
            preds.append((live + F.col(fc)).alias(report))
        elif mode == "level":
            preds.append(F.col(fc).cast("double").alias(report))
        else:
            raise ValueError("mode must be 'add' or 'level'")
    lead = [F.col("asset_pos").alias("pos")] if keep_pos else []
    return enriched.select(*keep, *lead, *ASSET_FIELDS, *preds)


def _rank_int():
    return F.col("rank").try_cast("int")


def top_ranked(report: DataFrame, max_rank: int = 20) -> DataFrame:
    """Rows whose feed rank, read as an integer, is at most max_rank (a predicate, not a limit)."""
    return report.where(_rank_int() <= F.lit(max_rank))


def _metric_value(metric: str):
    return F.col(metric).try_cast("double") if metric not in PREDICTION_COLUMNS else F.col(metric)


_CHART_NAMES = dict(zip(PREDICTION_COLUMNS, CSV_PREDICTION_HEADERS))


def select_metric(report: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """One row per report row and chartable metric: id, symbol, rank, metric, value."""
    metrics = metrics or CHART_METRICS
    pairs = [
        F.struct(
            F.lit(_CHART_NAMES.get(m, m)).alias("metric"),
            _metric_value(m).cast("double").alias("value"),
        )
        for m in metrics
    ]
    exploded = report.select("id", "symbol", "rank", F.explode(F.array(*pairs)).alias("mv"))
    return exploded.select("id", "symbol", "rank", "mv.metric", "mv.value")


def symbol_totals(report: DataFrame, min_rank: int = 1, max_rank: int = 20) -> DataFrame:
    """Per symbol and metric (under its chart name), the total over rows ranked min_rank..max_rank.

    Totals skip nulls and are null when every value is null; assets sharing a
    symbol merge and a null symbol is its own group.
    """
    ranked = report.where((_rank_int() >= F.lit(min_rank)) & (_rank_int() <= F.lit(max_rank)))
    long = select_metric(ranked)
    return long.groupBy("symbol", "metric").agg(F.sum("value").alias("total"))


def metric_by_symbol(report: DataFrame, metric: str = "priceUsd", max_rank: int = 20) -> DataFrame:
    """Total of one chart metric per symbol over rows ranked at most max_rank."""
    reverse = {v: k for k, v in _CHART_NAMES.items()}
    column = reverse.get(metric, metric)
    if column not in CHART_METRICS:
        raise ValueError(f"unknown chart metric {metric!r}")
    ranked = top_ranked(report, max_rank)
    return ranked.groupBy("symbol").agg(F.sum(_metric_value(column).cast("double")).alias("total"))


def report_page(report_with_pos: DataFrame, page: int = 0, size: int = 12) -> DataFrame:
    """Rows with pos in [page * size, page * size + size): a page of the report in feed order."""
    lo = page * size
    return report_with_pos.where((F.col("pos") >= F.lit(lo)) & (F.col("pos") < F.lit(lo + size)))
