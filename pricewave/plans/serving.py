"""Serving: forecasts for every asset with a full window, and the snapshot report."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewave.operators.clean import clean_history, fitted_index
from pricewave.operators.forecaster import LinearForecaster
from pricewave.operators.joins import stage
from pricewave.operators.report import enrich_snapshot, forecast_report, pick_horizons
from pricewave.operators.scaling import Ranges, scale_steps
from pricewave.operators.windows import serving_windows
from pricewave.schemas import FEATURES
from pricewave.sources.snapshots import latest_snapshot, message_assets, usable_messages


def _named(one_row: DataFrame) -> DataFrame:
    """A one-row aggregate turned into (name, v) rows."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in one_row.columns)
    return one_row.select(F.expr(f"stack({len(one_row.columns)}, {pairs}) as (name, v)"))


def _feature_of(k: int):
    return lambda step: step[k]


@dataclass
class ServingInputs:
    """Cleaned, indexed recent rows, their serving windows and, once asked for, the ranges fitted on them."""

    clean: DataFrame
    windows: DataFrame
    index: DataFrame
    n_assets: int

    @cached_property
    def _found(self) -> dict[str, float | None]:
        """All ranges by name, brought to the driver in one action."""
        aggs = []
        for f_pos, f in enumerate(FEATURES):
            values = F.transform("x", _feature_of(f_pos))
            aggs += [F.min(F.array_min(values)).alias(f"{f}__lo"), F.max(F.array_max(values)).alias(f"{f}__hi")]
        price = F.col("priceUsd").cast("double")
        prices = self.clean.agg(F.min(price).alias("p_lo"), F.max(price).alias("p_hi"))
        return {r["name"]: r["v"] for r in _named(self.windows.agg(*aggs)).unionByName(_named(prices)).collect()}

    def _value(self, name: str) -> float:
        value = self._found.get(name)
        return float(value) if value is not None else 0.0

    @property
    def feature_ranges(self) -> Ranges:
        """Each feature's range over the steps of all serving windows."""
        return Ranges(*(tuple(self._value(f"{f}__{end}") for f in FEATURES) for end in ("lo", "hi")))

    @property
    def price_lo(self) -> float:
        """The lowest clean price, short assets included."""
        return self._value("p_lo")

    @property
    def price_hi(self) -> float:
        """The highest clean price, short assets included."""
        return self._value("p_hi")


def serving_inputs(recent: DataFrame, index: DataFrame | None = None, index_rows: int | None = None) -> ServingInputs:
    """Clean the recent rows and cut serving windows.

    The clean rows are staged, so that the recent table is parsed once
    however often ranges, windows and forecasts read them.
    """
    if index is None:
        index, index_rows = fitted_index(recent)
    elif index_rows is None:
        index_rows = index.count()
    clean = stage(clean_history(recent, index, index_rows), "recent_clean")
    return ServingInputs(clean, serving_windows(clean), index, index_rows)


def scaled_latest_windows(inputs: ServingInputs, ranges: Ranges | None = None) -> DataFrame:
    """Serving windows scaled feature by feature with the given or fitted ranges."""
    return inputs.windows.select("crypto", scale_steps("x", ranges or inputs.feature_ranges).alias("x"))


def forecast_assets(
    recent: DataFrame,
    model: LinearForecaster,
    feature_ranges: Ranges | None = None,
    target_ranges: Ranges | None = None,
    index: DataFrame | None = None,
    index_rows: int | None = None,
) -> tuple[DataFrame, ServingInputs]:
    """The next 30 prices of every asset with a full window in the recent table.

    By default the index and ranges are refitted on the recent rows and the
    outputs are unscaled with one global price range: the classic serving
    behaviour. Passing the ranges saved at training scales inputs with
    ``feature_ranges`` and unscales each horizon with ``target_ranges``.
    """
    inputs = serving_inputs(recent, index, index_rows)
    windows = inputs.windows
    ranges = feature_ranges or inputs.feature_ranges
    if target_ranges is not None:
        yhat = model.score("x", ranges, target_ranges.lo, target_ranges.hi)
    else:
        yhat = model.score("x", ranges, inputs.price_lo, inputs.price_hi)
    forecasts = windows.select("crypto", yhat.alias("yhat"))
    return pick_horizons(forecasts), inputs


def snapshot_report(
    recent: DataFrame,
    log: DataFrame,
    model: LinearForecaster,
    mode: str = "add",
    keep_pos: bool = False,
) -> DataFrame:
    """The 16-column report for every element of the newest usable partition-0 snapshot."""
    forecasts, inputs = forecast_assets(recent, model)
    enriched = enrich_snapshot(latest_snapshot(log, 0), forecasts, inputs.n_assets)
    return forecast_report(enriched, mode, keep_pos)


def report_for_messages(
    recent: DataFrame, messages: DataFrame, model: LinearForecaster, mode: str = "add"
) -> DataFrame:
    """The report for already chosen (partition, offset, value) snapshot messages."""
    forecasts, inputs = forecast_assets(recent, model)
    enriched = enrich_snapshot(message_assets(messages), forecasts, inputs.n_assets)
    return forecast_report(enriched, mode)


def dated_reports(recent: DataFrame, messages: DataFrame, model: LinearForecaster) -> DataFrame:
    """One report per usable message, each row with its message's offset and time."""
    keys = ("snapshot_offset", "snapshot_at")
    named = usable_messages(messages).withColumnsRenamed({"offset": keys[0], "timestamp": keys[1]})
    forecasts, inputs = forecast_assets(recent, model)
    enriched = enrich_snapshot(message_assets(named, keys), forecasts, inputs.n_assets, keys)
    return forecast_report(enriched, keep=keys)


def feature_ranges_frame(inputs: ServingInputs) -> DataFrame:
    """The fitted serving feature ranges as a (feature, lo, hi) table."""
    spark = inputs.clean.sparkSession
    rows = [(f, lo, hi) for f, lo, hi in zip(FEATURES, inputs.feature_ranges.lo, inputs.feature_ranges.hi)]
    return spark.createDataFrame(rows, "feature string, lo double, hi double")

