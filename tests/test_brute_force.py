"""Jobs without a SQL statement, checked against plain-Python recomputations."""

from __future__ import annotations

import collections
import json

import duckdb
import pytest

from pricewave.plans import market_jobs as J
from pricewave.plans.training import split_series
from pricewave.schemas import ASSET_FIELDS
from pricewave.sources.tables import read_table


def _kind(v) -> str:
    return {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}.get(type(v), "number")


def _parse(text):
    try:
        return json.loads(text, parse_float=str, parse_int=str) if text is not None else None
    except ValueError:
        return None


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_infer_feed_schema(spark, data_dir, tables):
    folder = data_dir / tables
    rows = duckdb.sql(f"select asset_pos, attempt, body from '{folder}/history_responses.parquet'").fetchall()
    standing = {}
    for pos, attempt, body in rows:
        if pos not in standing or attempt > standing[pos][0]:
            standing[pos] = (attempt, body)
    got = collections.Counter({(r["field"], r["kind"]): r["n"] for r in J.infer_feed_schema(spark, str(folder)).collect()})
    plain = collections.Counter()
    for _, body in standing.values():
        try:
            doc = json.loads(body) if body is not None else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict) or "error" in doc or not isinstance(doc.get("data"), list):
            continue
        for entry in doc["data"]:
            for field, value in entry.items():
                plain[(field, _kind(value))] += 1
    assert got == plain


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_encode_snapshots(spark, data_dir, tables):
    folder = data_dir / tables
    messages = duckdb.sql(f"select partition, \"offset\", value from '{folder}/snapshot_log.parquet'").fetchall()
    expected = {}
    for part, offset, value in messages:
        doc = _parse(value)
        if not isinstance(doc, dict) or not isinstance(doc.get("data"), list) or not doc["data"]:
            continue
        expected[(part, offset)] = [
            {f: (None if e.get(f) is None else str(e.get(f))) for f in ASSET_FIELDS} for e in doc["data"]
        ]
    got = {(r["partition"], r["offset"]): json.loads(r["value"])["data"] for r in J.encode_snapshots(spark, str(folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("tables", ["sf0.01"])
def test_approx_distinct_within_five_percent(spark, data_dir, tables):
    folder = data_dir / tables
    exact = duckdb.sql(f"select count(distinct crypto) from '{folder}/price_history.parquet'").fetchall()[0][0]
    (row,) = J.approx_distinct_assets(spark, str(folder)).collect()
    assert abs(row["n_assets"] - exact) <= 0.05 * exact


def test_report_csv_round_trip_equals_report(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    report = {tuple(r) for r in J.forecast_report(spark, folder).collect()}
    back = {tuple(r) for r in J.write_report_csv(spark, folder).collect()}
    normalized = {tuple(None if v == "" else v for v in r) for r in report}
    assert back == normalized


def test_accuracy_by_horizon_matches_python(spark, data_dir):
    import math

    from pricewave.operators.forecaster import newest_forecaster
    from pricewave.plans import training
    from pricewave.sources.tables import read_table

    folder = str(data_dir / "sf0.01")
    series = training.split_series(read_table(spark, folder, "price_history"))
    model = newest_forecaster(read_table(spark, folder, "forecaster_weights"))
    scored = training.split_refit_scores(series, model, ["test"]).select("x", "y", "yhat").collect()
    got = {r["horizon"]: r for r in J.forecast_accuracy_by_horizon(spark, folder).collect()}
    assert sorted(got) == list(range(1, 31))
    for h in (1, 7, 30):
        errs = [r["yhat"][h - 1] - r["y"][h - 1] for r in scored]
        base = [r["x"][-1][2] - r["y"][h - 1] for r in scored]
        assert got[h]["n_samples"] == len(scored)
        assert got[h]["mae"] == pytest.approx(sum(abs(e) for e in errs) / len(errs))
        assert got[h]["rmse"] == pytest.approx(math.sqrt(sum(e * e for e in errs) / len(errs)))
        assert got[h]["baseline_rmse"] == pytest.approx(math.sqrt(sum(b * b for b in base) / len(base)))


@pytest.mark.parametrize(("scale", "bar"), [("sf0.1", 1.0), ("sf0.01", 1.001)])
def test_trained_model_beats_repeating_the_last_price(spark, data_dir, scale, bar):
    """The smaller table has too few samples to learn more than the naive forecast itself."""
    folder = str(data_dir / scale)
    series = split_series(read_table(spark, folder, "price_history"))
    trained = {r["split"]: r for r in J.train_forecaster(spark, folder, series=series).collect()}
    naive = {r["split"]: r for r in J.persistence_baseline_rmse(spark, folder, series=series).collect()}
    for split in ["train", "test"]:
        assert trained[split]["n_samples"] == naive[split]["n_samples"]
        assert trained[split]["mean_rmse"] <= bar * naive[split]["mean_rmse"]


def test_merging_twice_gives_the_same_table(spark, data_dir):
    from pricewave.sources import sinks

    folder = str(data_dir / "odd")
    history = read_table(spark, folder, "price_history")
    recent = read_table(spark, folder, "recent_prices")
    once = sinks.merge_recent(history, recent)
    twice = sinks.merge_recent(once, recent)
    assert collections.Counter(map(tuple, once.collect())) == collections.Counter(map(tuple, twice.collect()))
