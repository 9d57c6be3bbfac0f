"""Jobs whose values are open: their row sets and laws must still hold exactly."""

from __future__ import annotations

import math

import pytest

from pricewave.plans import market_jobs as J


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def test_rounds_log_laws(spark, folder):
    rows = sorted(J.fit_with_validation(spark, folder).collect(), key=lambda r: r["round"])
    assert [r["round"] for r in rows] == list(range(1, len(rows) + 1))
    best = [r for r in rows if r["is_best"]]
    assert len(best) == 1
    lowest = min(r["val_loss"] for r in rows)
    assert best[0]["val_loss"] == lowest
    assert best[0]["round"] == min(r["round"] for r in rows if r["val_loss"] == lowest)
    assert len(rows) == min(100, best[0]["round"] + 10)


def test_fit_forecaster_scores_exactly_the_test_samples(spark, folder):
    got = J.fit_forecaster(spark, folder).collect()
    keys = {(r["crypto"], r["window_idx"]) for r in J.score_samples(spark, folder).collect()}
    assert {(r["crypto"], r["window_idx"]) for r in got} == keys and len(got) == len(keys)
    assert all(len(r["yhat"]) == 30 and all(math.isfinite(v) for v in r["yhat"]) for r in got)


def test_retrained_report_is_null_exactly_where_the_saved_one_is(spark, folder):
    saved = {r["id"]: r for r in J.forecast_report(spark, folder).collect()}
    retrained = J.retrain_and_forecast(spark, folder).collect()
    assert len(retrained) == len(saved)
    for r in retrained:
        for c in ["pred_1_day", "pred_3_days", "pred_1_week", "pred_1_month"]:
            assert (r[c] is None) == (saved[r["id"]][c] is None)
            assert r[c] is None or math.isfinite(r[c])


def test_weekly_counts_match_samples_of_the_lookback(spark, folder):
    from pricewave.operators.clean import lookback
    from pricewave.plans import training
    from pricewave.sources.tables import read_table

    weekly = {r["split"]: r["n_samples"] for r in J.weekly_refresh_and_retrain(spark, folder).collect()}
    kept = lookback(read_table(spark, folder, "price_history"), days=3650)
    samples = training.split_samples(training.split_series(kept)).groupBy("split").count().collect()
    assert weekly == {r["split"]: r["count"] for r in samples}
