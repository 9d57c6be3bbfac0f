"""The better of two forecasters is published, if it is any good. All prices are made up."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewave.config import published_dir
from pricewave.operators import boosted
from pricewave.operators.boosted import fit_boosted, score_boosted
from pricewave.operators.windows import cut_samples
from pricewave.plans import market_jobs, training
from pricewave.schemas import PRICE_ROWS
from pricewave.sources.published import current, published

FIRST = date(2025, 5, 1)


def _tables(spark, folder, price):
    """Four assets with 300 daily prices each, 214 of them before the default cutoff."""
    rows = [(f"coin-{a}", f"{FIRST + timedelta(i)}T00:00:00.000Z", f"{price(a, i):.6f}", None) for a in range(4) for i in range(300)]
    spark.createDataFrame(rows, PRICE_ROWS).write.parquet(f"{folder}/price_history.parquet")


def test_a_good_forecaster_is_published_and_scores_the_same_after_reloading(spark, tmp_path, monkeypatch):
    trained = []
    monkeypatch.setattr(training, "compare_candidates", lambda s, c, compare=training.compare_candidates: trained.append((s, c)) or compare(s, c))
    # A price that doubles and halves every ten days is easily beaten.
    _tables(spark, str(tmp_path), lambda a, i: (a + 1) * (20 if i // 10 % 2 else 10))
    rows = market_jobs.choose_forecaster(spark, str(tmp_path)).collect()
    assert [r.candidate for r in rows] == ["linear", "nonlinear"]
    assert sum(r.chosen for r in rows) == 1 and min(rows, key=lambda r: r.model_rmse).chosen
    assert {r.n_samples for r in rows} == {4 * (86 - 60)}
    place = published_dir(spark, "chosen_forecaster")
    name = next(r.candidate for r in rows if r.chosen)
    assert current(spark, place).once.startswith(name)
    series, candidates = trained[0]
    test = cut_samples(series.positioned.where("split = 'test'"), training.SAMPLE_KEYS)
    for candidate in candidates:
        folder = published(spark, place) if candidate.name == name else str(tmp_path / "other")
        if candidate.name != name:
            candidate.save(folder)
        scored = [
            {(r.crypto, r.window_idx): r.yhat for r in score(test).collect()}
            for score in (candidate.score, training.load_candidate(spark, candidate.name, folder))
        ]
        assert scored[0].keys() == scored[1].keys()
        assert all(scored[0][key] == pytest.approx(scored[1][key]) for key in scored[0])

    # A constant price can't be forecast better than by repeating it: the published forecaster stays.
    before = current(spark, place)
    flat = tmp_path / "flat"
    _tables(spark, str(flat), lambda a, i: a + 1)
    assert not any(r.chosen for r in market_jobs.choose_forecaster(spark, str(flat)).collect())
    assert current(spark, place) == before


def test_trees_see_no_price_levels(spark):
    rows = [(k, [[0.0, 0.0, scale * (5 + (i * 7 + k) % 11)] for i in range(30)], [scale] * 30) for k in range(40) for scale in (1.0, 64.0)]
    samples = spark.createDataFrame(rows, "k int, x array<array<double>>, y array<double>").withColumn("is_val", F.col("k") > 30)
    found = score_boosted(samples.withColumn("scale", F.get("y", F.lit(0))), fit_boosted(samples, max_rounds=3), ["k", "scale"]).collect()
    by_key = {(r.k, r.scale): r.yhat for r in found}
    assert len(by_key) == 80 and all(by_key[k, 64.0] == pytest.approx([64 * v for v in by_key[k, 1.0]]) for k in range(40))


def test_no_rows_without_samples(spark, tmp_path):
    spark.createDataFrame([("a", "2026-01-01T00:00:00.000Z", "1", None)], PRICE_ROWS).write.parquet(f"{tmp_path}/price_history.parquet")
    assert market_jobs.choose_forecaster(spark, str(tmp_path)).count() == 0


def test_samples_of_one_shape_are_one_weighted_row():
    # Made-up prices at two levels; a third window has another shape.
    rise = np.linspace(1.0, 2.0, 30)
    prices = np.stack([rise, 64 * rise, rise[::-1]])
    targets = np.stack([np.full(30, 3.0), np.full(30, 64 * 4.0), np.full(30, 1.0)])
    [found] = boosted._sums([(np.zeros(3, bool), prices, targets)])
    sums = {r["n"]: r["change_30"] for r in found.to_pylist()}
    assert sums == pytest.approx({2: 0.5 + 1.0, 1: 0.0})
