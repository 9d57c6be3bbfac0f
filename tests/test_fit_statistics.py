"""The fit's one-pass statistics against plain NumPy over all samples at once. All prices are made up."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricewave.operators.forecaster import PRICE_FLOOR, normal_statistics
from pricewave.operators.scaling import Ranges
from pricewave.operators.windows import cut_samples, map_samples


@pytest.mark.parametrize("constant", [False, True])
def test_statistics_match_scaling_first(spark, constant):
    rng = np.random.default_rng(4)
    n = 500
    x = np.stack([rng.integers(0, 9, (n, 30)), 1.7e9 + rng.integers(0, 3e8, (n, 30)), rng.lognormal(3, 2, (n, 30))], axis=2)
    y = np.full((n, 30), 5.0) if constant else rng.lognormal(3, 2, (n, 30))
    held = rng.random(n) < 0.3
    rows = [(bool(h), a.tolist(), b.tolist()) for h, a, b in zip(held, x, y)]
    samples = spark.createDataFrame(rows, "held boolean, x array<array<double>>, y array<double>").repartition(7)
    lo, hi = x.min((0, 1)), x.max((0, 1))
    found, targets = normal_statistics(samples, Ranges(tuple(lo), tuple(hi)), samples.held, ~samples.held)
    assert targets == Ranges(tuple(y.min(0).tolist()), tuple(y.max(0).tolist()))

    scaled_x = np.hstack([np.ones((n, 1)), ((x - lo) / (hi - lo)).reshape(n, 90)])
    scaled_y = np.zeros((n, 30)) if constant else (y - y.min(0)) / (y.max(0) - y.min(0))
    for group in (True, False):
        a, b = scaled_x[held == group], scaled_y[held == group]
        w = np.ones(len(a)) if group else 1 / (a[:, -1] + PRICE_FLOOR)
        stats = found[str(group).lower()]
        assert stats.n == pytest.approx(w.sum())
        np.testing.assert_allclose(stats.xtx, (a * w[:, None]).T @ a, rtol=1e-9)
        np.testing.assert_allclose(stats.xty, (a * w[:, None]).T @ b, rtol=1e-7, atol=1e-7)
        np.testing.assert_allclose(stats.yty, w @ b**2, rtol=1e-7, atol=1e-7)


def test_no_samples(spark):
    empty = spark.createDataFrame([], "x array<array<double>>, y array<double>")
    assert normal_statistics(empty, Ranges((0.0,) * 3, (1.0,) * 3))[0] == {}


def test_samples_cut_in_tasks_equal_samples_as_rows(spark):
    rng = np.random.default_rng(3)
    # Made-up prices; chunks of 50 rows are shorter than a sample.
    rows = [("train", f"coin-{a}", float(a), float(p), float(rng.random()), p, n) for a, n in enumerate((60, 61, 170, 333)) for p in range(n)]
    series = spark.createDataFrame(rows, "split string, crypto string, crypto_index double, timestamp double, priceUsd double, pos long, n long")

    def sums(samples):
        for table, x, y in samples:
            yield pa.RecordBatch.from_pydict({"i": table["i"].combine_chunks(), "x": list(x), "y": list(y)})

    keys = ["split", "crypto"]
    found = map_samples(series, keys, sums, "i string, x array<double>, y array<double>", {"i": F.concat("crypto", F.lit(" "), "pos")}, 50)
    expected = cut_samples(series, keys).select(F.concat("crypto", F.lit(" "), "window_idx"), F.flatten("x"), "y")
    assert found.count() == 1 + 110 + 273
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
