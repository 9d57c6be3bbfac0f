"""Correlated assets against NumPy on each pair's common days. All returns are made up."""

import numpy as np
import pytest

from pricewave.operators.correlation import most_correlated


@pytest.mark.parametrize("block", [3, 100])
def test_matches_pairwise_correlations(spark, block):
    rng = np.random.default_rng(6)
    market = rng.normal(0, 0.02, 400)
    series = {}
    for a in range(12):
        moves = {day: float(market[day] * (a % 4) + rng.normal(0, 0.02)) for day in range(400) if rng.random() < 0.8}
        # Two assets rise by the same share every day, one of them with a single exception.
        series[f"coin-{a}"] = {day: 0.01 if day or a == 8 else 0.5 for day in moves} if a in (8, 9) else moves
    series["short"] = dict(list(series["coin-1"].items())[:50])
    rows = [(name, list(moves), list(moves.values())) for name, moves in series.items()]
    found = most_correlated(spark.createDataFrame(rows, "crypto string, days array<int>, moves array<double>"), 4, 200, block).collect()
    expected = {}
    for name, own in series.items():
        peers = []
        for peer, other in series.items():
            days = sorted(own.keys() & other.keys())
            x, y = ([side[d] for d in days] for side in (own, other))
            if peer != name and len(days) >= 200 and len(set(x)) > 1 and len(set(y)) > 1:
                peers.append((-round(np.corrcoef(x, y)[0, 1], 9), peer, len(days)))
        expected |= {(name, rank): peer for rank, peer in enumerate(sorted(peers)[:4], 1)}
    assert {(r.crypto, r["rank"]) for r in found} == expected.keys()
    for r in found:
        correlation, peer, n_days = expected[r.crypto, r["rank"]]
        assert (r.peer, r.n_days) == (peer, n_days) and r.correlation == pytest.approx(-correlation, abs=1e-8)


def test_no_assets(spark):
    assert most_correlated(spark.createDataFrame([], "crypto string, days array<int>, moves array<double>")).count() == 0


def test_returns_are_not_copied_for_every_comparison(spark):
    rows = [(f"coin-{a}", list(range(400)), [0.01 * ((a % 4 + 2) * d % 7) for d in range(400)]) for a in range(40)]
    found = most_correlated(spark.createDataFrame(rows, "crypto string, days array<int>, moves array<double>"), 2, 200, 4)
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Only the best peers are shuffled.
    assert plan.count("Exchange hashpartitioning") == 1 and found.count() == 80
