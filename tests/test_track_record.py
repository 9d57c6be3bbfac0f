"""Published forecasts are scored the same however an asset's rows spread over tasks. All reports are made up."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from pricewave.operators.daily import days_from_reports
from pricewave.operators.ordering import carry_forward
from pricewave.operators.track_record import due_forecasts
from pricewave.schemas import HORIZONS, PRICE_ROWS, PUBLISHED_REPORTS


def test_an_asset_with_most_rows_spans_many_tasks(spark):
    rng = random.Random(2)
    start = datetime(2026, 1, 1, tzinfo=timezone.utc)
    rows = []
    for offset in range(900):
        at = start + timedelta(hours=rng.randrange(24 * 60))
        asset = "hot" if offset % 3 else f"coin-{offset % 7}"
        price = rng.choice([None, "n/a", "1.5", str(offset)])
        rows.append((offset, at, asset, *[None] * 7, price, *[None] * 3, *[rng.choice([None, float(offset)]) for _ in HORIZONS]))
    reports = spark.createDataFrame(rows, PUBLISHED_REPORTS)
    price_at = len(PUBLISHED_REPORTS.names) - len(HORIZONS) - 4
    assert PUBLISHED_REPORTS.names[price_at] == "priceUsd"
    expected = set()
    readable = [(r[2], r[1], r[0], float(r[price_at])) for r in rows if r[price_at] not in (None, "n/a")]
    for row in rows:
        if row[price_at] in (None, "n/a"):
            continue
        for (days, _, _), predicted in zip(HORIZONS, row[-len(HORIZONS):]):
            due = row[1] + timedelta(days=days)
            later = min(((at, offset, live) for asset, at, offset, live in readable if asset == row[2] and at >= due), default=None)
            if predicted is not None and later:
                expected.add((row[2], row[0], days, later[2]))
    for partitions in (1, 12):
        found = due_forecasts(reports, partitions)
        assert {(r.id, r.snapshot_offset, r.horizon, r.actual) for r in found.collect()} == expected


def test_values_are_carried_across_partitions(spark):
    rows = spark.range(2000).selectExpr("id", "id % 2 * (id % 3) AS g", "CASE WHEN id % 500 = 7 THEN id END AS v")
    found = carry_forward(rows, ["id"], "g", F.col("v"), "last", 9)
    assert found.where("g = 1").select(F.countDistinct("last")).first()[0] > 1
    last = {}
    for r in sorted(found.collect()):
        last[r.g] = r.v if r.v is not None else last.get(r.g)
        assert r["last"] == last[r.g]


def test_filled_days_close_the_gaps(spark):
    day = datetime(2026, 11, 20, tzinfo=timezone.utc)
    prices = [("a", f"2026-11-{d}T00:00:00.000Z", "1", None) for d in (20, 23, 30)] + [("a", "2026-11-21T00:00:00.000Z", "n/a", None)]
    reports = [
        (offset, day + timedelta(hours=hours), asset, *[None] * 7, price, *[None] * 3, *[None] * 4)
        for offset, hours, asset, price in [
            (1, 24, "a", "5"), (2, 47, "a", " 6"), (3, 47.5, "a", "junk"), (4, 72, "a", "7"), (5, 240, "a", "8"), (6, 24, "b", "9"), (7, 100, "a", "2")
        ]
    ]
    history = spark.createDataFrame(prices, PRICE_ROWS)
    published = spark.createDataFrame([*reports, reports[1]], PUBLISHED_REPORTS)
    filled = days_from_reports(history, published)
    assert sorted((r.date[8:10], r.priceUsd) for r in filled.collect()) == [("21", " 6"), ("24", "2")]
    assert days_from_reports(history.union(filled), published).count() == 0
