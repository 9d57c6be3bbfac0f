"""Hand-built cases with expected values worked out by hand.

All asset ids, prices, symbols and snapshot payloads here are made up for the tests.
"""

from __future__ import annotations

import glob
import json
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewave.config import run_dir
from pricewave.functions.parse import epoch_seconds, price_value
from pricewave.operators import clean as C
from pricewave.operators import metrics as M
from pricewave.operators import report as R
from pricewave.operators.ordering import number_rows, running_total
from pricewave.operators.scaling import Ranges, scale_steps
from pricewave.operators.windows import cut_samples, latest_windows, series_positions
from pricewave.plans import serving, training
from pricewave.schemas import FORECASTER_WEIGHTS, PRICE_ROWS, SNAPSHOT_LOG
from pricewave.sources import feed, sinks, snapshots

BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)


def day(i: int) -> str:
    return (BASE + timedelta(days=i)).strftime("%Y-%m-%dT%H:%M:%S.000Z")


def price_rows(spark, series: dict[str, list[float]], step_days: int = 1):
    rows = []
    for crypto, prices in series.items():
        for i, p in enumerate(prices):
            t = BASE + timedelta(days=i * step_days)
            rows.append((crypto, day(i * step_days), repr(float(p)), int(t.timestamp() * 1000)))
    return spark.createDataFrame(rows, PRICE_ROWS)


def samples_of(spark, series, keep_last=False, chunk_rows=100_000):
    positioned = series_positions(C.clean_history(price_rows(spark, series)))
    return cut_samples(positioned, ["crypto"], keep_last=keep_last, chunk_rows=chunk_rows)


def test_window_boundary(spark):
    series = {f"s{n}": list(range(1, n + 1)) for n in (59, 60, 61, 62)}
    counts = dict(samples_of(spark, series).groupBy("crypto").count().collect())
    assert counts == {"s61": 1, "s62": 2}
    counts = dict(samples_of(spark, series, keep_last=True).groupBy("crypto").count().collect())
    assert counts == {"s60": 1, "s61": 2, "s62": 3}


def test_window_content(spark):
    (row,) = samples_of(spark, {"a": list(range(1, 62))}).collect()
    assert row["window_idx"] == 0
    assert [s[2] for s in row["x"]] == list(range(1, 31))
    assert row["y"] == [float(v) for v in range(31, 61)]


def test_calendar_gap_still_counts_rows(spark):
    rows = samples_of(spark, {"a": list(range(1, 62))}).collect()
    gapped = cut_samples(
        series_positions(C.clean_history(price_rows(spark, {"a": list(range(1, 62))}, step_days=2))), ["crypto"]
    ).collect()
    assert len(rows) == len(gapped) == 1


def test_chunked_windows_equal_unchunked(spark):
    series = {"hot": [float(i % 17) for i in range(250)], "cold": [float(i) for i in range(70)]}
    whole = {(r["crypto"], r["window_idx"]): (r["x"], r["y"]) for r in samples_of(spark, series).collect()}
    chunked = {
        (r["crypto"], r["window_idx"]): (r["x"], r["y"])
        for r in samples_of(spark, series, chunk_rows=7).collect()
    }
    assert chunked == whole
    assert len(whole) == (250 - 60) + (70 - 60)


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_numbering_with_a_hot_group_matches_brute_force(spark, parts):
    rng = np.random.default_rng(parts)
    keys = ["hot"] * 300 + [f"k{i % 9}" for i in range(120)] + [None] * 5
    vals = rng.integers(0, 40, len(keys)).tolist()
    df = spark.createDataFrame(list(zip(keys, vals)), "g string, v long")
    got = number_rows(df, ["v"], ["g"], size_col="n", num_partitions=parts).collect()
    by_group: dict = {}
    for r in got:
        by_group.setdefault(r["g"], []).append((r["pos"], r["v"], r["n"]))
    for g, items in by_group.items():
        items.sort()
        assert [p for p, _, _ in items] == list(range(len(items)))
        assert [v for _, v, _ in items] == sorted(v for _, v, _ in items)
        assert {n for _, _, n in items} == {len(items)}
    assert sum(len(v) for v in by_group.values()) == len(keys)


def test_running_total_matches_cumsum(spark):
    rows = [(f"a{i:03d}", i % 5) for i in range(57)]
    df = spark.createDataFrame(rows, "k string, m long")
    got = {r["k"]: r["before"] for r in running_total(df, ["k"], "m", "before", num_partitions=4).collect()}
    acc = 0
    for k, m in rows:
        assert got[k] == acc
        acc += m


def test_short_assets_and_latest_window(spark):
    series = {"a": list(range(1, 32)), "b": list(range(1, 30)), "c": list(range(101, 131))}
    windows = {
        r["crypto"]: r["x"] for r in latest_windows(series_positions(C.clean_history(price_rows(spark, series)))).collect()
    }
    assert set(windows) == {"a", "c"}
    assert [s[2] for s in windows["a"]] == [float(v) for v in range(2, 32)]
    assert [s[2] for s in windows["c"]] == [float(v) for v in range(101, 131)]


def test_index_ties_break_by_id(spark):
    df = spark.createDataFrame([(k, day(0), "1", 0) for k in ["b", "a", "c", "c"]], PRICE_ROWS)
    got = {r["crypto"]: r["crypto_index"] for r in C.index_assets(df).collect()}
    assert got == {"c": 0.0, "a": 1.0, "b": 2.0}


def test_constant_feature_scales_to_zero(spark):
    df = spark.createDataFrame([([[5.0, 5.0, 5.0]],), ([[5.0, 5.0, 5.0]],)], "x array<array<double>>")
    out = df.select(scale_steps("x", Ranges((5.0, 5.0, 5.0), (5.0, 5.0, 5.0))).alias("s")).collect()
    assert [r["s"] for r in out] == [[[0.0, 0.0, 0.0]], [[0.0, 0.0, 0.0]]]


def test_dirty_rows(spark):
    rows = [
        ("a", day(0), None, 1),
        ("a", day(1), "x", 1),
        ("a", day(2), "NaN", 1),
        ("a", "x", "1.5", 1),
        ("a", day(4), " 2.5", None),
        ("a", "2021-02-30T00:00:00.000Z", "1", 1),
        ("a", day(5), "1,204.50", 1),
        ("a", day(6), "1e-3", 1),
    ]
    df = spark.createDataFrame(rows, PRICE_ROWS)
    kept = C.typed_rows(df).collect()
    assert sorted((r["date"], r["priceUsd"]) for r in kept) == [(day(4), 2.5), (day(6), pytest.approx(1e-3))]
    reasons = sorted(r["reason"] for r in C.rejected_rows(df).collect())
    assert reasons == ["bad_date", "bad_date", "bad_price", "bad_price", "bad_price", "null_field"]


def test_float32_rounding(spark):
    (row,) = spark.createDataFrame([("43123.4567890123",)], "p string").select(
        price_value("p").cast("double").alias("v")
    ).collect()
    assert row["v"] == 43123.45703125


def test_epoch_seconds_ignore_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        (row,) = spark.createDataFrame([("2024-01-01T00:00:00.000Z",)], "d string").select(
            epoch_seconds("d").alias("s")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row["s"] == 1704067200.0


def test_lookback_edges(spark):
    end = int(datetime(2026, 12, 1, tzinfo=timezone.utc).timestamp() * 1000)
    start = end - 31 * 86_400_000
    df = spark.createDataFrame(
        [("a", "d", "1", start - 1), ("a", "d", "1", start), ("a", "d", "1", end), ("a", "d", "1", None)], PRICE_ROWS
    )
    assert [r["time"] for r in C.lookback(df, days=31).collect()] == [start]


def _responses(spark, rows):
    ts = datetime(2026, 12, 1, tzinfo=timezone.utc)
    full = [(p, c, a, s, ts, 0, 10**13, b) for p, c, a, s, b in rows]
    return spark.createDataFrame(full, "asset_pos bigint, crypto string, attempt int, status int, "
                                 "requested_at timestamp, start_ms bigint, end_ms bigint, body string")


GOOD = json.dumps({"data": [{"priceUsd": "1.5", "time": 1000, "date": day(0)}]})


def test_rate_limit_retry(spark):
    limited = '{"error":"rate limit exceeded"}'
    df = _responses(spark, [(0, "a", 1, 429, limited), (0, "a", 2, 200, GOOD),
                            (1, "b", 1, 429, limited), (1, "b", 2, 429, limited)])
    status = {r["crypto"]: (r["usable"], r["reason"]) for r in feed.response_status(df).collect()}
    assert status == {"a": (True, None), "b": (False, "error")}


def test_feed_error_skip_and_stop(spark):
    df = _responses(spark, [(0, "a", 1, 200, GOOD), (1, "b", 1, 200, '{"error":"x"}'), (2, "c", 1, 200, GOOD),
                            (3, "d", 1, 502, "<html>Bad Gateway</html>"), (4, "e", 1, 200, '{"data":[{"id":"t'),
                            (5, "f", 1, 200, None), (6, "g", 1, 200, '{"timestamp":1}'), (7, "h", 1, 200, '{"data":[]}')])
    assert sorted(r["crypto"] for r in feed.usable_responses(df, "stop").collect()) == ["a"]
    assert sorted(r["crypto"] for r in feed.usable_responses(df, "skip").collect()) == ["a", "c", "h"]
    reasons = {r["crypto"]: r["reason"] for r in feed.response_status(df).collect()}
    assert reasons == {"a": None, "b": "error", "c": None, "d": "not_json", "e": "not_json",
                       "f": "null_body", "g": "no_data", "h": None}


def test_feed_numbers_keep_their_text(spark):
    body = '{"data":[{"priceUsd":1e-05,"time":1000,"date":"d"},{"priceUsd":"2.50","date":"e"}]}'
    df = _responses(spark, [(0, "a", 1, 200, body)])
    got = sorted((r["priceUsd"], r["time"]) for r in feed.flatten_history(df).collect())
    assert got == [("1e-05", 1000), ("2.50", None)]


def test_feed_schema_kinds(spark):
    body = '{"data":[{"priceUsd":"1","time":1,"date":"d"},{"priceUsd":null,"time":2,"x":true}]}'
    got = {(r["field"], r["kind"]): r["n"] for r in feed.infer_feed_schema(_responses(spark, [(0, "a", 1, 200, body)])).collect()}
    assert got == {("priceUsd", "string"): 1, ("priceUsd", "null"): 1, ("time", "number"): 2,
                   ("date", "string"): 1, ("x", "boolean"): 1}


def _log(spark, messages):
    ts = datetime(2026, 12, 1, tzinfo=timezone.utc)
    return spark.createDataFrame([(p, o, ts, v) for p, o, v in messages], SNAPSHOT_LOG)


def _msg(*ids):
    return json.dumps({"data": [{"id": i, "rank": str(k + 1), "priceUsd": "1"} for k, i in enumerate(ids)]})


def test_latest_snapshot_replaces_whole_message(spark):
    log = _log(spark, [(0, 0, _msg("a", "b")), (0, 1, _msg("a")), (0, 2, '{"data":[]}'), (1, 5, _msg("z"))])
    assert [r["id"] for r in snapshots.latest_snapshot(log).collect()] == ["a"]
    per = sorted((r["partition"], r["id"]) for r in snapshots.latest_snapshot_per_partition(log).collect())
    assert per == [(0, "a"), (1, "z")]


def test_empty_log_gives_no_rows_with_full_schema(spark):
    log = spark.createDataFrame([], SNAPSHOT_LOG)
    out = snapshots.latest_snapshot(log)
    assert out.count() == 0
    assert out.columns[:4] == ["partition", "offset", "asset_pos", "id"] and len(out.columns) == 15


def test_encode_keeps_order_and_twelve_fields(spark):
    value = '{"data":[{"id":"b","rank":2,"extra":1},{"id":"a","priceUsd":1.50}],"timestamp":0}'
    (row,) = snapshots.encode_snapshots(_log(spark, [(0, 0, value)])).collect()
    data = json.loads(row["value"])["data"]
    assert [d["id"] for d in data] == ["b", "a"]
    assert all(len(d) == 12 for d in data)
    assert data[0]["rank"] == "2" and data[1]["priceUsd"] == "1.50" and data[0]["name"] is None


def test_horizons_and_combine(spark):
    f = spark.createDataFrame([("a", [float(v) for v in range(1, 31)])], "crypto string, yhat array<double>")
    (h,) = R.pick_horizons(f).collect()
    assert (h["day_1"], h["days_3"], h["week_1"], h["month_1"]) == (1.0, 3.0, 7.0, 30.0)
    snap = spark.createDataFrame([(0, "a", "1", "S", "A", None, None, None, None, "100", None, None, None)],
                                 "asset_pos int, id string, rank string, symbol string, name string, supply string, "
                                 "maxSupply string, marketCapUsd string, volumeUsd24Hr string, priceUsd string, "
                                 "changePercent24Hr string, vwap24Hr string, explorer string")
    forecasts = spark.createDataFrame([("a", [110.0] * 30)], "crypto string, yhat array<double>")
    enriched = R.enrich_snapshot(snap, R.pick_horizons(forecasts))
    assert R.forecast_report(enriched, "add").first()["pred_1_day"] == 210.0
    assert R.forecast_report(enriched, "level").first()["pred_1_day"] == 110.0


def test_mean_rmse_is_not_pooled(spark):
    df = spark.createDataFrame([("t", [0.0] * 30, [1.0] * 30), ("t", [0.0] * 30, [3.0] * 30)],
                               "split string, y array<double>, yhat array<double>")
    assert M.mean_rmse(df).first()["mean_rmse"] == pytest.approx(2.0)


def _report_rows(spark, rows):
    cols = ("id string, rank string, symbol string, name string, supply string, maxSupply string, "
            "marketCapUsd string, volumeUsd24Hr string, priceUsd string, changePercent24Hr string, "
            "vwap24Hr string, explorer string, pred_1_day double, pred_3_days double, pred_1_week double, "
            "pred_1_month double")
    return spark.createDataFrame(rows, cols)


def test_chart_totals_ranks_up_to_20(spark):
    rows = [(f"a{r}", str(r), "SYM", "n", None, None, None, None, str(v), None, None, None, None, None, None, None)
            for r, v in [(19, 1), (20, 2), (21, 4)]]
    rows.append(("z", "x", None, "n", None, None, None, None, None, None, None, None, None, None, None, None))
    got = {r["symbol"]: r["total"] for r in R.metric_by_symbol(_report_rows(spark, rows)).collect()}
    assert got == {"SYM": 3.0}


def test_paging(spark):
    rows = [(f"a{i}", str(i + 1), "S", "n", None, None, None, None, "1", None, None, None, None, None, None, None)
            for i in range(25)]
    report = _report_rows(spark, rows).withColumn("pos", F.col("rank").cast("int") - 1)
    sizes = [R.report_page(report, p).count() for p in range(4)]
    assert sizes == [12, 12, 1, 0]


def test_csv_round_trip(spark):
    rows = [("a", "1", "S", 'a "q", b', " sp ", None, None, None, "1", None, None, None, 2.5, None, None, None),
            ("b", "2", "T", "line\nbreak", "", None, None, None, "1", None, None, None, None, 1.0, None, None)]
    report = _report_rows(spark, rows)
    path = f"{run_dir(spark, 'csv_test')}/report"
    sinks.write_report_csv(report, path)
    local = path.removeprefix("file:")
    text = "".join(open(p).read() for p in sorted(glob.glob(f"{local}/*.csv")))
    assert text.splitlines()[0].endswith("1_day prediction,3_days prediction,1_week prediction,1_month prediction")
    assert '"a ""q"", b"' in text
    back = {r["id"]: r for r in sinks.read_report_csv(spark, path).collect()}
    assert back["a"]["name"] == 'a "q", b' and back["a"]["supply"] == " sp " and back["a"]["pred_3_days"] is None
    assert back["b"]["name"] == "line\nbreak" and back["b"]["supply"] is None and back["b"]["pred_3_days"] == 1.0


def test_trend_model_beats_persistence_and_reloads(spark):
    series = {f"t{k}": [10.0 + k + s * 0.05 * (k + 1) for s in range(400)] for k in range(6)}
    history = price_rows(spark, series)
    split = training.split_series(history, by="time", cutoff=day(300))
    state = training.fit_on_train(split, reg=1e-6)
    test = cut_samples(split.positioned.where(F.col("split") == "test"), training.SAMPLE_KEYS)
    scored = training.score(test, state)
    model_rmse = M.mean_rmse(scored).first()["mean_rmse"]
    base = M.mean_rmse(test.withColumn("yhat", M.persistence_forecast("x"))).first()["mean_rmse"]
    assert model_rmse < base
    path = f"{run_dir(spark, 'trend_test')}/model"
    training.save_forecaster(spark, state, split.index, path)
    loaded, _ = training.load_forecaster(spark, path)
    again = {(r["crypto"], r["window_idx"]): r["yhat"] for r in training.score(test, loaded).collect()}
    first = {(r["crypto"], r["window_idx"]): r["yhat"] for r in scored.collect()}
    assert again.keys() == first.keys()
    for k in first:
        assert again[k] == pytest.approx(first[k])


def test_rounds_stop_ten_after_the_best(spark):
    history = price_rows(spark, {f"t{k}": [5.0 + k + 0.1 * s for s in range(200)] for k in range(4)})
    split = training.split_series(history)
    _, log, best = training.fit_with_validation(split, max_rounds=100, patience=10)
    losses = [r.val_loss for r in log]
    assert best == 1 + int(np.argmin(losses))
    assert len(log) == min(100, best + 10)


def test_weights_loader_checks_shape(spark):
    ts = datetime(2026, 1, 1, tzinfo=timezone.utc)
    rows = [(1, h, ts, 0.0, [0.0] * 90) for h in range(1, 31)] + [(2, 1, ts, 0.0, [0.0] * 90)]
    from pricewave.operators.forecaster import newest_forecaster

    with pytest.raises(ValueError):
        newest_forecaster(spark.createDataFrame(rows, FORECASTER_WEIGHTS))
    assert newest_forecaster(spark.createDataFrame(rows[:30], FORECASTER_WEIGHTS)).version == 1


def test_serving_forecast_by_key(spark):
    series = {"a": [float(v) for v in range(1, 41)], "b": [2.0] * 10, "c": [float(v) for v in range(50, 85)]}
    ts = datetime(2026, 1, 1, tzinfo=timezone.utc)
    # A model whose scaled output is the last scaled price, for every horizon.
    weights = []
    for h in range(1, 31):
        w = [0.0] * 90
        w[3 * 29 + 2] = 1.0
        weights.append((1, h, ts, 0.0, w))
    from pricewave.operators.forecaster import newest_forecaster

    model = newest_forecaster(spark.createDataFrame(weights, FORECASTER_WEIGHTS))
    forecasts, _ = serving.forecast_assets(price_rows(spark, series), model)
    got = {r["crypto"]: r["day_1"] for r in forecasts.collect()}
    assert set(got) == {"a", "c"}
    # Serving windows hold prices 11..40 and 55..84; every clean price spans 1..84.
    scaled_a = (40.0 - 11.0) / (84.0 - 11.0)
    assert got["a"] == pytest.approx(scaled_a * (84.0 - 1.0) + 1.0)
    assert got["c"] == pytest.approx(84.0)


def test_newest_usable_falls_back_past_broken_candidates(spark):
    log = _log(spark, [(0, 0, _msg("a")), (0, 1, _msg("b", "c")), (0, 2, None), (0, 3, '{"data":[]}'),
                       (0, 4, '{"data":[{"id":"x"'), (1, 0, _msg("p")), (1, 1, _msg("q"))])
    picked = {r["partition"]: r["offset"] for r in snapshots.newest_usable(log, None, candidates=2).collect()}
    assert picked == {0: 1, 1: 1}
    assert [r["offset"] for r in snapshots.newest_usable(log, 0, candidates=3).collect()] == [1]
    assert [r["id"] for r in snapshots.latest_snapshot(log).collect()] == ["b", "c"]


def test_search_for_the_newest_message_reaches_no_further_than_twice_the_broken_ones(spark, monkeypatch):
    log = _log(spark, [(0, i, _msg("a") if i < 3000 else None) for i in range(4000)])
    looked_at, between = [], snapshots._between

    def watched(log, ranges):
        looked_at.extend(ranges.values())
        return between(log, ranges)

    monkeypatch.setattr(snapshots, "_between", watched)
    assert [r["offset"] for r in snapshots.newest_usable(log).collect()] == [2999]
    assert min(low for low, _ in looked_at) >= 4000 - 2 * 1000 - 16
    assert snapshots.newest_usable(log.where("offset >= 3000")).count() == 0
    assert snapshots.newest_usable(log.where("false"), None).count() == 0


def test_assets_unseen_by_a_saved_index_share_one_extra_code(spark):
    saved = spark.createDataFrame([("a", 5, 0.0), ("b", 3, 1.0)], "crypto string, n_rows long, crypto_index double")
    rows = price_rows(spark, {"a": [1.0], "b": [2.0], "new1": [3.0], "new2": [4.0]})
    got = {r["crypto"]: r["crypto_index"] for r in C.clean_history(rows, saved, 2).collect()}
    assert got == {"a": 0.0, "b": 1.0, "new1": 2.0, "new2": 2.0}
