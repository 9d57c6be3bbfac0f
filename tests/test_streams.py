"""Streams run in two steps over a growing folder must equal one batch run.

All messages and prices here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import types as T

from pricewave.operators.candles import CANDLES
from pricewave.schemas import PRICE_ROWS, SNAPSHOT_LOG, TABLE_SCHEMAS
from pricewave.sources import snapshots
from pricewave.sources.published import published, read_parts, versions
from pricewave.streaming import jobs as S


def _msg(*ids):
    return json.dumps({"data": [{"id": i, "rank": str(k + 1), "priceUsd": 1.5e-05} for k, i in enumerate(ids)]})


def _log_rows(offsets):
    ts = datetime(2026, 12, 1, tzinfo=timezone.utc)
    bad = {2: None, 4: '{"data":[]}', 5: '{"data":[{"id":"x"'}
    return [(0, o, ts, bad.get(o, _msg(*[f"a{o}", "b"]))) for o in offsets]


def _stream(spark, folder):
    return spark.readStream.schema(SNAPSHOT_LOG).option("maxFilesPerTrigger", 1).parquet(folder)


def test_snapshot_streams_resume_without_loss_or_repeats(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    spark.createDataFrame(_log_rows(range(0, 4)), SNAPSHOT_LOG).write.parquet(f"{src}/batch1")
    S._finish(*S.start_snapshot_log(_stream(spark, f"{src}/*"), f"{out}/log"))
    S._finish(S.start_decoded_snapshots(_stream(spark, f"{src}/*"), f"{out}/decoded"))
    S._finish(S.start_latest_snapshot(_stream(spark, f"{src}/*"), f"{out}/latest"))
    first = spark.read.parquet(published(spark, f"{out}/latest/current")).collect()
    assert [(r["partition"], r["offset"], r["n_assets"]) for r in first] == [(0, 3, 2)]

    # More messages land; the same checkpoints pick up only the new files.
    spark.createDataFrame(_log_rows(range(4, 8)), SNAPSHOT_LOG).write.parquet(f"{src}/batch2")
    S._finish(*S.start_snapshot_log(_stream(spark, f"{src}/*"), f"{out}/log"))
    S._finish(S.start_decoded_snapshots(_stream(spark, f"{src}/*"), f"{out}/decoded"))
    S._finish(S.start_latest_snapshot(_stream(spark, f"{src}/*"), f"{out}/latest"))

    whole = spark.createDataFrame(_log_rows(range(0, 8)), SNAPSHOT_LOG)
    log = sorted(r["offset"] for r in spark.read.parquet(f"{out}/log/log").collect())
    assert log == sorted(r["offset"] for r in snapshots.usable_messages(whole).collect())
    bad = sorted(r["offset"] for r in spark.read.parquet(f"{out}/log/quarantine").collect())
    assert bad == [2, 4, 5]
    decoded = sorted(tuple(r) for r in spark.read.parquet(f"{out}/decoded/assets").collect())
    assert decoded == sorted(tuple(r) for r in snapshots.decode_snapshots(whole).collect())
    assert decoded[0][-1] is None and any(r[11] == "1.5e-05" for r in decoded)
    latest = spark.read.parquet(published(spark, f"{out}/latest/current")).collect()
    assert [(r["partition"], r["offset"], r["n_assets"]) for r in latest] == [(0, 7, 2)]


def test_clean_history_stream_quarantines_rejects(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    rows = [("a", "2024-01-01T00:00:00.000Z", "1.5", 1), ("a", "2024-01-02T00:00:00.000Z", "n/a", 2),
            ("b", "2024/01/03", "2", 3), ("b", "2024-01-04T00:00:00.000Z", " 2.25", None)]
    spark.createDataFrame(rows[:2], PRICE_ROWS).write.parquet(f"{src}/batch1")
    stream = spark.readStream.schema(PRICE_ROWS).parquet(f"{src}/*")
    S._finish(*S.start_clean_history(stream, out))
    spark.createDataFrame(rows[2:], PRICE_ROWS).write.parquet(f"{src}/batch2")
    S._finish(*S.start_clean_history(spark.readStream.schema(PRICE_ROWS).parquet(f"{src}/*"), out))
    clean = sorted((r["crypto"], r["priceUsd"]) for r in spark.read.parquet(f"{out}/clean").collect())
    assert clean == [("a", 1.5), ("b", 2.25)]
    rejects = sorted(r["reason"] for r in spark.read.parquet(f"{out}/rejects").collect())
    assert rejects == ["bad_date", "bad_price"]


def test_stream_reports_after_a_restart_equal_the_batch_reports(spark, data_dir, tmp_path):
    from compare import diff

    from pricewave.plans import market_jobs

    tables, src = str(data_dir / "sf0.001"), str(tmp_path / "src")
    log = spark.read.schema(SNAPSHOT_LOG).parquet(f"{tables}/snapshot_log.parquet")
    jobs = {"report": S.start_forecast_report, "totals": S.start_symbol_totals}
    for number, part in enumerate(("offset < 1", "offset >= 1")):
        log.where(part).write.parquet(f"{src}/batch{number}")
        for name, start in jobs.items():
            S._finish(start(_stream(spark, f"{src}/*"), tables, str(tmp_path / name)))
    batch = {"report": market_jobs.forecast_report, "totals": market_jobs.dashboard_symbol_totals}
    for name, job in batch.items():
        streamed = spark.read.parquet(f"{published(spark, f'{tmp_path}/{name}/{name}')}/rows").collect()
        # Predictions agree to rounding: the batched matrix product may sum in another order.
        problem = diff(streamed, job(spark, tables).collect())
        assert not problem, problem


def test_a_repeated_batch_changes_nothing(spark, data_dir, tmp_path):
    tables, src, out = str(data_dir / "sf0.001"), str(tmp_path / "src"), str(tmp_path / "out")
    spark.read.schema(SNAPSHOT_LOG).parquet(f"{tables}/snapshot_log.parquet").write.parquet(src)
    S._finish(S.start_symbol_totals(_stream(spark, src), tables, out))
    before = versions(spark, f"{out}/totals")
    # As if the stream had stopped after publishing its last batch, but before noting it.
    last = max((tmp_path / "out/_chk/commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last.unlink()
    (last.parent / f".{last.name}.crc").unlink(missing_ok=True)
    S._finish(S.start_symbol_totals(_stream(spark, src), tables, out))
    assert versions(spark, f"{out}/totals") == before


def test_asset_index_stream_counts_on_after_a_restart(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    for number, assets in enumerate(("aab", "bbbc")):
        rows = [(a, "2024-01-01T00:00:00.000Z", "1", 1) for a in assets]
        spark.createDataFrame(rows, PRICE_ROWS).write.parquet(f"{src}/batch{number}")
        S._finish(S.start_asset_row_counts(spark.readStream.schema(PRICE_ROWS).parquet(f"{src}/*"), out))
    found = spark.read.parquet(published(spark, f"{out}/index")).collect()
    assert {(r.crypto, r.n_rows, r.crypto_index) for r in found} == {("b", 4, 0.0), ("a", 2, 1.0), ("c", 1, 2.0)}


def test_candles_do_not_depend_on_order_or_repeats(spark, tmp_path):
    start = datetime(2026, 11, 30, 22, tzinfo=timezone.utc)
    rows = [(i % 2, i, start + timedelta(minutes=37 * i), json.dumps({"data": [{"id": "a", "priceUsd": str((i * 7) % 11)}, {"id": None, "priceUsd": "99"}]})) for i in range(20)]
    found = []
    for name, order in (("forward", [rows[:9], rows[9:]]), ("backward", [rows[12:], rows[:12], rows[5:15]])):
        src, out = str(tmp_path / name), str(tmp_path / f"{name}-out")
        for part in order:
            spark.createDataFrame(part, SNAPSHOT_LOG).coalesce(1).write.mode("append").parquet(src)
            S._finish(S.start_daily_candles(_stream(spark, src), out))
        candles = read_parts(spark, f"{out}/candles", T.StructType.fromDDL(CANDLES)).collect()
        found.append({(r.id, str(r.day)): (r.open.price, r.high, r.low, r.close.price) for r in candles})
    prices = [(r[2].date().isoformat(), float((r[1] * 7) % 11)) for r in rows]
    days = {day: [p for d, p in prices if d == day] for day, _ in prices}
    assert found[0] == found[1] == {("a", day): (p[0], max(p), min(p), p[-1]) for day, p in days.items()}


def test_a_backlog_of_price_files_is_indexed_in_one_batch(spark, tmp_path, monkeypatch):
    rows = [(f"coin-{i % 3}", "2024-01-01T00:00:00.000Z", "1", i) for i in range(12)]
    spark.createDataFrame(rows, PRICE_ROWS).repartition(6).write.parquet(f"{tmp_path}/price_history.parquet")
    monkeypatch.setattr(S, "run_dir", lambda spark, job: f"{tmp_path}/{job}")
    found = S.stream_asset_row_counts(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in found) == [("coin-0", 4, 0.0), ("coin-1", 4, 1.0), ("coin-2", 4, 2.0)]
    assert len(versions(spark, f"{tmp_path}/stream_asset_row_counts/index")) == 1


def test_a_backlog_of_responses_refreshes_prices_once(spark, tmp_path, monkeypatch):
    sent, body = datetime(2026, 12, 1, tzinfo=timezone.utc), '{"data":[{"priceUsd":"1","time":5,"date":"d"}]}'
    # A made-up rate limit is retried with success for every asset.
    rows = [(p, f"coin-{p}", a, 200, sent, 0, 10, body if a == 2 else None) for p in range(6) for a in (1, 2)]
    schema = TABLE_SCHEMAS["history_responses"]
    spark.createDataFrame([dict(zip(("asset_pos", "crypto", "attempt", "status", "requested_at", "start_ms", "end_ms", "body"), r)) for r in rows], schema).repartition(5).write.parquet(f"{tmp_path}/history_responses.parquet")
    monkeypatch.setattr(S, "run_dir", lambda spark, job: f"{tmp_path}/{job}")
    found = S.stream_recent_prices_refresh(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in found) == [(f"coin-{p}", "d", "1", 5) for p in range(6)]
    assert len(versions(spark, f"{tmp_path}/stream_recent_prices_refresh/standing")) == 1
