"""Backtests see nothing after their cutoff; the cycle, the report table and the streamed refresh survive reruns."""

from __future__ import annotations

from datetime import date, timedelta

from pricewave.plans import market_jobs, training
from pricewave.schemas import PRICE_ROWS, TABLE_SCHEMAS
from pricewave.sources.published import parts, published, read_parts
from pricewave.streaming.jobs import start_recent_prices


def _prices(spark, asset, first, values):
    day = date.fromisoformat(first)
    rows = [(asset, f"{day + timedelta(i)}T00:00:00.000Z", str(v), None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, PRICE_ROWS)


def test_backtest_uses_only_rows_before_the_cutoff(spark):
    # 100 days before the cutoff and 40 after it; the second asset has too few rows after it.
    history = _prices(spark, "a", "2024-08-23", [10 + i % 7 for i in range(140)]).union(
        _prices(spark, "b", "2024-08-23", [5] * 110)
    )
    later = history.where("date >= '2024-12-31'")
    first = training.backtest(history, "2024-12-01").collect()
    again = training.backtest(history.union(later).union(later), "2024-12-01").collect()
    assert [r.crypto for r in first] == ["a"]
    assert first[0].y == [float(10 + i % 7) for i in range(100, 130)]
    assert first[0].naive == [float(10 + 99 % 7)] * 30
    assert first[0].yhat == again[0].yhat


def test_backtest_without_training_samples_has_no_forecast(spark):
    history = _prices(spark, "a", "2024-11-01", range(1, 61))
    [row] = training.backtest(history, "2024-12-01").collect()
    assert row.yhat is None and row.naive == [30.0] * 30


def test_backtest_query_reports_every_cutoff(spark, data_dir):
    rows = market_jobs.walk_forward_backtest(spark, str(data_dir / "sf0.01")).collect()
    assert {str(r.cutoff) for r in rows} == {"2023-12-01", "2024-12-01", "2025-12-01"}
    assert all(r.n_assets > 0 and r.model_rmse <= 1.5 * r.naive_rmse for r in rows)


def test_cycle_report_has_the_predictions_of_the_refreshed_table(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    keys = ["id", "rank", "priceUsd", "pred_1_day IS NULL AS a", "pred_1_month IS NULL AS b"]
    cycle = market_jobs.full_market_cycle(spark, folder).selectExpr(*keys)
    daily = market_jobs.daily_refresh_and_forecast(spark, folder).selectExpr(*keys)
    assert sorted(map(str, cycle.collect())) == sorted(map(str, daily.collect()))


def test_report_table_grows_only_by_missing_reports(spark, data_dir, tmp_path):
    folder = data_dir / "odd"
    for name in ("snapshot_log", "recent_prices", "forecaster_weights"):
        (tmp_path / f"{name}.parquet").symlink_to(folder / f"{name}.parquet")
    reports = spark.read.parquet(str(folder / "published_reports.parquet"))
    target = str(tmp_path / "published_reports.parquet")
    reports.where("snapshot_offset % 2 = 0").write.parquet(target)
    first = market_jobs.report_history(spark, str(tmp_path))
    made = first.count() - reports.where("snapshot_offset % 2 = 0").count()
    assert made > 0 and market_jobs.report_history(spark, str(tmp_path)).count() == first.count()
    # Reports published later appear, repeats included; one that was made here already gives way to them.
    late = reports.where("snapshot_offset % 2 = 1")
    taken = first.join(reports.select("snapshot_offset", "snapshot_at").distinct(), ["snapshot_offset", "snapshot_at"], "left_anti").limit(1)
    late.unionByName(taken).unionByName(taken).write.mode("append").parquet(target)
    key = taken.first()
    replaced = first.where((first.snapshot_offset == key.snapshot_offset) & (first.snapshot_at == key.snapshot_at)).count()
    assert market_jobs.report_history(spark, str(tmp_path)).count() == reports.count() + made - replaced + 2


def test_streamed_refresh_replaces_attempts_across_a_restart(spark, tmp_path):
    source, out, place = (str(tmp_path / name) for name in ("responses", "out", "table"))

    def land(*attempts):
        rows = [(pos, f"coin-{pos}", attempt, 200, None, 0, 100, body) for pos, attempt, body in attempts]
        spark.createDataFrame(rows, TABLE_SCHEMAS["history_responses"]).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(TABLE_SCHEMAS["history_responses"]).parquet(source)
        start_recent_prices(stream, out, place).awaitTermination()
        return sorted((r.crypto, r.priceUsd) for r in read_parts(spark, place, PRICE_ROWS).collect())

    good, failed = '{"data":[{"priceUsd":%d,"time":7}]}', '{"error":"down"}'
    assert land((1, 1, good % 5), (2, 2, good % 6)) == [("coin-1", "5"), ("coin-2", "6")]
    # A later attempt replaces an earlier one even if it failed; an early attempt that lands late changes nothing.
    assert land((1, 2, failed), (2, 1, good % 9), (3, 1, good % 7)) == [("coin-2", "6"), ("coin-3", "7")]
    quarantined = spark.read.parquet(published(spark, f"{out}/quarantine/1")).collect()
    assert [(r.crypto, r.reason) for r in quarantined] == [("coin-1", "error")]
    # One asset's response rewrites only the part that its asset belongs to.
    before = {table: parts(spark, table) for table in (place, f"{out}/standing")}
    assert land((3, 2, good % 8)) == [("coin-2", "6"), ("coin-3", "8")]
    for table, old in before.items():
        new = parts(spark, table)
        assert len(new) == len(old) and sum(new[part] != old[part] for part in new) == 1


def test_jobs_share_a_series_prepared_once(spark, data_dir, monkeypatch):
    folder = str(data_dir / "sf0.01")
    series = training.split_series(market_jobs._t(spark, folder, "price_history"))
    alone = {r.split: r.n_samples for r in market_jobs.evaluate_forecaster(spark, folder).collect()}
    # With a prepared series no job may prepare another.
    monkeypatch.setattr(training, "split_series", None)
    trained = {r.split: r.n_samples for r in market_jobs.train_forecaster(spark, folder, series).collect()}
    evaluated = {r.split: r.n_samples for r in market_jobs.evaluate_forecaster(spark, folder, series).collect()}
    assert trained == evaluated == alone
