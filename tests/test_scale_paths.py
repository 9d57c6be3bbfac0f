"""The code paths taken on large inputs give the same rows as the small-input paths.

Size limits are set to zero so that per-asset tables are never broadcast and the
asset index is numbered with the distributed range layout, and the partition
count is changed, as happens when tables grow.
"""

from __future__ import annotations

import pytest

from compare import diff, duck_connection
import pricewave.operators.clean as clean_ops
import pricewave.operators.joins as join_ops
import pricewave.operators.ordering as ordering_ops
import pricewave.operators.report as report_ops
import pricewave.sources.sinks as sink_ops
from pricewave.plans import expected_sql, market_jobs

JOBS = ["index_assets", "sort_history", "series_positions", "split_training_samples", "validation_tail",
        "forecast_report", "merge_recent_into_history"]


@pytest.fixture
def large_paths(spark, monkeypatch):
    for module, name in [(ordering_ops, "BROADCAST_SPAN_ROWS"), (join_ops, "BROADCAST_ROWS"),
                         (report_ops, "BROADCAST_ROWS"),
                         (sink_ops, "BROADCAST_ROWS")]:
        monkeypatch.setattr(module, name, 0)
    saved = {k: spark.conf.get(k) for k in ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.shuffle.partitions"]}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    yield
    for k, v in saved.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("name", JOBS)
def test_large_input_paths_match_sql(spark, data_dir, large_paths, name):
    folder = str(data_dir / "odd")
    got = getattr(market_jobs, name)(spark, folder).collect()
    expected = duck_connection(folder).execute(expected_sql.ORACLES[name]).fetchall()
    problem = diff(got, expected)
    assert not problem, problem


def test_a_hot_asset_spreads_over_partitions(spark):
    from pyspark.sql import functions as F

    # One made-up asset holds a third of all rows.
    rows = [("hot", f"d{i:06d}", float(i % 97)) for i in range(3000)]
    rows += [(f"a{i % 100:03d}", f"d{i:06d}", float(i % 89)) for i in range(6000)]
    df = spark.createDataFrame(rows, "crypto string, date string, priceUsd double")
    laid_out = ordering_ops._ordered_layout(df, ["crypto"], [F.col("date").asc(), F.col("priceUsd").asc()], 8)
    sizes = [r["count"] for r in laid_out.groupBy("_pid").count().collect()]
    assert max(sizes) <= 2 * (len(rows) / 8)
    hot_parts = laid_out.where(F.col("crypto") == "hot").select("_pid").distinct().count()
    assert hot_parts >= 2
    numbered = ordering_ops.number_rows(df, ["date", "priceUsd"], ["crypto"], size_col="n", num_partitions=8)
    hot = sorted(r["pos"] for r in numbered.where(F.col("crypto") == "hot").collect())
    assert hot == list(range(3000))
