"""The physical plans keep the properties the jobs are designed around."""

from __future__ import annotations

import pytest

from pricewave import config
from pricewave.operators import clean as C
from pricewave.operators import ordering
from pricewave.operators.windows import serving_windows
from pricewave.plans import market_jobs as J
from pricewave.plans.serving import serving_inputs
from pricewave.sources.tables import read_table


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def test_serving_windows_limit_before_the_shuffle(spark, folder):
    plan = _final_plan(serving_windows(C.clean_history(read_table(spark, folder, "recent_prices"))))
    partial = plan.find("WindowGroupLimit")
    assert "Partial" in plan and partial >= 0
    # The partial top-k sits below (is printed after) the first exchange.
    assert plan.rfind("WindowGroupLimit") > plan.find("Exchange hashpartitioning")


def test_series_numbering_reads_its_written_layout(spark, folder):
    plan = _final_plan(J.series_positions(spark, folder))
    # The rows were range-partitioned before they were written; only their spans are shuffled after that.
    assert "rangepartitioning" not in plan
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_lookback_pushes_its_bounds_into_the_scan(spark, folder):
    plan = J.lookback_recent(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time," in plan


def test_report_joins_are_broadcast(spark, folder):
    plan = _final_plan(J.forecast_report(spark, folder))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("job", ["clean_history", "series_positions", "split_rows", "decode_snapshots"])
def test_no_python_outside_scoring_and_fitting(spark, folder, job):
    plan = _final_plan(getattr(J, job)(spark, folder))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInPandas" not in plan


def test_serving_reads_the_recent_table_once(spark, folder):
    inputs = serving_inputs(read_table(spark, folder, "recent_prices"))
    for df in [inputs.clean, inputs.windows]:
        assert not any("recent_prices" in path for path in df.inputFiles())


def test_the_asset_index_is_sized_by_its_counts_not_by_the_scan(spark, folder, monkeypatch):
    monkeypatch.setattr(config, "TARGET_PARTITION_BYTES", 10_000)
    used = []

    def counted(df):
        used.append(config.partitions_for(df))
        return used[-1]

    monkeypatch.setattr(ordering, "partitions_for", counted)
    history = read_table(spark, folder, "price_history")
    C.index_assets(history).collect()
    assert used == [config.shuffle_partitions(spark)]
    assert config.partitions_for(history) > used[0]
