"""Published tables are switched as a whole, replace only what changed, and never become empty.

All prices and responses are made up for the tests.
"""

import os
from collections import Counter
from pathlib import Path

import pytest

from pricewave.config import passing_runs, run_dir
from pricewave.operators.clean import clean_history, fitted_index
from pricewave.operators.joins import stage
from pricewave.operators.ordering import number_rows
from pricewave.plans.ingest import refresh_history
from pricewave.schemas import PRICE_ROWS
from pricewave.sources import published as P
from pricewave.sources.sinks import merge_into_history, write_history


def _responses(spark, *bodies):
    rows = [(i, f"coin-{i}", 1, 200, 0, 100, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(
        rows, "asset_pos bigint, crypto string, attempt int, status int, start_ms bigint, end_ms bigint, body string"
    )


def _files(folder):
    return {str(p): os.stat(p).st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def test_second_run_replaces_and_empty_run_keeps_the_table(spark, tmp_path):
    place = str(tmp_path / "recent")
    good, failed = '{"data":[{"priceUsd":"%d","time":7}]}', '{"error":"down"}'
    for price in (1, 2):
        assert refresh_history(_responses(spark, good % price, failed), place).count() == 1
        assert P.read_parts(spark, place, PRICE_ROWS).first().priceUsd == str(price)
    assert refresh_history(_responses(spark, failed, good % 3), place, "stop").count() == 0
    assert P.read_parts(spark, place, PRICE_ROWS).first().priceUsd == "2"
    assert refresh_history(_responses(spark, good % 4, failed), place, "stop").count() == 1
    assert P.read_parts(spark, place, PRICE_ROWS).first().priceUsd == "4"


def test_merge_rewrites_only_the_months_it_touches(spark, tmp_path):
    place = str(tmp_path / "history")
    old = [("a", f"2026-{month:02d}-0{day}T00:00:00.000Z", "1", None) for month in range(1, 12) for day in (1, 2)]
    # Rows without a usable date; the first and last are equal to recent rows, the third has another price.
    odd = [("a", None, "7", 5), ("a", None, "7", 5), ("a", None, "8", 5), ("b", "2026/11/03", "9", None), ("b", None, None, None)]
    write_history(spark.createDataFrame(old + odd, PRICE_ROWS), place)
    before, months = _files(place), P.parts(spark, place)
    assert set(months) == {f"2026-{month:02d}" for month in range(1, 12)} | {"other"}

    recent = [("a", "2026-11-02T00:00:00.000Z", "5", None), ("a", "2026-12-01T00:00:00.000Z", "6", None),
              ("a", None, "7", 5), ("b", None, None, None), ("b", None, None, None)]
    merged = merge_into_history(spark.createDataFrame(recent, PRICE_ROWS), place)
    expected = Counter(old[:-1] + recent + [("a", None, "8", 5), ("b", "2026/11/03", "9", None)])
    assert Counter(map(tuple, merged.collect())) == expected
    now = P.parts(spark, place)
    assert {month for month in now if now[month] != months.get(month)} == {"2026-11", "2026-12", "other"}
    assert before.items() <= _files(place).items()
    again = merge_into_history(spark.createDataFrame(recent, PRICE_ROWS), place)
    assert Counter(map(tuple, again.collect())) == expected


def test_readers_find_a_whole_table_while_another_is_written(spark, tmp_path):
    place = str(tmp_path / "table")

    def rows():
        return spark.read.parquet(P.published(spark, place)).count()

    P.publish(spark, place, spark.range(3).write.parquet)

    def write(folder):
        spark.range(5).write.parquet(folder)
        assert rows() == 3

    P.publish(spark, place, write)
    assert rows() == 5

    def fail(folder):
        spark.range(9).write.parquet(folder)
        raise OSError("out of space")

    with pytest.raises(OSError):
        P.publish(spark, place, fail)
    assert rows() == 5


def test_a_repeated_write_is_published_once(spark, tmp_path):
    place = str(tmp_path / "table")
    for n in (1, 2):
        P.publish(spark, place, spark.range(n).write.parquet, once="batch-7")
    assert spark.read.parquet(P.published(spark, place)).count() == 1
    assert len(P.versions(spark, place)) == 1


def test_replaced_versions_expire_unless_they_are_needed(spark, tmp_path):
    place = str(tmp_path / "table")
    for n in range(5):
        P.publish(spark, place, spark.range(n + 1).write.parquet, retain_seconds=0)
        assert len(P.versions(spark, place)) == 1
    assert len(list(Path(place).iterdir())) == 2
    assert spark.read.parquet(P.published(spark, place)).count() == 5

    parted = str(tmp_path / "parted")
    P.publish_parts(spark.createDataFrame([(1, "x"), (1, "y")], "v int, part string"), parted, retain_seconds=0)
    schema = spark.range(0).selectExpr("1 AS v").schema
    for v in (2, 3, 4):
        P.publish_parts(spark.createDataFrame([(v, "x")], "v int, part string"), parted, ["x"], retain_seconds=0)
        assert sorted(r.v for r in P.read_parts(spark, parted, schema).collect()) == [1, v]
    # The first version still holds part y.
    assert len(P.versions(spark, parted)) == 2


def test_passing_runs_leave_no_files(spark):
    stages = Path(run_dir(spark, "stage").removeprefix("file:")).parent
    stage(spark.range(3), "lasting")
    before = set(stages.iterdir())
    with passing_runs(spark):
        assert stage(spark.range(3), "passing").count() == 3
        assert len(set(stages.iterdir()) - before) == 1
    assert set(stages.iterdir()) == before


def test_numbering_does_not_depend_on_exchange_reuse(spark):
    rows = spark.range(200_000).selectExpr("id % 7 AS g", "hash(id) AS v")
    found = []
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            numbered = number_rows(rows, ["v"], ["g"], size_col="n")
            found.append(numbered.selectExpr("count(*)", "sum(hash(g, v, pos, n))", "max(pos)").first())
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")
    assert found[0] == found[1]
    assert found[0][0] == 200_000


def test_unseen_assets_get_one_extra_code_with_or_without_a_known_index_size(spark):
    def prices(*assets):
        return spark.createDataFrame(
            [(a, "2026-11-30T00:00:00.000Z", "1.5", 0) for a in assets], "crypto string, date string, priceUsd string, time bigint"
        )

    index, n = fitted_index(prices("a", "a", "b"))
    for size in (n, None):
        codes = {r.crypto: r.crypto_index for r in clean_history(prices("a", "b", "c", "d"), index, size).collect()}
        assert codes == {"a": 0.0, "b": 1.0, "c": 2.0, "d": 2.0}
