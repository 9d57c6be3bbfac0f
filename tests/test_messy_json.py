"""Feed bodies and snapshot messages that are nearly right. All texts are made up for the tests."""

import json

from pricewave.sources import feed, snapshots
from pricewave.sources.snapshots import publish_snapshots


def _log(spark, values):
    rows = [(0, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset bigint, value string").selectExpr(
        "partition", "offset", "timestamp'2026-12-01' AS timestamp", "value"
    )


def _responses(spark, bodies):
    rows = [(i, f"coin-{i}", 1, 200, 0, 100, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(
        rows, "asset_pos bigint, crypto string, attempt int, status int, start_ms bigint, end_ms bigint, body string"
    )


def test_text_after_the_object_is_not_json(spark):
    good = '{"data":[{"id":"a"}]}'
    log = _log(spark, [good, good + " x", good + ",{}", good + "  "])
    assert sorted(r.offset for r in snapshots.usable_messages(log).collect()) == [0, 3]
    status = feed.response_status(_responses(spark, ['{"data":[]}', '{"data":[]} trailing'])).orderBy("asset_pos")
    assert [r.reason for r in status.collect()] == [None, "not_json"]


def test_an_odd_element_leaves_the_others_alone(spark):
    log = _log(spark, ['{"data":[{"id":"a","rank":1.50},5,null,{"id":"b"}]}'])
    rows = snapshots.decode_snapshots(log).orderBy("asset_pos").collect()
    assert [(r.asset_pos, r.id, r["rank"]) for r in rows] == [(0, "a", "1.50"), (1, None, None), (2, None, None), (3, "b", None)]
    entries = feed.flatten_history(_responses(spark, ['{"data":[{"priceUsd":"2","time":7},5]}'])).collect()
    assert sorted((r.priceUsd or "", r.time or 0) for r in entries) == [("", 0), ("2", 7)]


def test_schema_counts_bodies_with_a_repeated_key(spark):
    bodies = ['{"data":[{"time":1,"time":2,"priceUsd":"3"}]}', '{"x":1,"x":2,"data":[{"time":"4"}]}']
    found = {(r.field, r.kind): r.n for r in feed.infer_feed_schema(_responses(spark, bodies)).collect()}
    assert found == {("time", "number"): 1, ("time", "string"): 1, ("priceUsd", "string"): 1}


def test_oversize_messages_are_encoded_but_set_aside_from_the_log(spark, tmp_path):
    large = json.dumps({"data": [{"id": "a", "name": "n" * 11_000_000}]})
    encoded = snapshots.encode_snapshots(_log(spark, [large, '{"data":[{"id":"b"}]}']))
    assert encoded.count() == 2
    assert publish_snapshots(encoded, str(tmp_path / "log")) == 1
    assert spark.read.parquet(str(tmp_path / "log" / "_oversize")).count() == 1
