"""The feed client against a transport made up for the test."""

from __future__ import annotations

import sys

from pyspark import cloudpickle

from pricewave.sources.feed import fetch_history

# The transport below runs inside tasks, which can't import this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Made-up answers per asset, in the order of the requests.
ANSWERS = {
    "fine": [(200, "{}")],
    "busy-once": [(429, None), (200, "{}")],
    "busy": [(429, None), (429, "slow down"), (200, "never asked for")],
    "broken": [(502, "<html>"), (200, "never asked for")],
}


def _transport():
    asked: dict[str, int] = {}

    def transport(crypto, start_ms, end_ms, context=None):
        asked[crypto] = asked.get(crypto, 0) + 1
        status, body = ANSWERS[crypto][asked[crypto] - 1]
        return status, body if context is None else f"{context}:{start_ms}-{end_ms}"

    return transport


def _assets(spark):
    rows = [(i, crypto, f"host{i}") for i, crypto in enumerate(ANSWERS)]
    return spark.createDataFrame(rows, "asset_pos long, crypto string, host string")


def test_only_a_rate_limit_is_retried_and_only_once(spark):
    got = fetch_history(_assets(spark), 5, 9, _transport(), retry_wait_s=0).collect()
    assert sorted((r.asset_pos, r.crypto, r.attempt, r.status, r.body) for r in got) == [
        (0, "fine", 1, 200, "{}"),
        (1, "busy-once", 1, 429, None),
        (1, "busy-once", 2, 200, "{}"),
        (2, "busy", 1, 429, None),
        (2, "busy", 2, 429, "slow down"),
        (3, "broken", 1, 502, "<html>"),
    ]
    assert {(r.start_ms, r.end_ms) for r in got} == {(5, 9)}


def test_the_context_column_reaches_the_transport(spark):
    fine = _assets(spark).where("crypto = 'fine'")
    [row] = fetch_history(fine, 5, 9, _transport(), retry_wait_s=0, context_col="host").collect()
    assert row.body == "host0:5-9"
