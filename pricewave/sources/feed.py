"""History responses from the price feed: retries, failures, entries and schema.

``responses`` holds one row per request attempt:
asset_pos, crypto, attempt, status, requested_at, start_ms, end_ms, body.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewave.functions.parse import json_data, json_is_object
from pricewave.schemas import FEED_ENTRY

MAX_ASSETS = 2000


def standing_responses(responses: DataFrame) -> DataFrame:
    """Per asset_pos, the attempt that stands: the one with the highest attempt number.

    A retry's response stands whatever it is; a second rate limit stands too.
    The last attempts are found from two narrow columns, so bodies are not sorted.
    """
    last = responses.groupBy("asset_pos").agg(F.max("attempt").alias("attempt"))
    return responses.join(last, ["asset_pos", "attempt"], "left_semi")


def resolve_retries(responses: DataFrame) -> DataFrame:
    """The standing attempt per asset_pos with its crypto, attempt, status and body."""
    return standing_responses(responses).select("asset_pos", "crypto", "attempt", "status", "body")


def _entries(body: Column) -> Column:
    return F.transform(json_data(body), lambda entry: F.from_json(entry, FEED_ENTRY))


def failure_reason(body: Column | str = "body") -> Column:
    """Why a response body is unusable: null_body, not_json, error or no_data; null if usable.

    Truncated text and HTML are not JSON objects; an empty data array is usable.
    """
    b = F.col(body) if isinstance(body, str) else body
    return (
        F.when(b.isNull(), "null_body")
        .when(~json_is_object(b), "not_json")
        .when(F.array_contains(F.json_object_keys(b), "error"), "error")
        .when(json_data(b).isNull(), "no_data")
    )


def response_status(responses: DataFrame) -> DataFrame:
    """One row per asset_pos: crypto, usable and the failure reason of its standing response."""
    standing = standing_responses(responses)
    reason = failure_reason("body")
    return standing.select(
        "asset_pos", "crypto", reason.isNull().alias("usable"), reason.alias("reason")
    )


def usable_responses(responses: DataFrame, on_error: str = "skip") -> DataFrame:
    """Standing responses that can be flattened.

    ``skip`` drops failed assets only. ``stop`` also drops every asset listed
    at or after the first failure, as a collector that aborts on error would.
    """
    standing = standing_responses(responses).withColumn("_reason", failure_reason("body"))
    usable = standing.where(F.col("_reason").isNull())
    if on_error == "stop":
        first_fail = standing.where(F.col("_reason").isNotNull()).agg(F.min("asset_pos")).first()[0]
        if first_fail is not None:
            usable = usable.where(F.col("asset_pos") < F.lit(first_fail))
    elif on_error != "skip":
        raise ValueError("on_error must be 'skip' or 'stop'")
    return usable.drop("_reason")


def failed_responses(responses: DataFrame) -> DataFrame:
    """Standing responses that failed, with asset and reason, for quarantine."""
    standing = standing_responses(responses).withColumn("reason", failure_reason("body"))
    return standing.where(F.col("reason").isNotNull())


def flatten_entries(usable: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per entry of every usable body: crypto, date, priceUsd and time as sent."""
    keep = keep or []
    exploded = usable.select("crypto", *keep, F.explode(_entries(F.col("body"))).alias("e"))
    return exploded.select(
        "crypto",
        *keep,
        F.col("e.date").alias("date"),
        F.col("e.priceUsd").alias("priceUsd"),
        F.col("e.time").try_cast("bigint").alias("time"),
    )


def flatten_history(responses: DataFrame, on_error: str = "skip") -> DataFrame:
    """Entries of every usable standing response, without bounds; repeats stay."""
    return flatten_entries(usable_responses(responses, on_error))


def bounded_entries(responses: DataFrame, on_error: str = "skip", keep: tuple[str, ...] = ()) -> DataFrame:
    """Entries whose time lies in their response's requested [start_ms, end_ms), with its ``keep`` columns."""
    entries = flatten_entries(usable_responses(responses, on_error), ["start_ms", "end_ms", *keep])
    inside = (F.col("time") >= F.col("start_ms")) & (F.col("time") < F.col("end_ms"))
    return entries.where(inside).select("crypto", "date", "priceUsd", "time", *keep)


def limit_assets(responses: DataFrame, n: int = MAX_ASSETS) -> DataFrame:
    """The first ``n`` listed assets of the requests, by asset_pos.

    A top-n: each task keeps its own n smallest before the final merge.
    """
    standing = responses.groupBy("asset_pos").agg(F.min("crypto").alias("crypto"))
    return standing.orderBy("asset_pos").limit(n).select("asset_pos", "crypto")


_KIND = (
    "CASE WHEN k IS NULL THEN NULL "
    "WHEN k = 'VOID' THEN 'null' "
    "WHEN k = 'STRING' THEN 'string' "
    "WHEN k = 'BOOLEAN' THEN 'boolean' "
    "WHEN k LIKE 'OBJECT%' THEN 'object' "
    "WHEN k LIKE 'ARRAY%' THEN 'array' "
    "ELSE 'number' END"
)


def infer_feed_schema(responses: DataFrame) -> DataFrame:
    """Field names and JSON kinds of the entries of usable responses, with counts.

    Field values are parsed into variants, so each keeps its JSON kind
    (string, number, boolean, null, object or array). A field that an entry
    repeats counts once per kind.
    """
    elements = usable_responses(responses).select(
        F.explode(F.from_json("body", "data array<string>")["data"]).alias("e")
    )
    kind = _KIND.replace("k", "schema_of_variant(x.value)")
    fields = F.expr(
        f"array_distinct(transform(map_entries(from_json(e, 'map<string,variant>')), "
        f"x -> struct(x.key AS field, {kind} AS kind)))"
    )
    return elements.select(F.inline(fields)).groupBy("field", "kind").agg(F.count(F.lit(1)).alias("n"))


# ----------------------------------------------------------------- fetching

Transport = Callable[..., tuple[int, str | None]]


def fetch_history(
    assets: DataFrame,
    start_ms: int,
    end_ms: int,
    transport: Transport,
    concurrency: int = 8,
    retry_wait_s: float = 30.0,
    context_col: str | None = None,
) -> DataFrame:
    """Fetch one daily-history response per listed asset, retrying once after HTTP 429.

    ``assets`` has asset_pos and crypto. ``transport(crypto, start_ms, end_ms)``
    performs one request and returns (status, body); it is injected so the
    job can run against any feed client. With ``context_col``, that column's
    value for the asset is passed as ``context=`` (an endpoint or credentials
    per asset, for example). Requests are spread over ``concurrency`` tasks;
    every attempt becomes a row, and a rerun of a failed task repeats its
    requests, so write the result once before use.
    """
    extra = [context_col] if context_col else []

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            contexts = pdf[context_col] if context_col else [None] * len(pdf)
            for pos, crypto, ctx in zip(pdf["asset_pos"], pdf["crypto"], contexts):
                kwargs = {"context": ctx} if context_col else {}
                for attempt in (1, 2):
                    sent = pd.Timestamp.now(tz="UTC")
                    status, body = transport(crypto, start_ms, end_ms, **kwargs)
                    rows.append((int(pos), crypto, attempt, int(status), sent, start_ms, end_ms, body))
                    if status != 429:
                        break
                    if attempt == 1 and retry_wait_s > 0:
                        time.sleep(retry_wait_s)
            yield pd.DataFrame(
                rows,
                columns=["asset_pos", "crypto", "attempt", "status", "requested_at", "start_ms", "end_ms", "body"],
            )

    schema = (
        "asset_pos bigint, crypto string, attempt int, status int, requested_at timestamp, "
        "start_ms bigint, end_ms bigint, body string"
    )
    spread = assets.select("asset_pos", "crypto", *extra).repartition(concurrency, "asset_pos")
    return spread.mapInPandas(fetch, schema)
