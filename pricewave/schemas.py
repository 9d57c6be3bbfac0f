"""Declared schemas and fixed column lists.

Every table is read with a declared schema so that a drifting feed fails
loudly at the boundary instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Daily price rows, as the collector lands them (long and 31-day tables).
PRICE_ROWS = T.StructType(
    [
        T.StructField("crypto", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("priceUsd", T.StringType()),
        T.StructField("time", T.LongType()),
    ]
)

# One row per request attempt made to the price feed.
HISTORY_RESPONSES = T.StructType(
    [
        T.StructField("asset_pos", T.LongType()),
        T.StructField("crypto", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("start_ms", T.LongType()),
        T.StructField("end_ms", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

# The market snapshot log: one whole-market JSON document per message.
SNAPSHOT_LOG = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Saved versions of the linear 30-horizon forecaster.
FORECASTER_WEIGHTS = T.StructType(
    [
        T.StructField("model_version", T.IntegerType()),
        T.StructField("horizon", T.IntegerType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("bias", T.DoubleType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
    ]
)

# The twelve per-asset fields of a market snapshot, in report order.
ASSET_FIELDS = [
    "id",
    "rank",
    "symbol",
    "name",
    "supply",
    "maxSupply",
    "marketCapUsd",
    "volumeUsd24Hr",
    "priceUsd",
    "changePercent24Hr",
    "vwap24Hr",
    "explorer",
]

# Forecast horizons shown in the report: (days ahead, forecast column, report column).
HORIZONS = [
    (1, "day_1", "pred_1_day"),
    (3, "days_3", "pred_3_days"),
    (7, "week_1", "pred_1_week"),
    (30, "month_1", "pred_1_month"),
]

PREDICTION_COLUMNS = [report for _, _, report in HORIZONS]
REPORT_COLUMNS = ASSET_FIELDS + PREDICTION_COLUMNS

# A forecast report: twelve snapshot fields and four predictions.
REPORT = T.StructType(
    [T.StructField(f, T.StringType()) for f in ASSET_FIELDS]
    + [T.StructField(p, T.DoubleType()) for p in PREDICTION_COLUMNS]
)

# Published forecast reports, one row per report and asset.
PUBLISHED_REPORTS = T.StructType(
    [T.StructField("snapshot_offset", T.LongType()), T.StructField("snapshot_at", T.TimestampType()), *REPORT.fields]
)

# The dashboard's totals per symbol and metric.
SYMBOL_TOTALS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("total", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "price_history": PRICE_ROWS,
    "recent_prices": PRICE_ROWS,
    "history_responses": HISTORY_RESPONSES,
    "snapshot_log": SNAPSHOT_LOG,
    "forecaster_weights": FORECASTER_WEIGHTS,
    "published_reports": PUBLISHED_REPORTS,
}

# Header names the report CSV carries for the four prediction columns.
CSV_PREDICTION_HEADERS = [
    "1_day prediction",
    "3_days prediction",
    "1_week prediction",
    "1_month prediction",
]

# Metrics the dashboard can chart: three snapshot fields and the four predictions.
CHART_METRICS = ["volumeUsd24Hr", "marketCapUsd", "priceUsd"] + PREDICTION_COLUMNS

# Model input: each step is [crypto_index, timestamp, price].
FEATURES = ["crypto_index", "timestamp", "priceUsd"]
N_IN = 30
N_OUT = 30

SNAPSHOT_ASSET = T.StructType([T.StructField(f, T.StringType()) for f in ASSET_FIELDS])

FEED_ENTRY = T.StructType(
    [
        T.StructField("priceUsd", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("date", T.StringType()),
    ]
)
