"""What the jobs in ``market_jobs`` return, stated as DuckDB SQL.

Each constant is a complete statement over the market tables registered as
views under their own names (price_history, recent_prices,
history_responses, snapshot_log, forecaster_weights). The tests run them
with DuckDB and compare the results with the Spark jobs; they are an
independent statement of the semantics, not an execution path.
"""

from __future__ import annotations

# ----------------------------------------------------------------- snippets

_PRICE_OK = (
    "regexp_full_match(trim({p}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
)
_DATE_OK = (
    "(regexp_full_match({d}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{3}}Z') "
    "AND try_strptime({d}, '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL)"
)


def _typed(table: str) -> str:
    """Clean rows of a price table: crypto, date, priceUsd (float), timestamp (double)."""
    return f"""
    SELECT crypto, date,
           CAST(trim(priceUsd) AS FLOAT) AS priceUsd,
           CAST(floor(epoch(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%gZ'))) AS DOUBLE) AS timestamp
    FROM {table}
    WHERE crypto IS NOT NULL AND date IS NOT NULL AND priceUsd IS NOT NULL
      AND {_PRICE_OK.format(p='priceUsd')} AND {_DATE_OK.format(d='date')}
    """


def _index(table: str) -> str:
    return f"""
    SELECT crypto, n_rows,
           CAST(row_number() OVER (ORDER BY n_rows DESC, crypto) - 1 AS DOUBLE) AS crypto_index
    FROM (SELECT crypto, count(*) AS n_rows FROM {table} WHERE crypto IS NOT NULL GROUP BY crypto)
    """


def _clean(table: str) -> str:
    return f"""
    SELECT t.crypto, t.date, t.priceUsd, i.crypto_index, t.timestamp
    FROM ({_typed(table)}) t JOIN ({_index(table)}) i USING (crypto)
    """


def _split_expr(crypto: str = "crypto", date: str = "date") -> str:
    return (
        f"CASE WHEN ('0x' || substr(md5('42|' || {crypto} || '|' || {date}), 1, 8))::BIGINT % 100 < 80 "
        "THEN 'train' ELSE 'test' END"
    )


_TIME_SPLIT = "CASE WHEN timestamp < 1764547200 THEN 'train' ELSE 'test' END"


def _positioned(table: str, keys: str, split: str | None = None) -> str:
    """Clean indexed rows with pos and n within ``keys``."""
    return f"""
    SELECT *, CAST(row_number() OVER (PARTITION BY {keys} ORDER BY date, priceUsd) - 1 AS BIGINT) AS pos,
           count(*) OVER (PARTITION BY {keys}) AS n
    FROM (SELECT *, {split or _split_expr()} AS split FROM ({_clean(table)}))
    """


def _samples(table: str, keys: str, last_offset: int, split: str | None = None) -> str:
    """Supervised samples over ``keys``; sample i runs to n - 60 - last_offset."""
    return f"""
    WITH p AS ({_positioned(table, keys, split)}),
    framed AS (
      SELECT *, list([crypto_index, timestamp, CAST(priceUsd AS DOUBLE)]) OVER (
               PARTITION BY {keys} ORDER BY pos ROWS BETWEEN CURRENT ROW AND 59 FOLLOWING) AS frame
      FROM p)
    SELECT split, crypto, CAST(pos AS INTEGER) AS window_idx, frame[1:30] AS x,
           [s[3] FOR s IN frame[31:60]] AS y
    FROM framed WHERE pos <= n - 60 - {last_offset}
    """


_QUOTE_NUMBERS = (
    "regexp_replace(regexp_replace({v}, "
    "'([{{,]\\s*\"[^\"\\\\]*\"\\s*:\\s*)(-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?)(\\s*[,}}\\]])', "
    "'\\1\"\\2\"\\6', 'g'), "
    "'([{{,]\\s*\"[^\"\\\\]*\"\\s*:\\s*)(-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?)(\\s*[,}}\\]])', "
    "'\\1\"\\2\"\\6', 'g')"
)

ASSET_FIELDS_SQL = (
    "id, rank, symbol, name, supply, maxSupply, marketCapUsd, volumeUsd24Hr, priceUsd, "
    "changePercent24Hr, vwap24Hr, explorer"
)
_FIELDS = [f.strip() for f in ASSET_FIELDS_SQL.split(",")]


def _usable_messages() -> str:
    return """
    SELECT * FROM snapshot_log
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
      AND json_type(value, '$.data') = 'ARRAY' AND json_array_length(value, '$.data') > 0
    """


def _decoded(messages: str) -> str:
    fields = ", ".join(f"json_extract_string(e, '$.{f}') AS {f}" for f in _FIELDS)
    return f"""
    SELECT partition, "offset", CAST(u.i - 1 AS INTEGER) AS asset_pos, {fields}
    FROM (SELECT partition, "offset",
                 CAST(json_extract({_QUOTE_NUMBERS.format(v='value')}, '$.data') AS JSON[]) AS arr
          FROM ({messages})) m,
         LATERAL (SELECT generate_subscripts(m.arr, 1) AS i) u,
         LATERAL (SELECT m.arr[u.i] AS e) x
    """


def _newest(partition_filter: str) -> str:
    return f"""
    SELECT * FROM ({_usable_messages()}) u
    WHERE {partition_filter} AND "offset" = (
      SELECT max("offset") FROM ({_usable_messages()}) v WHERE v.partition = u.partition)
    """


def _standing() -> str:
    return """
    SELECT * FROM history_responses r
    WHERE attempt = (SELECT max(attempt) FROM history_responses s WHERE s.asset_pos = r.asset_pos)
    """


def _reasoned() -> str:
    return f"""
    SELECT DISTINCT asset_pos, crypto, attempt, status, start_ms, end_ms, body,
      CASE WHEN body IS NULL THEN 'null_body'
           WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'not_json'
           WHEN list_contains(json_keys(body), 'error') THEN 'error'
           WHEN coalesce(json_type(body, '$.data'), 'NULL') <> 'ARRAY' THEN 'no_data'
      END AS reason
    FROM ({_standing()})
    """


def _entries(where: str) -> str:
    return f"""
    SELECT crypto, json_extract_string(e, '$.date') AS date,
           json_extract_string(e, '$.priceUsd') AS priceUsd,
           TRY_CAST(json_extract_string(e, '$.time') AS BIGINT) AS time, start_ms, end_ms
    FROM (SELECT crypto, start_ms, end_ms,
                 unnest(CAST(json_extract({_QUOTE_NUMBERS.format(v='body')}, '$.data') AS JSON[])) AS e
          FROM ({_reasoned()}) WHERE {where})
    """


_FIRST_FAIL = f"(SELECT coalesce(min(asset_pos), 9223372036854775807) FROM ({_reasoned()}) WHERE reason IS NOT NULL)"

# --------------------------------------------------------------- statements

LOOKBACK_3650_DAYS = """
SELECT crypto, date, priceUsd, time FROM price_history
WHERE time >= 1796083200000 - CAST(3650 AS BIGINT) * 86400000 AND time < 1796083200000
"""

LOOKBACK_31_DAYS = """
SELECT crypto, date, priceUsd, time FROM price_history
WHERE time >= 1796083200000 - CAST(31 AS BIGINT) * 86400000 AND time < 1796083200000
"""

REJECTED_RECENT_ROWS = f"""
SELECT crypto, date, priceUsd, time, reason FROM (
  SELECT *, CASE
    WHEN crypto IS NULL OR date IS NULL OR priceUsd IS NULL THEN 'null_field'
    WHEN NOT {_PRICE_OK.format(p='priceUsd')} THEN 'bad_price'
    WHEN NOT {_DATE_OK.format(d='date')} THEN 'bad_date' END AS reason
  FROM recent_prices) WHERE reason IS NOT NULL
"""

RECENT_ASSET_INDEX = _index("recent_prices")
CLEAN_RECENT_ROWS = _clean("recent_prices")

RECENT_PROFILE = f"""
WITH c AS ({CLEAN_RECENT_ROWS})
SELECT 'priceUsd' AS "column", count(*) AS n, avg(CAST(priceUsd AS DOUBLE)) AS mean,
       stddev_samp(CAST(priceUsd AS DOUBLE)) AS stddev, min(CAST(priceUsd AS DOUBLE)) AS min,
       max(CAST(priceUsd AS DOUBLE)) AS max FROM c
UNION ALL SELECT 'crypto_index', count(*), avg(crypto_index), stddev_samp(crypto_index),
       min(crypto_index), max(crypto_index) FROM c
UNION ALL SELECT 'timestamp', count(*), avg(timestamp), stddev_samp(timestamp), min(timestamp),
       max(timestamp) FROM c
"""

DISTINCT_CLEAN_ASSETS = f"SELECT count(DISTINCT crypto) AS n_assets FROM ({_typed('price_history')})"

SORTED_RECENT_ROWS = f"""
SELECT CAST(row_number() OVER (ORDER BY crypto, date, priceUsd) - 1 AS BIGINT) AS pos, crypto, date, priceUsd
FROM ({_typed('recent_prices')})
"""

LONG_SERIES_POSITIONS = f"""
SELECT crypto, date, priceUsd,
       CAST(row_number() OVER (PARTITION BY crypto ORDER BY date, priceUsd) - 1 AS INTEGER) AS pos,
       CAST(count(*) OVER (PARTITION BY crypto) AS INTEGER) AS n
FROM ({_typed('price_history')})
"""

RECENT_PRICE_RANGE = f"""
SELECT CAST(min(priceUsd) AS DOUBLE) AS lo, CAST(max(priceUsd) AS DOUBLE) AS hi FROM ({_typed('recent_prices')})
"""

RECENT_ASSETS_WITH_30_ROWS = f"""
SELECT crypto, count(*) AS n_rows FROM ({_typed('recent_prices')}) GROUP BY crypto HAVING count(*) >= 30
"""

LONG_SAMPLE_COUNTS = f"""
SELECT crypto, count(*) AS n_rows, greatest(count(*) - 60, 0) AS n_samples
FROM ({_typed('price_history')}) GROUP BY crypto
"""

LONG_ROW_SPLIT = f"""
SELECT crypto, date, priceUsd, {_split_expr()} AS split FROM ({_typed('price_history')})
"""

STANDING_RESPONSES = f"SELECT DISTINCT asset_pos, crypto, attempt, status, body FROM ({_standing()})"

RESPONSE_USABILITY = f"""
SELECT asset_pos, crypto, reason IS NULL AS usable, reason FROM ({_reasoned()})
"""

USABLE_BEFORE_FIRST_FAILURE = f"""
SELECT asset_pos, crypto FROM ({_reasoned()}) WHERE reason IS NULL AND asset_pos < {_FIRST_FAIL}
"""

FLATTENED_ENTRIES = f"SELECT crypto, date, priceUsd, time FROM ({_entries('reason IS NULL')})"

REFRESHED_RECENT_TABLE = f"""
SELECT crypto, date, priceUsd, time FROM ({_entries('reason IS NULL')})
WHERE time >= start_ms AND time < end_ms
"""

REFRESHED_RECENT_TABLE_STOP = f"""
SELECT crypto, date, priceUsd, time FROM ({_entries(f'reason IS NULL AND asset_pos < {_FIRST_FAIL}')})
WHERE time >= start_ms AND time < end_ms
"""

FIRST_LISTED_ASSETS = """
SELECT asset_pos, min(crypto) AS crypto FROM history_responses
GROUP BY asset_pos ORDER BY asset_pos LIMIT 2000
"""

MERGED_LONG_HISTORY = """
SELECT crypto, date, priceUsd, time FROM recent_prices
UNION ALL
SELECT h.crypto, h.date, h.priceUsd, h.time FROM price_history h
WHERE NOT EXISTS (SELECT 1 FROM recent_prices r WHERE r.crypto = h.crypto AND r.date = h.date)
  AND NOT (h.date IS NULL AND EXISTS (
    SELECT 1 FROM recent_prices r WHERE r.date IS NULL AND r.crypto IS NOT DISTINCT FROM h.crypto
      AND r.priceUsd IS NOT DISTINCT FROM h.priceUsd AND r.time IS NOT DISTINCT FROM h.time))
"""

USABLE_MESSAGES = f'SELECT partition, "offset", timestamp, value FROM ({_usable_messages()})'

DECODED_MESSAGES = _decoded(_usable_messages())
NEWEST_PARTITION0_ASSETS = _decoded(_newest("u.partition = 0"))
NEWEST_ASSETS_PER_PARTITION = _decoded(_newest("TRUE"))

NEWEST_LISTING = f"""
SELECT asset_pos, id AS crypto FROM ({NEWEST_PARTITION0_ASSETS}) WHERE id IS NOT NULL
"""

NEWEST_MESSAGE_PER_PARTITION = f"""
SELECT partition, "offset", CAST(json_array_length(value, '$.data') AS INTEGER) AS n_assets
FROM ({_newest("TRUE")})
"""

CLEAN_RECENT_ROWS_STREAMED = f"SELECT crypto, date, priceUsd, timestamp FROM ({_typed('recent_prices')})"
LONG_ASSET_INDEX = _index("price_history")

RECENT_INPUT_WINDOWS = f"""
WITH p AS ({_positioned('recent_prices', 'crypto')}),
f AS (SELECT *, list([crypto_index, timestamp, CAST(priceUsd AS DOUBLE)]) OVER (
        PARTITION BY crypto ORDER BY pos ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING) AS x FROM p)
SELECT crypto, CAST(pos AS INTEGER) AS window_idx, x FROM f WHERE pos <= n - 30
"""

RECENT_LATEST_WINDOWS = f"""
WITH p AS ({_positioned('recent_prices', 'crypto')})
SELECT crypto, list([crypto_index, timestamp, CAST(priceUsd AS DOUBLE)] ORDER BY pos) AS x
FROM p WHERE n >= 30 AND pos >= n - 30 GROUP BY crypto
"""

LONG_TRAINING_SAMPLES = (
    f"SELECT crypto, window_idx, x, y FROM ({_samples('price_history', 'crypto', 1)})"
)
LONG_TRAINING_SAMPLES_KEEP_LAST = (
    f"SELECT crypto, window_idx, x, y FROM ({_samples('price_history', 'crypto', 0)})"
)
LONG_SPLIT_SAMPLES = _samples("price_history", "split, crypto", 1)

_TRAIN_SERIES = f"SELECT * FROM ({_positioned('price_history', 'split, crypto')}) WHERE split = 'train' AND n >= 61"

TRAIN_INPUT_FEATURE_RANGES = f"""
WITH r AS ({_TRAIN_SERIES}) , s AS (SELECT * FROM r WHERE pos <= n - 32)
SELECT 'crypto_index' AS feature, min(crypto_index) AS lo, max(crypto_index) AS hi FROM s
UNION ALL SELECT 'timestamp', min(timestamp), max(timestamp) FROM s
UNION ALL SELECT 'priceUsd', CAST(min(priceUsd) AS DOUBLE), CAST(max(priceUsd) AS DOUBLE) FROM s
"""

TRAIN_TARGET_RANGES = f"""
WITH s AS (SELECT * FROM ({LONG_SPLIT_SAMPLES}) WHERE split = 'train'),
e AS (SELECT CAST(generate_subscripts(y, 1) AS INTEGER) AS pos, unnest(y) AS v FROM s)
SELECT pos, min(v) AS lo, max(v) AS hi FROM e GROUP BY pos
"""

VALIDATION_TAIL_FLAGS = f"""
WITH s AS (SELECT crypto, window_idx FROM ({LONG_SPLIT_SAMPLES}) WHERE split = 'train'),
o AS (SELECT crypto, window_idx, row_number() OVER (ORDER BY crypto, window_idx) - 1 AS k,
             count(*) OVER () AS total FROM s)
SELECT crypto, window_idx, k >= floor(0.8 * total) AS is_val FROM o
"""

SERVING_FEATURE_RANGES = f"""
WITH p AS ({_positioned('recent_prices', 'crypto')}), s AS (SELECT * FROM p WHERE n >= 30 AND pos >= n - 30)
SELECT 'crypto_index' AS feature, min(crypto_index) AS lo, max(crypto_index) AS hi FROM s
UNION ALL SELECT 'timestamp', min(timestamp), max(timestamp) FROM s
UNION ALL SELECT 'priceUsd', CAST(min(priceUsd) AS DOUBLE), CAST(max(priceUsd) AS DOUBLE) FROM s
"""

_NEWEST_MODEL = """
SELECT horizon, bias, weights FROM forecaster_weights
WHERE model_version = (SELECT max(model_version) FROM forecaster_weights)
"""


def _scale(v: str, lo: str, hi: str) -> str:
    return f"CASE WHEN {hi} = {lo} THEN 0.0 ELSE ({v} - {lo}) / ({hi} - {lo}) END"


def _recent_forecasts(recent: str) -> str:
    return f"""
WITH p AS ({_positioned(recent, 'crypto')}),
s AS (SELECT * FROM p WHERE n >= 30 AND pos >= n - 30),
r AS (SELECT min(crypto_index) AS l0, max(crypto_index) AS h0, min(timestamp) AS l1, max(timestamp) AS h1,
             CAST(min(priceUsd) AS DOUBLE) AS l2, CAST(max(priceUsd) AS DOUBLE) AS h2 FROM s),
pr AS (SELECT CAST(min(priceUsd) AS DOUBLE) AS plo, CAST(max(priceUsd) AS DOUBLE) AS phi FROM p),
w AS (SELECT s.crypto, flatten(list([{_scale('s.crypto_index', 'r.l0', 'r.h0')},
                                     {_scale('s.timestamp', 'r.l1', 'r.h1')},
                                     {_scale('CAST(s.priceUsd AS DOUBLE)', 'r.l2', 'r.h2')}] ORDER BY s.pos)) AS fx
      FROM s, r GROUP BY s.crypto),
f AS (SELECT w.crypto, m.horizon,
             (m.bias + list_dot_product(w.fx, m.weights)) * (pr.phi - pr.plo) + pr.plo AS v
      FROM w, ({_NEWEST_MODEL}) m, pr)
SELECT crypto, list(v ORDER BY horizon) AS yhat,
       max(v) FILTER (WHERE horizon = 1) AS day_1, max(v) FILTER (WHERE horizon = 3) AS days_3,
       max(v) FILTER (WHERE horizon = 7) AS week_1, max(v) FILTER (WHERE horizon = 30) AS month_1
FROM f GROUP BY crypto
"""


RECENT_FORECASTS = _recent_forecasts("recent_prices")


def _snapshot_with_forecasts(recent: str) -> str:
    return f"""
SELECT a.*, f.day_1, f.days_3, f.week_1, f.month_1
FROM ({NEWEST_PARTITION0_ASSETS}) a LEFT JOIN ({_recent_forecasts(recent)}) f ON a.id = f.crypto
"""


def _report_rows(recent: str) -> str:
    return f"""
SELECT {ASSET_FIELDS_SQL},
       TRY_CAST(priceUsd AS DOUBLE) + day_1 AS pred_1_day, TRY_CAST(priceUsd AS DOUBLE) + days_3 AS pred_3_days,
       TRY_CAST(priceUsd AS DOUBLE) + week_1 AS pred_1_week, TRY_CAST(priceUsd AS DOUBLE) + month_1 AS pred_1_month
FROM ({_snapshot_with_forecasts(recent)})
"""


_SNAPSHOT_WITH_FORECASTS = _snapshot_with_forecasts("recent_prices")

SNAPSHOT_WITH_FORECASTS = f"SELECT asset_pos, {ASSET_FIELDS_SQL}, day_1, days_3, week_1, month_1 FROM ({_SNAPSHOT_WITH_FORECASTS})"

FORECAST_REPORT_ROWS = _report_rows("recent_prices")

FORECAST_LEVEL_REPORT_ROWS = f"""
SELECT {ASSET_FIELDS_SQL}, day_1 AS pred_1_day, days_3 AS pred_3_days, week_1 AS pred_1_week,
       month_1 AS pred_1_month
FROM ({_SNAPSHOT_WITH_FORECASTS})
"""

TOP_20_REPORT_ROWS = f"SELECT * FROM ({FORECAST_REPORT_ROWS}) WHERE TRY_CAST(rank AS INTEGER) <= 20"

FIRST_REPORT_PAGE = f"""
SELECT asset_pos AS pos, {ASSET_FIELDS_SQL},
       TRY_CAST(priceUsd AS DOUBLE) + day_1 AS pred_1_day, TRY_CAST(priceUsd AS DOUBLE) + days_3 AS pred_3_days,
       TRY_CAST(priceUsd AS DOUBLE) + week_1 AS pred_1_week, TRY_CAST(priceUsd AS DOUBLE) + month_1 AS pred_1_month
FROM ({_SNAPSHOT_WITH_FORECASTS}) WHERE asset_pos >= 0 AND asset_pos < 12
"""

PRICE_TOTAL_BY_SYMBOL = f"""
SELECT symbol, sum(TRY_CAST(priceUsd AS DOUBLE)) AS total
FROM ({TOP_20_REPORT_ROWS}) GROUP BY symbol
"""

_CHART = [("volumeUsd24Hr", "TRY_CAST(volumeUsd24Hr AS DOUBLE)"), ("marketCapUsd", "TRY_CAST(marketCapUsd AS DOUBLE)"),
          ("priceUsd", "TRY_CAST(priceUsd AS DOUBLE)"), ("1_day prediction", "pred_1_day"),
          ("3_days prediction", "pred_3_days"), ("1_week prediction", "pred_1_week"),
          ("1_month prediction", "pred_1_month")]

SYMBOL_METRIC_TOTALS = f"""
WITH r AS (SELECT * FROM ({FORECAST_REPORT_ROWS}) WHERE TRY_CAST(rank AS INTEGER) BETWEEN 1 AND 20)
{' UNION ALL '.join(f"SELECT symbol, '{m}' AS metric, sum({e}) AS total FROM r GROUP BY symbol" for m, e in _CHART)}
"""

LONG_TIME_SPLIT_SAMPLES = _samples("price_history", "split, crypto", 1, _TIME_SPLIT)

PERSISTENCE_RMSE_BY_SPLIT = f"""
SELECT split, count(*) AS n_samples,
       avg(sqrt(list_avg([(x[30][3] - v) * (x[30][3] - v) FOR v IN y]))) AS mean_rmse
FROM ({LONG_SPLIT_SAMPLES}) GROUP BY split
"""

RECENT_ASSETS_WITH_FORECASTS = f"""
SELECT c.crypto, f.day_1, f.days_3, f.week_1, f.month_1
FROM (SELECT DISTINCT crypto FROM ({_typed('recent_prices')})) c LEFT JOIN ({RECENT_FORECASTS}) f USING (crypto)
"""

RECENT_FORECAST_ARRAYS = f"SELECT crypto, yhat FROM ({RECENT_FORECASTS})"

REPORT_METRICS_LONG = f"""
WITH r AS ({FORECAST_REPORT_ROWS})
{' UNION ALL '.join(f"SELECT id, symbol, rank, '{m}' AS metric, {e} AS value FROM r" for m, e in _CHART)}
"""

REPORT_CSV_READ_BACK = f"""
SELECT {', '.join(f"NULLIF({f}, '') AS {f}" for f in _FIELDS)}, pred_1_day, pred_3_days, pred_1_week, pred_1_month
FROM ({FORECAST_REPORT_ROWS})
"""


def _split_ranges(split: str) -> str:
    """Feature lo/hi over every input step of the split's samples, as one row."""
    return f"""
    SELECT min(crypto_index) AS l0, max(crypto_index) AS h0, min(timestamp) AS l1, max(timestamp) AS h1,
           CAST(min(priceUsd) AS DOUBLE) AS l2, CAST(max(priceUsd) AS DOUBLE) AS h2
    FROM ({_positioned('price_history', 'split, crypto')})
    WHERE split = '{split}' AND n >= 61 AND pos <= n - 32
    """


def _target_ranges(split: str) -> str:
    return f"""
    SELECT CAST(generate_subscripts(y, 1) AS INTEGER) AS pos, unnest(y) AS v
    FROM ({LONG_SPLIT_SAMPLES}) WHERE split = '{split}'
    """


def _scaled_window(r: str) -> str:
    return (
        "flatten([["
        f"{_scale('st[1]', r + '.l0', r + '.h0')}, {_scale('st[2]', r + '.l1', r + '.h1')}, "
        f"{_scale('st[3]', r + '.l2', r + '.h2')}] FOR st IN x])"
    )


def _scored(split: str) -> str:
    """The split's samples scored by the newest model: inputs scaled with that split's ranges,
    outputs unscaled with the test split's target ranges."""
    return f"""
    WITH s AS (SELECT * FROM ({LONG_SPLIT_SAMPLES}) WHERE split = '{split}'),
    r AS ({_split_ranges(split)}),
    t AS (SELECT pos, min(v) AS lo, max(v) AS hi FROM ({_target_ranges('test')}) GROUP BY pos),
    w AS (SELECT s.split, s.crypto, s.window_idx, s.y, {_scaled_window('r')} AS fx FROM s, r),
    f AS (SELECT w.split, w.crypto, w.window_idx, m.horizon,
                 (m.bias + list_dot_product(w.fx, m.weights)) * (t.hi - t.lo) + t.lo AS v
          FROM w, ({_NEWEST_MODEL}) m JOIN t ON t.pos = m.horizon)
    SELECT w.split, w.crypto, w.window_idx, w.y, list(f.v ORDER BY f.horizon) AS yhat
    FROM w JOIN f USING (split, crypto, window_idx) GROUP BY w.split, w.crypto, w.window_idx, w.y
    """


SCORED_TEST_SAMPLES = f"SELECT crypto, window_idx, y, yhat FROM ({_scored('test')})"

_RMSE = "sqrt(list_avg([(yhat[i] - y[i]) * (yhat[i] - y[i]) FOR i IN range(1, len(y) + 1)]))"

TEST_SAMPLE_RMSE = f"SELECT crypto, window_idx, {_RMSE} AS rmse FROM ({_scored('test')})"

TEST_RESIDUALS = f"""
SELECT crypto, window_idx, CAST(generate_subscripts(y, 1) AS INTEGER) AS pos, unnest(y) AS actual,
       unnest(yhat) AS predicted
FROM ({_scored('test')})
"""

MEAN_RMSE_BY_SPLIT = f"""
SELECT split, count(*) AS n_samples, avg({_RMSE}) AS mean_rmse
FROM (SELECT * FROM ({_scored('train')}) UNION ALL SELECT * FROM ({_scored('test')})) GROUP BY split
"""

SCALED_TRAIN_LOSS = f"""
WITH s AS (SELECT * FROM ({LONG_SPLIT_SAMPLES}) WHERE split = 'train'),
o AS (SELECT *, row_number() OVER (ORDER BY crypto, window_idx) - 1 AS k, count(*) OVER () AS total FROM s),
r AS ({_split_ranges('train')}),
t AS (SELECT pos, min(v) AS lo, max(v) AS hi FROM ({_target_ranges('train')}) GROUP BY pos),
w AS (SELECT o.crypto, o.window_idx, o.k >= floor(0.8 * o.total) AS is_val, o.y, {_scaled_window('r')} AS fx
      FROM o, r),
e AS (SELECT w.crypto, w.window_idx, w.is_val,
             avg(pow(m.bias + list_dot_product(w.fx, m.weights)
                     - {_scale('w.y[m.horizon]', 't.lo', 't.hi')}, 2)) AS mse
      FROM w, ({_NEWEST_MODEL}) m JOIN t ON t.pos = m.horizon
      GROUP BY w.crypto, w.window_idx, w.is_val)
SELECT is_val, count(*) AS n, avg(mse) AS mse FROM e GROUP BY is_val
"""

TRAINING_RANGE_FORECASTS = f"""
WITH p AS ({_positioned('recent_prices', 'crypto')}),
s AS (SELECT * FROM p WHERE n >= 30 AND pos >= n - 30),
r AS ({_split_ranges('train')}),
t AS (SELECT pos, min(v) AS lo, max(v) AS hi FROM ({_target_ranges('train')}) GROUP BY pos),
w AS (SELECT s.crypto, flatten(list([{_scale('s.crypto_index', 'r.l0', 'r.h0')},
                                     {_scale('s.timestamp', 'r.l1', 'r.h1')},
                                     {_scale('CAST(s.priceUsd AS DOUBLE)', 'r.l2', 'r.h2')}] ORDER BY s.pos)) AS fx
      FROM s, r GROUP BY s.crypto),
f AS (SELECT w.crypto, m.horizon, (m.bias + list_dot_product(w.fx, m.weights)) * (t.hi - t.lo) + t.lo AS v
      FROM w, ({_NEWEST_MODEL}) m JOIN t ON t.pos = m.horizon)
SELECT crypto, list(v ORDER BY horizon) AS yhat FROM f GROUP BY crypto
"""

SCALED_SERVING_WINDOWS = f"""
WITH p AS ({_positioned('recent_prices', 'crypto')}),
s AS (SELECT * FROM p WHERE n >= 30 AND pos >= n - 30),
r AS (SELECT min(crypto_index) AS l0, max(crypto_index) AS h0, min(timestamp) AS l1, max(timestamp) AS h1,
             CAST(min(priceUsd) AS DOUBLE) AS l2, CAST(max(priceUsd) AS DOUBLE) AS h2 FROM s)
SELECT s.crypto, list([{_scale('s.crypto_index', 'r.l0', 'r.h0')}, {_scale('s.timestamp', 'r.l1', 'r.h1')},
                       {_scale('CAST(s.priceUsd AS DOUBLE)', 'r.l2', 'r.h2')}] ORDER BY s.pos) AS x
FROM s, r GROUP BY s.crypto
"""

DAILY_REFRESHED_REPORT_ROWS = _report_rows(f"({REFRESHED_RECENT_TABLE})")

DAILY_CLOSES = f"""
WITH held AS (
  SELECT crypto, CAST(date[1:10] AS DATE) AS day, last(priceUsd ORDER BY date, priceUsd) AS close, count(*) AS n
  FROM ({_typed('price_history')}) GROUP BY 1, 2),
days AS (
  SELECT crypto, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM held GROUP BY crypto)
SELECT crypto, day, last_value(close IGNORE NULLS) OVER (PARTITION BY crypto ORDER BY day) AS close,
       coalesce(n, 0) AS n_rows
FROM days LEFT JOIN held USING (crypto, day)
"""

RISK_PROFILES = f"""
WITH c AS (SELECT crypto, day, CAST(close AS DOUBLE) AS close FROM ({DAILY_CLOSES}) WHERE close > 0),
m AS (SELECT *, close / lag(close) OVER (PARTITION BY crypto ORDER BY day) - 1 AS r,
             max(close) OVER (PARTITION BY crypto ORDER BY day) AS peak FROM c)
SELECT crypto, count(*) AS n_days, stddev_samp(r) AS volatility,
       last(close ORDER BY day) / first(close ORDER BY day) - 1 AS total_return,
       max((peak - close) / peak) AS max_drawdown
FROM m GROUP BY crypto HAVING count(*) >= 2
"""

MOST_CORRELATED_ASSETS = f"""
WITH closes AS (SELECT crypto, day, CAST(close AS DOUBLE) AS close FROM ({DAILY_CLOSES}) WHERE close > 0),
moves AS (
  SELECT crypto, day, close / lag(close) OVER (PARTITION BY crypto ORDER BY day) - 1 AS r FROM closes
  QUALIFY r IS NOT NULL),
pairs AS (
  SELECT a.crypto, b.crypto AS peer, corr(a.r, b.r) AS correlation, count(*) AS n_days
  FROM moves a JOIN moves b ON a.day = b.day AND a.crypto <> b.crypto GROUP BY a.crypto, b.crypto
  HAVING count(*) >= 365 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r))
SELECT crypto, row_number() OVER (PARTITION BY crypto ORDER BY round(correlation, 9) DESC, peer) AS rank, peer, correlation, n_days
FROM pairs QUALIFY rank <= 5
"""

LONG_HISTORY_GAPS = f"""
WITH held AS (
  SELECT DISTINCT crypto, CAST(date[1:10] AS DATE) AS day FROM ({_typed('price_history')})
  WHERE CAST(date[1:10] AS DATE) >= DATE '2026-12-01' - 3650 AND CAST(date[1:10] AS DATE) < DATE '2026-12-01'),
spans AS (
  SELECT a.crypto, coalesce(min(day), DATE '2026-12-01' - 3650) AS lo
  FROM (SELECT DISTINCT crypto FROM price_history) a LEFT JOIN held USING (crypto) GROUP BY a.crypto),
days AS (
  SELECT crypto, CAST(unnest(generate_series(lo, DATE '2026-11-30', INTERVAL 1 DAY)) AS DATE) AS day FROM spans),
missing AS (
  SELECT crypto, day, day - CAST(row_number() OVER (PARTITION BY crypto ORDER BY day) AS INTEGER) AS run
  FROM days ANTI JOIN held USING (crypto, day))
SELECT crypto, epoch_ms(CAST(min(day) AS TIMESTAMP)) AS start_ms,
       epoch_ms(CAST(max(day) + 1 AS TIMESTAMP)) AS end_ms, count(*) AS n_days
FROM missing GROUP BY crypto, run
"""

_FOLLOWED_FORECASTS = f"""
WITH r AS (
  SELECT DISTINCT id, snapshot_offset AS o, snapshot_at AS t, pred_1_day, pred_3_days, pred_1_week, pred_1_month,
         CASE WHEN {_PRICE_OK.format(p='priceUsd')} THEN TRY_CAST(trim(priceUsd) AS DOUBLE) END AS live
  FROM published_reports),
f AS (
  SELECT id, o, t, live, 1 AS horizon, pred_1_day AS p FROM r
  UNION ALL SELECT id, o, t, live, 3, pred_3_days FROM r
  UNION ALL SELECT id, o, t, live, 7, pred_1_week FROM r
  UNION ALL SELECT id, o, t, live, 30, pred_1_month FROM r)
SELECT f.*, a.live AS actual
FROM f LEFT JOIN r a ON a.id = f.id AND a.live IS NOT NULL AND epoch_us(a.t) >= epoch_us(f.t) + f.horizon * 86400000000
WHERE f.live IS NOT NULL AND f.p IS NOT NULL AND NOT isnan(f.p)
QUALIFY row_number() OVER (PARTITION BY f.id, f.o, f.t, f.horizon ORDER BY a.t, a.o) = 1
"""

FORECAST_TRACK_RECORD = f"""
SELECT id, horizon, count(*) AS n, avg(abs(p - actual)) AS mae, avg(abs(live - actual)) AS naive_mae
FROM ({_FOLLOWED_FORECASTS}) WHERE actual IS NOT NULL GROUP BY id, horizon
"""

RETURNS_OF_PICKS = f"""
WITH f AS (
  SELECT *, actual / live - 1 AS gain, row_number() OVER (PARTITION BY o, t, horizon ORDER BY p / live DESC, id) AS place
  FROM ({_FOLLOWED_FORECASTS}) WHERE live > 0)
SELECT o AS snapshot_offset, t AS snapshot_at, horizon, avg(gain) FILTER (place <= 5) AS picks_return, avg(gain) AS market_return
FROM f GROUP BY o, t, horizon HAVING count(gain) > 0
"""

_HORIZON_COLUMNS = {1: "1_day", 3: "3_days", 7: "1_week", 30: "1_month"}

REPORT_WITH_PRICE_RANGES = f"""
WITH miss AS (
  SELECT id, horizon, list_sort(list((actual - p) / live)) AS m FROM ({_FOLLOWED_FORECASTS})
  WHERE actual IS NOT NULL AND live > 0 GROUP BY id, horizon HAVING count(*) >= 10),
wide AS (
  SELECT id, {', '.join(f"max(m[(len(m) * {q} + 99) // 100]) FILTER (horizon = {h}) AS {end}_{h}"
                        for h in _HORIZON_COLUMNS for end, q in (("low", 10), ("high", 90)))}
  FROM miss GROUP BY id)
SELECT r.*, {', '.join(f'pred_{c} + TRY_CAST(r.priceUsd AS DOUBLE) * {end}_{h} AS {end}_{c}'
                       for h, c in _HORIZON_COLUMNS.items() for end in ("low", "high"))}
FROM ({FORECAST_LEVEL_REPORT_ROWS}) r LEFT JOIN wide USING (id)
"""

DAILY_CANDLES = f"""
WITH seen AS (
  SELECT id, timestamp AS t, priceUsd FROM ({DECODED_MESSAGES})
  JOIN (SELECT partition, "offset", timestamp FROM snapshot_log) USING (partition, "offset")
  UNION ALL SELECT id, snapshot_at, priceUsd FROM published_reports),
live AS (
  SELECT id, epoch_us(t) AS t, TRY_CAST(trim(priceUsd) AS DOUBLE) AS p FROM seen
  WHERE id IS NOT NULL AND {_PRICE_OK.format(p='priceUsd')})
SELECT id, DATE '1970-01-01' + CAST(t // 86400000000 AS INTEGER) AS day,
       first(p ORDER BY t, p) AS open, max(p) AS high, min(p) AS low, last(p ORDER BY t, p) AS close
FROM live WHERE isfinite(p) GROUP BY ALL
"""

DAYS_FILLED_FROM_REPORTS = f"""
WITH gaps AS ({LONG_HISTORY_GAPS}),
seen AS (
  SELECT id, priceUsd, epoch_ms(snapshot_at) // 86400000 * 86400000 AS time FROM published_reports
  WHERE {_PRICE_OK.format(p='priceUsd')}
  QUALIFY row_number() OVER (PARTITION BY id, epoch_ms(snapshot_at) // 86400000 ORDER BY snapshot_at DESC, snapshot_offset DESC) = 1)
SELECT crypto, strftime(make_timestamp(time * 1000), '%Y-%m-%dT00:00:00.000Z') AS date, priceUsd, time
FROM seen JOIN gaps ON id = crypto AND time >= start_ms AND time < end_ms
"""

ALL_REPORTS = f"""
SELECT snapshot_offset, snapshot_at, {ASSET_FIELDS_SQL}, pred_1_day, pred_3_days, pred_1_week, pred_1_month
FROM published_reports
UNION ALL
SELECT "offset", timestamp, {ASSET_FIELDS_SQL}, TRY_CAST(priceUsd AS DOUBLE) + day_1,
       TRY_CAST(priceUsd AS DOUBLE) + days_3, TRY_CAST(priceUsd AS DOUBLE) + week_1,
       TRY_CAST(priceUsd AS DOUBLE) + month_1
FROM ({DECODED_MESSAGES}) a JOIN (SELECT partition, "offset", timestamp FROM snapshot_log) USING (partition, "offset")
LEFT JOIN ({RECENT_FORECASTS}) f ON a.id = f.crypto
WHERE partition = 0 AND ("offset", timestamp) NOT IN (SELECT (snapshot_offset, snapshot_at) FROM published_reports)
"""

ORACLES = {
    "daily_price_series": DAILY_CLOSES,
    "asset_risk_profile": RISK_PROFILES,
    "history_backfill_requests": LONG_HISTORY_GAPS,
    "forecast_track_record": FORECAST_TRACK_RECORD,
    "correlated_assets": MOST_CORRELATED_ASSETS,
    "report_history": ALL_REPORTS,
    "stream_daily_candles": DAILY_CANDLES,
    "forecast_picks_return": RETURNS_OF_PICKS,
    "forecast_ranges": REPORT_WITH_PRICE_RANGES,
    "fill_history_from_reports": DAYS_FILLED_FROM_REPORTS,
    "stream_recent_prices_refresh": REFRESHED_RECENT_TABLE,
    "lookback_long": LOOKBACK_3650_DAYS,
    "lookback_recent": LOOKBACK_31_DAYS,
    "history_rejects": REJECTED_RECENT_ROWS,
    "index_assets": RECENT_ASSET_INDEX,
    "clean_history": CLEAN_RECENT_ROWS,
    "describe_history": RECENT_PROFILE,
    "distinct_assets": DISTINCT_CLEAN_ASSETS,
    "sort_history": SORTED_RECENT_ROWS,
    "series_positions": LONG_SERIES_POSITIONS,
    "price_range": RECENT_PRICE_RANGE,
    "require_history": RECENT_ASSETS_WITH_30_ROWS,
    "sample_counts": LONG_SAMPLE_COUNTS,
    "split_rows": LONG_ROW_SPLIT,
    "resolve_retries": STANDING_RESPONSES,
    "drop_failed_responses": RESPONSE_USABILITY,
    "drop_failed_responses_stop": USABLE_BEFORE_FIRST_FAILURE,
    "flatten_history": FLATTENED_ENTRIES,
    "refresh_recent_history": REFRESHED_RECENT_TABLE,
    "refresh_recent_history_stop": REFRESHED_RECENT_TABLE_STOP,
    "limit_assets": FIRST_LISTED_ASSETS,
    "merge_recent_into_history": MERGED_LONG_HISTORY,
    "valid_snapshot_messages": USABLE_MESSAGES,
    "stream_snapshot_log": USABLE_MESSAGES,
    "decode_snapshots": DECODED_MESSAGES,
    "stream_decoded_snapshots": DECODED_MESSAGES,
    "latest_snapshot": NEWEST_PARTITION0_ASSETS,
    "latest_snapshot_per_partition": NEWEST_ASSETS_PER_PARTITION,
    "asset_catalog": NEWEST_LISTING,
    "stream_latest_snapshot": NEWEST_MESSAGE_PER_PARTITION,
    "stream_clean_history": CLEAN_RECENT_ROWS_STREAMED,
    "stream_asset_row_counts": LONG_ASSET_INDEX,
    "input_windows": RECENT_INPUT_WINDOWS,
    "latest_windows": RECENT_LATEST_WINDOWS,
    "training_samples": LONG_TRAINING_SAMPLES,
    "training_samples_keep_last": LONG_TRAINING_SAMPLES_KEEP_LAST,
    "split_training_samples": LONG_SPLIT_SAMPLES,
    "train_feature_ranges": TRAIN_INPUT_FEATURE_RANGES,
    "target_ranges": TRAIN_TARGET_RANGES,
    "validation_tail": VALIDATION_TAIL_FLAGS,
    "feature_ranges": SERVING_FEATURE_RANGES,
    "forecast_assets": RECENT_FORECASTS,
    "enrich_snapshot": SNAPSHOT_WITH_FORECASTS,
    "forecast_report": FORECAST_REPORT_ROWS,
    "stream_forecast_report": FORECAST_REPORT_ROWS,
    "forecast_report_level": FORECAST_LEVEL_REPORT_ROWS,
    "top_ranked": TOP_20_REPORT_ROWS,
    "report_page": FIRST_REPORT_PAGE,
    "metric_by_symbol": PRICE_TOTAL_BY_SYMBOL,
    "dashboard_symbol_totals": SYMBOL_METRIC_TOTALS,
    "time_split_samples": LONG_TIME_SPLIT_SAMPLES,
    "persistence_baseline_rmse": PERSISTENCE_RMSE_BY_SPLIT,
    "attach_forecasts": RECENT_ASSETS_WITH_FORECASTS,
    "persist_forecaster": RECENT_FORECAST_ARRAYS,
    "select_metric": REPORT_METRICS_LONG,
    "write_report_csv": REPORT_CSV_READ_BACK,
    "score_samples": SCORED_TEST_SAMPLES,
    "window_rmse": TEST_SAMPLE_RMSE,
    "residuals_long": TEST_RESIDUALS,
    "evaluate_forecaster": MEAN_RMSE_BY_SPLIT,
    "scaled_mse": SCALED_TRAIN_LOSS,
    "forecast_with_training_ranges": TRAINING_RANGE_FORECASTS,
    "daily_refresh_and_forecast": DAILY_REFRESHED_REPORT_ROWS,
    "scale_latest_windows": SCALED_SERVING_WINDOWS,
    "stream_symbol_totals": SYMBOL_METRIC_TOTALS,
}
