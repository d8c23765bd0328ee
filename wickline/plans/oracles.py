"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each query reads the input tables registered as views under their names
(``kline_archive``, ``poll_responses``, ``payload_archive``, ``feed_files``).
The test suite runs a job and its SQL on the same tables and compares the
rows. The SQL is written independently of the Spark code, straight from each
job's definition: plain window functions per symbol, an exact discrete
percentile and JSON functions. Shared steps are common table expressions
built from the constants below.
"""

from __future__ import annotations

# --- history --------------------------------------------------------------

SCANNED_HISTORY_CTE = """
scanned AS (
  SELECT file_name,
         NULLIF(regexp_extract(regexp_extract(file_name, '[^/]*$', 0), '^([A-Z0-9]+)-1m-', 1), '') AS symbol,
         open_time, open, high, low, close, volume, close_time, quote_volume, trade_count,
         taker_buy_volume, taker_buy_quote
  FROM kline_archive
)"""

HISTORY_CANDLES_CTE = SCANNED_HISTORY_CTE + """,
candles AS (
  SELECT DISTINCT symbol, make_timestamp(open_time) AS open_time, make_timestamp(close_time) AS close_time,
         open, high, low, close, volume, quote_volume, trade_count, taker_buy_volume, taker_buy_quote
  FROM scanned WHERE symbol IS NOT NULL AND open_time IS NOT NULL
)"""

CORE_METRICS_EXPR = """
  (close - open) / NULLIF(open, 0) AS returns,
  high - low AS price_range,
  (high + low + close) / 3 AS typical_price,
  taker_buy_volume / NULLIF(volume, 0) AS taker_ratio,
  quote_volume / NULLIF(volume, 0) AS vwap_simple"""

# Order of a symbol's candles: time, then every value with NULL first, so
# that two conflicting candles of one minute have a fixed order.
SERIES_ORDER_SQL = ", ".join(
    ["open_time"]
    + [
        f"{c} NULLS FIRST"
        for c in ("close_time", "open", "high", "low", "close", "volume", "quote_volume",
                  "trade_count", "taker_buy_volume", "taker_buy_quote")
    ]
)

ENRICHED_CTE = HISTORY_CANDLES_CTE + """,
core AS (SELECT *, """ + CORE_METRICS_EXPR + """ FROM candles),
enriched AS (
  SELECT *,
    AVG(volume) OVER (PARTITION BY symbol ORDER BY """ + SERIES_ORDER_SQL + """ ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS rolling_avg_volume,
    STDDEV_SAMP(returns) OVER (PARTITION BY symbol ORDER BY """ + SERIES_ORDER_SQL + """ ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS rolling_volatility,
    AVG(vwap_simple) OVER (PARTITION BY symbol ORDER BY """ + SERIES_ORDER_SQL + """ ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_vwap,
    LAG(close, 1) OVER (PARTITION BY symbol ORDER BY """ + SERIES_ORDER_SQL + """) AS prev_close,
    LAG(close, 5) OVER (PARTITION BY symbol ORDER BY """ + SERIES_ORDER_SQL + """) AS price_momentum,
    (close > open) AND (LAG(close, 1) OVER (PARTITION BY symbol ORDER BY """ + SERIES_ORDER_SQL + """)
                        > LAG(open, 1) OVER (PARTITION BY symbol ORDER BY """ + SERIES_ORDER_SQL + """)) AS consecutive_green
  FROM core
)"""

# Exact discrete 95th percentile: the value at rank ceil(0.95 n) (1-based).
VOLUME_THRESHOLD_CTE = """
vranked AS (
  SELECT symbol, volume,
         row_number() OVER (PARTITION BY symbol ORDER BY volume) AS rn,
         count(*) OVER (PARTITION BY symbol) AS n
  FROM candles WHERE volume IS NOT NULL
),
vthreshold AS (
  SELECT symbol, volume AS volume_threshold FROM vranked WHERE rn = CAST(ceil(n * 0.95) AS BIGINT)
)"""

THRESHOLDS_CTE = ENRICHED_CTE + "," + VOLUME_THRESHOLD_CTE + """,
rthreshold AS (
  SELECT symbol, AVG(returns) + 2 * STDDEV_SAMP(returns) AS returns_threshold FROM core GROUP BY symbol
),
thresholds AS (
  SELECT r.symbol, r.returns_threshold, v.volume_threshold
  FROM rthreshold r LEFT JOIN vthreshold v USING (symbol)
)"""

FLAGGED_CTE = THRESHOLDS_CTE + """,
flagged AS (
  SELECT e.*, t.returns_threshold, t.volume_threshold,
         e.volume > t.volume_threshold AS volume_spike,
         e.returns > t.returns_threshold AS price_jump,
         e.taker_ratio > 0.7 AS taker_aggress,
         (e.volume > t.volume_threshold) AND (e.returns > t.returns_threshold) AND (e.taker_ratio > 0.7) AS pump_flag,
         e.returns * e.taker_ratio * (e.volume / NULLIF(e.rolling_avg_volume, 0)) AS severity_score
  FROM enriched e JOIN thresholds t USING (symbol)
)"""

SCAN_CANDLES_SQL = "WITH " + SCANNED_HISTORY_CTE + """
SELECT symbol, open_time, open, high, low, close, volume, close_time, quote_volume, trade_count,
       taker_buy_volume, taker_buy_quote
FROM scanned"""

ARCHIVE_SYMBOLS_SQL = "WITH " + SCANNED_HISTORY_CTE + """
SELECT DISTINCT file_name, symbol FROM scanned"""

EPOCH_TIMESTAMPS_SQL = """
SELECT file_name, open_time AS open_epoch, make_timestamp(open_time) AS open_time,
       make_timestamp(close_time) AS close_time
FROM kline_archive"""

EPOCH_UNIT_AUDIT_SQL = """
SELECT file_name, count(*) AS row_count, min(open_time) AS min_open_time, max(open_time) AS max_open_time,
       CASE WHEN min(open_time) >= 1000000000000000 THEN 'microseconds'
            WHEN min(open_time) >= 1000000000000 AND max(open_time) < 10000000000000 THEN 'milliseconds'
            ELSE 'mixed_or_unknown' END AS unit
FROM kline_archive WHERE open_time IS NOT NULL GROUP BY file_name"""

HISTORY_REJECTS_SQL = "WITH " + SCANNED_HISTORY_CTE + """,
reasons AS (
  SELECT file_name, open_time,
    CASE WHEN symbol IS NULL THEN 'symbol'
         WHEN open_time IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
           OR volume IS NULL OR close_time IS NULL OR quote_volume IS NULL OR trade_count IS NULL
           OR taker_buy_volume IS NULL OR taker_buy_quote IS NULL THEN 'missing_field'
         WHEN open_time <= 0 THEN 'open_time'
         WHEN close < low OR close > high OR isnan(low) OR isnan(close) OR isnan(high) THEN 'price_band'
         WHEN volume < 0 THEN 'volume'
         WHEN trade_count < 0 THEN 'trade_count' END AS reject_reason
  FROM scanned
)
SELECT * FROM reasons WHERE reject_reason IS NOT NULL"""

DISTINCT_CANDLES_SQL = "WITH " + HISTORY_CANDLES_CTE + """
SELECT *, count(*) OVER (PARTITION BY symbol, open_time) > 1 AS conflict FROM candles"""

CANDLE_GAPS_SQL = "WITH " + HISTORY_CANDLES_CTE + """,
times AS (SELECT DISTINCT symbol, open_time FROM candles),
steps AS (
  SELECT symbol, open_time, LAG(open_time) OVER (PARTITION BY symbol ORDER BY open_time) AS prev_time FROM times
)
SELECT symbol, prev_time + INTERVAL 1 MINUTE AS gap_start, open_time - INTERVAL 1 MINUTE AS gap_end,
       CAST(floor((epoch_us(open_time) - epoch_us(prev_time)) / 60000000) - 1 AS BIGINT) AS missing_minutes
FROM steps WHERE epoch_us(open_time) - epoch_us(prev_time) >= 120000000"""

SYMBOL_COVERAGE_SQL = "WITH " + HISTORY_CANDLES_CTE + """,
raw AS (
  SELECT symbol, count(*) AS row_count, count(*) FILTER (WHERE open_time IS NULL) AS null_time_rows
  FROM scanned WHERE symbol IS NOT NULL GROUP BY symbol
),
kept AS (
  SELECT symbol, count(*) AS candles, min(open_time) AS first_open_time, max(open_time) AS last_open_time,
         count(*) FILTER (WHERE volume = 0) AS zero_volume_candles
  FROM candles GROUP BY symbol
)
SELECT r.symbol, r.row_count, coalesce(k.candles, 0) AS candles, k.first_open_time, k.last_open_time,
       r.null_time_rows, coalesce(k.zero_volume_candles, 0) AS zero_volume_candles
FROM raw r LEFT JOIN kept k USING (symbol)"""

CORE_METRICS_SQL = "WITH " + SCANNED_HISTORY_CTE + """
SELECT symbol, make_timestamp(open_time) AS open_time, """ + CORE_METRICS_EXPR + """
FROM scanned WHERE symbol IS NOT NULL AND open_time IS NOT NULL"""

ROLLING_METRICS_SQL = "WITH " + ENRICHED_CTE + """
SELECT symbol, open_time, rolling_avg_volume, rolling_volatility, rolling_vwap FROM enriched"""

LAG_METRICS_SQL = "WITH " + ENRICHED_CTE + """
SELECT symbol, open_time, prev_close, price_momentum, consecutive_green FROM enriched"""

ENRICHED_CANDLES_SQL = "WITH " + ENRICHED_CTE + """
SELECT symbol, open_time, close_time, open, high, low, close, volume, quote_volume, trade_count,
       taker_buy_volume, taker_buy_quote, returns, price_range, typical_price, taker_ratio, vwap_simple,
       rolling_avg_volume, rolling_volatility, rolling_vwap, prev_close, price_momentum, consecutive_green
FROM enriched"""

RETURNS_THRESHOLD_SQL = "WITH " + THRESHOLDS_CTE + """
SELECT symbol, returns_threshold FROM thresholds"""

VOLUME_THRESHOLD_SQL = "WITH " + THRESHOLDS_CTE + """
SELECT symbol, volume_threshold FROM thresholds"""

SYMBOL_THRESHOLDS_SQL = "WITH " + THRESHOLDS_CTE + """
SELECT symbol, returns_threshold, volume_threshold FROM thresholds"""

FLAGS_SQL = "WITH " + FLAGGED_CTE + """
SELECT symbol, open_time, volume_spike, price_jump, taker_aggress, pump_flag FROM flagged"""

PUMPS_SQL = "WITH " + FLAGGED_CTE + """
SELECT symbol, open_time, close, returns, taker_ratio, volume, rolling_avg_volume FROM flagged WHERE pump_flag"""

SEVERITY_SQL = "WITH " + FLAGGED_CTE + """
SELECT symbol, open_time, severity_score FROM flagged WHERE pump_flag"""

TOP_THREE_PUMPS_SQL = "WITH " + FLAGGED_CTE + """
SELECT symbol, open_time, close, returns, taker_ratio, volume, rolling_avg_volume, severity_score
FROM flagged WHERE pump_flag
ORDER BY severity_score DESC, symbol, open_time LIMIT 3"""

PUMP_REPORT_SQL = "WITH " + FLAGGED_CTE + """
SELECT symbol, open_time, close, returns, taker_ratio, volume, severity_score, rolling_avg_volume
FROM flagged WHERE pump_flag
ORDER BY severity_score DESC, symbol, open_time LIMIT 10"""

RUN_COUNTS_SQL = "WITH " + FLAGGED_CTE + """
SELECT count(*) AS candles, count(*) FILTER (WHERE pump_flag) AS pumps,
       least(count(*) FILTER (WHERE pump_flag), 10) AS report_rows
FROM flagged"""

DAILY_PUMP_COUNTS_SQL = "WITH " + FLAGGED_CTE + """
SELECT symbol, CAST(open_time AS DATE) AS trade_date, count(*) AS candles,
       count(*) FILTER (WHERE pump_flag) AS pumps
FROM flagged GROUP BY symbol, CAST(open_time AS DATE)"""

MONTHLY_BACKTEST_SQL = "WITH " + ENRICHED_CTE + """,
monthly AS (SELECT *, CAST(date_trunc('month', open_time) AS DATE) AS month_start FROM enriched),
mranked AS (
  SELECT symbol, month_start, volume,
         row_number() OVER (PARTITION BY symbol, month_start ORDER BY volume) AS rn,
         count(*) OVER (PARTITION BY symbol, month_start) AS n
  FROM monthly WHERE volume IS NOT NULL
),
fitted AS (
  SELECT symbol, month_start,
         AVG(returns) + 2 * STDDEV_SAMP(returns) AS returns_threshold,
         (SELECT volume FROM mranked m WHERE m.symbol = monthly.symbol AND m.month_start = monthly.month_start
            AND m.rn = CAST(ceil(m.n * 0.95) AS BIGINT)) AS volume_threshold
  FROM monthly GROUP BY symbol, month_start
),
applied AS (
  SELECT m.*, f.returns_threshold, f.volume_threshold
  FROM monthly m JOIN fitted f
    ON f.symbol = m.symbol AND CAST(f.month_start + INTERVAL 1 MONTH AS DATE) = m.month_start
)
SELECT month_start, symbol, open_time, close, returns, taker_ratio, volume, rolling_avg_volume,
       returns * taker_ratio * (volume / NULLIF(rolling_avg_volume, 0)) AS severity_score
FROM applied
WHERE volume > volume_threshold AND returns > returns_threshold AND taker_ratio > 0.7"""

# --- payloads ---------------------------------------------------------------

def _element_text(i: int) -> str:
    e = f"json_extract(j, '$[{i}]')"
    return (
        f"CASE json_type({e}) WHEN 'VARCHAR' THEN json_extract_string(j, '$[{i}]') "
        f"WHEN 'BIGINT' THEN {e}::VARCHAR WHEN 'UBIGINT' THEN {e}::VARCHAR "
        f"WHEN 'DOUBLE' THEN {e}::VARCHAR END"
    )


def _as_integer(i: int) -> str:
    t = f"trim({_element_text(i)})"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


def _as_double(i: int) -> str:
    return f"TRY_CAST(trim({_element_text(i)}) AS DOUBLE)"


_FIELDS = [
    ("open_time", _as_integer(0)), ("open", _as_double(1)), ("high", _as_double(2)),
    ("low", _as_double(3)), ("close", _as_double(4)), ("volume", _as_double(5)),
    ("close_time", _as_integer(6)), ("quote_volume", _as_double(7)), ("trade_count", _as_integer(8)),
    ("taker_buy_volume", _as_double(9)), ("taker_buy_quote", _as_double(10)),
]

DECODED_PAYLOADS_CTE = """
parsed AS (
  SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'ARRAY' THEN TRY_CAST(payload AS JSON) END AS j
  FROM payloads
),
decoded AS (
  SELECT *, """ + ",\n    ".join(f"{expr} AS {name}" for name, expr in _FIELDS) + """,
    CASE WHEN json_type(json_extract(j, '$[11]')) = 'VARCHAR' THEN json_extract_string(j, '$[11]')
         ELSE json_extract(j, '$[11]')::VARCHAR END AS ignore,
    json_array_length(j) AS n_fields
  FROM parsed
),
checked AS (
  SELECT *,
    CASE WHEN j IS NULL THEN 'malformed_json'
         WHEN n_fields <> 12 THEN 'field_count'
         WHEN open_time IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
           OR volume IS NULL OR close_time IS NULL OR quote_volume IS NULL OR trade_count IS NULL
           OR taker_buy_volume IS NULL OR taker_buy_quote IS NULL THEN 'field_type'
         WHEN open_time <= 0 THEN 'open_time'
         WHEN close < low OR close > high OR isnan(low) OR isnan(close) OR isnan(high) THEN 'price_band'
         WHEN volume < 0 THEN 'volume'
         WHEN trade_count < 0 THEN 'trade_count' END AS reject_reason
  FROM decoded
)"""

ARCHIVE_PAYLOADS_CTE = """
payloads AS (SELECT archive_path, symbol, fetched_at, payload FROM payload_archive),""" + DECODED_PAYLOADS_CTE

DECODED_ARCHIVE_SQL = "WITH " + ARCHIVE_PAYLOADS_CTE + """
SELECT archive_path, open_time, open, high, low, close, volume, close_time, quote_volume, trade_count,
       taker_buy_volume, taker_buy_quote, ignore
FROM checked"""

ARCHIVE_REJECT_REASONS_SQL = "WITH " + ARCHIVE_PAYLOADS_CTE + """
SELECT archive_path, reject_reason FROM checked"""


def _check_sql(expr: str) -> str:
    return "WITH " + ARCHIVE_PAYLOADS_CTE + f"\nSELECT archive_path, {expr} AS passes FROM checked"


FIELD_COUNT_CHECK_SQL = _check_sql("CASE WHEN j IS NOT NULL THEN n_fields = 12 END")
FIELD_TYPES_CHECK_SQL = _check_sql(
    "CASE WHEN j IS NOT NULL THEN (open_time IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL "
    "AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL AND close_time IS NOT NULL "
    "AND quote_volume IS NOT NULL AND trade_count IS NOT NULL AND taker_buy_volume IS NOT NULL "
    "AND taker_buy_quote IS NOT NULL) END"
)
OPEN_TIME_CHECK_SQL = _check_sql("open_time > 0")
PRICE_BAND_CHECK_SQL = _check_sql(
    "CASE WHEN low IS NOT NULL AND close IS NOT NULL AND high IS NOT NULL THEN "
    "(low <= close AND close <= high AND NOT isnan(low) AND NOT isnan(close) AND NOT isnan(high)) END"
)
VOLUME_CHECK_SQL = _check_sql("NOT (volume < 0)")
TRADE_COUNT_CHECK_SQL = _check_sql("trade_count >= 0")

REJECT_REASON_COUNTS_SQL = "WITH " + ARCHIVE_PAYLOADS_CTE + """
SELECT symbol, reject_reason, count(*) AS payloads FROM checked GROUP BY symbol, reject_reason"""

ARCHIVE_ACCEPTED_SQL = "WITH " + ARCHIVE_PAYLOADS_CTE + """
SELECT archive_path, symbol, fetched_at, open_time, open, high, low, close, volume, close_time,
       quote_volume, trade_count, taker_buy_volume, taker_buy_quote
FROM checked WHERE reject_reason IS NULL"""

ARCHIVE_QUARANTINE_SQL = "WITH " + ARCHIVE_PAYLOADS_CTE + """
SELECT archive_path, symbol, fetched_at, payload, reject_reason FROM checked WHERE reject_reason IS NOT NULL"""

ARCHIVE_CANDLES_CSV_SQL = "WITH " + ARCHIVE_PAYLOADS_CTE + """
SELECT symbol, open_time, open, high, low, close, volume, close_time, quote_volume, trade_count,
       taker_buy_volume, taker_buy_quote
FROM checked WHERE reject_reason IS NULL"""

# --- responses ----------------------------------------------------------------

UNWRAPPED_CTE = """
bodies AS (
  SELECT response_id, symbol, fetched_at, status,
         CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'ARRAY' THEN TRY_CAST(body AS JSON) END AS b
  FROM poll_responses
),
unwrapped AS (
  SELECT response_id, symbol, fetched_at, json_extract(b, '$[0]')::VARCHAR AS payload
  FROM bodies WHERE status = 200 AND json_array_length(b) >= 1
)"""

UNWRAPPED_RESPONSES_SQL = "WITH " + UNWRAPPED_CTE + "\nSELECT * FROM unwrapped"

FETCH_STAMPS_SQL = """
SELECT response_id, strftime(timezone('UTC', fetched_at), '%Y%m%d_%H%M%S') AS stamp FROM poll_responses"""

RESPONSE_STATUS_COUNTS_SQL = "WITH " + UNWRAPPED_CTE + """
SELECT symbol, status, count(*) AS responses,
       count(*) FILTER (WHERE status = 200 AND json_array_length(b) >= 1) AS payloads
FROM bodies GROUP BY symbol, status"""

RESPONSE_PAYLOAD_ARCHIVE_SQL = "WITH " + UNWRAPPED_CTE + """
SELECT symbol, fetched_at, payload FROM unwrapped"""

RESPONSE_ACCEPTED_CTE = UNWRAPPED_CTE + """,
payloads AS (SELECT * FROM unwrapped),""" + DECODED_PAYLOADS_CTE

RESPONSE_ACCEPTED_SQL = "WITH " + RESPONSE_ACCEPTED_CTE + """
SELECT response_id, symbol, fetched_at, open_time, open, high, low, close, volume, close_time,
       quote_volume, trade_count, taker_buy_volume, taker_buy_quote
FROM checked WHERE reject_reason IS NULL"""

MERGED_CANDLES_SQL = "WITH " + RESPONSE_ACCEPTED_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, open_time ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM checked WHERE reject_reason IS NULL
)
SELECT symbol, make_timestamp(open_time) AS open_time, make_timestamp(close_time) AS close_time,
       open, high, low, close, volume, quote_volume, trade_count, taker_buy_volume, taker_buy_quote,
       fetched_at, response_id
FROM ranked WHERE rn = 1"""

# --- stream folder --------------------------------------------------------------

FEED_CTE = """
feed AS (
  SELECT file_path, arrived_at,
         NULLIF(regexp_extract(regexp_extract(file_path, '[^/]*$', 0), '^([A-Z0-9]+)_[0-9]+_[0-9]+', 1), '') AS symbol,
         open_time, open, high, low, close, volume, close_time, quote_volume, trade_count,
         taker_buy_volume, taker_buy_quote
  FROM feed_files
)"""

FEED_SYMBOLS_SQL = "WITH " + FEED_CTE + "\nSELECT file_path, symbol FROM feed"

SCAN_FEED_SQL = "WITH " + FEED_CTE + """
SELECT file_path, symbol, open_time, open, high, low, close, volume, close_time, quote_volume,
       trade_count, taker_buy_volume, taker_buy_quote
FROM feed"""

LATE_FEED_FILES_SQL = "WITH " + FEED_CTE + """,
timed AS (SELECT *, epoch_us(arrived_at) - (open_time + 60000000) AS late_us FROM feed WHERE open_time IS NOT NULL)
SELECT file_path, symbol, make_timestamp(open_time) AS open_time, arrived_at,
       CAST(floor(late_us / 1000000) AS BIGINT) AS lateness_seconds
FROM timed WHERE late_us > 300000000"""

REPEATED_FEED_CANDLES_SQL = "WITH " + FEED_CTE + """,
keyed AS (SELECT * FROM feed WHERE symbol IS NOT NULL AND open_time IS NOT NULL),
variants AS (
  SELECT symbol, open_time, count(*) AS n FROM (
    SELECT DISTINCT symbol, open_time, open, high, low, close, volume, close_time, quote_volume, trade_count,
           taker_buy_volume, taker_buy_quote FROM keyed) GROUP BY symbol, open_time
)
SELECT k.symbol, make_timestamp(k.open_time) AS open_time, count(*) AS files,
       min(k.arrived_at) AS first_arrived_at, max(k.arrived_at) AS last_arrived_at,
       any_value(v.n) > 1 AS values_differ
FROM keyed k JOIN variants v USING (symbol, open_time)
GROUP BY k.symbol, k.open_time HAVING count(*) > 1"""

UNKNOWN_FEED_SYMBOLS_SQL = "WITH " + HISTORY_CANDLES_CTE + "," + FEED_CTE + """
SELECT symbol, count(*) AS files, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM feed WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM candles)
GROUP BY symbol"""

FEED_THRESHOLDS_SQL = "WITH " + THRESHOLDS_CTE + "," + FEED_CTE + """
SELECT f.file_path, f.symbol, t.returns_threshold, t.volume_threshold
FROM feed f JOIN thresholds t USING (symbol)"""

RESCORED_FEED_PUMPS_SQL = "WITH " + THRESHOLDS_CTE + "," + FEED_CTE + """,
stamped AS (
  SELECT *, regexp_extract(regexp_extract(file_path, '[^/]*$', 0), '^[A-Z0-9]+_([0-9]+_[0-9]+)', 1) AS stamp
  FROM feed WHERE symbol IS NOT NULL AND open_time IS NOT NULL
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, open_time ORDER BY try_strptime(stamp, '%Y%m%d_%H%M%S') DESC NULLS LAST, file_path DESC) AS rn
    FROM stamped) WHERE rn = 1
),
fcore AS (SELECT symbol, make_timestamp(open_time) AS open_time, close, volume, open, """ + CORE_METRICS_EXPR + """ FROM latest),
fwin AS (
  SELECT *, AVG(volume) OVER (PARTITION BY symbol ORDER BY open_time ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS rolling_avg_volume
  FROM fcore
)
SELECT w.symbol, w.open_time, w.close, w.returns, w.taker_ratio, w.volume, w.rolling_avg_volume,
       w.returns * w.taker_ratio * (w.volume / NULLIF(w.rolling_avg_volume, 0)) AS severity_score
FROM fwin w JOIN thresholds t USING (symbol)
WHERE w.volume > t.volume_threshold AND w.returns > t.returns_threshold AND w.taker_ratio > 0.7"""

ORACLE_SQL: dict[str, str] = {
    "scan_candles_csv": SCAN_CANDLES_SQL,
    "symbol_from_archive_name": ARCHIVE_SYMBOLS_SQL,
    "epoch_to_timestamp": EPOCH_TIMESTAMPS_SQL,
    "epoch_unit_audit": EPOCH_UNIT_AUDIT_SQL,
    "validate_history_candles": HISTORY_REJECTS_SQL,
    "dedup_candles": DISTINCT_CANDLES_SQL,
    "candle_gaps": CANDLE_GAPS_SQL,
    "symbol_coverage": SYMBOL_COVERAGE_SQL,
    "candle_core_metrics": CORE_METRICS_SQL,
    "rolling_metrics": ROLLING_METRICS_SQL,
    "lag_metrics": LAG_METRICS_SQL,
    "enriched_candles": ENRICHED_CANDLES_SQL,
    "returns_threshold": RETURNS_THRESHOLD_SQL,
    "volume_threshold": VOLUME_THRESHOLD_SQL,
    "volume_threshold_exact": VOLUME_THRESHOLD_SQL,
    "symbol_thresholds": SYMBOL_THRESHOLDS_SQL,
    "flag_candles": FLAGS_SQL,
    "filter_pumps": PUMPS_SQL,
    "severity_score": SEVERITY_SQL,
    "top_pumps": TOP_THREE_PUMPS_SQL,
    "pump_report_batch": PUMP_REPORT_SQL,
    "row_counts": RUN_COUNTS_SQL,
    "pump_counts_daily": DAILY_PUMP_COUNTS_SQL,
    "pump_backtest_monthly": MONTHLY_BACKTEST_SQL,
    "unwrap_responses": UNWRAPPED_RESPONSES_SQL,
    "fetch_stamp": FETCH_STAMPS_SQL,
    "response_status_counts": RESPONSE_STATUS_COUNTS_SQL,
    "archive_raw_payloads": RESPONSE_PAYLOAD_ARCHIVE_SQL,
    "feed_ingest_batch": RESPONSE_ACCEPTED_SQL,
    "merge_feed_candles": MERGED_CANDLES_SQL,
    "decode_payloads": DECODED_ARCHIVE_SQL,
    "validate_payloads": ARCHIVE_REJECT_REASONS_SQL,
    "check_field_count": FIELD_COUNT_CHECK_SQL,
    "check_field_types": FIELD_TYPES_CHECK_SQL,
    "check_open_time": OPEN_TIME_CHECK_SQL,
    "check_price_band": PRICE_BAND_CHECK_SQL,
    "check_volume": VOLUME_CHECK_SQL,
    "check_trade_count": TRADE_COUNT_CHECK_SQL,
    "reject_reason_counts": REJECT_REASON_COUNTS_SQL,
    "rebuild_candles_from_archive": ARCHIVE_ACCEPTED_SQL,
    "quarantine_rejected_payloads": ARCHIVE_QUARANTINE_SQL,
    "write_candles_csv": ARCHIVE_CANDLES_CSV_SQL,
    "scan_feed_csv": SCAN_FEED_SQL,
}
