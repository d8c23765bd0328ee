"""Jobs on longer candles, the time after pumps, drifting thresholds and the market as a whole.

Each takes the session and the folder holding the tables, like the other jobs.
The SQL beside a job (DuckDB dialect) states what it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import market
from ..operators.detection import MAX_BROADCAST_SYMBOLS, broadcast_if_bounded, filter_pumps
from ..operators.history import history_candles
from ..operators.metrics import core_metrics
from ..operators.thresholds import fit_thresholds, volume_threshold_exact as exact_volume_threshold
from ..schema import CANDLE_FIELDS
from ..sources.files import read_table, scan_candles
from .history_jobs import flagged_history, history, history_rows
from .oracles import FLAGGED_CTE, HISTORY_CANDLES_CTE, MERGED_CANDLES_SQL, ORACLE_SQL
from .payload_jobs import merge_feed_candles, polled_candles
from .workspace import stage


def resample_candles(spark: SparkSession, tables_dir: str, minutes: int = 60) -> DataFrame:
    """The history as candles of an hour, or of any interval that divides a day."""
    return market.resample_candles(history(spark, tables_dir, staged=False), minutes).select(
        "symbol", "open_time", "open", "high", "low", "close", "volume", "quote_volume", "trade_count",
        "taker_buy_volume", "taker_buy_quote", "candles",
    )


HOURLY_CANDLES_SQL = "WITH " + HISTORY_CANDLES_CTE + """
SELECT symbol, date_trunc('hour', open_time) AS open_time, arg_min_null(open, open_time) AS open, max(high) AS high,
       min(low) AS low, arg_max_null(close, open_time) AS close, sum(volume) AS volume, sum(quote_volume) AS quote_volume,
       sum(trade_count)::BIGINT AS trade_count, sum(taker_buy_volume) AS taker_buy_volume,
       sum(taker_buy_quote) AS taker_buy_quote, count(*) AS candles
FROM candles GROUP BY ALL"""


def monthly_threshold_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each symbol's thresholds move from month to month, over both years of history."""
    earlier = read_table(spark, tables_dir, "kline_archive_2024").select("file_name", *CANDLE_FIELDS)
    rows = history_rows(spark, tables_dir).unionByName(earlier)
    return market.threshold_drift(core_metrics(history_candles(scan_candles(rows))))


MONTHLY_DRIFT_SQL = "WITH " + HISTORY_CANDLES_CTE.replace(
    "FROM kline_archive", "FROM (FROM kline_archive UNION ALL BY NAME FROM kline_archive_2024)"
) + """,
months AS (
  SELECT symbol, date_trunc('month', open_time)::DATE AS month_start,
         avg((close - open) / NULLIF(open, 0)) + 2 * stddev_samp((close - open) / NULLIF(open, 0)) AS returns_threshold,
         list_sort(list(volume) FILTER (volume IS NOT NULL)) AS volumes
  FROM candles GROUP BY ALL
),
fitted AS (SELECT * EXCLUDE (volumes), volumes[ceil(len(volumes) * 0.95)::BIGINT] AS volume_threshold FROM months)
SELECT f.*, f.returns_threshold - p.returns_threshold AS returns_threshold_change,
       f.volume_threshold - p.volume_threshold AS volume_threshold_change
FROM fitted f LEFT JOIN fitted p ON p.symbol = f.symbol AND p.month_start + INTERVAL 1 MONTH = f.month_start"""


def pump_follow_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the price did in the 5, 15 and 60 minutes after each pump."""
    candles = history(spark, tables_dir)
    pumps = filter_pumps(flagged_history(candles, windows=False)).select("symbol", "open_time", "close")
    return market.follow_pumps(broadcast_if_bounded(stage(pumps, "pumps"), MAX_BROADCAST_SYMBOLS), candles)


PUMP_FOLLOW_THROUGH_SQL = "WITH " + FLAGGED_CTE + """
SELECT p.symbol, p.open_time, h.horizon_minutes, count(c.open_time) AS candles,
       (arg_max_null(c.close, c.open_time) - any_value(p.close)) / NULLIF(any_value(p.close), 0) AS return_after,
       (min(c.low) - any_value(p.close)) / NULLIF(any_value(p.close), 0) AS lowest_after
FROM flagged p CROSS JOIN (VALUES (5), (15), (60)) h(horizon_minutes)
LEFT JOIN candles c ON c.symbol = p.symbol AND c.open_time > p.open_time
  AND c.open_time <= p.open_time + to_minutes(h.horizon_minutes)
WHERE p.pump_flag GROUP BY ALL"""


def market_comovement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely each polled symbol follows the rest of the market."""
    return market.comovement(core_metrics(merge_feed_candles(spark, tables_dir)))


MARKET_COMOVEMENT_SQL = "WITH merged AS (" + MERGED_CANDLES_SQL + """),
moves AS (SELECT symbol, open_time, (close - open) / NULLIF(open, 0) AS returns FROM merged),
known AS (SELECT * FROM moves WHERE returns IS NOT NULL AND NOT isnan(returns)),
pairs AS (
  SELECT a.symbol, a.open_time, a.returns, avg(b.returns) AS market
  FROM known a JOIN known b ON a.open_time = b.open_time AND a.symbol <> b.symbol GROUP BY ALL
)
SELECT symbol, count(*) AS minutes,
       CASE WHEN min(market) < max(market) AND min(returns) < max(returns) THEN corr(returns, market) END AS correlation,
       CASE WHEN min(market) < max(market) THEN covar_pop(returns, market) / var_pop(market) END AS beta
FROM pairs GROUP BY symbol"""

def open_vs_closed_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much volume, and which pumps, are missed by polling candles whose minute is still running."""
    candles = history(spark, tables_dir)
    returns = fit_thresholds(core_metrics(candles)).select("symbol", "returns_threshold")
    limits = returns.join(exact_volume_threshold(candles), "symbol", "left")
    return market.open_and_closed(polled_candles(spark, tables_dir), limits)


OPEN_VS_CLOSED_SQL = f"""
WITH polled AS ({ORACLE_SQL["feed_ingest_batch"]}),
snapshots AS (SELECT *, epoch_us(fetched_at) < open_time + 60000000 AS running FROM polled),
latest AS (
  SELECT DISTINCT ON (symbol, open_time, running) * FROM snapshots
  ORDER BY symbol, open_time, running, fetched_at DESC, response_id DESC
),
limits AS (SELECT * FROM ({ORACLE_SQL["returns_threshold"]}) LEFT JOIN ({ORACLE_SQL["volume_threshold_exact"]}) USING (symbol)),
flagged AS (
  SELECT t.*, CASE WHEN l.symbol IS NOT NULL THEN coalesce(
    volume > volume_threshold AND (close - open) / NULLIF(open, 0) > returns_threshold
    AND taker_buy_volume / NULLIF(volume, 0) > 0.7, false) END AS pump
  FROM latest t LEFT JOIN limits l USING (symbol)
)
SELECT o.symbol, make_timestamp(o.open_time) AS open_time, o.response_id AS open_response_id, c.response_id AS closed_response_id,
       (epoch_us(o.fetched_at) - o.open_time) / 1000000 AS seconds_open, o.volume / NULLIF(c.volume, 0) AS volume_share,
       o.pump AS pump_open, c.pump AS pump_closed
FROM flagged o JOIN flagged c ON o.symbol = c.symbol AND o.open_time = c.open_time AND o.running AND NOT c.running"""


MARKET_SQL = {
    "open_vs_closed_candles": OPEN_VS_CLOSED_SQL,
    "resample_candles": HOURLY_CANDLES_SQL,
    "monthly_threshold_drift": MONTHLY_DRIFT_SQL,
    "pump_follow_through": PUMP_FOLLOW_THROUGH_SQL,
    "market_comovement": MARKET_COMOVEMENT_SQL,
}
