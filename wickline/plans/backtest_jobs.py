"""Jobs that replay pump alerts over the history, to judge them and to tune their limits.

Each takes the session and the folder holding the tables, like the other jobs.
The SQL beside a job (DuckDB dialect) states what it returns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import backtest
from ..operators.detection import MAX_BROADCAST_SYMBOLS, broadcast_if_bounded, filter_pumps, flag_candles
from ..operators.history import settled_candles
from ..operators.market import follow_pumps
from ..operators.metrics import core_metrics
from ..operators.thresholds import returns_threshold_expr, volume_threshold_exact
from ..schema import CANDLE_FIELDS
from ..sources.files import read_table, scan_candles
from .history_jobs import history_rows
from .oracles import SCANNED_HISTORY_CTE
from .workspace import stage

#: Settings of the pump rule that are compared, the loosest first.
DEVIATIONS, VOLUME_PERCENTILES, TAKER_LIMITS = (1, 2, 3), (0.9, 0.95, 0.99), (0.6, 0.7, 0.8)
#: Minutes after a pump over which its return is taken.
MINUTES_AFTER = 15

SETTLED_CANDLES_CTE = SCANNED_HISTORY_CTE + """,
timed AS (
  SELECT DISTINCT * REPLACE (
    make_timestamp(CASE WHEN open_time >= 1000000000000 AND open_time < 10000000000000 THEN open_time * 1000 ELSE open_time END) AS open_time,
    make_timestamp(CASE WHEN close_time >= 1000000000000 AND close_time < 10000000000000 THEN close_time * 1000 ELSE close_time END) AS close_time
  ) FROM (SELECT symbol, open_time, open, high, low, close, volume, close_time, quote_volume, trade_count, taker_buy_volume, taker_buy_quote FROM scanned)
  WHERE symbol IS NOT NULL AND open_time IS NOT NULL
),
settled AS (
  SELECT *, (close - open) / NULLIF(open, 0) AS returns, taker_buy_volume / NULLIF(volume, 0) AS taker_ratio
  FROM timed QUALIFY count(*) OVER (PARTITION BY symbol, open_time) = 1
)"""


def pump_trade_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What buying after each pump would have earned, with thresholds from the year before."""
    earlier = read_table(spark, tables_dir, "kline_archive_2024").select("file_name", *CANDLE_FIELDS)
    known = core_metrics(stage(settled_candles(scan_candles(earlier)), "earlier-candles"))
    limits = known.groupBy("symbol").agg(returns_threshold_expr().alias("returns_threshold"))
    limits = stage(limits.join(volume_threshold_exact(known), "symbol"), "thresholds")
    candles = stage(settled_candles(scan_candles(history_rows(spark, tables_dir))), "settled-candles")
    candles = stage(backtest.with_next_candle(candles), "candles-with-next")
    pumps = filter_pumps(flag_candles(core_metrics(candles).join(broadcast_if_bounded(limits, MAX_BROADCAST_SYMBOLS), "symbol")))
    buys = broadcast_if_bounded(stage(backtest.pump_buys(pumps), "purchases"), MAX_BROADCAST_SYMBOLS)
    return backtest.one_at_a_time(backtest.sell(buys, candles))


PUMP_TRADES_SQL = "WITH RECURSIVE known AS (WITH " + SETTLED_CANDLES_CTE.replace("kline_archive", "kline_archive_2024") + """
  SELECT * FROM settled
),
limits AS (
  SELECT symbol, avg(returns) + 2 * stddev_samp(returns) AS returns_threshold,
         list_sort(list(volume) FILTER (volume IS NOT NULL)) AS volumes
  FROM known GROUP BY symbol
),
candles AS (WITH """ + SETTLED_CANDLES_CTE + """
  SELECT *, lead(open_time) OVER series AS next_time, lead(open) OVER series AS next_open
  FROM settled WINDOW series AS (PARTITION BY symbol ORDER BY open_time)
),
buys AS (
  SELECT symbol, open_time AS pump_time, next_time AS bought_at, next_open AS buy_price
  FROM candles JOIN limits USING (symbol)
  WHERE volume > volumes[ceil(len(volumes) * 0.95)::BIGINT] AND returns > returns_threshold AND taker_ratio > 0.7
    AND next_open > 0 AND NOT isnan(next_open)
),
reasons AS (
  SELECT b.*, c.open_time, c.close,
         CASE WHEN low <= 0.95 * buy_price THEN 'stop' WHEN high >= 1.05 * buy_price AND NOT isnan(high) THEN 'target'
              WHEN open_time >= bought_at + INTERVAL 1 HOUR THEN 'time' WHEN next_time IS NULL THEN 'end' END AS sell_reason
  FROM buys b JOIN candles c ON c.symbol = b.symbol AND c.open_time >= b.bought_at
),
sales AS (
  SELECT DISTINCT ON (symbol, pump_time) symbol, pump_time, bought_at, buy_price, open_time AS sold_at,
         CASE sell_reason WHEN 'stop' THEN 0.95 * buy_price WHEN 'target' THEN 1.05 * buy_price ELSE close END AS sell_price, sell_reason
  FROM reasons WHERE sell_reason IS NOT NULL ORDER BY symbol, pump_time, open_time
),
chained AS (
  SELECT a.*, (SELECT min(b.pump_time) FROM sales b WHERE b.symbol = a.symbol AND b.pump_time >= a.sold_at) AS next_pump
  FROM sales a
),
taken AS (
  (SELECT DISTINCT ON (symbol) * FROM chained ORDER BY symbol, pump_time)
  UNION ALL
  SELECT c.* FROM taken t JOIN chained c ON c.symbol = t.symbol AND c.pump_time = t.next_pump
)
SELECT * EXCLUDE (next_pump), sell_price / buy_price - 1 AS profit FROM taken"""


def pump_rule_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many pumps other limits would find, and what prices did in the quarter of an hour after them."""
    candles = stage(settled_candles(scan_candles(history_rows(spark, tables_dir))), "settled-candles")
    limits = [
        volume_threshold_exact(candles, quantile=share).withColumnRenamed("volume_threshold", f"limit_{i}")
        for i, share in enumerate(VOLUME_PERCENTILES)
    ]
    volumes = reduce(lambda a, b: a.join(b, "symbol"), limits).select(
        "symbol", F.array(*(f"limit_{i}" for i in range(len(limits)))).alias("volume_limits")
    )
    pumps = stage(backtest.settings_met(core_metrics(candles), volumes, DEVIATIONS, TAKER_LIMITS), "loosest-pumps")
    after = follow_pumps(broadcast_if_bounded(pumps, MAX_BROADCAST_SYMBOLS), candles, [MINUTES_AFTER])
    return backtest.compare_settings(
        pumps.join(after, ["symbol", "open_time"]), DEVIATIONS, VOLUME_PERCENTILES, TAKER_LIMITS
    )


PUMP_SETTINGS_SQL = "WITH " + SETTLED_CANDLES_CTE + """,
limits AS (
  SELECT symbol, avg(returns) AS mean, stddev_samp(returns) AS deviation,
         list_sort(list(volume) FILTER (volume IS NOT NULL)) AS volumes
  FROM settled GROUP BY symbol
),
settings AS (
  FROM (VALUES (1), (2), (3)) a(deviations), (VALUES (0.9), (0.95), (0.99)) b(volume_percentile), (VALUES (0.6), (0.7), (0.8)) c(taker_limit)
),
pumps AS (
  SELECT deviations, volume_percentile, taker_limit, s.symbol, s.open_time, s.close
  FROM settled s JOIN limits USING (symbol) JOIN settings ON volume > volumes[ceil(len(volumes) * volume_percentile)::BIGINT]
    AND returns > mean + deviations * deviation AND taker_ratio > taker_limit
),
followed AS (
  SELECT p.deviations, p.volume_percentile, p.taker_limit, p.symbol, p.open_time,
         (arg_max_null(c.close, c.open_time) - any_value(p.close)) / NULLIF(any_value(p.close), 0) AS return_after
  FROM pumps p LEFT JOIN settled c ON c.symbol = p.symbol AND c.open_time > p.open_time AND c.open_time <= p.open_time + INTERVAL 15 MINUTE
  GROUP BY ALL
)
SELECT deviations, volume_percentile::DOUBLE AS volume_percentile, taker_limit::DOUBLE AS taker_limit, count(symbol) AS pumps,
       avg(return_after) AS mean_return_after, count(*) FILTER (return_after < 0) AS fell_after
FROM settings LEFT JOIN followed USING (deviations, volume_percentile, taker_limit) GROUP BY ALL"""


BACKTEST_SQL = {"pump_trade_backtest": PUMP_TRADES_SQL, "pump_rule_sweep": PUMP_SETTINGS_SQL}
