"""Jobs over the candle history (``kline_archive``: raw rows of monthly CSV files).

Every job takes the session and the folder holding the tables and returns a
DataFrame. Jobs that must store a table write it under a fresh folder of
``spark.checkpoint.dir`` and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.epochs import MICROSECONDS
from ..functions.epochs import epoch_to_timestamp as to_timestamp
from ..functions.names import symbol_from_archive_name as archive_symbol
from ..operators.detection import (
    MAX_BROADCAST_SYMBOLS,
    TOP_N,
    attach_thresholds,
    broadcast_if_bounded,
    detect_dumps,
    filter_pumps,
    flag_candles,
    monthly_backtest,
    pump_counts_daily as daily_counts,
    top_pumps as rank_pumps,
    with_severity,
)
from ..operators.history import (
    candle_gaps as find_gaps,
    epoch_unit_audit as audit_units,
    flag_conflicts,
    history_candles as distinct_candles,
    symbol_coverage as coverage,
    validate_history_rows,
)
from ..operators.metrics import core_metrics, enrich, lag_metrics as lags, rolling_metrics as rolling
from ..operators.thresholds import fit_thresholds, volume_threshold_exact as exact_volume_threshold
from ..schema import CANDLE_FIELDS
from ..sources.files import read_table, scan_candles
from .workspace import fresh_dir, stage, use_utc

HISTORY_TABLE = "kline_archive"


def history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw history rows: ``file_name`` and the twelve fields."""
    use_utc(spark)
    return read_table(spark, tables_dir, HISTORY_TABLE).select("file_name", *CANDLE_FIELDS)


def history(spark: SparkSession, tables_dir: str, staged: bool = True) -> DataFrame:
    """History candles: distinct candles with a symbol and start time.

    With ``staged`` (for jobs that read the candles more than once) they
    are written as a table first, so windows, their row numbering and the
    thresholds all read the written candles instead of each repeating the
    scan and the dedup shuffle. Single-pass jobs read them unstaged.
    """
    candles = distinct_candles(scan_candles(history_rows(spark, tables_dir)))
    return stage(candles, "history_candles") if staged else candles


def flagged_history(candles: DataFrame, windows: bool = True) -> DataFrame:
    """Candles with thresholds fitted on the same candles, and pump flags.

    Thresholds are stored first, so that they are counted and broadcast if
    they are few. Flags need no window: without ``windows`` only the
    per-candle metrics are there, and no candle is shuffled for them.
    """
    thresholds = stage(fit_thresholds(core_metrics(candles)), "thresholds")
    metrics = enrich(candles) if windows else core_metrics(candles)
    return flag_candles(attach_thresholds(metrics, broadcast_if_bounded(thresholds, MAX_BROADCAST_SYMBOLS)))


# --- scans and per-row conversions --------------------------------------


def scan_candles_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows as candles with the symbol from the file name; nothing removed."""
    return scan_candles(history_rows(spark, tables_dir))


def symbol_from_archive_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The symbol of each distinct history file name."""
    names = history_rows(spark, tables_dir).select("file_name").distinct()
    return names.select("file_name", archive_symbol("file_name").alias("symbol"))


def epoch_to_timestamp(spark: SparkSession, tables_dir: str, unit: str = MICROSECONDS) -> DataFrame:
    """Start and end epochs of every history row as UTC timestamps."""
    return history_rows(spark, tables_dir).select(
        "file_name",
        F.col("open_time").alias("open_epoch"),
        to_timestamp("open_time", unit).alias("open_time"),
        to_timestamp("close_time", unit).alias("close_time"),
    )


def epoch_unit_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per history file: whether its epochs are microseconds or milliseconds."""
    return audit_units(history_rows(spark, tables_dir))


def validate_history_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows failing the feed's candle checks, with the first failed reason."""
    return validate_history_rows(history_rows(spark, tables_dir))


# --- candles and metrics -------------------------------------------------


def dedup_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct history candles, flagging minutes with conflicting candles."""
    return flag_conflicts(history(spark, tables_dir))


def candle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing minutes inside each symbol's history."""
    return find_gaps(history(spark, tables_dir))


def symbol_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: raw rows, candles, time span, rows without time, zero-volume candles."""
    scanned = scan_candles(history_rows(spark, tables_dir))
    return coverage(scanned, distinct_candles(scanned))


def candle_core_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per history row with symbol and start time: the five per-candle metrics."""
    scanned = scan_candles(history_rows(spark, tables_dir))
    rows = scanned.where(F.col("symbol").isNotNull() & F.col("open_time").isNotNull())
    return core_metrics(rows.withColumn("open_time", to_timestamp("open_time"))).select(
        "symbol", "open_time", "returns", "price_range", "typical_price", "taker_ratio", "vwap_simple"
    )


def rolling_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per history candle: 20-row mean volume and volatility, 7-row mean VWAP."""
    return rolling(core_metrics(history(spark, tables_dir))).select(
        "symbol", "open_time", "rolling_avg_volume", "rolling_volatility", "rolling_vwap"
    )


def lag_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per history candle: previous close, close five rows back, two greens in a row."""
    return lags(history(spark, tables_dir)).select(
        "symbol", "open_time", "prev_close", "price_momentum", "consecutive_green"
    )


ENRICHED_COLUMNS = [
    "symbol", "open_time", "close_time", "open", "high", "low", "close", "volume",
    "quote_volume", "trade_count", "taker_buy_volume", "taker_buy_quote",
    "returns", "price_range", "typical_price", "taker_ratio", "vwap_simple",
    "rolling_avg_volume", "rolling_volatility", "rolling_vwap",
    "prev_close", "price_momentum", "consecutive_green",
]


def enriched_candles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the enriched history, one folder per symbol, and read it back."""
    out_dir = out_dir or fresh_dir(spark, "enriched_candles")
    enriched = enrich(history(spark, tables_dir)).select(*ENRICHED_COLUMNS)
    enriched.write.mode("overwrite").partitionBy("symbol").parquet(out_dir)
    # With its schema given, a symbol that consists of digits stays text.
    return spark.read.schema(enriched.schema).parquet(out_dir).select(*ENRICHED_COLUMNS)


# --- thresholds ----------------------------------------------------------


def returns_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: mean return plus two sample standard deviations."""
    return fit_thresholds(core_metrics(history(spark, tables_dir, staged=False))).select(
        "symbol", "returns_threshold"
    )


def volume_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: approximate 95th percentile of volume, an observed value."""
    return fit_thresholds(core_metrics(history(spark, tables_dir, staged=False))).select(
        "symbol", "volume_threshold"
    )


def volume_threshold_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: exact discrete 95th percentile of volume."""
    return exact_volume_threshold(history(spark, tables_dir))


def store_thresholds(candles: DataFrame, out_dir: str) -> DataFrame:
    """Fit thresholds on candles, write them as a table and return the stored table."""
    fit_thresholds(core_metrics(candles)).write.mode("overwrite").parquet(out_dir)
    return candles.sparkSession.read.parquet(out_dir)


def symbol_thresholds(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit and store both per-symbol thresholds in one table."""
    return store_thresholds(history(spark, tables_dir, staged=False), out_dir or fresh_dir(spark, "thresholds"))


# --- detection -----------------------------------------------------------


def flag_candles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per history candle: the three pump signals and their conjunction."""
    return flagged_history(history(spark, tables_dir), windows=False).select(
        "symbol", "open_time", "volume_spike", "price_jump", "taker_aggress", "pump_flag"
    )


def filter_pumps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History candles flagged as pumps, with the values the report shows."""
    return filter_pumps(flagged_history(history(spark, tables_dir))).select(
        "symbol", "open_time", "close", "returns", "taker_ratio", "volume", "rolling_avg_volume"
    )


def severity_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity of each pump of the history."""
    pumps = filter_pumps(flagged_history(history(spark, tables_dir)))
    return with_severity(pumps).select("symbol", "open_time", "severity_score")


def top_pumps(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` most severe pumps across all symbols."""
    return rank_pumps(filter_pumps(flagged_history(history(spark, tables_dir))), n)


def pump_report(raw: DataFrame, n: int = TOP_N) -> DataFrame:
    """Pump report over raw history rows: the ``n`` most severe pumps.

    Load, convert times, add metrics, fit thresholds on the same candles,
    flag, and rank across all symbols.
    """
    candles = stage(distinct_candles(scan_candles(raw)), "history_candles")
    report = rank_pumps(filter_pumps(flagged_history(candles)), n)
    return report.select(
        "symbol", "open_time", "close", "returns", "taker_ratio", "volume",
        "severity_score", "rolling_avg_volume",
    )


def pump_report_table(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """Pump report over the history table."""
    return pump_report(history_rows(spark, tables_dir), n)


def row_counts(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """One row: history candles, pumps found and rows in the top-``n`` report."""
    flagged = flagged_history(history(spark, tables_dir), windows=False)
    totals = flagged.agg(
        F.count(F.lit(1)).alias("candles"), F.count_if(F.col("pump_flag")).alias("pumps")
    )
    return totals.select("candles", "pumps", F.least("pumps", F.lit(n)).cast("bigint").alias("report_rows"))


def pump_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and UTC day: candles and pumps."""
    return daily_counts(flagged_history(history(spark, tables_dir), windows=False))


def pump_backtest_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pumps of each month flagged with thresholds fitted on the previous month."""
    return monthly_backtest(history(spark, tables_dir))


def dump_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sharp falls on heavy selling, marked when they follow a pump."""
    return detect_dumps(history(spark, tables_dir))

