"""Turning raw history rows into candles, and reports on their coverage.

Raw history is dirty: header and checksum lines read as all-NULL rows,
downloads resumed mid-file repeat lines, daily files repeat a day of the
monthly file, some files use millisecond epochs, and some cells are blank.
A *history candle* is a distinct ``(symbol, eleven fields)`` row with a
symbol and a start time. Distinctness is decided by a grouping whose partial
aggregation runs before the shuffle, so even a huge group of copies of one
line collapses inside each input task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.epochs import MICROSECONDS, MILLIS_CEILING, MILLIS_FLOOR, epoch_of_either_unit, epoch_to_timestamp
from ..functions.names import symbol_from_archive_name
from ..schema import CANDLE_COLUMNS, DATA_FIELDS
from .sequence import DEFAULT_BLOCK_ROWS, day_bucket, over_series

MINUTE_MICROS = 60_000_000


def history_candles(scanned: DataFrame, unit: str = MICROSECONDS) -> DataFrame:
    """Distinct candles of scanned history rows, epochs turned into timestamps.

    Rows equal in symbol and all eleven fields are one candle whatever file
    they came from; NULL equals NULL and NaN equals NaN. Rows without a
    symbol or start time are dropped.
    """
    distinct = (
        scanned.where(F.col("symbol").isNotNull() & F.col("open_time").isNotNull())
        .select("symbol", *DATA_FIELDS)
        .distinct()
    )
    return distinct.select(
        "symbol",
        epoch_to_timestamp("open_time", unit).alias("open_time"),
        epoch_to_timestamp("close_time", unit).alias("close_time"),
        *CANDLE_COLUMNS[3:],
    )


def settled_candles(scanned: DataFrame) -> DataFrame:
    """Distinct candles, epochs of either unit, without those that share their symbol and start time with another."""
    distinct = (
        scanned.where(F.col("symbol").isNotNull() & F.col("open_time").isNotNull())
        .withColumns({name: epoch_of_either_unit(name) for name in ("open_time", "close_time")})
        .select(*CANDLE_COLUMNS)
        .distinct()
    )
    values = [F.first(name).alias(name) for name in CANDLE_COLUMNS[2:]]
    return (
        distinct.groupBy("symbol", "open_time").agg(F.count(F.lit(1)).alias("_candles"), *values)
        .where("_candles = 1").drop("_candles")
    )


def flag_conflicts(candles: DataFrame) -> DataFrame:
    """Add ``conflict``: another candle of the symbol has the same start time.

    The minutes holding more than one candle come from a partial
    aggregation and are usually few, so the join back is cheap (broadcast
    when small, skew-split by adaptive execution otherwise) and no minute's
    candles are gathered in one window.
    """
    crowded = (
        candles.groupBy("symbol", "open_time")
        .agg(F.count(F.lit(1)).alias("_candles"))
        .where(F.col("_candles") > 1)
        .select("symbol", "open_time", F.lit(True).alias("conflict"))
    )
    return candles.join(crowded, ["symbol", "open_time"], "left").select(
        *candles.columns, F.coalesce("conflict", F.lit(False)).alias("conflict")
    )


def candle_gaps(candles: DataFrame, block_rows: int | None = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Runs of missing minutes between consecutive distinct start times of a symbol.

    For consecutive times ``a < b`` at least two minutes apart: ``gap_start``
    is ``a`` plus one minute, ``gap_end`` is ``b`` less one minute, and
    ``missing_minutes = floor((b - a) / 1 minute) - 1``.
    """
    times = candles.select("symbol", "open_time").distinct()
    with_prev = over_series(
        times,
        ["symbol"],
        ["open_time"],
        lambda w: {"prev_time": F.lag("open_time", 1).over(w)},
        halo=1,
        bucket=day_bucket("open_time"),
        block_rows=block_rows,
    )
    step = F.unix_micros(F.col("open_time")) - F.unix_micros(F.col("prev_time"))
    return with_prev.where(step >= 2 * MINUTE_MICROS).select(
        "symbol",
        (F.col("prev_time") + F.expr("INTERVAL 1 MINUTE")).alias("gap_start"),
        (F.col("open_time") - F.expr("INTERVAL 1 MINUTE")).alias("gap_end"),
        (F.floor(step / F.lit(MINUTE_MICROS)) - 1).cast("bigint").alias("missing_minutes"),
    )


def symbol_coverage(scanned: DataFrame, candles: DataFrame) -> DataFrame:
    """Per symbol: raw rows, distinct candles, time span, rows without time, zero-volume candles."""
    raw = (
        scanned.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("open_time").isNull()).alias("null_time_rows"),
        )
    )
    kept = candles.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("candles"),
        F.min("open_time").alias("first_open_time"),
        F.max("open_time").alias("last_open_time"),
        F.count_if(F.col("volume") == 0).alias("zero_volume_candles"),
    )
    return raw.join(kept, "symbol", "left").select(
        "symbol",
        "row_count",
        F.coalesce("candles", F.lit(0)).cast("bigint").alias("candles"),
        "first_open_time",
        "last_open_time",
        "null_time_rows",
        F.coalesce("zero_volume_candles", F.lit(0)).cast("bigint").alias("zero_volume_candles"),
    )


# Microseconds since 2001 are at least this large.
MICROS_FLOOR = 10**15


def epoch_unit_audit(raw: DataFrame) -> DataFrame:
    """Per history file: row count, epoch range and the epoch unit it implies."""
    stats = (
        raw.where(F.col("open_time").isNotNull())
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min("open_time").alias("min_open_time"),
            F.max("open_time").alias("max_open_time"),
        )
    )
    lo, hi = F.col("min_open_time"), F.col("max_open_time")
    unit = (
        F.when(lo >= MICROS_FLOOR, F.lit("microseconds"))
        .when((lo >= MILLIS_FLOOR) & (hi < MILLIS_CEILING), F.lit("milliseconds"))
        .otherwise(F.lit("mixed_or_unknown"))
    )
    return stats.withColumn("unit", unit)


def row_reject_reason(symbol: Column) -> Column:
    """First failed check of a row of candle fields, or NULL when valid.

    Reasons in order: ``symbol`` (none in the file name), ``missing_field`` (a
    NULL among the eleven fields), ``open_time`` (<= 0), ``price_band`` (close
    outside [low, high] or a NaN among them), ``volume`` (< 0), ``trade_count`` (< 0).
    """
    any_null = F.lit(False)
    for name in DATA_FIELDS:
        any_null = any_null | F.col(name).isNull()
    low, close, high = F.col("low"), F.col("close"), F.col("high")
    band_fails = (close < low) | (close > high) | F.isnan(low) | F.isnan(close) | F.isnan(high)
    return (
        F.when(symbol.isNull(), F.lit("symbol"))
        .when(any_null, F.lit("missing_field"))
        .when(F.col("open_time") <= 0, F.lit("open_time"))
        .when(band_fails, F.lit("price_band"))
        .when(F.col("volume") < 0, F.lit("volume"))
        .when(F.col("trade_count") < 0, F.lit("trade_count"))
    )


def validate_history_rows(raw: DataFrame) -> DataFrame:
    """History rows failing the feed's candle checks, with the first reason (see :func:`row_reject_reason`)."""
    reason = row_reject_reason(symbol_from_archive_name("file_name"))
    return (
        raw.select("file_name", "open_time", reason.alias("reject_reason"))
        .where(F.col("reject_reason").isNotNull())
    )
