"""Reports on the stream folder and the candles it holds.

Feed files are one candle each. A candle can be saved twice in one minute,
a file can arrive hours after its minute closed, and new listings can
arrive before they have any history. Such files are scored differently by
the alert stream, and these reports find them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.epochs import MICROSECONDS, epoch_to_timestamp
from ..functions.names import feed_name_stamp
from ..schema import CANDLE_COLUMNS, DATA_FIELDS

MINUTE_MICROS = 60_000_000


def late_feed_files(feed: DataFrame, max_delay_seconds: int = 300) -> DataFrame:
    """Files that arrived more than ``max_delay_seconds`` after their candle closed.

    ``feed`` holds ``file_path, symbol, arrived_at`` and ``open_time`` (epoch
    microseconds). The candle closes one minute after ``open_time``.
    ``lateness_seconds`` is rounded down.
    """
    end_micros = F.col("open_time") + F.lit(MINUTE_MICROS)
    late_micros = F.unix_micros(F.col("arrived_at")) - end_micros
    return feed.where(
        F.col("open_time").isNotNull() & (late_micros > F.lit(max_delay_seconds * 1_000_000))
    ).select(
        "file_path",
        "symbol",
        epoch_to_timestamp("open_time").alias("open_time"),
        "arrived_at",
        F.floor(late_micros / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds"),
    )


def repeated_feed_candles(feed: DataFrame) -> DataFrame:
    """Candles (symbol, start time) held by two or more files.

    ``values_differ`` is true when the files disagree in any of the eleven
    fields; NULL equals NULL and NaN equals NaN. Both aggregations combine
    partially before their shuffle, so many copies of one candle stay cheap.
    """
    keyed = feed.where(F.col("symbol").isNotNull() & F.col("open_time").isNotNull())
    variants = keyed.groupBy("symbol", *DATA_FIELDS).agg(
        F.count(F.lit(1)).alias("_files"),
        F.min("arrived_at").alias("_first"),
        F.max("arrived_at").alias("_last"),
    )
    return (
        variants.groupBy("symbol", "open_time")
        .agg(
            F.sum("_files").alias("files"),
            F.min("_first").alias("first_arrived_at"),
            F.max("_last").alias("last_arrived_at"),
            (F.count(F.lit(1)) > 1).alias("values_differ"),
        )
        .where(F.col("files") > 1)
        .select(
            "symbol",
            epoch_to_timestamp("open_time").alias("open_time"),
            F.col("files").cast("bigint").alias("files"),
            "first_arrived_at",
            "last_arrived_at",
            "values_differ",
        )
    )


def latest_feed_candles(feed: DataFrame, unit: str = MICROSECONDS) -> DataFrame:
    """One candle per symbol and start time: the file with the latest name stamp.

    Ties go to the greater ``file_path``. Arrival time plays no part. The
    pick is a ``max_by`` aggregation, combined partially before the shuffle.
    """
    keyed = feed.where(F.col("symbol").isNotNull() & F.col("open_time").isNotNull())
    rank = F.struct(feed_name_stamp("file_path").alias("stamp"), F.col("file_path"))
    payload = F.struct(*[F.col(c) for c in ["file_path", *DATA_FIELDS]])
    picked = keyed.groupBy("symbol", "open_time").agg(F.max_by(payload, rank).alias("_c"))
    return picked.select(
        "symbol",
        epoch_to_timestamp(F.col("_c.open_time"), unit).alias("open_time"),
        epoch_to_timestamp(F.col("_c.close_time"), unit).alias("close_time"),
        *[F.col(f"_c.{c}").alias(c) for c in CANDLE_COLUMNS[3:]],
        F.col("_c.file_path").alias("file_path"),
    )


def unknown_feed_symbols(feed: DataFrame, known_symbols: DataFrame) -> DataFrame:
    """Feed symbols with no history: their file count and arrival span."""
    return (
        feed.where(F.col("symbol").isNotNull())
        .join(known_symbols.select("symbol").distinct(), "symbol", "left_anti")
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )
