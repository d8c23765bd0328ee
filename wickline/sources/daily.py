"""Candle tables with one folder for each day, updated in place.

A batch of candles mostly belongs to a few days. Only the folders of these days
are read, merged with the batch and replaced, so an update costs as much as the
days that it touches and not as much as the table. Replacing a folder also joins the
small files of earlier batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from .versions import path_exists

#: Days named in a filter; a batch with more of them reads the whole table.
MOST_DAYS = 10_000

Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


def read_daily(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The table with ``day`` (``yyyy-MM-dd``) as its last column."""
    return spark.read.schema(StructType(schema.fields).add("day", StringType())).parquet(table_dir)


def merge_by_day(spark: SparkSession, table_dir: str, incoming: DataFrame, merge: Merge) -> DataFrame:
    """Merge candles into the table at ``table_dir`` and return the whole table without ``day``.

    ``merge`` takes the stored candles of the days that ``incoming`` touches (or
    None) and ``incoming``, and gives the candles to store. It must give the same
    result when a batch comes again. Then a run that broke off between two days is
    completed by repeating it. ``incoming`` is read twice and should be a stored table.
    """
    day = F.date_format("open_time", "yyyy-MM-dd")
    stored = None
    if path_exists(spark, table_dir):
        days = [row[0] for row in incoming.select(day).distinct().limit(MOST_DAYS + 1).collect()]
        stored = read_daily(spark, table_dir, incoming.schema)
        stored = (stored if len(days) > MOST_DAYS else stored.where(F.col("day").isin(days))).drop("day")
    merged = merge(stored, incoming).withColumn("day", day).hint("rebalance", "day")
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table_dir)
    return read_daily(spark, table_dir, incoming.schema).drop("day")
