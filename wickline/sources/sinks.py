"""Bulk sinks for raw payloads and validated candles, with matching readers.

Both sinks write one folder per symbol (``symbol=XYZ``) so that readers
prune by symbol. Without ``batch_id`` they append new files and never
rewrite earlier ones. With ``batch_id`` (micro-batches, replayable jobs)
a batch's rows go below their own ``batch_id=N`` folder, as
``batch_id=N/symbol=XYZ``, and that folder alone is overwritten. A replay of
batch N therefore replaces exactly what N wrote before and leaves every
other batch alone, so replays add no duplicates. Readers of the table root
see both ``batch_id`` and ``symbol`` as partition columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ..functions.names import feed_name_stamp, symbol_from_feed_name
from ..schema import CANDLE_FIELDS, FILE_SCHEMA, TEXT_TIMESTAMP_FORMAT
from .files import relative_path
from .small_files import mounted_folder, read_contents

ARCHIVE_SCHEMA = StructType(
    [
        StructField("fetched_at", TimestampType(), True),
        StructField("payload", StringType(), True),
        StructField("symbol", StringType(), True),
    ]
)


def _batch_path(path: str, batch_id) -> str:
    return path if batch_id is None else f"{path.rstrip('/')}/batch_id={int(batch_id)}"


def _writer(df: DataFrame, batch_id):
    mode = "append" if batch_id is None else "overwrite"
    # Few files per symbol: its rows come together first, and only a large symbol is split over tasks.
    return df.hint("rebalance", "symbol").write.mode(mode).partitionBy("symbol")


def write_payload_archive(df: DataFrame, path: str, batch_id=None) -> None:
    """Store raw payloads as JSON lines ``{fetched_at, payload, ...}`` per symbol.

    The payload text is stored exactly as received, before any validation.
    Columns besides ``symbol``, ``fetched_at`` and ``payload`` (such as a
    response id) are stored beside each payload.
    """
    out = df.select(*[c for c in df.columns if c != "symbol"], "symbol")
    _writer(out, batch_id).option("timestampFormat", TEXT_TIMESTAMP_FORMAT).json(_batch_path(path, batch_id))


def read_payload_archive(spark: SparkSession, path: str) -> DataFrame:
    """Archived payloads: ``symbol, fetched_at, payload`` (plus ``batch_id`` if used)."""
    return (
        spark.read.schema(ARCHIVE_SCHEMA)
        .option("timestampFormat", TEXT_TIMESTAMP_FORMAT)
        .json(path)
    )


def read_payload_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw payloads stored one JSON text per file, such as ``SYMBOL/SYMBOL_yyyyMMdd_HHmmss.json``.

    One row per file at any depth: ``archive_path`` (below ``root``), ``symbol``
    and ``fetched_at`` from the file's name (NULL where it doesn't match) and
    ``payload``, the whole text as it is. Nothing is checked. In a local or mounted
    folder, tasks list and read the files, so that millions of them don't burden
    the driver. In other stores Spark's file source reads them, which passes over
    files of no bytes.
    """
    folder = mounted_folder(spark, root)
    if folder is not None:
        files = read_contents(spark, folder)
    else:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    path = relative_path("path", root)
    return files.select(
        path.alias("archive_path"), symbol_from_feed_name(path).alias("symbol"),
        feed_name_stamp(path).alias("fetched_at"), F.decode("content", "UTF-8").alias("payload"),
    )


def write_candles_csv(df: DataFrame, path: str, batch_id=None) -> None:
    """Write candles as CSV with a header, the twelve fields in file order.

    ``df`` holds ``symbol`` and the twelve fields (``ignore`` may be text).
    Doubles are written in their shortest exact form, so they read back bit
    for bit; NaN is written as ``NaN`` and reads back as NaN.
    """
    out = df.select(*CANDLE_FIELDS, "symbol")
    _writer(out, batch_id).option("header", True).csv(_batch_path(path, batch_id))


def read_candles_csv(spark: SparkSession, path: str, with_batch: bool = False) -> DataFrame:
    """Read candle CSV files written by :func:`write_candles_csv`.

    Uses the fixed twelve-field schema; ``symbol`` comes from the folder.
    """
    fields = list(FILE_SCHEMA.fields) + [StructField("symbol", StringType(), True)]
    if with_batch:
        fields.append(StructField("batch_id", LongType(), True))
    return spark.read.schema(StructType(fields)).option("header", True).csv(path)


def write_table(df: DataFrame, path: str, batch_id=None, partition_by=()) -> None:
    """Parquet table; with ``batch_id``, replace only that batch's ``batch_id=N`` folder."""
    writer = df.write.mode("append" if batch_id is None else "overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(_batch_path(path, batch_id))


def read_parquet_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet table read with ``schema``; empty when nothing was ever written there."""
    from .versions import path_exists

    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
