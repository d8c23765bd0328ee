"""Readers for candle files and the tables the jobs receive.

History arrives as headerless monthly CSV files named ``SYMBOL-1m-...``;
the stream folder holds one-row CSV files with a header, one per fetch,
in nested folders. Both use the fixed twelve-field schema, so nothing is
inferred and bad cells turn into NULL rather than failing the read.

Readers return the *raw rows* of the files together with the file's name,
and :func:`scan_candles` / :func:`scan_feed` turn raw rows into candles.
The same operators accept the raw rows from any other source (for example a
Parquet table that already holds ``file_name`` and the twelve fields).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import symbol_from_archive_name, symbol_from_feed_name
from ..schema import CANDLE_FIELDS, DATA_FIELDS, FILE_SCHEMA
from .small_files import mounted_folder, read_lines


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw rows of headerless history CSV files: ``file_name`` plus the twelve fields.

    Every file below ``path`` is read, including checksum files and header
    lines, whose cells do not parse and become NULL. ``file_name`` is the
    base name taken from the scan's file metadata, which (unlike
    ``input_file_name()``) keeps filter pushdown into the scan intact.
    """
    df = (
        spark.read.schema(FILE_SCHEMA)
        .option("header", False)
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", True)
        .csv(path)
    )
    return df.select(F.col("_metadata.file_name").alias("file_name"), *CANDLE_FIELDS)


def _strip_scheme(path: str) -> str:
    stripped = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "/", path)
    return stripped if stripped.startswith("/") else "/" + stripped


def relative_path(full_path, root: str):
    """Path of a file relative to ``root``; the full path when it is not below it."""
    prefix = _strip_scheme(root).rstrip("/") + "/"
    normalized = F.regexp_replace(full_path, r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "/")
    return F.when(
        normalized.startswith(prefix), F.substring(normalized, len(prefix) + 1, 1 << 30)
    ).otherwise(full_path)


def read_feed_csv(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of the stream folder: ``file_path`` (relative to ``root``),
    ``arrived_at`` (the file's modification time) and the twelve fields.

    Sub-folders are searched; each file holds a header line and one candle.
    A header-only file gives no row. Cells of a half-written file are NULL.
    In a local or mounted folder, tasks list and read the files, so that
    millions of them don't burden the driver.
    """
    folder = mounted_folder(spark, root)
    if folder is not None:
        lines = read_lines(spark, folder).withColumn("cells", F.from_csv("line", FILE_SCHEMA.simpleString()))
        return lines.select(
            relative_path("path", root).alias("file_path"), F.col("modified").alias("arrived_at"),
            *[F.col("cells")[name].alias(name) for name in CANDLE_FIELDS],
        )
    df = (
        spark.read.schema(FILE_SCHEMA)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", True)
        .csv(root)
    )
    return df.select(
        relative_path(F.col("_metadata.file_path"), root).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        *CANDLE_FIELDS,
    )


def scan_candles(raw: DataFrame, name_col: str = "file_name") -> DataFrame:
    """History rows as candles: ``symbol`` from the file name plus eleven fields.

    Nothing is converted, checked or removed: repeated rows, NULL rows and
    rows whose file name has no symbol all stay; ``ignore`` is dropped.
    """
    return raw.select(symbol_from_archive_name(name_col).alias("symbol"), *DATA_FIELDS)


def scan_feed(raw: DataFrame, path_col: str = "file_path", keep=("file_path",), symbol=None) -> DataFrame:
    """Feed rows with ``symbol`` from the file name and the eleven fields.

    ``symbol`` replaces the rule that derives the symbol from the path
    (default: the file name, see ``symbol_from_feed_name``).
    """
    rule = symbol or symbol_from_feed_name
    return raw.select(*keep, rule(path_col).alias("symbol"), *DATA_FIELDS)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
