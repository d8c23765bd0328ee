"""The job that builds one candle table from all sources of candles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..operators.candle_table import (
    best_candles,
    checked_feed,
    checked_history,
    checked_payloads,
    table_candles,
)
from ..operators.ingest import unwrap_responses
from ..schema import CANDLE_COLUMNS
from ..sources.daily import merge_by_day
from ..sources.files import read_table
from .workspace import fresh_dir, stage, use_utc

HISTORY_TABLES = ("kline_archive", "kline_archive_2024")


def build_candle_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the valid candles of all sources into the table ``<out_dir>/candles``, and return it.

    Invalid rows go to ``<out_dir>/rejects`` with their source table and first
    failed check; those of an earlier run are replaced. A second run over the same
    sources changes nothing, and one over new sources rewrites only the days it touches.
    """
    use_utc(spark)
    root = out_dir or fresh_dir(spark, "all_candles")
    sources = [checked_history(read_table(spark, tables_dir, name), name) for name in HISTORY_TABLES]
    sources.append(checked_feed(read_table(spark, tables_dir, "feed_files"), "feed_files"))
    sources.append(checked_payloads(read_table(spark, tables_dir, "payload_archive"), "payload_archive"))
    polled = unwrap_responses(read_table(spark, tables_dir, "poll_responses"), parsed=True)
    sources.append(checked_payloads(polled, "poll_responses"))
    checked = stage(reduce(DataFrame.unionByName, sources), "checked-candles")
    checked.where("reject_reason is not null").write.mode("overwrite").parquet(f"{root}/rejects")
    table = merge_by_day(spark, f"{root}/candles", table_candles(checked), best_candles)
    return table.select(*CANDLE_COLUMNS, "from_history")
