"""Reports on the stream folder with results written by hand (all files are made up for the tests)."""

import datetime as dt
import os

import pytest

from candles import RAW_SCHEMA, START, flat_then_pump, raw_frame, raw_row
from wickline.plans import history_jobs


def _at(seconds):
    return START + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Files of BBB, which has a history, and of NEW, which has none."""
    folder = str(tmp_path_factory.mktemp("feed"))
    raw_frame(spark, flat_then_pump()).write.parquet(os.path.join(folder, "kline_archive.parquet"))
    files = [
        # Name, minute of the candle, seconds until arrival, close.
        ("BBB_20250101_000100.csv", 0, 360, 5), ("BBB_20250101_000200.csv", 0, 361, 5), ("BBB_20250101_000300.csv", 1, 421.9, 5),
        ("x/NEW_20250101_000100.csv", 0, 70, 5), ("x/NEW_20250101_000101.csv", 0, 80, 6), ("notes.csv", 0, 90, 5),
    ]
    rows = [(*raw_row(name, minute, 5, 6, 4, close, 1, 5, 1), _at(seconds)) for name, minute, seconds, close in files]
    rows.append(("NEW_20250101_000102.csv", *[None] * 12, _at(100)))
    feed = spark.createDataFrame(rows, RAW_SCHEMA + ", arrived_at timestamp").withColumnRenamed("file_name", "file_path")
    feed.write.parquet(os.path.join(folder, "feed_files.parquet"))
    return folder


def _seconds(at):
    return (at.replace(tzinfo=dt.timezone.utc) - START).total_seconds()


def test_pumps_by_day(spark, tables):
    row, = history_jobs.pump_counts_daily(spark, tables).collect()
    assert (row["symbol"], str(row["trade_date"]), row["candles"]) == ("BBB", "2025-01-01", 21)
    # Only the last candle has more than the usual volume.
    assert row["pumps"] == 1
