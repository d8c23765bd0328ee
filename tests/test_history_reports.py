"""Reports on a small history with results written by hand (all candles are made up for the tests)."""

import os

import pytest

from candles import GOLDEN_AAA, START_US, flat_then_pump, raw_frame, raw_row
from wickline.plans import history_jobs

MILLIS = "CCC-1m-2025-01.csv"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A pump of BBB, AAA with four missing minutes and a repeated line, a conflict, and faulty rows."""
    golden = [raw_row("AAA-1m-2025-01.csv", *r) for r in GOLDEN_AAA]
    conflict = raw_row("AAA-1m-2025-01-01.csv", 9, 110, 112, 108, 109, 20, 2210, 10)
    header = ("AAA-1m-2025-01.csv", *[None] * 12)
    millis = list(raw_row(MILLIS, 0, 5, 6, 4, 9, 1, 5, 1))
    millis[1] = START_US // 1000
    folder = str(tmp_path_factory.mktemp("history"))
    rows = [*flat_then_pump(), *golden, golden[0], conflict, header, tuple(millis)]
    raw_frame(spark, rows).write.parquet(os.path.join(folder, "kline_archive.parquet"))
    return folder


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_row_counts(spark, tables):
    assert [tuple(r) for r in history_jobs.row_counts(spark, tables).collect()] == [(21 + 7 + 1, 1, 1)]


def test_gaps_count_distinct_minutes(spark, tables):
    (gap,) = _rows(history_jobs.candle_gaps(spark, tables))
    assert (gap["symbol"], gap["gap_start"].minute, gap["gap_end"].minute, gap["missing_minutes"]) == ("AAA", 5, 8, 4)


def test_coverage_counts_raw_rows_and_candles(spark, tables):
    found = {r["symbol"]: r for r in _rows(history_jobs.symbol_coverage(spark, tables))}
    aaa = found["AAA"]
    assert (aaa["row_count"], aaa["candles"], aaa["null_time_rows"], aaa["zero_volume_candles"]) == (9, 7, 1, 1)
    assert found["CCC"]["first_open_time"].year == 1970


def test_repeated_lines_are_one_candle_and_conflicts_are_marked(spark, tables):
    found = [r for r in _rows(history_jobs.dedup_candles(spark, tables)) if r["symbol"] == "AAA"]
    assert len(found) == 7 and sorted(r["close"] for r in found if r["conflict"]) == [109.0, 111.0]


def test_units_and_faults_of_files(spark, tables):
    units = {r["file_name"]: r["unit"] for r in _rows(history_jobs.epoch_unit_audit(spark, tables))}
    assert units[MILLIS] == "milliseconds" and units["AAA-1m-2025-01.csv"] == "microseconds"
    faults = sorted((r["file_name"], r["reject_reason"]) for r in _rows(history_jobs.validate_history_candles(spark, tables)))
    assert faults == [("AAA-1m-2025-01.csv", "missing_field"), (MILLIS, "price_band")]
