"""The candle table of all sources, and updates by day (all candles are made up for the tests)."""

import datetime as dt
import os

import pytest

from candles import START_US
from sql_compare import compare, duck
from wickline.operators.candle_table import best_candles, table_candles
from wickline.operators.merge import MERGED_COLUMNS, merge_candles
from wickline.plans.payload_jobs import merge_into_table
from wickline.plans.table_jobs import build_candle_table
from wickline.schema import DATA_FIELDS
from wickline.sources.daily import merge_by_day
from test_sinks_and_merge import SNAPSHOTS, _snapshots, _table

DAY_US = 86_400_000_000
CHECKED = "symbol string, " + ", ".join(
    f"{n} {'bigint' if n in ('open_time', 'close_time', 'trade_count') else 'double'}" for n in DATA_FIELDS
) + ", from_history boolean, fetched_at timestamp, reject_reason string"


def _row(symbol, open_time, close, trades, volume, history=False, fetched=None, reason=None):
    at = None if fetched is None else dt.datetime(2025, 1, 1, 0, fetched)
    values = {"open_time": open_time, "close": close, "trade_count": trades, "volume": volume}
    return (symbol, *(values.get(n, 1 if n == "close_time" else 1.0) for n in DATA_FIELDS), history, at, reason)


def test_which_candle_of_a_minute_stays(spark):
    t, nan = START_US, float("nan")
    rows = [
        _row("A", t, 1.0, 1, 1.0, True), _row("A", t, 2.0, 9, 9.0, fetched=5),
        _row("B", t, 3.0, 9, 9.0, fetched=1), _row("B", t // 1000, 4.0, 1, 1.0, fetched=2),
        _row("C", t, 5.0, 2, 1.0, True), _row("C", t, 6.0, 2, nan, True), _row("C", t, 7.0, 1, 9.0, True),
        _row("D", t, 8.0, 1, 1.0, True, reason="volume"),
    ]
    for order in (rows, rows[::-1]):
        found = best_candles(None, table_candles(spark.createDataFrame(order, CHECKED))).collect()
        assert {r["symbol"]: (r["close"], r["from_history"]) for r in found} == {"A": (1.0, True), "B": (4.0, False), "C": (6.0, True)}


def test_an_update_leaves_other_days_alone(spark, scratch):
    path = os.path.join(scratch, "table")
    rows = [_row("A", START_US + day * DAY_US, float(day), 1, 1.0, fetched=1) for day in range(3)]
    for some in (rows[:2], rows[2:]):
        merge_by_day(spark, path, table_candles(spark.createDataFrame(some, CHECKED)), best_candles)

    def files():
        return {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith("day=")}

    before = files()
    assert len(before) == 3
    later = spark.createDataFrame([_row("A", START_US + DAY_US, 7.0, 1, 1.0, fetched=2)], CHECKED)
    table = merge_by_day(spark, path, table_candles(later), best_candles)
    assert sorted(r["close"] for r in table.collect()) == [0.0, 2.0, 7.0]
    changed = [day for day, names in files().items() if names != before[day]]
    assert changed == ["day=2025-01-02"]


def test_snapshots_merge_in_any_order(spark, scratch):
    full = _table(merge_candles(None, _snapshots(spark, SNAPSHOTS)))
    for number, parts in enumerate([(SNAPSHOTS[:3], SNAPSHOTS[3:]), (SNAPSHOTS[3:], SNAPSHOTS[:3], SNAPSHOTS[:3])]):
        for part in parts:
            table = merge_into_table(spark, os.path.join(scratch, f"t{number}"), _snapshots(spark, part))
        assert table.columns == MERGED_COLUMNS and _table(table) == full


#: The table without payload sources, whose JSON checks are tested elsewhere.
FILE_SOURCES_SQL = """
WITH rows AS (
    SELECT regexp_extract(file_name, '([A-Z0-9]+)-1m-', 1) AS symbol, true AS from_history, NULL AS stamp, * EXCLUDE (file_name)
    FROM (SELECT * FROM kline_archive UNION ALL SELECT * FROM kline_archive_2024)
), valid AS (
    SELECT *, CASE WHEN open_time >= 1000000000000 AND open_time < 10000000000000 THEN open_time * 1000 ELSE open_time END AS micros
    FROM rows WHERE symbol <> '' AND open_time > 0 AND close_time IS NOT NULL AND open IS NOT NULL
      AND close BETWEEN low AND high AND NOT isnan(high) AND volume >= 0 AND trade_count >= 0
      AND quote_volume IS NOT NULL AND taker_buy_volume IS NOT NULL AND taker_buy_quote IS NOT NULL
)
SELECT symbol, make_timestamp(micros) AS open_time, max(trade_count) AS trade_count FROM valid GROUP BY ALL
"""


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_history_candles_of_the_table_match_sql(spark, data_dir, scratch, tables):
    folder = os.path.join(data_dir, tables)
    table = build_candle_table(spark, folder, scratch)
    assert table.groupBy("symbol", "open_time").count().where("count > 1").isEmpty()
    history = table.where("from_history").select("symbol", "open_time", "trade_count").toPandas()
    assert compare(history, duck(folder, FILE_SOURCES_SQL)) is None
    first = sorted(map(str, table.collect()))
    assert sorted(map(str, build_candle_table(spark, folder, scratch).collect())) == first
    sources = {r[0] for r in spark.read.parquet(f"{scratch}/rejects").select("source_table").distinct().collect()}
    assert "kline_archive" in sources and "poll_responses" in sources
