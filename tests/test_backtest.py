"""Trades on pump alerts, and the comparison of settings of the pump rule."""

import datetime as dt
import os

import pytest

from candles import START, raw_frame, raw_row
from sql_compare import compare, duck
from wickline.operators import backtest
from wickline.operators.history import settled_candles
from wickline.plans import backtest_jobs
from wickline.sources.files import scan_candles


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(backtest_jobs.BACKTEST_SQL))
def test_job_matches_reference_sql(spark, data_dir, name, tables):
    tables = os.path.join(data_dir, tables)
    got = getattr(backtest_jobs, name)(spark, tables).toPandas()
    assert len(got)
    problem = compare(got, duck(tables, backtest_jobs.BACKTEST_SQL[name])[list(got.columns)])
    assert problem is None, problem


def _at(minute):
    return START + dt.timedelta(minutes=minute)


def _candles(spark, rows):
    """Candles from symbol, minute, open, low, high and close, made up for the tests."""
    rows = [(symbol, _at(minute), *map(lambda p: None if p is None else float(p), prices)) for symbol, minute, *prices in rows]
    return spark.createDataFrame(rows, "symbol string, open_time timestamp, open double, low double, high double, close double")


@pytest.mark.parametrize("block_rows", [None, 2])
def test_sales_by_stop_target_time_and_end(spark, block_rows):
    flat = (100, 99, 101, 100)
    candles = _candles(spark, [
        # A candle that meets both limits stops; the pump of minute 1 comes before it, that of minute 2 doesn't.
        ("A", 0, *flat), ("A", 1, *flat), ("A", 2, 100, 95, 105, 100), ("A", 3, 100, None, float("nan"), 100), ("A", 4, 100, 99, 110, 100),
        # After a gap, the first candle beyond the time limit sells, here by its high price.
        ("B", 0, *flat), ("B", 1, *flat), ("B", 60, *flat), ("B", 500, 100, 99, 120, 90),
        ("C", 0, *flat), ("C", 1, *flat), ("C", 61, 100, 99, 101, 98), ("C", 62, *flat),
        # The last candle sells; nothing is bought after it, or without a price.
        ("D", 0, *flat), ("D", 1, *flat), ("D", 2, 0, 99, 101, 97), ("D", 3, None, 99, 101, 97), ("D", 4, float("nan"), 99, 101, 97),
    ])
    candles = backtest.with_next_candle(candles, block_rows)
    pumped = {"A": (0, 1, 2), "B": (0,), "C": (0, 1), "D": (0, 1, 2, 3, 4)}
    pumps = candles.filter(" or ".join(f"symbol = '{s}' and minute(open_time) = {m} and hour(open_time) = 0" for s, ms in pumped.items() for m in ms))
    trades = backtest.one_at_a_time(backtest.sell(backtest.pump_buys(pumps), candles)).collect()
    minute = lambda t: int((t.replace(tzinfo=dt.timezone.utc) - START).total_seconds() // 60)
    found = sorted((r["symbol"], minute(r["pump_time"]), minute(r["sold_at"]), r["sell_reason"], round(r["profit"], 9)) for r in trades)
    assert found == [
        ("A", 0, 2, "stop", -0.05), ("A", 2, 4, "target", 0.05), ("B", 0, 500, "target", 0.05), ("C", 0, 61, "time", -0.02),
        ("D", 0, 4, "end", -0.03),
    ]


def test_settings_count_pumps_and_what_followed(spark):
    pumps = spark.createDataFrame(
        [(1, 1, 1, -0.1), (2, 1, 1, 0.3), (2, 2, 1, None)],
        "deviations_met int, percentiles_met int, takers_met int, return_after double",
    )
    found = {tuple(r)[:3]: tuple(r)[3:] for r in backtest.compare_settings(pumps, (1, 2), (0.5, 0.9), (0.7,)).collect()}
    assert found == {
        (1, 0.5, 0.7): (3, pytest.approx(0.1), 1), (2, 0.5, 0.7): (2, pytest.approx(0.3), 0),
        (1, 0.9, 0.7): (1, None, 0), (2, 0.9, 0.7): (1, None, 0),
    }
    none = backtest.compare_settings(pumps.limit(0), (1,), (0.5,), (0.7,)).collect()
    assert [tuple(r) for r in none] == [(1, 0.5, 0.7, 0, None, 0)]


def test_settled_candles_leave_out_minutes_with_two(spark):
    rows = [raw_row("AAA-1m-2025-01.csv", m, 1, 1, 1, c, 1, 1, 1) for m, c in [(0, 5), (0, 5), (1, 5), (1, 6), (2, 7)]]
    in_millis = list(raw_row("AAA-1m-2025-01.csv", 2, 1, 1, 1, 8, 1, 1, 1))
    in_millis[1] //= 1000
    found = settled_candles(scan_candles(raw_frame(spark, [*rows, tuple(in_millis)]))).collect()
    assert [r["close"] for r in found] == [5.0]
