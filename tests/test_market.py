"""Longer candles, drifting thresholds, the time after pumps, and the market as a whole."""

import datetime as dt
import os

import pytest

from candles import START
from sql_compare import compare, duck
from wickline.operators import market
from wickline.plans import market_jobs


@pytest.mark.parametrize("name", sorted(market_jobs.MARKET_SQL))
def test_job_matches_reference_sql(spark, data_dir, name):
    tables = os.path.join(data_dir, "sf0.01")
    got = getattr(market_jobs, name)(spark, tables).toPandas()
    assert len(got)
    problem = compare(got, duck(tables, market_jobs.MARKET_SQL[name])[list(got.columns)])
    assert problem is None, problem


def _at(minute):
    return START + dt.timedelta(minutes=minute)


def test_price_after_a_pump_counts_time_not_rows(spark):
    rows = [("A", _at(m), low, close) for m, low, close in [(59, 90.0, 100.0), (60, 95.0, 101.0), (64, None, 110.0), (119, 50.0, 80.0), (120, 1.0, 1.0)]]
    candles = spark.createDataFrame(rows, "symbol string, open_time timestamp, low double, close double")
    found = market.follow_pumps(candles.filter("close in (100, 1)"), candles).collect()
    found = {(r["open_time"].minute, r["horizon_minutes"]): (r["candles"], r["return_after"], r["lowest_after"]) for r in found}
    assert found[59, 5] == found[59, 15] == (2, pytest.approx(0.1), pytest.approx(-0.05))
    assert found[59, 60] == (3, pytest.approx(-0.2), pytest.approx(-0.5))
    assert found[0, 5] == found[0, 60] == (0, None, None)


def test_constant_market_has_no_correlation(spark):
    rows = [(s, _at(m), r) for m in range(5) for s, r in [("A", 0.1 * m), ("B", 0.1), ("C", None)]] + [("D", _at(9), 0.5)]
    found = market.comovement(spark.createDataFrame(rows, "symbol string, open_time timestamp, returns double"))
    assert {r["symbol"]: tuple(r)[1:] for r in found.collect()} == {"A": (5, None, None), "B": (5, None, 0.0)}


def test_equal_market_means_of_different_numbers_of_symbols_are_equal(spark):
    rows = [("A", _at(0), 0.2), ("B", _at(0), 0.1), ("A", _at(1), 0.3), *((s, _at(1), 0.1) for s in "BCD")]
    found = market.comovement(spark.createDataFrame(rows, "symbol string, open_time timestamp, returns double"))
    assert [tuple(r)[1:] for r in found.collect() if r["symbol"] == "A"] == [(2, None, None)]


def test_running_candle_against_the_closed_one(spark):
    # Symbol, seconds from the candle's start to the fetch, response, close, volume, buyers' volume.
    polled = [("A", 20, 1, 100.0, 4.0, 4.0), ("A", 50, 2, 120.0, 5.0, 5.0), ("A", 60, 4, 120.0, 20.0, 19.0), ("A", 60, 3, 1.0, 1.0, 1.0),
              ("B", 10, 5, 120.0, 2.0, 2.0), ("B", 70, 6, 120.0, 0.0, 0.0), ("C", 10, 7, 1.0, 1.0, 1.0)]
    rows = [(s, START, START + dt.timedelta(seconds=at), n, 100.0, close, volume, taker) for s, at, n, close, volume, taker in polled]
    schema = "symbol string, open_time timestamp, fetched_at timestamp, response_id long, open double, close double, volume double, taker_buy_volume double"
    limits = spark.createDataFrame([("A", 0.1, 10.0)], "symbol string, returns_threshold double, volume_threshold double")
    found = {r["symbol"]: tuple(r)[2:] for r in market.open_and_closed(spark.createDataFrame(rows, schema), limits).collect()}
    assert found == {"A": (2, 4, 50.0, 0.25, False, True), "B": (5, 6, 10.0, None, None, None)}
