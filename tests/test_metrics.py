import math

import pytest
from pyspark.sql import functions as F

from candles import golden_aaa, raw_frame, raw_row
from wickline.operators.history import history_candles
from wickline.operators.metrics import enrich
from wickline.sources.files import scan_candles

EXPECTED = {
    # minute: returns, price_range, typical_price, taker_ratio, vwap_simple,
    #         rolling_avg_volume, rolling_volatility, rolling_vwap, prev_close, price_momentum, consecutive_green
    0: (0.01, 3, 100.666667, 0.6, 100.5, 10, None, 100.5, None, None, None),
    1: (0.009901, 3, 101.666667, 0.7, 101.5, 15, 0.000070, 101, 101, None, True),
    2: (-0.019608, 3, 100.333333, 0.3, 101, 20, 0.017066, 101, 102, None, False),
    3: (0, 0, 100, None, None, 15, 0.013934, 101, 100, None, False),
    4: (0.1, 11, 107, 0.9, 105, 32, 0.046289, 102, 100, None, False),
    9: (0.009091, 4, 110.333333, 0.5, 110.5, 30, 0.041644, 103.7, 110, 101, True),
}
COLUMNS = ["returns", "price_range", "typical_price", "taker_ratio", "vwap_simple",
           "rolling_avg_volume", "rolling_volatility", "rolling_vwap", "prev_close",
           "price_momentum", "consecutive_green"]


def _close(a, b):
    if b is None:
        return a is None
    if isinstance(b, bool):
        return a is b
    return a is not None and math.isclose(a, b, abs_tol=1e-6)


@pytest.mark.parametrize("block_rows", [None, 19, 20, 1_000_000])
def test_golden_metrics(spark, block_rows):
    out = enrich(history_candles(scan_candles(golden_aaa(spark))), block_rows=block_rows)
    rows = out.orderBy("open_time").collect()
    assert len(rows) == 6
    minutes = [0, 1, 2, 3, 4, 9]
    for minute, row in zip(minutes, rows):
        for col, want in zip(COLUMNS, EXPECTED[minute]):
            assert _close(row[col], want), (minute, col, row[col], want)


def _series(spark, symbols=3, length=137):
    rows = []
    for s in range(symbols):
        for m in range(length):
            if (m * 7 + s) % 11 == 0:
                continue  # leave gaps
            price = 100 + ((m * 13 + s * 5) % 17)
            rows.append(raw_row(f"S{s}USDT-1m-2025-01.csv", m, price, price + 2, price - 1,
                                price + ((m % 3) - 1), (m * 31 + s) % 50, 1000 + m, (m * 7) % 30))
    return history_candles(scan_candles(raw_frame(spark, rows)))


@pytest.mark.parametrize("block_rows", [19, 23, 50])
def test_blocked_windows_equal_whole_series_windows(spark, block_rows):
    candles = _series(spark)
    whole = enrich(candles, block_rows=None)
    blocked = enrich(candles, block_rows=block_rows)
    cols = whole.columns
    a = sorted(tuple(r) for r in whole.select(*cols).collect())
    b = sorted(tuple(r) for r in blocked.select(*cols).collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            assert u == v or (isinstance(u, float) and math.isclose(u, v, rel_tol=1e-12, abs_tol=1e-12))


def test_input_order_and_partitioning_do_not_change_metrics(spark):
    candles = _series(spark)
    a = enrich(candles).orderBy("symbol", "open_time").collect()
    shuffled = candles.repartition(7).orderBy(F.rand(3))
    b = enrich(shuffled).orderBy("symbol", "open_time").collect()
    assert a == b


def test_one_symbol_never_affects_another(spark):
    candles = _series(spark)
    alone = enrich(candles.where("symbol = 'S1USDT'")).orderBy("open_time").collect()
    together = enrich(candles).where("symbol = 'S1USDT'").orderBy("open_time").collect()
    assert alone == together


def test_zero_divisors_give_null_not_error(spark):
    df = raw_frame(spark, [raw_row("ZZZ-1m-2025-01.csv", 0, 0, 0, 0, 0, 0, 0, 0)])
    row = enrich(history_candles(scan_candles(df))).collect()[0]
    assert row["returns"] is None and row["taker_ratio"] is None and row["vwap_simple"] is None
