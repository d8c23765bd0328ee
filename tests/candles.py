"""Small candle tables built by the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from wickline.schema import CANDLE_FIELDS

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
START_US = int(START.timestamp() * 1_000_000)
MINUTE_US = 60_000_000

RAW_SCHEMA = "file_name string, " + ", ".join(
    f"{c} {'bigint' if c in ('open_time', 'close_time', 'trade_count') else 'double'}" for c in CANDLE_FIELDS
)


def raw_row(file_name, minute, o, h, l, c, v, quote, taker, trades=1, taker_quote=None):
    t = START_US + minute * MINUTE_US
    return (file_name, t, float(o), float(h), float(l), float(c), float(v), t + MINUTE_US - 1,
            float(quote), trades, float(taker), float(taker_quote if taker_quote is not None else 0.0), 0.0)


def raw_frame(spark: SparkSession, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


# Symbol AAA: minute 3 has zero volume and minutes 5-8 are missing.
GOLDEN_AAA = [
    (0, 100, 102, 99, 101, 10, 1005, 6),
    (1, 101, 103, 100, 102, 20, 2030, 14),
    (2, 102, 102, 99, 100, 30, 3030, 9),
    (3, 100, 100, 100, 100, 0, 0, 0),
    (4, 100, 111, 100, 110, 100, 10500, 90),
    (9, 110, 112, 108, 111, 20, 2210, 10),
]


def golden_aaa(spark):
    return raw_frame(spark, [raw_row("AAA-1m-2025-01.csv", *r) for r in GOLDEN_AAA])


def flat_then_pump(symbol="BBB", flat=20, last_taker=189.0, file_suffix="-1m-2025-01.csv"):
    """``flat`` flat candles (price 100, volume 10, taker 5) then one pump candle."""
    rows = [raw_row(symbol + file_suffix, m, 100, 100, 100, 100, 10, 1000, 5) for m in range(flat)]
    rows.append(raw_row(symbol + file_suffix, flat, 100, 110, 100, 110, 210, 22000, last_taker))
    return rows
