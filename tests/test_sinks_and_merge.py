"""Round trips of the sinks, merge laws and ingest idempotence (rows made up for the tests)."""

import math
import os

from pyspark.sql import functions as F

from wickline.operators.merge import MERGED_COLUMNS, merge_candles
from wickline.plans.ingest import IngestLayout, ingest_responses, read_accepted, read_rejects
from wickline.schema import CANDLE_FIELDS
from wickline.sources.sinks import (
    read_candles_csv,
    read_payload_archive,
    write_candles_csv,
    write_payload_archive,
)

TRICKY = [0.1 + 0.2, 1e-7, 123456789.123456789, 2.3385e-06, float("nan"), 0.0, -0.0, 5e-324]


def test_candles_csv_round_trip_is_bit_exact(spark, scratch):
    rows = []
    for i, v in enumerate(TRICKY):
        rows.append(("AAA" if i % 2 else "BBB", 1735689600000000 + i, v, v, v, v, v, 1, v, i, v, v, "0"))
    schema = "symbol string, " + ", ".join(
        f"{c} {'bigint' if c in ('open_time', 'close_time', 'trade_count') else 'string' if c == 'ignore' else 'double'}"
        for c in CANDLE_FIELDS
    )
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch, "csv")
    write_candles_csv(df, path)
    write_candles_csv(df.limit(0), path)  # appending nothing keeps earlier files
    back = {r["open_time"]: r for r in read_candles_csv(spark, path).collect()}
    assert len(back) == len(rows)
    for row in rows:
        got = back[row[1]]
        assert got["symbol"] == row[0]
        for want, have in ((row[2], got["open"]), (row[6], got["volume"])):
            if math.isnan(want):
                assert math.isnan(have)
            else:
                assert have == want and math.copysign(1, have) == math.copysign(1, want)


def test_payload_archive_round_trip_keeps_text_and_microseconds(spark, scratch):
    rows = [
        ("AAA", "2025-04-08 01:00:43.932217", '[1,"2.50000000", "NaN"]'),
        ("BBB", "2025-04-08 01:00:44.000001", "[1744074000000000,"),  # cut off, made up for the test
    ]
    df = spark.createDataFrame(rows, "symbol string, ts string, payload string").select(
        "symbol", F.to_timestamp("ts").alias("fetched_at"), "payload"
    )
    path = os.path.join(scratch, "archive")
    write_payload_archive(df, path)
    write_payload_archive(df.where("symbol = 'AAA'"), path)
    back = read_payload_archive(spark, path).orderBy("symbol", "payload").collect()
    assert [(r["symbol"], r["payload"]) for r in back] == [
        ("AAA", rows[0][2]), ("AAA", rows[0][2]), ("BBB", rows[1][2])
    ]
    assert back[0]["fetched_at"].microsecond == 932217
    assert {"symbol=AAA", "symbol=BBB"} <= set(os.listdir(path))


def _snapshots(spark, rows):
    schema = (
        "symbol string, open_time timestamp, close_time timestamp, open double, high double, low double, "
        "close double, volume double, quote_volume double, trade_count bigint, taker_buy_volume double, "
        "taker_buy_quote double, fetched_at timestamp, response_id bigint"
    )
    import datetime as dt

    base = dt.datetime(2025, 4, 8)
    data = []
    for sym, minute, fetched, rid, vol in rows:
        t = base + dt.timedelta(minutes=minute)
        data.append((sym, t, t + dt.timedelta(seconds=59), 1.0, 2.0, 0.5, 1.5, float(vol), vol * 1.5,
                     3, vol / 2, float(vol), base + dt.timedelta(seconds=fetched), rid))
    return spark.createDataFrame(data, schema)


SNAPSHOTS = [
    ("AAA", 0, 10, 1, 5), ("AAA", 0, 50, 2, 9), ("AAA", 0, 50, 3, 11),  # tie on fetch time: larger id wins
    ("AAA", 1, 70, 4, 2), ("BBB", 0, 30, 5, 7), ("BBB", 0, 20, 6, 8),
]


def _table(df):
    return sorted(tuple(r) for r in df.select(*MERGED_COLUMNS).collect())


def test_merge_laws(spark):
    full = _table(merge_candles(None, _snapshots(spark, SNAPSHOTS)))
    assert len(full) == 3
    by_key = {(r[0], r[1].minute): r for r in full}
    assert by_key[("AAA", 0)][-1] == 3 and by_key[("BBB", 0)][-1] == 5
    # Any split, merged in any order, gives the same table; merging again changes nothing.
    first, second = SNAPSHOTS[3:], SNAPSHOTS[:3]
    step = merge_candles(None, _snapshots(spark, first))
    step = merge_candles(step, _snapshots(spark, second))
    assert _table(step) == full
    again = merge_candles(step, _snapshots(spark, second))
    assert _table(again) == full


def test_ingest_is_idempotent_and_loses_nothing(spark, data_dir, scratch):
    responses = spark.read.parquet(os.path.join(data_dir, "sf0.01", "poll_responses.parquet"))
    layout = IngestLayout(os.path.join(scratch, "ingest"))
    ingest_responses(responses, layout, 7)
    ingest_responses(responses, layout, 7)
    accepted = read_accepted(spark, layout)
    rejects = read_rejects(spark, layout)
    unwrapped = responses.where("status = 200").select(F.from_json("body", "array<string>").alias("b"))
    n_unwrapped = unwrapped.where(F.size("b") >= 1).count()
    assert accepted.count() + rejects.count() == n_unwrapped
    assert accepted.select("response_id").distinct().count() == accepted.count()
    assert accepted.join(rejects, "response_id").count() == 0
