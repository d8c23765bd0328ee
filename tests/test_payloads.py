import json

import pytest

from wickline.functions.names import fetch_stamp, symbol_from_archive_name, symbol_from_feed_name
from wickline.functions.payloads import decode_payloads, payload_checks, reject_reason
from wickline.operators.quality import response_status_counts

# A valid payload as the exchange sends it (values made up for the test).
VALID = [1735689600000000, "100", "102", "99", "101", "10", 1735689659999999, "1005", 4, "6", "603", "0"]


def _with(**changes):
    p = list(VALID)
    for pos, value in changes.items():
        p[int(pos[1:])] = value
    return json.dumps(p)


CASES = [
    (json.dumps(VALID), None),
    (json.dumps(VALID)[:-5], "malformed_json"),
    (json.dumps(VALID[:11]), "field_count"),
    (json.dumps(VALID + ["x"]), "field_count"),
    (json.dumps(VALID) + "xyz", "malformed_json"),
    (json.dumps(VALID) + "[1]", "malformed_json"),
    (json.dumps(VALID) + ", 1", "malformed_json"),
    (json.dumps(VALID).replace('"', "'"), "malformed_json"),
    (_with(p5="10d"), "field_type"),
    (_with(p5="0x1p3"), "field_type"),
    (_with(p5=" 1.05e1 "), None),
    (_with(p4="abc"), "field_type"),
    (_with(p4=None), "field_type"),
    (_with(p1="abc"), "field_type"),
    (_with(p8=3.7), "field_type"),
    (_with(p0=0), "open_time"),
    (_with(p4="103"), "price_band"),
    (_with(p2="NaN"), "price_band"),
    (_with(p4="102"), None),
    (_with(p1="500"), None),
    (_with(p5="-1"), "volume"),
    (_with(p5="0"), None),
    (_with(p5="NaN"), None),
    (_with(p8=-1), "trade_count"),
    (_with(p0=0, p5="-1"), "open_time"),
    ('{"code": -1121, "msg": "Invalid symbol."}', "malformed_json"),
    ('"[1, 2]"', "malformed_json"),
    (_with(p8=" 12 "), None),
    (_with(p1=100.5), None),
]


@pytest.mark.parametrize("payload,reason", CASES)
def test_reject_reason(spark, payload, reason):
    df = spark.createDataFrame([(payload,)], "payload string")
    assert df.select(reject_reason("payload").alias("r")).collect()[0]["r"] == reason


def test_decode_fields(spark):
    df = spark.createDataFrame([(_with(p8=" 12 ", p5="NaN"),), ("not json",)], "payload string")
    rows = decode_payloads(df).collect()
    good, bad = rows
    assert good["open_time"] == 1735689600000000 and good["trade_count"] == 12
    assert good["volume"] != good["volume"]  # NaN
    assert good["ignore"] == "0"
    assert all(bad[c] is None for c in bad.asDict())


def test_checks_are_judged_alone(spark):
    df = spark.createDataFrame([(_with(p0=0, p5="-1", p4="abc"),), ("[1,2",)], "payload string")
    a, b = payload_checks(df).collect()
    assert a["open_time"] is False and a["volume"] is False and a["price_band"] is None
    assert a["field_count"] is True and a["field_types"] is False
    assert b["field_count"] is None and b["field_types"] is None


@pytest.mark.parametrize(
    "name,symbol",
    [
        ("AAA-1m-2025-01.csv", "AAA"),
        ("dir/sub/QRS3USDT-1m-2025-01.csv", "QRS3USDT"),
        ("XYZUSDT-1m-2025-02-14.csv", "XYZUSDT"),
        ("XYZUSDT-1m-2025-02.zip.CHECKSUM", "XYZUSDT"),
        ("API3USDT-1m-2025-01.csv", "API3USDT"),
        ("notes.csv", None),
        ("xyzusdt-1m-2025-01.csv", None),
        (" AAA-1m-2025-01.csv", None),
    ],
)
def test_symbol_from_archive_name(spark, name, symbol):
    df = spark.createDataFrame([(name,)], "f string")
    assert df.select(symbol_from_archive_name("f").alias("s")).collect()[0]["s"] == symbol


@pytest.mark.parametrize(
    "name,symbol",
    [
        ("AAA_20250101_000005.csv", "AAA"),
        ("any/dir/QRS3USDT_20250401_000105.csv", "QRS3USDT"),
        ("OTHER/AAA_20250101_000005.csv", "AAA"),
        ("notes.csv", None),
        ("aaa_20250101_000005.csv", None),
    ],
)
def test_symbol_from_feed_name(spark, name, symbol):
    df = spark.createDataFrame([(name,)], "f string")
    assert df.select(symbol_from_feed_name("f").alias("s")).collect()[0]["s"] == symbol


def test_fetch_stamp_cuts_fractions(spark):
    df = spark.sql("SELECT TIMESTAMP'2025-04-08 01:00:43.932217' AS t")
    assert df.select(fetch_stamp("t").alias("s")).collect()[0]["s"] == "20250408_010043"


def test_epoch_units(spark):
    import datetime as dt

    from wickline.functions.epochs import epoch_to_timestamp

    df = spark.createDataFrame([(1735689600000000, 1735689600000), (None, None)], "us long, ms long")
    rows = df.select(
        epoch_to_timestamp("us").alias("a"),
        epoch_to_timestamp("ms", unit="ms").alias("b"),
        epoch_to_timestamp("ms").alias("c"),
    ).collect()
    assert rows[0]["a"] == rows[0]["b"] == dt.datetime(2025, 1, 1)
    assert rows[0]["c"].year == 1970
    assert rows[1]["a"] is None and rows[1]["b"] is None
    with pytest.raises(ValueError):
        epoch_to_timestamp("us", unit="s")


def _parser_calls(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("from_json")


@pytest.mark.parametrize("text, value", [
    ('"1.5"', 1.5), ('" 2e3\\n"', 2000.0), ("7", 7.0), ('"NaN"', float("nan")),
    ('"10d"', None), ('"0x1p3"', None), ('"Infinity"', None), ('"-NaN"', None), ('"."', None), ('"1 2"', None), ('""', None),
])
def test_only_decimal_numbers_become_doubles(spark, text, value):
    payload = f"[1, {text}, 1, 1, 1, 1, 1, 1, 1, 1, 1, 0]"
    found = decode_payloads(spark.createDataFrame([(payload,)], "payload string")).first()["open"]
    assert found == value or (value is not None and value != value and found != found)


def test_status_counts_tell_requests_from_payloads(spark):
    candle = "[[1735689600000000, \"1\"]]"
    rows = [("A", 200, candle), ("A", 200, "[]"), ("A", 200, "[[1735"), ("A", 429, candle), ("A", None, None), ("B", 200, candle)]
    found = response_status_counts(spark.createDataFrame(rows, "symbol string, status int, body string")).collect()
    assert {tuple(r) for r in found} == {("A", 200, 3, 1), ("A", 429, 1, 0), ("A", None, 1, 0), ("B", 200, 1, 1)}
