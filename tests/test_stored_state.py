"""What jobs store and read again: thresholds, response logs in parts, files per symbol (values made up)."""

import glob
import json
import os

from candles import MINUTE_US, START_US, flat_then_pump, raw_frame
from pyspark.sql import functions as F

from wickline.operators.history import history_candles
from wickline.operators.thresholds import fit_thresholds
from wickline.plans import history_jobs
from wickline.sources.files import scan_candles
from wickline.sources.sinks import read_payload_files, write_candles_csv
from wickline.schema import CANDLE_FIELDS


def _response(number, minute, close, high, volume, taker):
    t = START_US + minute * MINUTE_US
    body = [[t, "100", str(high), "100", str(close), str(volume), t + MINUTE_US - 1, str(100 * volume), 4, str(taker), "0", "0"]]
    return number, "BBB", 200, json.dumps(body)


def _tables(spark, scratch, parts):
    """Twenty flat history candles, and a log of flat responses with one pump, in ``parts`` files."""
    raw_frame(spark, flat_then_pump()[:20]).write.parquet(f"{scratch}/kline_archive.parquet")
    rows = [_response(n, 20 + n, 100, 100, 10, 5) for n in range(8)] + [_response(8, 28, 110, 110, 210, 189)]
    log = spark.createDataFrame(rows, "response_id long, symbol string, status int, body string")
    log.withColumn("fetched_at", F.timestamp_seconds(F.lit(START_US // 1_000_000) + 60 * F.col("response_id"))).select(
        "response_id", "symbol", "fetched_at", "status", "body"
    ).repartition(parts).write.parquet(f"{scratch}/poll_responses.parquet")
    return scratch


def test_volume_threshold_ranks_nan_last(spark):
    volumes = spark.range(113_000).select(
        F.lit("AAA").alias("symbol"), F.lit(0.0).alias("returns"),
        F.when(F.col("id") < 3_000, float("nan")).otherwise(F.col("id") - 3_000.0).alias("volume"),
    )
    found = fit_thresholds(volumes).first()["volume_threshold"]
    assert abs(found - (0.95 * 113_000 - 1)) <= 12
    mostly_nan = volumes.filter("id < 3100")
    assert str(fit_thresholds(mostly_nan).first()["volume_threshold"]) == "nan"


def test_flags_need_no_window(spark):
    candles = history_candles(scan_candles(raw_frame(spark, flat_then_pump())))
    flagged = history_jobs.flagged_history(candles, windows=False)
    assert "Window" not in flagged._jdf.queryExecution().executedPlan().toString()
    assert flagged.filter("pump_flag").count() == 1


def test_few_files_per_symbol(spark, scratch):
    rows = spark.range(4_000).select(
        F.concat(F.lit("S"), F.col("id") % 5).alias("symbol"), *[F.lit(1).alias(name) for name in CANDLE_FIELDS]
    ).repartition(40)
    write_candles_csv(rows, f"{scratch}/candles")
    assert len(glob.glob(f"{scratch}/candles/symbol=*/part-*")) <= 10


def test_payload_files_are_read_whole(spark, scratch):
    texts = {
        "any/QRS3USDT/QRS3USDT_20250326_045550.json": '[1,\r\n "2"',
        "AAA/AAA_20251326_045550.json": " ",
        "notes.json": "x",
    }
    for path, text in texts.items():
        os.makedirs(os.path.dirname(f"{scratch}/raw/{path}"), exist_ok=True)
        with open(f"{scratch}/raw/{path}", "w", newline="") as out:
            out.write(text)
    rows = {r["archive_path"]: r for r in read_payload_files(spark, f"{scratch}/raw").collect()}
    assert {path: row["payload"] for path, row in rows.items()} == texts
    assert [rows[path]["symbol"] for path in texts] == ["QRS3USDT", "AAA", None]
    assert [str(rows[path]["fetched_at"]) for path in texts] == ["2025-03-26 04:55:50", "None", "None"]
