"""Alert and ingest streams over small folders the tests write (all values made up)."""

import math
import os

import pytest

from candles import MINUTE_US, START_US, flat_then_pump, raw_frame
from wickline.schema import CANDLE_FIELDS
from wickline.streaming.alerts import LISTING_TASKS, PumpAlertBatches, feed_stream, read_alerts, read_summary

HEADER = ",".join(CANDLE_FIELDS) + "\n"


def _history_tables(spark, scratch, rows):
    tables = os.path.join(scratch, "tables")
    raw_frame(spark, rows).write.parquet(os.path.join(tables, "kline_archive.parquet"))
    return tables


def _feed_file(root, symbol, minute, o, h, l, c, v, taker, second, header_only=False):
    path = os.path.join(root, "collector-000", symbol, f"{symbol}_20250101_{second:06d}.csv")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    t = START_US + minute * MINUTE_US
    cells = [t, o, h, l, c, v, t + MINUTE_US - 1, c * v, 3, taker, 0.0, 0]
    with open(path, "w") as out:
        out.write(HEADER if header_only else HEADER + ",".join(str(x) for x in cells) + "\n")
    stamp = 1_700_000_000 + second
    os.utime(path, (stamp, stamp))
    return path


@pytest.fixture
def history(spark, scratch):
    # Twenty flat candles of BBB: returns threshold 0, volume threshold 10.
    return _history_tables(spark, scratch, flat_then_pump()[:20])


def test_replayed_batch_adds_no_duplicates(spark, scratch, history):
    from wickline.sources.files import read_feed_csv
    from wickline.streaming.alerts import AlertLayout, store_baseline_thresholds
    from wickline.plans.history_jobs import history as history_candles

    feed = os.path.join(scratch, "feed")
    _feed_file(feed, "BBB", 20, 100, 110, 100, 110, 210, 189, 1)
    layout = AlertLayout(os.path.join(scratch, "out"))
    store_baseline_thresholds(history_candles(spark, history), os.path.join(scratch, "th"))
    handler = PumpAlertBatches(spark, os.path.join(scratch, "th"), layout)
    batch = read_feed_csv(spark, feed)
    handler(batch, 0)
    handler(batch, 0)
    assert read_alerts(spark, layout).count() == 1
    assert read_summary(spark, layout).count() == 1


def test_carried_batch_is_read_once(spark, scratch, history):
    from wickline.plans.history_jobs import history as history_candles
    from wickline.sources.files import read_feed_csv
    from wickline.streaming.alerts import AlertLayout, read_batches, seed_context, store_baseline_thresholds, SCORED_SCHEMA

    feed = os.path.join(scratch, "feed")
    for i in range(3):
        _feed_file(feed, "BBB", 20 + i, 100, 110, 100, 110, 210, 189, i)
    layout = AlertLayout(os.path.join(scratch, "out"))
    candles = history_candles(spark, history)
    store_baseline_thresholds(candles, layout.thresholds)
    seed_context(layout, candles)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = read_feed_csv(spark, feed)
    PumpAlertBatches(spark, layout.thresholds, layout, carry=True, score_all=True)(rows.mapInArrow(counted, rows.schema), 0)
    assert read.value == 3
    assert read_alerts(spark, layout).count() == read_batches(spark, layout.scored, SCORED_SCHEMA).count() == 3


def test_files_of_a_batch_are_looked_up_in_few_tasks(spark, scratch):
    spark.conf.unset(LISTING_TASKS)
    os.makedirs(os.path.join(scratch, "feed"))
    feed_stream(spark, os.path.join(scratch, "feed"))
    assert int(spark.conf.get(LISTING_TASKS)) == 2 * spark.sparkContext.defaultParallelism
    spark.conf.set(LISTING_TASKS, 1)
    feed_stream(spark, os.path.join(scratch, "feed"))
    assert int(spark.conf.get(LISTING_TASKS)) == 1
    spark.conf.unset(LISTING_TASKS)


def test_list_of_read_files_is_not_rewritten_every_ten_batches(spark, scratch):
    feed, checkpoint = os.path.join(scratch, "feed"), os.path.join(scratch, "checkpoint")
    for i in range(12):
        _feed_file(feed, "BBB", 20 + i, 100, 100, 100, 100, 10, 5, i)
    stream = feed_stream(spark, feed, 1).writeStream.foreachBatch(lambda batch, batch_id: None)
    stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    logged = {name for name in os.listdir(os.path.join(checkpoint, "sources", "0")) if not name.startswith(".")}
    assert logged == {str(i) for i in range(12)}


def test_batches_do_not_read_the_stored_thresholds_again(spark, scratch):
    from wickline.streaming.alerts import AlertLayout

    stored = os.path.join(scratch, "thresholds")
    spark.createDataFrame([("BBB", 0.0, 10.0)], "symbol string, returns_threshold double, volume_threshold double").write.parquet(stored)
    thresholds = PumpAlertBatches(spark, stored, AlertLayout(os.path.join(scratch, "out"))).thresholds
    assert thresholds.inputFiles() == []
    assert [tuple(row) for row in thresholds.collect()] == [("BBB", 0.0, 10.0)]


def test_ingest_stream_restart_neither_skips_nor_repeats(spark, data_dir, scratch):
    from pyspark.sql import functions as F

    from wickline.plans.ingest import IngestLayout, ingest_responses, read_accepted
    from wickline.streaming.alerts import stop_after_batches
    from wickline.streaming.ingest import start_ingest_stream

    responses = spark.read.parquet(os.path.join(data_dir, "sf0.001", "poll_responses.parquet"))
    log = os.path.join(scratch, "log")
    bounds = responses.agg(F.min("response_id"), F.max("response_id")).first()
    step = (bounds[1] - bounds[0]) // 3 + 1
    for i in range(3):
        part = responses.where((F.col("response_id") >= bounds[0] + i * step) & (F.col("response_id") < bounds[0] + (i + 1) * step))
        part.coalesce(1).write.parquet(os.path.join(log, f"part{i}"))
    files = sorted(
        os.path.join(root, f) for root, _, fs in os.walk(log) for f in fs if f.endswith(".parquet")
    )
    flat = os.path.join(scratch, "flat")
    os.makedirs(flat)
    for i, f in enumerate(files):
        target = os.path.join(flat, f"responses-{i}.parquet")
        os.rename(f, target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
    layout = IngestLayout(os.path.join(scratch, "out"))
    checkpoint = os.path.join(scratch, "checkpoint")
    first = start_ingest_stream(spark, flat, layout, checkpoint, max_files_per_trigger=1, processing_time="0 seconds")
    stop_after_batches(first, 1)
    start_ingest_stream(spark, flat, layout, checkpoint, max_files_per_trigger=1, available_now=True).awaitTermination()
    streamed = read_accepted(spark, layout)
    bulk_layout = IngestLayout(os.path.join(scratch, "bulk"))
    ingest_responses(responses, bulk_layout, 0)
    bulk = read_accepted(spark, bulk_layout)
    assert streamed.count() == streamed.select("response_id").distinct().count()
    def key(row):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)

    assert sorted(map(key, streamed.collect())) == sorted(map(key, bulk.collect()))
