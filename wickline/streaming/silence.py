"""Warnings about symbols whose files stop arriving.

A dead collector looks just like a market without pumps, so the stream folder is
watched for silence. Each symbol keeps its last arrival as state, with a timer that
fires when the next file is overdue, even if no file of any symbol arrives.

What the watch writes is a log: a warning has no ``next_arrived_at``, and a later
row for the same arrival says when the next file came after all. If a file was
merely read late, that row takes the warning back. :func:`read_silences` gives
each silence once, whatever the borders of the micro-batches, stops and restarts.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from ..functions.names import symbol_from_feed_name
from .alerts import ANY_AGE, read_batches, write_batch

#: Minutes without a file after which a symbol counts as silent.
SILENT_MINUTES = 10.0

_FILE = "path string, modificationTime timestamp, length long, content binary"
_LOG = "symbol string, last_arrived_at timestamp, next_arrived_at timestamp"


def arriving_files(spark: SparkSession, feed_dir: str, files_per_trigger: int = 1000) -> DataFrame:
    """The stream folder's files with their time of arrival, oldest first; their content isn't read. Files of no bytes are passed over."""
    files = (
        spark.readStream.format("binaryFile").schema(_FILE).option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_trigger).option("maxFileAge", ANY_AGE).load(feed_dir)
    )
    return files.select(F.col("path").alias("file_path"), F.col("modificationTime").alias("arrived_at"))


def silence_log(arrivals: DataFrame, minutes: float = SILENT_MINUTES) -> DataFrame:
    """The log of silences in a stream of ``file_path`` and ``arrived_at``, in order of arrival.

    Within a micro-batch the order doesn't matter. Files without a symbol in their
    name or without a time are left out. Times are cut to whole milliseconds.
    """
    limit = int(minutes * 60_000)

    def watch(key: tuple, frames: Iterator, state: GroupState) -> Iterator:
        import numpy as np
        import pandas as pd

        last, warned = state.get if state.exists else (None, False)
        times = np.unique(np.concatenate([np.unique(frame["arrived_ms"]) for frame in frames] or [np.zeros(0, "i8")]))
        if last is not None:
            times = np.concatenate([[last], times[times > last]])
        gaps = np.diff(times) > limit
        if warned and len(gaps):
            gaps[0] = True  # Tells when the silence ended, or that there was none.
        found = [(int(a), int(b)) for a, b in zip(times[:-1][gaps], times[1:][gaps])]
        newest = int(times[-1])
        warned = warned and newest == last
        left = newest + limit - state.getCurrentProcessingTimeMs()
        if not warned and left < 0:
            found.append((newest, None))
            warned = True
        state.update((newest, warned))
        if not warned:
            state.setTimeoutDuration(left + 1)
        if found:
            yield pd.DataFrame({
                "symbol": [key[0]] * len(found), "last_ms": pd.array([a for a, _ in found], "Int64"),
                "next_ms": pd.array([b for _, b in found], "Int64"),
            })

    times = arrivals.select(
        symbol_from_feed_name("file_path").alias("symbol"), F.unix_millis("arrived_at").alias("arrived_ms")
    ).where("symbol is not null and arrived_ms is not null")
    log = times.groupBy("symbol").applyInPandasWithState(
        watch, "symbol string, last_ms long, next_ms long", "last_ms long, warned boolean", "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    )
    return log.select(
        "symbol", F.timestamp_millis("last_ms").alias("last_arrived_at"), F.timestamp_millis("next_ms").alias("next_arrived_at")
    )


def start_silence_watch(
    arrivals: DataFrame, out_dir: str, minutes: float = SILENT_MINUTES, trigger_interval: str = "60 seconds"
) -> StreamingQuery:
    """Log silences below ``out_dir`` until the returned query is stopped; a start on the same folder goes on."""

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        # The timers need a micro-batch at each trigger, and most of them find nothing.
        if not batch.isEmpty():
            write_batch(batch, f"{out_dir}/silences", batch_id)
        batch.unpersist()

    return (
        silence_log(arrivals, minutes).writeStream.foreachBatch(store).outputMode("append")
        .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(processingTime=trigger_interval).start()
    )


def wait_until_read(query: StreamingQuery, timeout: float = 600.0) -> None:
    """Return once the watch has read all files that were there at the call.

    With timers there is always another micro-batch, so ``processAllAvailable`` would never return.
    """
    called = dt.datetime.now(dt.timezone.utc)
    until = time.monotonic() + timeout
    while time.monotonic() < until:
        if query.exception():
            raise query.exception()
        # After a restart, the first micro-batch may be one that was planned before it.
        last = [p for p in query.recentProgress[-2:] if dt.datetime.fromisoformat(p["timestamp"]) > called]
        if len(last) == 2 and not any(p["numInputRows"] for p in last):
            return
        time.sleep(0.2)
    raise TimeoutError(f"files were still being read after {timeout} seconds")


def read_silences(spark: SparkSession, out_dir: str, minutes: float = SILENT_MINUTES) -> DataFrame:
    """Each silence with the arrival before it and the one that ended it, NULL while it lasts."""
    log = read_batches(spark, f"{out_dir}/silences", StructType.fromDDL(_LOG))
    ends = log.groupBy("symbol", "last_arrived_at").agg(F.max("next_arrived_at").alias("resumed_at"))
    length = F.unix_millis("resumed_at") - F.unix_millis("last_arrived_at")
    return ends.where(F.col("resumed_at").isNull() | (length > int(minutes * 60_000)))
