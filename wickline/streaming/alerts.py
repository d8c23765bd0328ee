"""Pump alerts on candle files as they arrive in the stream folder.

The stream reads the folder with the fixed schema, at most five files per
trigger by default. The streaming query itself marks the pumps, since that
needs no window. Each micro-batch is then scored inside ``foreachBatch``,
because row-counted windows do not run on a streaming DataFrame:

1. per-candle metrics, then rolling windows per symbol over the rows of
   the batch, ordered by start time. With ``carry=True`` the windows also
   see each symbol's last 19 candles from history and earlier batches;
2. thresholds from the table stored when the stream started. They are
   fitted once and broadcast only when their row count is proven small;
3. flags and severity; each pump becomes an alert.

Alerts and a per-batch summary are written to ``batch_id=N`` folders
with overwrite, so a replayed batch replaces its earlier output. The
checkpoint records which files each batch read. A restart resumes with the
files not yet committed, and none is read twice.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ..operators.detection import filter_pumps, flag_candles, with_severity
from ..operators.metrics import VOLUME_WINDOW, core_metrics, rolling_metrics
from ..operators.sequence import day_bucket, tail_rows
from ..operators.thresholds import fit_thresholds
from ..plans.feed_jobs import MAX_BROADCAST_SYMBOLS
from ..functions.epochs import epoch_to_timestamp
from ..functions.names import stream_file_symbol
from ..schema import CANDLE_COLUMNS, CANDLE_FIELDS, FILE_SCHEMA, VALUE_FIELDS
from ..sources.files import relative_path, scan_feed
from ..sources.sinks import read_parquet_or_empty
from ..sources.versions import latest_version, path_exists, remove_folder, version_path

# Files read per micro-batch and the trigger interval of the feed stream.
MAX_FILES_PER_TRIGGER = 5
TRIGGER_INTERVAL = "60 seconds"
# A file age that no file reaches.
ANY_AGE = "3650000d"

ALERT_COLUMNS = [
    "batch_id", "symbol", "open_time", "close", "returns", "taker_ratio", "volume", "severity_score",
]

ALERT_SCHEMA = StructType(
    [
        StructField("symbol", StringType(), True),
        StructField("open_time", TimestampType(), True),
        StructField("close", DoubleType(), True),
        StructField("returns", DoubleType(), True),
        StructField("taker_ratio", DoubleType(), True),
        StructField("volume", DoubleType(), True),
        StructField("severity_score", DoubleType(), True),
        StructField("file_path", StringType(), True),
        StructField("arrived_at", TimestampType(), True),
        StructField("batch_id", LongType(), True),
    ]
)

SCORED_SCHEMA = StructType(
    [
        StructField("file_path", StringType(), True),
        StructField("severity_score", DoubleType(), True),
        StructField("batch_id", LongType(), True),
    ]
)

SUMMARY_SCHEMA = StructType(
    [
        StructField("input_rows", LongType(), True),
        StructField("pumps", LongType(), True),
        StructField("written_at", TimestampType(), True),
        StructField("batch_id", LongType(), True),
    ]
)

# Columns of a candle kept as window context between micro-batches.
CONTEXT_COLUMNS = ["file_path", "arrived_at", *CANDLE_COLUMNS]
CONTEXT_SCHEMA = StructType(
    [
        StructField("file_path", StringType(), True),
        StructField("arrived_at", TimestampType(), True),
        StructField("symbol", StringType(), True),
        StructField("open_time", TimestampType(), True),
        StructField("close_time", TimestampType(), True),
        *[FILE_SCHEMA[name] for name in VALUE_FIELDS],
    ]
)

# The most tasks in which Spark looks up the files of one read.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# After how many micro-batches Spark rewrites its list of all files read so far, and how many are right for small batches.
LOG_INTERVAL = "spark.sql.streaming.fileSource.log.compactInterval"
BATCHES_PER_LOG = 1000


@dataclass(frozen=True)
class AlertLayout:
    """Folders of one alert stream below one root."""

    root: str

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"

    @property
    def summary(self) -> str:
        return f"{self.root}/summary"

    @property
    def scored(self) -> str:
        return f"{self.root}/scored"

    @property
    def thresholds(self) -> str:
        return f"{self.root}/thresholds"

    @property
    def context(self) -> str:
        return f"{self.root}/context"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def store_baseline_thresholds(candles: DataFrame, path: str) -> DataFrame:
    """Fit thresholds on history candles once and store them; return the stored table.

    Micro-batches read only the stored table, so history files that change
    after the stream started do not change the thresholds. A table that was
    stored completely is kept, so a restarted stream goes on with it.
    """
    if not path_exists(candles.sparkSession, f"{path}/_SUCCESS"):
        fit_thresholds(core_metrics(candles)).write.mode("overwrite").parquet(path)
    return candles.sparkSession.read.parquet(path)


def limit_listing_tasks(spark: SparkSession) -> None:
    """Let Spark look up the files of a micro-batch in two tasks per core at most.

    By default each file gets a task of its own, which takes longer than the look-up itself. The setting
    holds for all reads of the session; a lower one is kept.
    """
    most = 2 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(LISTING_TASKS)) > most:
        spark.conf.set(LISTING_TASKS, most)


def rewrite_file_log_rarely(spark: SparkSession) -> None:
    """Let Spark rewrite its list of the files read so far once in ``BATCHES_PER_LOG`` micro-batches.

    By default it does so every ten, which takes longer the more files were read. The setting holds for
    all streams that the session starts with a new checkpoint from now on; a higher one is kept.
    """
    if int(spark.conf.get(LOG_INTERVAL)) < BATCHES_PER_LOG:
        spark.conf.set(LOG_INTERVAL, BATCHES_PER_LOG)


def feed_stream(
    spark: SparkSession, feed_dir: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
    file_age: str = ANY_AGE, archive_dir: str | None = None,
) -> DataFrame:
    """Streaming rows of the feed folder: ``file_path``, ``arrived_at`` and the twelve fields.

    Files are taken oldest first by modification time, and sub-folders are
    searched. The driver remembers the files that it has read until they are
    ``file_age`` older than the latest of them. A file that is older still
    when it arrives is passed over, so with the default none ever is. Since the
    oldest files are read first, files that wait are never passed over. With
    ``archive_dir``, a folder outside ``feed_dir``, files go there once they were
    read, so that later listings stay short.
    """
    limit_listing_tasks(spark)
    rewrite_file_log_rarely(spark)
    raw = (
        spark.readStream.schema(FILE_SCHEMA)
        .option("header", True)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", file_age)
        .options(**({} if archive_dir is None else {"cleanSource": "archive", "sourceArchiveDir": archive_dir}))
        .csv(feed_dir)
    )
    return raw.select(
        relative_path(F.col("_metadata.file_path"), feed_dir).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        *CANDLE_FIELDS,
    )


def score_candles(
    candles: DataFrame, thresholds: DataFrame, order=("open_time", "file_path"), block_rows: int | None = None
) -> DataFrame:
    """Metrics, batch-local windows, thresholds, flags and severity of feed candles.

    Give ``block_rows`` where a batch may hold many candles of one symbol.
    """
    windowed = rolling_metrics(core_metrics(candles), order=order, block_rows=block_rows)
    return with_severity(flag_candles(windowed.join(thresholds, "symbol")))


def history_context(candles: DataFrame, rows: int = VOLUME_WINDOW - 1) -> DataFrame:
    """Each symbol's last ``rows`` history candles, the stream's first window context."""
    tails = tail_rows(candles, ["symbol"], ["open_time", "close_time"], rows, day_bucket("open_time"))
    no_file = {"file_path": F.lit(None).cast("string"), "arrived_at": F.lit(None).cast("timestamp")}
    return tails.withColumns(no_file).select(*CONTEXT_COLUMNS)


def mark_pumps(rows: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Feed rows as candles with their symbol and ``pump``, whether each is a pump.

    Pump flags need no window, so they are computed row by row, also on a
    stream. Rows without a symbol or thresholds stay, but are never pumps.
    """
    candles = scan_feed(rows, keep=("file_path", "arrived_at"), symbol=stream_file_symbol)
    flagged = flag_candles(core_metrics(candles).join(thresholds, "symbol", "left"))
    pump = F.coalesce(F.col("pump_flag") & F.col("symbol").isNotNull(), F.lit(False))
    times = {"open_time": epoch_to_timestamp("open_time"), "close_time": epoch_to_timestamp("close_time")}
    return flagged.withColumns({"pump": pump, **times}).select(*CONTEXT_COLUMNS, "pump")


def batch_totals(marked: DataFrame) -> tuple[int, int]:
    """Feed rows in a batch and how many of them are pumps, in one aggregation."""
    totals = marked.agg(F.count("*").alias("input_rows"), F.count_if("pump").alias("pumps")).first()
    return int(totals["input_rows"]), int(totals["pumps"])


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows to ``<path>/batch_id=<batch_id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def local_if_bounded(stored: DataFrame, max_rows: int) -> DataFrame:
    """A table of at most ``max_rows`` rows, held by the driver and broadcast from there; a larger one as it is.

    Micro-batches that join it then don't read the stored table again.
    """
    if stored.count() > max_rows:
        return stored
    return F.broadcast(stored.sparkSession.createDataFrame(stored.toArrow()))


class PumpAlertBatches:
    """The ``foreachBatch`` handler of the alert stream.

    Called with feed rows, it marks the pumps and writes the batch. A stream
    that has marked them already gives its batches to :meth:`write`, which
    saves planning that work anew for each.

    One aggregation counts a batch's rows and pumps. Only a
    batch holding a pump runs the windows that severity needs and writes
    alerts. Every non-empty batch writes its summary row, and with
    ``carry=True`` the next window context. An empty batch writes nothing.
    With ``score_all`` the severity of every candle is kept, not of pumps only.
    """

    def __init__(
        self, spark: SparkSession, thresholds_path: str, layout: AlertLayout, carry: bool = False, score_all: bool = False
    ):
        stored = spark.read.parquet(thresholds_path)
        self.thresholds = local_if_bounded(stored, MAX_BROADCAST_SYMBOLS)
        self.layout = layout
        self.carry = carry
        self.score_all = score_all
        self._own_contexts: list[int] = []

    def _context(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        version = latest_version(spark, self.layout.context, below=batch_id + 1)
        if version is None:
            return None
        # A batch starts once the one before it is committed, so no replay can need older contexts.
        for old in [own for own in self._own_contexts if own < version]:
            remove_folder(spark, version_path(self.layout.context, old))
            self._own_contexts.remove(old)
        return spark.read.schema(CONTEXT_SCHEMA).parquet(version_path(self.layout.context, version))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.write(mark_pumps(batch, self.thresholds), batch_id)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Write the alerts and the summary of a batch from :func:`mark_pumps`."""
        # With context or all scores to write, several jobs need the rows. Otherwise most batches
        # are read by the totals only, and one holding a pump reads its few files again.
        if not (self.carry or self.score_all):
            return self._score(batch, batch_id)
        batch = batch.persist()
        try:
            self._score(batch, batch_id)
        finally:
            batch.unpersist()

    def _score(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        input_rows, pumps = batch_totals(batch)
        if input_rows == 0:
            return
        context = self._context(spark, batch_id) if self.carry else None
        series = candles = batch.where("symbol is not null").drop("pump")
        if context is not None:
            series = context.withColumn("_context", F.lit(True)).unionByName(
                candles.withColumn("_context", F.lit(False))
            )
        if pumps > 0 or self.score_all:
            scored = score_candles(series, self.thresholds)
            if context is not None:
                scored = scored.where(~F.col("_context"))
            if self.score_all:
                write_batch(scored.select("file_path", "severity_score"), self.layout.scored, batch_id)
        if pumps > 0:
            alerts = filter_pumps(scored).select(*ALERT_COLUMNS[1:], "file_path", "arrived_at")
            write_batch(alerts, self.layout.alerts, batch_id)
        totals = {"input_rows": input_rows, "pumps": pumps, "written_at": dt.datetime.now(dt.timezone.utc)}
        values = [F.lit(value).cast(SUMMARY_SCHEMA[name].dataType).alias(name) for name, value in totals.items()]
        write_batch(spark.range(0, 1, 1, 1).select(*values), self.layout.summary, batch_id)
        if self.carry:
            self._write_context(series, batch_id)

    def _write_context(self, series: DataFrame, batch_id: int) -> None:
        keep = VOLUME_WINDOW - 1
        latest = Window.partitionBy("symbol").orderBy(
            F.col("open_time").desc(), F.col("file_path").desc_nulls_last()
        )
        tails = series.withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") <= keep)
        tails.select(*CONTEXT_COLUMNS).write.mode("overwrite").parquet(
            version_path(self.layout.context, batch_id + 1)
        )
        self._own_contexts.append(batch_id + 1)


def seed_context(layout: AlertLayout, history_candles: DataFrame) -> None:
    """Store history's last candles per symbol as the context before the first batch."""
    spark = history_candles.sparkSession
    if latest_version(spark, layout.context) is None:
        history_context(history_candles).write.mode("overwrite").parquet(version_path(layout.context, 0))


def start_pump_alerts(
    spark: SparkSession,
    feed_dir: str,
    thresholds_path: str,
    layout: AlertLayout,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
    processing_time: str = TRIGGER_INTERVAL,
    available_now: bool = False,
    carry: bool = False,
    score_all: bool = False,
    file_age: str = ANY_AGE,
    archive_dir: str | None = None,
) -> StreamingQuery:
    """Start the alert stream; ``available_now`` reads what is there and stops."""
    handler = PumpAlertBatches(spark, thresholds_path, layout, carry=carry, score_all=score_all)
    writer = (
        mark_pumps(feed_stream(spark, feed_dir, max_files_per_trigger, file_age, archive_dir), handler.thresholds)
        .writeStream.foreachBatch(handler.write)
        .option("checkpointLocation", layout.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def stop_after_batches(query: StreamingQuery, batches: int, poll_seconds: float = 0.2, timeout: float = 600.0) -> None:
    """Stop a running stream once ``batches`` micro-batches have completed.

    The stream is also stopped when it sits idle with no data left before
    reaching that many batches.
    """
    deadline = time.monotonic() + timeout
    while query.isActive and time.monotonic() < deadline:
        done = [p for p in query.recentProgress if p.get("batchId") is not None and p.get("numInputRows", 0) > 0]
        if done and done[-1]["batchId"] + 1 >= batches:
            break
        status = query.status
        if done and not status.get("isDataAvailable") and not status.get("isTriggerActive"):
            break
        time.sleep(poll_seconds)
    query.stop()


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All ``batch_id=N`` folders under ``path``; empty when no batch wrote any."""
    return read_parquet_or_empty(spark, path, schema)


def read_alerts(spark: SparkSession, layout: AlertLayout) -> DataFrame:
    return read_batches(spark, layout.alerts, ALERT_SCHEMA).select(*ALERT_COLUMNS)


def read_summary(spark: SparkSession, layout: AlertLayout) -> DataFrame:
    return read_batches(spark, layout.summary, SUMMARY_SCHEMA).select("batch_id", "input_rows", "pumps")


def read_alert_files(spark: SparkSession, layout: AlertLayout) -> DataFrame:
    """All alerts with the file that each candle came in."""
    return read_batches(spark, layout.alerts, ALERT_SCHEMA).select("file_path", *ALERT_COLUMNS[1:])


def read_alert_delays(spark: SparkSession, layout: AlertLayout) -> DataFrame:
    """For each alert, how long after its file's arrival its micro-batch had written it."""
    alerts = read_batches(spark, layout.alerts, ALERT_SCHEMA)
    written = read_batches(spark, layout.summary, SUMMARY_SCHEMA).select("batch_id", "written_at")
    arrived_at = F.date_trunc("millisecond", "arrived_at")
    delay = (F.unix_micros("written_at") - F.unix_micros(arrived_at)) / F.lit(1_000_000)
    return alerts.join(written, "batch_id").select(
        "batch_id", "file_path", "symbol", arrived_at.alias("arrived_at"), "written_at", delay.alias("delay_seconds")
    )
