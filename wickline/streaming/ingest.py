"""The ingest pipeline run continuously over logged poll responses.

New response files in the log folder are read as a stream. Each
micro-batch runs :func:`wickline.plans.ingest.ingest_responses`: archive,
validate, decode, write candles and rejects. With stored thresholds it also
scores the new candles and writes pump alerts. Every output is written to its
own ``batch_id=N`` folder, which alone is overwritten. A replayed batch
therefore adds no duplicates, and the checkpoint lets a restart pick up
exactly the responses not yet committed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..functions.epochs import epoch_to_timestamp
from ..operators.detection import broadcast_if_bounded, filter_pumps
from ..operators.sequence import DEFAULT_BLOCK_ROWS
from ..plans.feed_jobs import MAX_BROADCAST_SYMBOLS
from ..plans.ingest import IngestLayout, ingest_responses, read_accepted
from ..schema import RESPONSE_SCHEMA
from .alerts import score_candles, write_batch

RESPONSE_ALERT_COLUMNS = [
    "response_id", "symbol", "open_time", "close", "returns", "taker_ratio", "volume", "severity_score",
]


def responses_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> DataFrame:
    """Streaming rows of the response log: Parquet files in ``folder``.

    ``file_pattern`` (a glob on file names) limits the stream to matching
    files, for a log folder that also holds other tables.
    """
    reader = spark.readStream.schema(RESPONSE_SCHEMA).option("maxFileAge", "3650000d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(folder)


class IngestBatches:
    """The ``foreachBatch`` handler: ingest, then optionally score and alert."""

    def __init__(self, spark: SparkSession, layout: IngestLayout, thresholds_path: str | None = None):
        self.layout = layout
        self.thresholds = None
        if thresholds_path is not None:
            stored = spark.read.parquet(thresholds_path)
            self.thresholds = broadcast_if_bounded(stored, MAX_BROADCAST_SYMBOLS)

    @property
    def alerts_path(self) -> str:
        return f"{self.layout.root}/alerts"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if rows.isEmpty():
                return
            ingest_responses(rows, self.layout, batch_id)
            if self.thresholds is not None:
                self._alerts(batch.sparkSession, batch_id)
        finally:
            rows.unpersist()

    def _alerts(self, spark: SparkSession, batch_id: int) -> None:
        accepted = read_accepted(spark, self.layout, batch_id=batch_id)
        candles = accepted.select(
            "response_id",
            "symbol",
            epoch_to_timestamp("open_time").alias("open_time"),
            epoch_to_timestamp("close_time").alias("close_time"),
            "open", "high", "low", "close", "volume", "quote_volume", "trade_count",
            "taker_buy_volume", "taker_buy_quote",
        )
        scored = score_candles(
            candles, self.thresholds, order=("open_time", "response_id"), block_rows=DEFAULT_BLOCK_ROWS
        )
        alerts = filter_pumps(scored).select(*RESPONSE_ALERT_COLUMNS)
        write_batch(alerts, self.alerts_path, batch_id)


def start_ingest_stream(
    spark: SparkSession,
    responses_folder: str,
    layout: IngestLayout,
    checkpoint: str,
    thresholds_path: str | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str = "60 seconds",
    available_now: bool = False,
    file_pattern: str | None = None,
) -> StreamingQuery:
    """Start the ingest stream; with ``thresholds_path`` it also writes pump alerts."""
    handler = IngestBatches(spark, layout, thresholds_path)
    writer = (
        responses_stream(spark, responses_folder, max_files_per_trigger, file_pattern)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
