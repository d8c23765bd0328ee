"""Jobs over logged poll responses (``poll_responses``) and stored payloads
(``payload_archive``).

Every job takes the session and the folder holding the tables and returns a
DataFrame. Jobs that write files put them under a fresh folder of
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.epochs import epoch_to_timestamp
from ..functions.names import fetch_stamp as stamp_of
from ..functions.payloads import decode_payloads as decode, payload_checks
from ..operators.ingest import accepted_candles, unwrap_responses as unwrap, with_reject_reason
from ..operators.merge import MERGED_COLUMNS, merge_candles
from ..operators.quality import (
    reject_reason_counts as reason_counts,
    response_status_counts as status_counts,
)
from ..schema import DATA_FIELDS
from ..sources.files import read_table
from ..sources.sinks import (
    read_candles_csv,
    read_payload_archive,
    write_candles_csv as write_csv,
    write_payload_archive,
)
from .ingest import IngestLayout, ingest_responses, read_accepted, validate_and_store
from ..sources.daily import merge_by_day
from ..sources.versions import path_exists
from .workspace import fresh_dir, stage, use_utc

RESPONSES_TABLE = "poll_responses"
ARCHIVE_TABLE = "payload_archive"


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, RESPONSES_TABLE)


def stored_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, ARCHIVE_TABLE).select(
        "archive_path", "symbol", "fetched_at", "payload"
    )


def run_label() -> int:
    """A batch label for one bulk run: the start time in milliseconds."""
    return int(time.time() * 1000)


# --- responses -----------------------------------------------------------


def unwrap_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First candle payload of each successful, non-empty response."""
    return unwrap(responses(spark, tables_dir))


def fetch_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each response's fetch time as the UTC label of stored file names."""
    return responses(spark, tables_dir).select("response_id", stamp_of("fetched_at").alias("stamp"))


def response_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and status: requests logged and payloads they yielded."""
    return status_counts(responses(spark, tables_dir))


def archive_raw_payloads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every unwrapped payload as raw JSON per symbol, and read the archive back."""
    out_dir = out_dir or fresh_dir(spark, "payload_archive")
    write_payload_archive(unwrap(responses(spark, tables_dir)), out_dir)
    return read_payload_archive(spark, out_dir).select("symbol", "fetched_at", "payload")


def feed_ingest_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bulk ingest of logged responses; returns the accepted candles with their ids."""
    layout = IngestLayout(out_dir or fresh_dir(spark, "feed_ingest"))
    batch = run_label()
    ingest_responses(responses(spark, tables_dir), layout, batch)
    return read_accepted(spark, layout, batch_id=batch)


def polled_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid candles of all logged responses, with when and by which response they came."""
    checked = with_reject_reason(unwrap(responses(spark, tables_dir), parsed=True))
    return accepted_candles(checked, keep=("response_id", "symbol", "fetched_at")).select(
        "symbol",
        epoch_to_timestamp("open_time").alias("open_time"),
        epoch_to_timestamp("close_time").alias("close_time"),
        *[c for c in MERGED_COLUMNS[3:12]],
        "fetched_at",
        "response_id",
    )


def merge_feed_candles(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert the valid polled candles into a candle table; the latest snapshot wins.

    Only the days that the candles touch are rewritten. Returns the whole table.
    """
    incoming = polled_candles(spark, tables_dir)
    return merge_into_table(spark, table_dir or fresh_dir(spark, "candle_table"), incoming)


def merge_into_table(spark: SparkSession, table_dir: str, incoming: DataFrame) -> DataFrame:
    """Merge snapshots into the candle table at ``table_dir``, where only the days they touch are rewritten."""
    snapshots = stage(merge_candles(None, incoming), "snapshots") if path_exists(spark, table_dir) else incoming
    return merge_by_day(spark, table_dir, snapshots.select(*MERGED_COLUMNS), merge_candles)


# --- stored payloads -----------------------------------------------------


def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named, typed candle fields of each stored payload."""
    return decode(stored_payloads(spark, tables_dir), keep=("archive_path",))


def validate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First failed check of each stored payload, NULL when valid."""
    return with_reject_reason(stored_payloads(spark, tables_dir)).select("archive_path", "reject_reason")


def _single_check(spark, tables_dir, name):
    checks = payload_checks(stored_payloads(spark, tables_dir), keep=("archive_path",))
    return checks.select("archive_path", F.col(name).alias("passes"))


def check_field_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each payload has exactly twelve fields."""
    return _single_check(spark, tables_dir, "field_count")


def check_field_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the eleven numeric positions of each payload decode."""
    return _single_check(spark, tables_dir, "field_types")


def check_open_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each payload's start time is positive."""
    return _single_check(spark, tables_dir, "open_time")


def check_price_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each payload's close lies within its low and high."""
    return _single_check(spark, tables_dir, "price_band")


def check_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each payload's volume is not negative."""
    return _single_check(spark, tables_dir, "volume")


def check_trade_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each payload's trade count is not negative."""
    return _single_check(spark, tables_dir, "trade_count")


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and reject reason: how many stored payloads."""
    return reason_counts(with_reject_reason(stored_payloads(spark, tables_dir)))


def _replay_archive(spark, tables_dir, out_dir):
    layout = IngestLayout(out_dir or fresh_dir(spark, "archive_replay"))
    batch = run_label()
    validate_and_store(stored_payloads(spark, tables_dir), ["archive_path"], layout, batch)
    return layout, batch


def rebuild_candles_from_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the payload archive: write valid candles again, keep rejects; return the valid ones."""
    layout, batch = _replay_archive(spark, tables_dir, out_dir)
    accepted = spark.read.parquet(layout.accepted).where(F.col("batch_id") == batch)
    return accepted.select("archive_path", "symbol", "fetched_at", *DATA_FIELDS)


def quarantine_rejected_payloads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split stored payloads into valid candles and a quarantine; return the quarantine."""
    layout, batch = _replay_archive(spark, tables_dir, out_dir)
    rejects = spark.read.parquet(layout.rejects).where(F.col("batch_id") == batch)
    return rejects.select("archive_path", "symbol", "fetched_at", "payload", "reject_reason")


def write_candles_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid decoded candles as CSV per symbol and read them back with the fixed schema."""
    out_dir = out_dir or fresh_dir(spark, "candles_csv")
    checked = with_reject_reason(stored_payloads(spark, tables_dir))
    write_csv(accepted_candles(checked, keep=("symbol",), with_ignore=True), out_dir)
    return read_candles_csv(spark, out_dir).select("symbol", *DATA_FIELDS)


__all__ = [
    "archive_raw_payloads",
    "check_field_count",
    "check_field_types",
    "check_open_time",
    "check_price_band",
    "check_trade_count",
    "check_volume",
    "decode_payloads",
    "feed_ingest_batch",
    "fetch_stamp",
    "merge_feed_candles",
    "merge_into_table",
    "quarantine_rejected_payloads",
    "rebuild_candles_from_archive",
    "reject_reason_counts",
    "response_status_counts",
    "unwrap_responses",
    "validate_payloads",
    "write_candles_csv",
]
