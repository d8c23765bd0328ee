"""The ingest pipeline: responses -> raw archive -> validation -> candle files.

One call handles one batch of logged poll responses, either a bulk load or
one micro-batch of a stream:

1. unwrap each successful response to its first candle payload;
2. store every payload in the raw archive (JSON, one folder per symbol),
   before anything is checked, so the archive is the ground truth;
3. give each payload its reject reason and decode the valid ones;
4. write valid candles as CSV with a header, one folder per symbol (the
   stream folder's format); write the accepted rows with their ids as a
   table; write rejected payloads with their reason.

Every output goes below its own ``batch_id=N`` folder, which alone is
overwritten, so a replayed batch replaces its own output and leaves
earlier batches untouched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from ..operators.ingest import accepted_candles, rejected_payloads, unwrap_responses, with_reject_reason
from ..schema import DATA_FIELDS
from ..sources.sinks import (
    read_parquet_or_empty,
    read_payload_archive,
    write_candles_csv,
    write_payload_archive,
    write_table,
)

ACCEPTED_COLUMNS = ["response_id", "symbol", "fetched_at", *DATA_FIELDS]


@dataclass(frozen=True)
class IngestLayout:
    """Folders written by the ingest pipeline below one root."""

    root: str

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def candles_csv(self) -> str:
        return f"{self.root}/candles_csv"

    @property
    def accepted(self) -> str:
        return f"{self.root}/accepted"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"


def validate_and_store(payloads: DataFrame, keys, layout: IngestLayout, batch_id: int) -> None:
    """Check and decode payloads; write valid candles, accepted rows and rejects.

    ``payloads`` has ``keys`` (which include ``symbol``), ``fetched_at`` and
    ``payload``. The checked batch is persisted while its three outputs are
    written, so the JSON is parsed once.
    """
    checked = with_reject_reason(payloads).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cols = list(dict.fromkeys([*keys, "symbol", "fetched_at"]))
        accepted = accepted_candles(checked, keep=cols, with_ignore=True)
        write_candles_csv(accepted, layout.candles_csv, batch_id=batch_id)
        write_table(accepted.drop("ignore"), layout.accepted, batch_id=batch_id)
        write_table(rejected_payloads(checked, keep=cols), layout.rejects, batch_id=batch_id)
    finally:
        checked.unpersist()


def ingest_responses(responses: DataFrame, layout: IngestLayout, batch_id: int) -> None:
    """Run the whole pipeline on one batch of responses.

    The unwrapped payloads are cached while the archive is written, so the
    checks that follow read them without parsing the response bodies or the
    archive again. The archive is always written before anything is checked.
    """
    payloads = unwrap_responses(responses, parsed=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_payload_archive(
            payloads.select("symbol", "fetched_at", "payload", "response_id"),
            layout.archive,
            batch_id=batch_id,
        )
        validate_and_store(payloads, ["response_id"], layout, batch_id)
    finally:
        payloads.unpersist()


ACCEPTED_SCHEMA = StructType(
    [
        StructField("response_id", LongType(), True),
        StructField("symbol", StringType(), True),
        StructField("fetched_at", TimestampType(), True),
        *[
            StructField(c, LongType() if c in ("open_time", "close_time", "trade_count") else DoubleType(), True)
            for c in DATA_FIELDS
        ],
        StructField("batch_id", LongType(), True),
    ]
)


def read_accepted(spark, layout: IngestLayout, batch_id: int | None = None) -> DataFrame:
    """Accepted candles of one batch, or of every batch written so far."""
    # One batch is read from its own folder, so the others are not even listed.
    path = layout.accepted if batch_id is None else f"{layout.accepted}/batch_id={batch_id}"
    accepted = read_parquet_or_empty(spark, path, ACCEPTED_SCHEMA)
    return accepted.select(*ACCEPTED_COLUMNS)


def read_rejects(spark, layout: IngestLayout) -> DataFrame:
    return spark.read.parquet(layout.rejects)


__all__ = [
    "ACCEPTED_COLUMNS",
    "IngestLayout",
    "ingest_responses",
    "read_accepted",
    "read_payload_archive",
    "read_rejects",
    "validate_and_store",
]
