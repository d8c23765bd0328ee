"""Upsert of polled candle snapshots into a candle table keyed by symbol and minute.

Polled candles are snapshots of a minute that may still be open, so the
same key arrives many times with growing volume. The table keeps, per key,
the snapshot fetched last, with ties going to the larger ``response_id``.
Because "latest wins" is a maximum, merging is associative, commutative and
idempotent. Any split of the input into batches, merged in any order, gives
the same table, and merging a batch again changes nothing.

The merge is one ``max_by`` aggregation over the union of the table and the
batch. Partial aggregation runs before the shuffle, so a key with many
snapshots collapses inside each input task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MERGED_COLUMNS = [
    "symbol", "open_time", "close_time", "open", "high", "low", "close", "volume",
    "quote_volume", "trade_count", "taker_buy_volume", "taker_buy_quote",
    "fetched_at", "response_id",
]


def merge_candles(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """The candle table after merging ``incoming`` snapshots into ``existing``.

    Both sides have :data:`MERGED_COLUMNS`; ``existing`` may be None (empty).
    """
    rows = incoming.select(*MERGED_COLUMNS)
    if existing is not None:
        rows = existing.select(*MERGED_COLUMNS).unionByName(rows)
    value = F.struct(*[F.col(c) for c in MERGED_COLUMNS[2:]])
    newest = F.struct(F.col("fetched_at"), F.col("response_id"))
    merged = rows.groupBy("symbol", "open_time").agg(F.max_by(value, newest).alias("_v"))
    return merged.select("symbol", "open_time", *[F.col(f"_v.{c}").alias(c) for c in MERGED_COLUMNS[2:]])
