"""A store of token ids that gives any token without decoding those before it.

Ids are kept as directly addressable codes. Each id is split into chunks: the
lowest eight bits of every id stand in the first level, and a bitmap marks the
ids that go on in the next level. The number of marks before a position, found
from a rank directory and one short popcount, is the place in the next level.

The store is a Parquet table. One row is a segment of about a million tokens
with whole documents in it, in ascending order of ``doc_id`` within and across
shards, so Spark's writers handle retries and any file system serves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import slices
from .tokens import encoder

#: Bits of each level's chunk, lowest first: 32 in all.
LEVEL_BITS = (8, 8, 16)
#: Ids between two entries of the rank directory.
RANK_STEP = 512
#: Tokens after which a segment is closed; a longer document has its own.
SEGMENT_TOKENS = 1 << 20

SEGMENT_SCHEMA = (
    "shard int, segment int, first_token long, n_tokens long, doc_ids array<long>, ends array<long>, "
    "levels array<struct<codes: binary, continues: binary, ranks: binary>>"
)
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Split unsigned 32-bit ids into levels; levels that no id reaches are left out."""
    levels, rest = [], ids.astype("<u4")
    for number, bits in enumerate(LEVEL_BITS):
        codes = (rest & ((1 << bits) - 1)).astype("<u2" if bits > 8 else "u1")
        rest = rest >> bits
        goes_on = rest > 0
        if number == len(LEVEL_BITS) - 1 or not goes_on.any():
            levels.append({"codes": codes.tobytes(), "continues": b"", "ranks": b""})
            break
        before = np.concatenate(([0], np.cumsum(goes_on, dtype="<u4")))[:-1:RANK_STEP].astype("<u4")
        levels.append({
            "codes": codes.tobytes(),
            "continues": np.packbits(goes_on, bitorder="little").tobytes(),
            "ranks": before.tobytes(),
        })
        rest = rest[goes_on]
    return levels


def _codes(number: int, level: dict) -> np.ndarray:
    return np.frombuffer(level["codes"], "<u2" if LEVEL_BITS[number] > 8 else "u1")


def decode_levels(levels: list[dict]) -> np.ndarray:
    """All ids of a segment, as unsigned 32-bit integers."""
    ids = None
    for number in reversed(range(len(levels))):
        codes = _codes(number, levels[number]).astype("<u4")
        if ids is not None:
            goes_on = np.unpackbits(
                np.frombuffer(levels[number]["continues"], "u1"), count=len(codes), bitorder="little"
            ).astype(bool)
            codes[goes_on] |= ids << LEVEL_BITS[number]
        ids = codes
    return ids if ids is not None else np.zeros(0, "<u4")


def token_at(levels: list[dict], position: int) -> int:
    """The id at one position of a segment, read from one place of each level it reaches."""
    token, shift = 0, 0
    for number, level in enumerate(levels):
        token |= int(_codes(number, level)[position]) << shift
        shift += LEVEL_BITS[number]
        marks = level["continues"]
        if not marks or not marks[position >> 3] >> (position & 7) & 1:
            break
        block = position // RANK_STEP
        rank = int(np.frombuffer(level["ranks"], "<u4")[block])
        between = int.from_bytes(marks[block * RANK_STEP // 8:position // 8 + 1], "little")
        position = rank + (between & ((1 << (position - block * RANK_STEP)) - 1)).bit_count()
    return token


def write_token_store(docs: DataFrame, path: str, tokenizer: str, spaces: str, end_id: int) -> None:
    """Encode every whole ``text`` and write the ids to a new store at ``path``.

    Every document ends with ``end_id``; a null or empty text has that id alone.
    Documents with a null ``doc_id`` come first, and repeated rows stay. Texts
    are dealt out by ranges of ``doc_id``, so tasks stay even whatever the ids.
    """

    def segments(batches) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext

        encode = encoder(tokenizer, spaces).encode
        end = np.array([end_id], "<u4").tobytes()
        shard = TaskContext.get().partitionId()
        schema = pa.schema([
            ("shard", pa.int32()), ("segment", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()),
            ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
            ("levels", pa.list_(pa.struct([(c, pa.binary()) for c in ("codes", "continues", "ranks")]))),
        ])
        doc_ids, ends, parts, held, first, number = [], [], [], 0, 0, 0

        def row():
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "segment": number, "first_token": first, "n_tokens": held, "doc_ids": doc_ids,
                "ends": ends, "levels": encode_levels(np.frombuffer(b"".join(parts), "<u4")),
            }], schema)

        for batch in slices(batches):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist())):
                doc_ids.append(doc_id)
                parts += (ids, end)
                held += len(ids) // 4 + 1
                ends.append(held)
                if held >= SEGMENT_TOKENS:
                    yield row()
                    first, number = first + held, number + 1
                    doc_ids, ends, parts, held = [], [], [], 0
        if doc_ids:
            yield row()

    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(shards, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(segments, SEGMENT_SCHEMA)
        # The codes hardly shrink, and plain pages can be addressed in place.
        .write.option("compression", "none").parquet(path)
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: ``doc_id``, ``start``, ``n_tokens`` and its ``ids``.

    ``start`` counts the ids of all documents before it. ``ids`` are bytes of
    little-endian unsigned 32-bit integers, with the end id.
    """
    from pyspark.sql import Window

    store = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row per shard, so this table has at most as many rows as the store has files.
    shards = store.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.select("shard", F.coalesce(F.sum("shard_tokens").over(before), F.lit(0)).alias("base"))

    def documents(batches) -> Iterator:
        import pyarrow as pa

        for batch in slices(batches, 1):
            segment = batch.to_pylist()[0]
            ids = decode_levels(segment["levels"]).tobytes()
            ends = segment["ends"]
            starts = [0, *ends[:-1]]
            for at in range(0, len(ends), 512):
                some = slice(at, at + 512)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(segment["doc_ids"][some], pa.int64()),
                    "start": pa.array([segment["first"] + a for a in starts[some]], pa.int64()),
                    "n_tokens": pa.array([b - a for a, b in zip(starts[some], ends[some])], pa.int64()),
                    "ids": pa.array([ids[4 * a:4 * b] for a, b in zip(starts[some], ends[some])], pa.binary()),
                })

    return (
        store.join(F.broadcast(bases), "shard")
        .select((F.col("base") + F.col("first_token")).alias("first"), "doc_ids", "ends", "levels")
        .mapInArrow(documents, DOCUMENT_SCHEMA)
    )
