"""Best-fit packing of documents into training sequences of a fixed length.

Each task packs the documents it reads, in the order it reads them, so packing
needs no shuffle. A task keeps a fixed number of sequences open. A piece goes
where it leaves the least space; where none has room, a new sequence is opened,
and if too many are open then, the fullest closes.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import slices
from .tokens import REMEMBERED_MB, encoder

#: Sequences that a task keeps open.
OPEN_SEQUENCES = 256

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids binary"


class OpenSequences:
    """Open sequences by their free space, with one bit for each amount of it."""

    def __init__(self, capacity: int, limit: int = OPEN_SEQUENCES):
        self._capacity, self._limit = capacity, limit
        self._by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._spaces = 0
        self._open = 0
        self.opened = 0

    def _take(self, space: int) -> int:
        found = self._by_space[space]
        sequence = found.pop()
        if not found:
            self._spaces ^= 1 << space
        self._open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece of ``length`` tokens into a sequence: its number, and the offset there."""
        roomy = self._spaces >> length
        if roomy:
            space = length + (roomy & -roomy).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self._capacity, self.opened
            self.opened += 1
        left = space - length
        if left:
            if not self._by_space[left]:
                self._spaces |= 1 << left
            self._by_space[left].append(sequence)
            self._open += 1
            if self._open > self._limit:
                self._take((self._spaces & -self._spaces).bit_length() - 1)
        return sequence, self._capacity - space


def cut(length: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: whole sequences, after a shorter first piece if need be."""
    first = length % capacity
    return [first] * bool(first) + [capacity] * (length // capacity)


def pack_documents(
    docs: DataFrame, tokenizer: str, spaces: str, end_id: int, capacity: int = 1024,
    open_sequences: int = OPEN_SEQUENCES, remembered_mb: int = REMEMBERED_MB,
) -> DataFrame:
    """Pack every whole ``text`` into sequences of at most ``capacity`` tokens.

    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length``, ``sequence_id``, ``offset`` (its
    place in the sequence) and ``ids`` (little-endian unsigned 32-bit
    integers). Only documents longer than a sequence are cut. Every document
    ends with ``end_id``, so a null or empty text is one piece of one token.
    Repeated rows are packed as often as they stand there. ``remembered_mb``
    bounds what the encoder of a worker keeps; less of it costs some time.
    """

    def pieces(batches) -> Iterator:
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        encode = encoder(tokenizer, spaces, remembered_mb).encode
        end = np.array([end_id], "<u4").tobytes()
        sequences = OpenSequences(capacity, open_sequences)
        base = TaskContext.get().partitionId() << 40
        for batch in slices(batches):
            rows: list[tuple] = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist())):
                ids += end
                start = 0
                for piece, length in enumerate(cut(len(ids) // 4, capacity)):
                    sequence, offset = sequences.place(length)
                    part = ids[4 * start:4 * (start + length)]
                    rows.append((doc_id, piece, start, length, base + sequence, offset, part))
                    start += length
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                names=["doc_id", "piece", "start", "length", "sequence_id", "offset", "ids"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECE_SCHEMA)
