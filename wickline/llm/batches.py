"""Arrow batches in small slices, so that a task never holds many long texts as Python objects."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

SLICE_ROWS = 128


def slices(batches: Iterable, rows: int = SLICE_ROWS) -> Iterator:
    """The record batches cut to at most ``rows`` rows each."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
