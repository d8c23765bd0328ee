"""Word shingles of texts as sets of 64-bit hashes, many texts at a time."""

from __future__ import annotations

import numpy as np

#: Words of a shingle.
WIDTH = 5
#: Bytes that are hashed at once, as long as white space allows a cut.
CHUNK_BYTES = 1 << 20

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, _MASK, 256, np.uint64, endpoint=True)
_PLACES = _random.integers(1, _MASK, WIDTH + 1, np.uint64, endpoint=True) | np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo two to the 64th."""
    global _powers
    if len(_powers[0]) < n:
        found = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            factors = np.full(1 << (n - 1).bit_length(), base, np.uint64)
            factors[0] = 1
            found.append(np.cumprod(factors, dtype=np.uint64))
        _powers = tuple(found)
    return _powers


def _hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the hash of each word in bytes that end with white space."""
    space = _IS_SPACE[data]
    change = np.flatnonzero(np.diff(np.concatenate(([True], space))))
    starts, ends = change[::2], change[1::2]
    up, down = _base_powers(len(data) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * up[:len(data)], dtype=np.uint64)))
    return starts, mixed((sums[ends] - sums[starts]) * down[starts])


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Each text's distinct shingles of five words, as sorted 64-bit hashes.

    Words are runs of characters other than ASCII white space, with A to Z in
    lower case. A text of fewer words has them all as its one shingle; one
    without words has none.
    """
    parts = [(text or "").encode("utf-8", "surrogatepass").lower() for text in texts]
    borders = np.cumsum([0] + [len(part) + 1 for part in parts])
    data = np.frombuffer(b" ".join([*parts, b""]), "u1")
    starts, words, at = [], [], 0
    while at < len(data):
        end = min(at + CHUNK_BYTES, len(data))
        if end < len(data):
            # Cut after white space; a longer word stays whole.
            while end < len(data) and not _IS_SPACE[data[end - 1]]:
                end += 1
        found, hashes = _hash_words(data[at:end])
        starts.append(found + at)
        words.append(hashes)
        at = end
    starts, words = np.concatenate(starts), np.concatenate(words)
    firsts = np.searchsorted(starts, borders)
    windows = max(0, len(words) - WIDTH + 1)
    joined = np.zeros(windows, np.uint64)
    for place in range(WIDTH):
        joined += words[place:place + windows] * _PLACES[place]
    joined = mixed(joined)
    sets = []
    for first, after in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if after - first >= WIDTH:
            sets.append(np.unique(joined[first:after - WIDTH + 1]))
        elif after > first:
            some = words[first:after] * _PLACES[:after - first]
            # The number of words keeps it apart from longer shingles.
            sets.append(mixed(some.sum(dtype=np.uint64, keepdims=True) + _PLACES[WIDTH:] * np.uint64(after - first)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
