"""Symbols and labels carried in file names.

Archive files are named ``SYMBOL-1m-YYYY-MM.csv`` (or a daily
``SYMBOL-1m-YYYY-MM-DD.csv``, or a ``.zip.CHECKSUM`` beside them); feed files
are named ``SYMBOL_yyyyMMdd_HHmmss.csv``. Only the base name counts: folders
are ignored. A symbol is a run of capitals and digits, so ``API3USDT`` keeps
its digit, and a name that does not match gives NULL rather than an empty
string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Symbol at the start of an archive file's base name, followed by "-1m-".
ARCHIVE_NAME_PATTERN = r"^([A-Z0-9]+)-1m-"

# Symbol at the start of a feed file's base name, followed by "_<digits>_<digits>".
FEED_NAME_PATTERN = r"^([A-Z0-9]+)_[0-9]+_[0-9]+"

# Fetch stamp inside a feed file's base name.
FEED_STAMP_PATTERN = r"^[A-Z0-9]+_([0-9]+_[0-9]+)"

# Label format of a fetch time in stored file names (UTC).
FETCH_STAMP_FORMAT = "yyyyMMdd_HHmmss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """The part of a path after its last slash."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def _extract_or_null(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def symbol_from_archive_name(path: Column | str) -> Column:
    """Symbol of a history file, e.g. ``ABCD3USDT-1m-2025-02.csv`` -> ``ABCD3USDT``."""
    return _extract_or_null(base_name(path), ARCHIVE_NAME_PATTERN)


def symbol_from_feed_name(path: Column | str) -> Column:
    """Symbol of a feed file, e.g. ``dir/ABCDUSDT_20250401_045220.csv`` -> ``ABCDUSDT``."""
    return _extract_or_null(base_name(path), FEED_NAME_PATTERN)


# Symbol of a file inside a ``symbol=XYZ`` folder, as the candle CSV sink writes.
PARTITION_SYMBOL_PATTERN = r"(?:^|/)symbol=([A-Z0-9]+)/[^/]*$"


def symbol_from_folder(path: Column | str) -> Column:
    """Symbol of a file below a ``symbol=XYZ`` folder, e.g. ``.../symbol=AAA/part-0.csv``."""
    return _extract_or_null(_col(path), PARTITION_SYMBOL_PATTERN)


def stream_file_symbol(path: Column | str) -> Column:
    """Symbol of a stream-folder file: from its name, else from a ``symbol=`` folder.

    The stream folder may hold one-row files named ``SYMBOL_stamp.csv`` as
    well as the symbol-partitioned files of the candle CSV sink.
    """
    return F.coalesce(symbol_from_feed_name(path), symbol_from_folder(path))


def feed_name_stamp(path: Column | str) -> Column:
    """Fetch time encoded in a feed file's name, as a timestamp (NULL if absent)."""
    text = _extract_or_null(base_name(path), FEED_STAMP_PATTERN)
    return F.try_to_timestamp(text, F.lit(FETCH_STAMP_FORMAT))


def fetch_stamp(ts: Column | str) -> Column:
    """UTC label ``yyyyMMdd_HHmmss`` of a fetch time; fractions of a second are cut off.

    The session time zone must be UTC, as everywhere in this library.
    """
    return F.date_format(_col(ts), FETCH_STAMP_FORMAT)
