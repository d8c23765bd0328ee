"""Column expressions: file-name symbols, epochs, payload decoding and checks."""

from .epochs import epoch_to_timestamp, with_timestamps
from .names import (
    feed_name_stamp,
    fetch_stamp,
    symbol_from_archive_name,
    symbol_from_feed_name,
)
from .payloads import REJECT_REASONS, decode_payloads, parse_array, reject_reason

__all__ = [
    "REJECT_REASONS",
    "decode_payloads",
    "epoch_to_timestamp",
    "feed_name_stamp",
    "fetch_stamp",
    "parse_array",
    "reject_reason",
    "symbol_from_archive_name",
    "with_timestamps",
]
