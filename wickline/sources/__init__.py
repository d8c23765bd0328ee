"""Sources and sinks: candle CSV files, raw payload archives and tables."""

from .files import (
    read_feed_csv,
    read_history_csv,
    read_table,
    relative_path,
    scan_candles,
    scan_feed,
)
from .sinks import (
    read_candles_csv,
    read_payload_archive,
    write_candles_csv,
    write_payload_archive,
    write_table,
)

__all__ = [
    "read_candles_csv",
    "read_feed_csv",
    "read_history_csv",
    "read_payload_archive",
    "read_table",
    "relative_path",
    "scan_candles",
    "scan_feed",
    "write_candles_csv",
    "write_payload_archive",
    "write_table",
]
