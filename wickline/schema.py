"""Fixed candle schema shared by every reader, writer and payload decoder.

Exchange kline files and payloads are positional: the same twelve fields in
the same order, with no header in monthly archive files and a header in the
one-row files written by the feed.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The twelve positional kline fields, in file and payload order.
CANDLE_FIELDS = [
    "open_time",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "close_time",
    "quote_volume",
    "trade_count",
    "taker_buy_volume",
    "taker_buy_quote",
    "ignore",
]

# Positions that hold integers; every other position but the last holds a double.
INTEGER_FIELDS = ("open_time", "close_time", "trade_count")

# The eleven fields that carry data (``ignore`` is unused and dropped on load).
DATA_FIELDS = CANDLE_FIELDS[:11]

# The nine value fields of a candle, i.e. everything but the two epochs.
VALUE_FIELDS = [f for f in DATA_FIELDS if f not in ("open_time", "close_time")]

# Column order of a candle once its epochs are timestamps.
CANDLE_COLUMNS = ["symbol", "open_time", "close_time", *VALUE_FIELDS]

FILE_SCHEMA = StructType(
    [
        StructField(
            name,
            LongType() if name in INTEGER_FIELDS else DoubleType(),
            True,
        )
        for name in CANDLE_FIELDS
    ]
)

RESPONSE_SCHEMA = StructType(
    [
        StructField("response_id", LongType(), True),
        StructField("symbol", StringType(), True),
        StructField("fetched_at", TimestampType(), True),
        StructField("status", IntegerType(), True),
        StructField("body", StringType(), True),
    ]
)

# Microsecond-precision timestamps for JSON and CSV text, so that no
# fraction of a second is lost on a round trip.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
