"""Epoch integers to timestamps.

Exchange epochs are microseconds; some older files use milliseconds. No unit
is guessed: millisecond values read as microseconds land in January 1970, and
the audit in :mod:`wickline.operators.history` reports such files.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECONDS = "us"
MILLISECONDS = "ms"

_UNITS = {
    MICROSECONDS: F.timestamp_micros,
    "microseconds": F.timestamp_micros,
    MILLISECONDS: F.timestamp_millis,
    "milliseconds": F.timestamp_millis,
}


def epoch_to_timestamp(epoch: Column | str, unit: str = MICROSECONDS) -> Column:
    """Timestamp of ``epoch`` units since 1970-01-01 00:00 UTC; NULL stays NULL."""
    try:
        convert = _UNITS[unit]
    except KeyError:
        raise ValueError(f"unknown epoch unit {unit!r}; use 'us' or 'ms'") from None
    return convert(F.col(epoch) if isinstance(epoch, str) else epoch)


def with_timestamps(df, unit: str = MICROSECONDS, columns=("open_time", "close_time")):
    """Replace epoch columns of a candle DataFrame by timestamps, in place."""
    return df.withColumns({c: epoch_to_timestamp(c, unit) for c in columns})


# Milliseconds from 2001 to 2286; microseconds of any year since 1970 but its first weeks are larger.
MILLIS_FLOOR, MILLIS_CEILING = 10**12, 10**13


def epoch_of_either_unit(c: Column | str) -> Column:
    """Timestamp of an epoch whose unit shows in its size: milliseconds from 10^12 to below 10^13, else microseconds."""
    epoch = F.col(c) if isinstance(c, str) else c
    millis = (epoch >= MILLIS_FLOOR) & (epoch < MILLIS_CEILING)
    return F.timestamp_micros(F.when(millis, epoch * 1000).otherwise(epoch))
