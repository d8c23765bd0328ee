"""Row-counted windows over long, possibly skewed, ordered series.

Rolling means, lags and gap detection look at the previous *k rows* of a
symbol. ``Window.partitionBy("symbol")`` would put a symbol's whole history
into one task; when one symbol holds a large share of all rows, that task
holds it all. This module instead gives each row its position in the series
and cuts the series into blocks of a fixed number of rows. The windows then
run per ``(symbol, block)``. Each block also receives the last ``halo`` rows
of the block before it, so frames that reach back at most ``halo`` rows
give exactly the same values as a window over the whole series. Partitions
are bounded by ``block_rows + halo`` rows, whatever the skew.

Positions come from two cheap steps. Rows are first numbered inside coarse
ordered buckets such as days. Bucket offsets are then a running sum over the
small table of per-bucket counts, which has one row per symbol and bucket.
The data are shuffled once by ``(key, bucket)`` and once by ``(key, block)``.
Both shuffles are spread over many tasks even for a single hot symbol. The
counts read only the key and time columns, so callers should pass a stored
table (see ``wickline.plans.workspace.stage``) rather than an expensive plan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Rows per block: large enough that block edges (and their halo copies) are
# rare, small enough that one block sorts comfortably in one task.
DEFAULT_BLOCK_ROWS = 1_000_000

_SEQ, _BLOCK, _HALO, _BUCKET, _RN, _N, _OFFSET = (
    "_seq", "_block", "_halo", "_bucket", "_rn", "_n", "_offset"
)


def _as_list(cols) -> list:
    return [cols] if isinstance(cols, (str, Column)) else list(cols)


def number_rows(df: DataFrame, key: Sequence[str], order: Sequence, bucket: Column) -> DataFrame:
    """Add ``_seq``: the 0-based position of each row within its ``key`` series.

    ``bucket`` must be non-decreasing along ``order`` (a day of the order
    timestamp, for example). Ties in ``order`` are broken arbitrarily, so
    callers pass an order that is unique within a series.
    """
    key = _as_list(key)
    bucketed = df.withColumn(_BUCKET, bucket)
    local = Window.partitionBy(*key, _BUCKET).orderBy(*order)
    # Per-bucket counts read only the key and bucket columns and aggregate
    # partially before their shuffle; the running sum then sees a small table.
    counted = bucketed.groupBy(*key, _BUCKET).agg(F.count(F.lit(1)).alias(_N))
    running = (
        Window.partitionBy(*key)
        .orderBy(_BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counted.select(
        *key, _BUCKET, F.coalesce(F.sum(_N).over(running), F.lit(0)).alias(_OFFSET)
    )
    return (
        bucketed.withColumn(_RN, F.row_number().over(local) - 1)
        .join(offsets, [*key, _BUCKET])
        .withColumn(_SEQ, F.col(_OFFSET) + F.col(_RN))
        .drop(_BUCKET, _RN, _OFFSET)
    )


def split_blocks(numbered: DataFrame, halo: int, block_rows: int) -> DataFrame:
    """Assign ``_block`` and copy the last ``halo`` rows of each block into the next.

    Copies carry ``_halo = true``; they only serve as context and are
    dropped after the windows are computed.
    """
    if block_rows < max(halo, 1):
        raise ValueError("block_rows must be at least the halo")
    seq = F.col(_SEQ)
    block = F.floor(seq / F.lit(block_rows)).cast("bigint")
    in_tail = (seq - block * F.lit(block_rows)) >= F.lit(block_rows - halo)
    shifts = F.when(in_tail, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return (
        numbered.withColumn("_shift", F.explode(shifts))
        .withColumn(_BLOCK, block + F.col("_shift"))
        .withColumn(_HALO, F.col("_shift") == 1)
        .drop("_shift")
    )


def over_series(
    df: DataFrame,
    key,
    order,
    columns: Callable[[WindowSpec], dict[str, Column]],
    halo: int,
    bucket: Column | None = None,
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
    split_long_only: bool = True,
) -> DataFrame:
    """Add window columns whose frames reach back at most ``halo`` rows.

    ``columns(w)`` returns the new columns given the ordered window ``w``;
    frames must stay within ``rowsBetween(-halo, 0)`` and lags within
    ``halo``. With ``block_rows=None`` the plain per-key window is used, which
    suits small inputs such as a micro-batch.

    With ``split_long_only`` the longest series is measured first (one
    aggregation over the key columns). When every series fits in one block,
    the plain per-key window is already bounded by ``block_rows`` and gives
    the same values with one shuffle fewer, so it is used instead.
    """
    key = _as_list(key)
    order = _as_list(order)
    if block_rows is not None and split_long_only and longest_series(df, key) <= block_rows:
        block_rows = None
    if block_rows is None:
        w = Window.partitionBy(*key).orderBy(*order)
        return df.withColumns(columns(w))
    if bucket is None:
        raise ValueError("a bucket expression is needed to split series into blocks")
    numbered = number_rows(df, key, order, bucket)
    blocks = split_blocks(numbered, halo, block_rows)
    w = Window.partitionBy(*key, _BLOCK).orderBy(_SEQ)
    return (
        blocks.withColumns(columns(w))
        .where(~F.col(_HALO))
        .drop(_SEQ, _BLOCK, _HALO)
    )


def longest_series(df: DataFrame, key) -> int:
    """Rows in the longest ``key`` series (0 for an empty input).

    Reads only the key columns and aggregates partially before the shuffle,
    so it is cheap on a stored table.
    """
    key = _as_list(key)
    longest = df.groupBy(*key).agg(F.count(F.lit(1)).alias(_N)).agg(F.max(_N)).first()[0]
    return int(longest or 0)


def day_bucket(ts_col: str) -> Column:
    """Whole days since the epoch of a timestamp column, a bucket for :func:`over_series`."""
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400_000_000)).cast("bigint")


def tail_rows(df: DataFrame, key, order, k: int, bucket: Column) -> DataFrame:
    """The last ``k`` rows of each ``key`` series in ``order``.

    Positions come from :func:`number_rows`, so no series is gathered into
    one task; the per-key row count is a partial aggregation.
    """
    key = _as_list(key)
    numbered = number_rows(df, key, _as_list(order), bucket)
    sizes = df.groupBy(*key).agg(F.count(F.lit(1)).alias(_N))
    return (
        numbered.join(sizes, key)
        .where(F.col(_SEQ) >= F.col(_N) - F.lit(k))
        .drop(_SEQ, _N)
    )
