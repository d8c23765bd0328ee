"""Per-candle, rolling and lag metrics of a candle series.

Per-candle metrics are plain column arithmetic. Divisions use ``try_divide``,
so a zero divisor gives NULL under ANSI mode, not an error or infinity.

Rolling and lag metrics count *rows*, not minutes: a gap in the series is
skipped over, and frames start partly filled on a symbol's first rows.
All six share one ordering per symbol and run in one pass through
:func:`wickline.operators.sequence.over_series`.

Surprising but intended semantics:

* ``returns`` is the open-to-close change of one candle, as a fraction.
* ``rolling_vwap`` is the plain mean of ``vwap_simple``, not volume-weighted.
* ``price_momentum`` is the close five candles back, a price, not a change.
* ``consecutive_green`` on a symbol's first candle is NULL for a green
  candle and false otherwise (three-valued AND with a missing previous row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from ..schema import VALUE_FIELDS
from .sequence import DEFAULT_BLOCK_ROWS, day_bucket, over_series

# Frame sizes of the rolling metrics and the momentum lag.
VOLUME_WINDOW = 20
VWAP_WINDOW = 7
MOMENTUM_LAG = 5

CORE_METRICS = ["returns", "price_range", "typical_price", "taker_ratio", "vwap_simple"]
ROLLING_METRICS = ["rolling_avg_volume", "rolling_volatility", "rolling_vwap"]
LAG_METRICS = ["prev_close", "price_momentum", "consecutive_green"]

# Order of a symbol's candles: time first, then the values, so that the
# order is total even where one minute holds two conflicting candles.
SERIES_ORDER = ["open_time", "close_time", *VALUE_FIELDS]


def core_metrics(df: DataFrame) -> DataFrame:
    """Add return, price range, typical price, buyer share and simple VWAP."""
    o, h, l, c = F.col("open"), F.col("high"), F.col("low"), F.col("close")
    return df.withColumns(
        {
            "returns": F.try_divide(c - o, o),
            "price_range": h - l,
            "typical_price": (h + l + c) / F.lit(3),
            "taker_ratio": F.try_divide(F.col("taker_buy_volume"), F.col("volume")),
            "vwap_simple": F.try_divide(F.col("quote_volume"), F.col("volume")),
        }
    )


def _rolling(w: WindowSpec, volume_window: int, vwap_window: int) -> dict[str, Column]:
    wv = w.rowsBetween(-(volume_window - 1), 0)
    wp = w.rowsBetween(-(vwap_window - 1), 0)
    return {
        "rolling_avg_volume": F.avg("volume").over(wv),
        "rolling_volatility": F.stddev_samp("returns").over(wv),
        "rolling_vwap": F.avg("vwap_simple").over(wp),
    }


def _lags(w: WindowSpec, momentum_lag: int) -> dict[str, Column]:
    green = F.col("close") > F.col("open")
    prev_green = F.lag("close", 1).over(w) > F.lag("open", 1).over(w)
    return {
        "prev_close": F.lag("close", 1).over(w),
        "price_momentum": F.lag("close", momentum_lag).over(w),
        "consecutive_green": green & prev_green,
    }


def window_metrics(
    df: DataFrame,
    rolling: bool = True,
    lags: bool = True,
    key=("symbol",),
    order=SERIES_ORDER,
    volume_window: int = VOLUME_WINDOW,
    vwap_window: int = VWAP_WINDOW,
    momentum_lag: int = MOMENTUM_LAG,
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add the rolling and/or lag metrics; needs ``returns`` and ``vwap_simple``.

    ``block_rows=None`` uses one window partition per key (fine for small
    inputs such as a micro-batch); otherwise series are split into blocks of
    that many rows with an exact halo.
    """

    def columns(w: WindowSpec) -> dict[str, Column]:
        out: dict[str, Column] = {}
        if rolling:
            out.update(_rolling(w, volume_window, vwap_window))
        if lags:
            out.update(_lags(w, momentum_lag))
        return out

    halo = max(
        volume_window - 1 if rolling else 0,
        vwap_window - 1 if rolling else 0,
        momentum_lag if lags else 0,
        1,
    )
    return over_series(
        df, list(key), list(order), columns, halo,
        bucket=day_bucket("open_time"), block_rows=block_rows,
    )


def rolling_metrics(df: DataFrame, **kwargs) -> DataFrame:
    """Add 20-row mean volume, 20-row return volatility and 7-row mean VWAP."""
    return window_metrics(df, rolling=True, lags=False, **kwargs)


def lag_metrics(df: DataFrame, **kwargs) -> DataFrame:
    """Add previous close, close five rows back and two green candles in a row."""
    return window_metrics(df, rolling=False, lags=True, **kwargs)


def enrich(candles: DataFrame, **kwargs) -> DataFrame:
    """All five per-candle, three rolling and three lag metrics."""
    return window_metrics(core_metrics(candles), **kwargs)
