"""Pump flags, severity and ranked reports.

A *pump* is one candle with unusual volume, a price jump and aggressive
buying at once:

* ``volume_spike``  volume > the symbol's ``volume_threshold``
* ``price_jump``    returns > the symbol's ``returns_threshold``
* ``taker_aggress`` buyers' share of volume > 0.7

Comparisons are strict. A NULL input gives NULL, and NaN exceeds every
number (Spark's ordering). ``pump_flag`` is the three-valued AND of the
three signals, and filters keep only rows where it is true.

``severity_score = returns * taker_ratio * volume / rolling_avg_volume``.
The volume factor is 1 on a symbol's first candle and at most 20.

A *dump* mirrors a pump: unusual volume, a return below the mean less two
standard deviations, and sellers taking more than 70% of volume. It is
marked ``after_pump`` when a pump of the same symbol occurred within the
preceding hour of candles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .metrics import SERIES_ORDER, VOLUME_WINDOW, core_metrics, rolling_metrics
from .sequence import DEFAULT_BLOCK_ROWS, day_bucket, over_series
from .thresholds import PERCENTILE_ACCURACY, STDDEV_MULTIPLIER, VOLUME_QUANTILE, fit_thresholds, volume_threshold_expr

# Buyers' share of volume above which buying counts as aggressive.
TAKER_AGGRESSION = 0.7
# Default size of the pump report.
TOP_N = 10
# Candles looked back over when marking a dump as following a pump.
DUMP_LOOKBACK = 60

REPORT_COLUMNS = [
    "symbol", "open_time", "close", "returns", "taker_ratio", "volume",
    "rolling_avg_volume", "severity_score",
]


#: The most per-symbol thresholds that are broadcast.
MAX_BROADCAST_SYMBOLS = 1_000_000


def broadcast_if_bounded(small: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast hint for a side proven to hold at most ``max_rows`` rows.

    Counts ``small`` (cheap for a stored table). Beyond the bound the side is
    returned unhinted and the join falls back to a shuffle join.
    """
    return F.broadcast(small) if small.count() <= max_rows else small


def attach_thresholds(candles: DataFrame, thresholds: DataFrame, how: str = "inner") -> DataFrame:
    """Join per-symbol thresholds; with ``inner``, symbols without history drop out."""
    return candles.join(thresholds, "symbol", how)


def flag_candles(df: DataFrame, taker_aggression: float = TAKER_AGGRESSION) -> DataFrame:
    """Add the three pump signals and ``pump_flag``; needs thresholds attached."""
    spike = F.col("volume") > F.col("volume_threshold")
    jump = F.col("returns") > F.col("returns_threshold")
    aggress = F.col("taker_ratio") > F.lit(taker_aggression)
    return df.withColumns(
        {
            "volume_spike": spike,
            "price_jump": jump,
            "taker_aggress": aggress,
            "pump_flag": spike & jump & aggress,
        }
    )


def severity_expr() -> Column:
    return (
        F.col("returns")
        * F.col("taker_ratio")
        * F.try_divide(F.col("volume"), F.col("rolling_avg_volume"))
    )


def with_severity(df: DataFrame) -> DataFrame:
    return df.withColumn("severity_score", severity_expr())


def filter_pumps(df: DataFrame) -> DataFrame:
    """Keep rows whose ``pump_flag`` is true; false and NULL are dropped."""
    return df.where(F.col("pump_flag"))


def rank_order() -> list[Column]:
    """Most severe first; ties to the smaller symbol, then the earlier candle."""
    return [F.col("severity_score").desc(), F.col("symbol").asc(), F.col("open_time").asc()]


def top_pumps(pumps: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` most severe pumps across all symbols.

    Sort and limit stay adjacent so Spark plans a per-partition top-k and a
    final merge (``TakeOrderedAndProject``) instead of a full sort.
    """
    return with_severity(pumps).select(*REPORT_COLUMNS).orderBy(*rank_order()).limit(n)


def pump_counts_daily(flagged: DataFrame) -> DataFrame:
    """Per symbol and UTC day with candles: candles and pumps (pump_flag true)."""
    return flagged.groupBy("symbol", F.to_date("open_time").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("candles"),
        F.count_if(F.col("pump_flag")).alias("pumps"),
    )


def monthly_backtest(
    candles: DataFrame,
    taker_aggression: float = TAKER_AGGRESSION,
    multiplier: float = STDDEV_MULTIPLIER,
    quantile: float = VOLUME_QUANTILE,
    accuracy: int = PERCENTILE_ACCURACY,
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Out-of-sample pumps: thresholds fitted on month M-1 flag the candles of month M.

    Windows run over each symbol's whole series, across month borders.
    Thresholds are fitted per symbol and UTC month on per-candle metrics
    only, so the fit never waits on the windows. Months whose previous
    month has no candles of the symbol are not scored.
    """
    month = F.to_date(F.date_trunc("month", F.col("open_time")))
    core = core_metrics(candles).withColumn("month_start", month)
    fitted = fit_thresholds(
        core, by=("symbol", "month_start"), multiplier=multiplier,
        quantile=quantile, accuracy=accuracy,
    ).withColumn("month_start", F.add_months("month_start", 1))
    windowed = rolling_metrics(core, block_rows=block_rows)
    flagged = flag_candles(windowed.join(fitted, ["symbol", "month_start"]), taker_aggression)
    return with_severity(filter_pumps(flagged)).select(
        "month_start", "symbol", "open_time", "close", "returns", "taker_ratio",
        "volume", "rolling_avg_volume", "severity_score",
    )


def detect_dumps(
    candles: DataFrame,
    lookback: int = DUMP_LOOKBACK,
    taker_aggression: float = TAKER_AGGRESSION,
    multiplier: float = STDDEV_MULTIPLIER,
    quantile: float = VOLUME_QUANTILE,
    accuracy: int = PERCENTILE_ACCURACY,
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Dumps of each symbol, with their severity and whether a pump preceded them.

    Thresholds are fitted per symbol on the same candles. Flags need no
    window, so the 20-row mean volume and the pump lookback run in one
    windowed pass. ``dump_severity`` is
    ``-returns * (1 - taker_ratio) * volume / rolling_avg_volume``.
    """
    core = core_metrics(candles)
    fitted = core.groupBy("symbol").agg(
        (F.avg("returns") - F.lit(multiplier) * F.stddev_samp("returns")).alias("returns_floor"),
        (F.avg("returns") + F.lit(multiplier) * F.stddev_samp("returns")).alias("returns_threshold"),
        volume_threshold_expr(quantile, accuracy).alias("volume_threshold"),
    )
    scored = flag_candles(core.join(fitted, "symbol"), taker_aggression).withColumns(
        {
            "dump_flag": (F.col("volume") > F.col("volume_threshold"))
            & (F.col("returns") < F.col("returns_floor"))
            & (F.lit(1.0) - F.col("taker_ratio") > F.lit(taker_aggression)),
            "_pumped": F.coalesce(F.col("pump_flag"), F.lit(False)).cast("int"),
        }
    )
    marked = over_series(
        scored,
        ["symbol"],
        SERIES_ORDER,
        lambda w: {
            "rolling_avg_volume": F.avg("volume").over(w.rowsBetween(-(VOLUME_WINDOW - 1), 0)),
            "after_pump": F.coalesce(
                F.max("_pumped").over(w.rowsBetween(-lookback, -1)), F.lit(0)
            ) == 1,
        },
        halo=max(lookback, VOLUME_WINDOW - 1),
        bucket=day_bucket("open_time"),
        block_rows=block_rows,
    )
    severity = (
        -F.col("returns")
        * (F.lit(1.0) - F.col("taker_ratio"))
        * F.try_divide(F.col("volume"), F.col("rolling_avg_volume"))
    )
    return marked.where(F.col("dump_flag")).select(
        "symbol", "open_time", "close", "returns", "taker_ratio", "volume",
        "rolling_avg_volume", severity.alias("dump_severity"), "after_pump",
    )
