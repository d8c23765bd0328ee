"""Pump alerts replayed over the history: what trading on them earns, and how other limits would do.

Both use candles that leave no doubt (see :func:`wickline.operators.history.settled_candles`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .history import MINUTE_MICROS
from .sequence import DEFAULT_BLOCK_ROWS, day_bucket, over_series
from .thresholds import returns_threshold_expr

#: A trade ends at a loss or a gain of this share, or after this many minutes.
STOP_LOSS, TAKE_PROFIT, HOLD_MINUTES = 0.05, 0.05, 60

_PRICES = ("open_time", "open", "low", "high", "close")


def with_next_candle(candles: DataFrame, block_rows: int | None = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``next``: start time and prices of the symbol's next candle, NULL after the last."""
    # Blocks know the rows before them, so the series runs backwards.
    return over_series(
        candles, "symbol", F.col("open_time").desc(), lambda w: {"next": F.lag(F.struct(*_PRICES)).over(w)},
        halo=1, bucket=-day_bucket("open_time"), block_rows=block_rows,
    )


def pump_buys(pumps: DataFrame) -> DataFrame:
    """A purchase at the open of the candle after each pump, if there is one and it has a price."""
    price = F.col("next.open")
    return pumps.filter((price > 0) & ~F.isnan(price)).select(
        "symbol", F.col("open_time").alias("pump_time"), F.col("next.open_time").alias("bought_at"), price.alias("buy_price")
    )


def sell(
    buys: DataFrame, candles: DataFrame,
    stop_loss: float = STOP_LOSS, take_profit: float = TAKE_PROFIT, minutes: int = HOLD_MINUTES,
) -> DataFrame:
    """Each purchase with its sale, as if it were the only one.

    From the bought candle on, the first candle sells that falls to the stop,
    reaches the target, or starts ``minutes`` or more after the purchase, in this
    order; without one, the symbol's last candle. ``candles`` have ``next``. That
    of the last candle within the time limit is the first one beyond it, however
    long the gap, so purchases meet no candles but those of their own time span.
    """
    span = minutes * MINUTE_MICROS
    placed = buys.withColumn("_bucket", F.floor(F.unix_micros("bought_at") / F.lit(span)))
    placed = placed.withColumn("_bucket", F.explode(F.array(F.col("_bucket"), F.col("_bucket") + 1)))
    stop, target = F.col("buy_price") * (1 - stop_loss), F.col("buy_price") * (1 + take_profit)

    def limit_met(low: Column, high: Column) -> Column:
        return F.when(low <= stop, "stop").when((high >= target) & ~F.isnan(high), "target")

    held = F.unix_micros("open_time") - F.unix_micros("bought_at")
    met = candles.withColumn("_bucket", F.floor(F.unix_micros("open_time") / F.lit(span))).join(
        placed, ["symbol", "_bucket"]
    ).filter((held >= 0) & (held < span))
    this = F.struct(*_PRICES)
    ends = met.groupBy("symbol", "pump_time", "bought_at", "buy_price").agg(
        F.min_by(this, F.when(limit_met(F.col("low"), F.col("high")).isNotNull(), F.col("open_time"))).alias("hit"),
        F.max_by(F.struct(this.alias("this"), "next"), "open_time").alias("last"),
    ).withColumn("found", F.coalesce("hit", "last.next")).withColumn("sold", F.coalesce("found", "last.this"))
    reason = F.coalesce(
        limit_met(F.col("found.low"), F.col("found.high")), F.when(F.col("found").isNotNull(), "time"), F.lit("end")
    )
    price = F.when(F.col("sell_reason") == "stop", stop).when(F.col("sell_reason") == "target", target).otherwise(F.col("sold.close"))
    return ends.withColumn("sell_reason", reason).select(
        "symbol", "pump_time", "bought_at", "buy_price", F.col("sold.open_time").alias("sold_at"),
        price.alias("sell_price"), "sell_reason", (price / F.col("buy_price") - 1).alias("profit"),
    )


def one_at_a_time(trades: DataFrame) -> DataFrame:
    """The trades of someone who ignores a symbol's pumps until the last purchase is sold.

    Trades that overlap, directly or through others, form a session. Only within
    a session does one trade depend on another, so only that is gathered.
    """
    length = F.concat(F.unix_micros("sold_at") - F.unix_micros("pump_time"), F.lit(" microseconds"))
    names = [name for name in trades.columns if name != "symbol"]
    order = ["pump_time", *(name for name in names if name != "pump_time")]
    sessions = trades.groupBy("symbol", F.session_window("pump_time", length)).agg(
        F.sort_array(F.collect_list(F.struct(*order))).alias("trades")
    )

    def take(state: Column, trade: Column) -> Column:
        free = state["sold_at"].isNull() | (trade["pump_time"] >= state["sold_at"])
        taken = F.struct(trade["sold_at"].alias("sold_at"), F.concat(state["taken"], F.array(trade)).alias("taken"))
        return F.when(free, taken).otherwise(state)

    start = F.struct(F.lit(None).cast("timestamp").alias("sold_at"), F.slice("trades", 1, 0).alias("taken"))
    taken = F.aggregate("trades", start, take, lambda state: state["taken"])
    return sessions.select("symbol", F.inline(taken)).select(trades.columns)


def settings_met(metrics: DataFrame, volume_limits: DataFrame, deviations: Sequence[float], taker_limits: Sequence[float]) -> DataFrame:
    """The candles that are pumps under the loosest settings, with how many settings of each limit they exceed.

    ``volume_limits`` has an ascending array ``volume_limits`` per symbol; the
    other two settings ascend as well. A candle that exceeds ``n`` of them exceeds the first ``n``.
    """
    limits = metrics.groupBy("symbol").agg(F.array(*map(returns_threshold_expr, deviations)).alias("return_limits"))

    def exceeded(name: str, limits: Column | str) -> Column:
        return F.size(F.filter(limits, lambda limit: F.col(name) > limit))

    return metrics.join(limits.join(volume_limits, "symbol"), "symbol").select(
        "symbol", "open_time", "close", exceeded("returns", "return_limits").alias("deviations_met"),
        exceeded("volume", "volume_limits").alias("percentiles_met"),
        exceeded("taker_ratio", F.array(*map(F.lit, taker_limits))).alias("takers_met"),
    ).filter("deviations_met > 0 and percentiles_met > 0 and takers_met > 0")


def compare_settings(
    pumps: DataFrame, deviations: Sequence[int], percentiles: Sequence[float], taker_limits: Sequence[float]
) -> DataFrame:
    """Pumps under each combination of settings, and what prices did after them.

    ``pumps`` come from :func:`settings_met` and have ``return_after``. They are
    added up once by what they exceed; each sum then counts for all looser settings.
    """
    met = ["deviations_met", "percentiles_met", "takers_met"]
    sums = pumps.groupBy(*met).agg(
        F.count(F.lit(1)).alias("pumps"), F.count("return_after").alias("known"), F.sum("return_after").alias("total"),
        F.count_if(F.col("return_after") < 0).alias("fell"),
    )
    for name in met:
        sums = sums.withColumn(name, F.explode(F.sequence(F.lit(1), name)))
    sums = sums.groupBy(*met).agg(*(F.sum(name).alias(name) for name in ("pumps", "known", "total", "fell")))
    settings = [
        (i, j, k, int(deviation), float(percentile), float(limit))
        for i, deviation in enumerate(deviations, 1) for j, percentile in enumerate(percentiles, 1)
        for k, limit in enumerate(taker_limits, 1)
    ]
    kinds = ", ".join(f"{name} int" for name in met) + ", deviations int, volume_percentile double, taker_limit double"
    return pumps.sparkSession.createDataFrame(settings, kinds).join(sums, met, "left").select(
        "deviations", "volume_percentile", "taker_limit", F.coalesce("pumps", F.lit(0)).cast("bigint").alias("pumps"),
        F.try_divide("total", "known").alias("mean_return_after"), F.coalesce("fell", F.lit(0)).cast("bigint").alias("fell_after"),
    )
