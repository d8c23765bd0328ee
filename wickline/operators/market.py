"""Longer candles, what follows a pump, and how symbols move together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .detection import TAKER_AGGRESSION
from .history import MINUTE_MICROS
from .thresholds import fit_thresholds

DAY_MINUTES = 1440
#: Minutes after a pump for which its price is followed.
HORIZONS = (5, 15, 60)


def resample_candles(candles: DataFrame, minutes: int = 60) -> DataFrame:
    """Candles of ``minutes`` each, which must divide a day; intervals start at UTC midnight.

    Open and close come from the earliest and latest candle of an interval.
    Missing minutes are not filled, and an interval without candles has no row.
    """
    if minutes < 1 or DAY_MINUTES % minutes:
        raise ValueError(f"{minutes} minutes do not divide a day")
    micros = F.unix_micros("open_time")
    start = F.timestamp_micros(micros - F.pmod(micros, F.lit(minutes * MINUTE_MICROS)))
    sums = ("volume", "quote_volume", "trade_count", "taker_buy_volume", "taker_buy_quote")
    return candles.groupBy("symbol", start.alias("interval_start")).agg(
        F.min_by("open", "open_time").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "open_time").alias("close"), *[F.sum(name).alias(name) for name in sums],
        F.count(F.lit(1)).alias("candles"),
    ).withColumnRenamed("interval_start", "open_time")


def threshold_drift(metrics: DataFrame) -> DataFrame:
    """Both thresholds of each symbol and month, and their change from the calendar month before.

    The change is NULL where the month before has no candles.
    """
    months = fit_thresholds(metrics.withColumn("month_start", F.trunc("open_time", "month")), ("symbol", "month_start"))
    series = Window.partitionBy("symbol").orderBy("month_start")
    follows = F.lag("month_start").over(series) == F.add_months("month_start", -1)

    def change(name: str) -> Column:
        return F.when(follows, F.col(name) - F.lag(name).over(series)).alias(f"{name}_change")

    return months.select("*", change("returns_threshold"), change("volume_threshold"))


def follow_pumps(pumps: DataFrame, candles: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """For each pump and horizon in minutes: the later candles, the return and the lowest price after it.

    Pumps meet candles by symbol and span of time, so a long series is never
    gathered in one task. A pump also meets its own candle, which keeps pumps
    that nothing follows.
    """
    span = max(horizons) * MINUTE_MICROS
    bucket = F.floor(F.unix_micros("open_time") / F.lit(span))
    placed = pumps.select(
        "symbol", F.col("open_time").alias("pump_time"), F.col("close").alias("pump_close"),
        F.explode(F.array(bucket, bucket + 1)).alias("bucket"),
    )
    later = F.unix_micros("open_time") - F.unix_micros("pump_time")
    met = candles.select("symbol", "open_time", "low", "close", bucket.alias("bucket")).join(
        placed, ["symbol", "bucket"]
    ).withColumn("later", later).filter(F.col("later").between(0, span))
    measures = []
    for minutes in horizons:
        within = (F.col("later") > 0) & (F.col("later") <= minutes * MINUTE_MICROS)
        measures.append(F.struct(
            F.lit(minutes).alias("horizon_minutes"), F.count_if(within).alias("candles"),
            F.max_by("close", F.when(within, F.col("later"))).alias("last"),
            F.min(F.when(within, F.col("low"))).alias("lowest"),
        ))
    each = met.groupBy("symbol", "pump_time", "pump_close").agg(F.array(*measures).alias("measures"))

    def change(price: str) -> Column:
        return F.try_divide(F.col(price) - F.col("pump_close"), F.col("pump_close"))

    return each.select("symbol", "pump_time", "pump_close", F.inline("measures")).select(
        "symbol", F.col("pump_time").alias("open_time"), "horizon_minutes", "candles",
        change("last").alias("return_after"), change("lowest").alias("lowest_after"),
    )


def comovement(metrics: DataFrame) -> DataFrame:
    """How closely each symbol's returns follow the mean return of all others in the same minute.

    ``metrics`` has one candle per symbol and minute. ``correlation`` is NULL
    if either side never changes, ``beta`` if the market side doesn't. Returns
    are added as decimals of 18 places: taking a symbol's own return off the
    minute's sum then leaves no rounding error that could pass for a change.
    """
    own = F.col("returns").try_cast("decimal(28, 18)")
    returns = metrics.select("symbol", "open_time", "returns", own.alias("own")).filter("own is not null")
    minutes = returns.groupBy("open_time").agg(F.sum("own").alias("total"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    # The mean is rounded once, as a decimal, so equal means of different numbers of symbols stay equal.
    market = ((F.col("total") - F.col("own")) / (F.col("n") - 1).cast("decimal(10, 0)")).cast("double")
    both = returns.join(minutes, "open_time").select("symbol", "returns", market.alias("market"))
    moves = F.min("market") < F.max("market")
    together = F.covar_pop("returns", "market")
    correlation = F.try_divide(together, F.stddev_pop("returns") * F.stddev_pop("market"))
    return both.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("minutes"),
        F.when(
            moves & (F.min("returns") < F.max("returns")), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))
        ).alias("correlation"),
        F.when(moves, F.try_divide(together, F.var_pop("market"))).alias("beta"),
    )


def open_and_closed(snapshots: DataFrame, limits: DataFrame) -> DataFrame:
    """Each minute's last snapshot while it was running against the last one after its end.

    ``snapshots`` are polled candles with ``fetched_at`` and ``response_id``,
    ``limits`` the two thresholds per symbol. Minutes with one kind of snapshot only
    are left out. ``volume_share`` is the part of the final volume that the running
    candle had. The two pump flags are NULL for symbols without thresholds.
    """
    running = F.unix_micros("fetched_at") < F.unix_micros("open_time") + MINUTE_MICROS
    candle = F.struct("response_id", "fetched_at", "open", "close", "volume", "taker_buy_volume")
    latest = F.struct("fetched_at", "response_id")
    both = snapshots.groupBy("symbol", "open_time").agg(
        F.max_by(candle, F.when(running, latest)).alias("running"), F.max_by(candle, F.when(~running, latest)).alias("closed")
    ).where("running is not null and closed is not null")
    limits = limits.select("symbol", "returns_threshold", "volume_threshold", F.lit(True).alias("known"))

    def pump(kind: str) -> Column:
        volume, opened = F.col(f"{kind}.volume"), F.col(f"{kind}.open")
        flag = (
            (volume > F.col("volume_threshold"))
            & (F.try_divide(F.col(f"{kind}.close") - opened, opened) > F.col("returns_threshold"))
            & (F.try_divide(F.col(f"{kind}.taker_buy_volume"), volume) > TAKER_AGGRESSION)
        )
        return F.when(F.col("known"), F.coalesce(flag, F.lit(False)))

    return both.join(limits, "symbol", "left").select(
        "symbol", "open_time", F.col("running.response_id").alias("open_response_id"),
        F.col("closed.response_id").alias("closed_response_id"),
        ((F.unix_micros("running.fetched_at") - F.unix_micros("open_time")) / F.lit(1_000_000)).alias("seconds_open"),
        F.try_divide("running.volume", "closed.volume").alias("volume_share"),
        pump("running").alias("pump_open"), pump("closed").alias("pump_closed"),
    )
