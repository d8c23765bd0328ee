"""Per-symbol pump thresholds.

* ``returns_threshold``: mean return plus two sample standard deviations of
  the symbol's non-NULL returns (NULL with fewer than two).
* ``volume_threshold``: the 95th percentile of volume. ``percentile_approx``
  always returns an observed value and never interpolates. Its rank error is
  at most ``n / accuracy``. Its partial sketches merge after the shuffle, so
  a hot symbol is summarised in every input task and never gathered in one.
* :func:`volume_threshold_exact` gives the exact discrete percentile at
  rank ``ceil(0.95 n)``. It is used to check the approximation and for
  reproducible reports.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

# Fitting constants: two standard deviations, the 95th percentile, and the
# accuracy of the approximate percentile (Spark's default).
STDDEV_MULTIPLIER = 2.0
VOLUME_QUANTILE = 0.95
PERCENTILE_ACCURACY = 10_000


def returns_threshold_expr(multiplier: float = STDDEV_MULTIPLIER) -> Column:
    return F.avg("returns") + F.lit(multiplier) * F.stddev_samp("returns")


def volume_threshold_expr(
    quantile: float = VOLUME_QUANTILE, accuracy: int = PERCENTILE_ACCURACY
) -> Column:
    """Approximate percentile of volume with NaN last; the sketch itself can't rank NaN."""
    largest = F.lit(float("inf"))
    found = F.percentile_approx(F.nanvl(F.col("volume").cast("double"), largest), quantile, accuracy)
    return F.when(found == largest, F.lit(float("nan"))).otherwise(found)


def fit_thresholds(
    metrics: DataFrame,
    by=("symbol",),
    multiplier: float = STDDEV_MULTIPLIER,
    quantile: float = VOLUME_QUANTILE,
    accuracy: int = PERCENTILE_ACCURACY,
) -> DataFrame:
    """One row per group with ``returns_threshold`` and ``volume_threshold``.

    ``metrics`` needs ``returns`` (see :func:`core_metrics`) and ``volume``.
    """
    return metrics.groupBy(*by).agg(
        returns_threshold_expr(multiplier).alias("returns_threshold"),
        volume_threshold_expr(quantile, accuracy).cast("double").alias("volume_threshold"),
    )


# Refinement of the exact percentile: a band is ranked directly once it holds
# at most BAND_ROWS values; larger bands are split into BAND_BUCKETS
# equal-width buckets per round, for at most BAND_ROUNDS rounds.
BAND_ROWS = 1_000_000
BAND_BUCKETS = 1024
BAND_ROUNDS = 8


def volume_threshold_exact(
    candles: DataFrame,
    by=("symbol",),
    quantile: float = VOLUME_QUANTILE,
    accuracy: int = PERCENTILE_ACCURACY,
    band_rows: int = BAND_ROWS,
    buckets: int = BAND_BUCKETS,
    max_rounds: int = BAND_ROUNDS,
) -> DataFrame:
    """Exact value at rank ``ceil(quantile * n)`` of each group's non-NULL volumes.

    Volumes sort ascending with NaN last, and repeated values each take a
    rank. No group is ever sorted whole:

    1. an approximate percentile brackets the target rank, and exact counts
       confirm the bracket (a group whose bracket misses keeps its full range);
    2. while a group's band holds more than ``band_rows`` values, it is cut
       into ``buckets`` equal-width buckets, counted by a partial
       aggregation, and narrowed to the bucket holding the target rank;
    3. the distinct values of the final band are ranked.

    Each round is one pass over the volumes joined to the small table of
    per-group bounds. Groups without a non-NULL volume get NULL.
    """
    by = list(by)
    v = F.col("volume")
    vol = candles.where(v.isNotNull()).select(*by, "volume")
    numeric = vol.where(~F.isnan(v))
    margin = 3.0 / accuracy
    lo_q, hi_q = max(0.0, quantile - margin), min(1.0, quantile + margin)
    stats = vol.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(~F.isnan(v)).alias("_numeric"),
        F.percentile_approx(F.when(~F.isnan(v), v), [lo_q, hi_q], accuracy).alias("_br"),
    ).select(
        *by,
        F.ceil(F.col("_n").cast("decimal(20,0)") * F.lit(Decimal(str(quantile)))).cast("bigint").alias("_k"),
        "_numeric",
        F.col("_br")[0].alias("_lo"),
        F.col("_br")[1].alias("_hi"),
    )
    # The per-group table is small; storing it once keeps the steps below
    # from recomputing the aggregation, and tells whether any group is
    # large enough to need refining.
    ensure_checkpoint_dir(vol.sparkSession)
    stats = stats.checkpoint(eager=True)
    largest = stats.agg(F.max("_numeric")).first()[0] or 0
    # Ranks beyond the numeric values fall on NaN, which sorts last.
    nan_groups = stats.where(F.col("_k") > F.col("_numeric")).select(
        *by, F.lit(float("nan")).alias("volume_threshold")
    )
    stats = stats.where(F.col("_k") <= F.col("_numeric"))
    checked = (
        numeric.join(stats, by)
        .groupBy(*by)
        .agg(
            F.count_if(v < F.col("_lo")).alias("_below"),
            F.count_if(v <= F.col("_hi")).alias("_upto"),
        )
    )
    valid = (F.col("_below") < F.col("_k")) & (F.col("_upto") >= F.col("_k"))
    bounds = stats.join(checked, by).select(
        *by,
        "_k",
        F.when(valid, F.col("_lo")).alias("_lo"),
        F.when(valid, F.col("_hi")).alias("_hi"),
        F.when(valid, F.col("_below")).otherwise(F.lit(0)).alias("_below"),
    )
    if largest > band_rows:
        bounds = _refine_bands(numeric, bounds, by, band_rows, buckets, max_rounds)
    in_band = (F.col("_lo").isNull() | (v >= F.col("_lo"))) & (F.col("_hi").isNull() | (v <= F.col("_hi")))
    band = (
        numeric.join(bounds, by)
        .where(in_band)
        .groupBy(*by, "volume")
        .agg(F.count(F.lit(1)).alias("_c"), F.first("_k").alias("_k"), F.first("_below").alias("_below"))
    )
    running = Window.partitionBy(*by).orderBy("volume").rowsBetween(Window.unboundedPreceding, 0)
    exact = (
        band.withColumn("_cum", F.col("_below") + F.sum("_c").over(running))
        .where(F.col("_cum") >= F.col("_k"))
        .groupBy(*by)
        .agg(F.min("volume").alias("volume_threshold"))
        .unionByName(nan_groups)
    )
    groups = candles.select(*by).distinct()
    return groups.join(exact, by, "left")


def _refine_bands(numeric: DataFrame, bounds: DataFrame, by, band_rows, buckets, max_rounds) -> DataFrame:
    """Narrow each group's band until it holds at most ``band_rows`` values.

    ``bounds`` has ``_k`` (target rank), ``_lo``/``_hi`` (band, NULL for
    open) and ``_below`` (values below the band). A band is cut into
    equal-width buckets; the bucket holding the target rank becomes the
    new band, shrunk to the least and greatest value in it. Bucket numbers
    grow with the value, so no other bucket's values fall inside.
    """
    v = F.col("volume")
    spark = numeric.sparkSession
    ensure_checkpoint_dir(spark)
    for _ in range(max_rounds):
        # The bounds table is small; checkpointing it keeps each round from
        # recomputing the rounds before it.
        bounds = bounds.checkpoint(eager=True)
        in_band = (F.col("_lo").isNull() | (v >= F.col("_lo"))) & (F.col("_hi").isNull() | (v <= F.col("_hi")))
        banded = numeric.join(bounds, by).where(in_band)
        sizes = banded.groupBy(*by).agg(
            F.count(F.lit(1)).alias("_m"), F.min(v).alias("_min"), F.max(v).alias("_max")
        )
        wide = sizes.where((F.col("_m") > band_rows) & (F.col("_max") > F.col("_min")))
        if wide.isEmpty():
            return bounds
        width = (F.col("_max") - F.col("_min")) / F.lit(buckets)
        bucket = F.least(
            F.floor((v - F.col("_min")) / width).cast("bigint"), F.lit(buckets - 1)
        )
        counts = (
            banded.join(wide.select(*by, "_min", "_max"), by)
            .withColumn("_b", bucket)
            .groupBy(*by, "_b")
            .agg(F.count(F.lit(1)).alias("_c"), F.min(v).alias("_bmin"), F.max(v).alias("_bmax"))
        )
        before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        chosen = (
            counts.join(bounds.select(*by, "_k", "_below"), by)
            .withColumn("_prior", F.col("_below") + F.coalesce(F.sum("_c").over(before), F.lit(0)))
            .where((F.col("_prior") < F.col("_k")) & (F.col("_prior") + F.col("_c") >= F.col("_k")))
            .select(*by, "_k", F.col("_bmin").alias("_lo"), F.col("_bmax").alias("_hi"), F.col("_prior").alias("_below"))
        )
        kept = bounds.join(chosen.select(*by), by, "left_anti")
        bounds = kept.unionByName(chosen)
    return bounds
