"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens to the power of an exponent
between 0 (all sources alike) and 1 (as they are). The exponent is found by
bisection: the flattest mixture within a repetition limit, or the one whose
entropy meets a target. Small sources are repeated, and no row is lost.

The mixture is an order of blocks. In every block each source has its weight's
share of the tokens, and the rows of a block are permuted. Each further pass
over a source starts elsewhere, so a repeated row comes back in other company.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import stage

#: Parts of a source's permutation whose tokens are counted; places within a part are interpolated.
PARTS = 256
#: Halvings of the exponent's range.
BISECTIONS = 50
#: The largest exponent tried for a target entropy below that of the sources.
STEEPEST = 64.0
#: Difference from a target entropy, in nats, that counts as met.
ENTROPY_ERROR = 1e-6

_HASH_RANGE = float(2**62)


def _position(row_id: str) -> Column:
    """A row's place in the permutation of its source, from 0 to 1."""
    return F.shiftrightunsigned(F.xxhash64(row_id), 2) / F.lit(_HASH_RANGE)


def _exponent(shares: Column, max_repeats: float | None, target_entropy: float | None) -> Column:
    """The smallest exponent that keeps the mixture within its limit."""
    steepest = 1.0 if max_repeats is not None else STEEPEST
    start = F.struct(F.lit(0.0).alias("low"), F.lit(steepest).alias("high"))
    if max_repeats is not None:
        # With the most over-represented source read once, a source of share p is read (p / largest)^(a - 1) times.
        def too_flat(a: Column) -> Column:
            return F.pow(F.array_min(shares) / F.array_max(shares), a - 1.0) > F.lit(float(max_repeats))
    else:
        def entropy(a: Column) -> Column:
            # Shares of the largest, so that no power of all of them is zero; a power of zero adds nothing.
            powers = F.transform(shares, lambda p: F.pow(p / F.array_max(shares), a))
            total = F.aggregate(powers, F.lit(0.0), lambda s, p: s + p)
            return F.log(total) - F.aggregate(
                powers, F.lit(0.0), lambda s, p: s + F.when(p > 0, p * F.log(p)).otherwise(0.0)
            ) / total

        def too_flat(a: Column) -> Column:
            return entropy(a) > F.lit(float(target_entropy))

    def halve(range_: Column, _: Column) -> Column:
        middle = (range_["low"] + range_["high"]) / 2
        return F.when(too_flat(middle), F.struct(middle.alias("low"), range_["high"].alias("high"))).otherwise(
            F.struct(range_["low"].alias("low"), middle.alias("high"))
        )

    steps = F.sequence(F.lit(1), F.lit(BISECTIONS))
    found = F.aggregate(steps, start, halve, lambda range_: range_["high"])
    found = F.when(too_flat(F.lit(0.0)), found).otherwise(F.lit(0.0))
    if target_entropy is None:
        return found
    missed = F.abs(entropy(found) - F.lit(float(target_entropy))) > ENTROPY_ERROR
    message = f"no exponent gives these sources an entropy of {target_entropy}"
    return F.when(missed, F.raise_error(F.lit(message)).cast("double")).otherwise(found)


def source_weights(
    tokens: DataFrame, max_repeats: float | None = 2.0, target_entropy: float | None = None
) -> DataFrame:
    """Weights of sources from their token counts (``source``, ``tokens``).

    Adds ``share`` and ``weight`` (each sums to 1) and ``repeats``: how often a
    source is read when the one it reads least is read once. Give one limit:
    the most ``repeats`` of any source, or the entropy of the weights in nats.
    There is one row per source, and the limit is met over all of them at once.
    An entropy that no exponent leads to is an error: more than equal weights
    have, or less than the largest sources leave.
    """
    if (max_repeats is None) == (target_entropy is None):
        raise ValueError("give either max_repeats or target_entropy")
    total = F.aggregate("all", F.lit(0.0), lambda s, x: s + x["tokens"])
    together = tokens.agg(F.collect_list(F.struct("source", "tokens")).alias("all"))
    shares = together.select("all", F.transform("all", lambda x: x["tokens"] / total).alias("shares"))
    powers = shares.select("all", "shares", _exponent(F.col("shares"), max_repeats, target_entropy).alias("exponent"))
    sums = powers.withColumn(
        "sum", F.aggregate("shares", F.lit(0.0), lambda s, p: s + F.pow(p, F.col("exponent")))
    ).withColumn("least_read", F.when(F.col("exponent") > 1, F.array_min("shares")).otherwise(F.array_max("shares")))
    each = sums.select("exponent", "sum", "least_read", F.explode(F.arrays_zip("all", "shares")).alias("x"))
    return each.select(
        F.col("x.all.source").alias("source"), F.col("x.all.tokens").alias("tokens"), F.col("x.shares").alias("share"),
        (F.pow("x.shares", "exponent") / F.col("sum")).alias("weight"),
        F.pow(F.col("x.shares") / F.col("least_read"), F.col("exponent") - 1.0).alias("repeats"),
    )


def mix_sources(
    docs: DataFrame, n_blocks: int = 64, max_repeats: float | None = 2.0, target_entropy: float | None = None,
    text: str = "text", source: str = "source", row_id: str = "doc_id",
) -> DataFrame:
    """All rows of ``docs``, repeated and ordered so that every block has the target mixture.

    Adds ``mix_pass`` (0 for a row's first appearance), ``mix_block`` and
    ``mix_order``: sorting by block and order gives the mixture. The budget is
    the least that reads every row once. A source with a null name is a source
    of its own. Tokens are words between white space, one at least, so empty
    and null texts count too. The last, partial pass over a source takes rows
    up to its budget of tokens. Rows with equal ``row_id`` move together.
    """
    docs = docs.drop("mix_pass", "mix_block", "mix_order")
    tokens = F.greatest(F.lit(1), F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")))
    part = F.floor(_position(row_id) * PARTS).cast("int")
    # A part of a source is a range of its permutation, so every source is counted in parts, however large it is.
    parts = stage(
        docs.groupBy(F.col(source).alias("source"), part.alias("part")).agg(F.sum(tokens).alias("tokens")), "mix-parts"
    )
    per_source = parts.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    weights = source_weights(per_source, max_repeats, target_entropy)
    curves = parts.groupBy(F.col("source").alias("curve_source")).agg(
        F.map_from_entries(F.collect_list(F.struct("part", "tokens"))).alias("parts")
    )
    # Tokens before each part, as shares of the source.
    plan = weights.join(curves, weights["source"].eqNullSafe(curves["curve_source"])).select(
        F.col("source").alias("_mix_source"), F.col("repeats").alias("_mix_repeats"),
        F.transform(
            F.sequence(F.lit(0), F.lit(PARTS)),
            lambda p: F.aggregate(
                F.map_entries("parts"), F.lit(0.0),
                lambda s, e: s + F.when(e["key"] < p, e["value"]).otherwise(0),
            ) / F.col("tokens"),
        ).alias("_mix_before"),
    )
    # Stored, so that Spark knows how small the plan is before it chooses the join.
    plan = stage(plan, "mix-plan")
    passes = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil("_mix_repeats").cast("int") - 1))
    placed = (
        docs.join(plan, docs[source].eqNullSafe(plan["_mix_source"]))
        .withColumn("mix_pass", F.explode(passes))
        .withColumn("_mix_at", _position(row_id) * PARTS)
    )
    part = F.floor("_mix_at").cast("int")
    low, high = F.get("_mix_before", part), F.get("_mix_before", part + 1)
    share = low + (high - low) * (F.col("_mix_at") - part)
    # A step by the golden ratio gives each pass a start far from those before.
    turned = F.pmod(share + F.col("mix_pass") * F.lit(0.6180339887498949), F.lit(1.0))
    return (
        placed.withColumn("_mix_stream", (F.col("mix_pass") + turned) / F.col("_mix_repeats"))
        .filter((F.col("mix_pass") == 0) | (F.col("_mix_stream") < 1.0))
        .withColumn("mix_block", F.least(F.lit(n_blocks - 1), F.floor(F.col("_mix_stream") * n_blocks)).cast("int"))
        .withColumn("mix_order", F.xxhash64(F.col(row_id), "mix_pass", "mix_block"))
        .drop("_mix_source", "_mix_repeats", "_mix_before", "_mix_at", "_mix_stream")
    )
