"""Shards of near-equal size from groups of rows that stay together.

Groups go in by decreasing size, each to the shard with the least room that
still takes it. Groups of one size class are alike, so the plan is made from
the number of groups in each class, whatever the number of rows.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import stage
from .numbering import with_position

#: Sizes of one class differ by less than one part in so many.
CLASS_STEPS = 1024
#: Parts that a group too large for a shard is split into.
SPLIT_PARTS = 256


@dataclass
class _Node:
    key: tuple[int, int]
    rank: float
    left: _Node | None = None
    right: _Node | None = None


def _split(node: _Node | None, key: tuple[int, int]) -> tuple[_Node | None, _Node | None]:
    """The parts of a tree below ``key`` and from it on."""
    if node is None:
        return None, None
    if node.key < key:
        low, node_right = _split(node.right, key)
        node.right = low
        return node, node_right
    node_left, high = _split(node.left, key)
    node.left = high
    return node_left, node


def _merge(low: _Node | None, high: _Node | None) -> _Node | None:
    if low is None or high is None:
        return low or high
    if low.rank < high.rank:
        low.right = _merge(low.right, high)
        return low
    high.left = _merge(low, high.left)
    return high


class RoomTree:
    """Shards ordered by the room they have left, in a balanced tree."""

    def __init__(self, seed: int = 0):
        self._root: _Node | None = None
        self._random = random.Random(seed)

    def add(self, room: int, shard: int) -> None:
        low, high = _split(self._root, (room, shard))
        self._root = _merge(_merge(low, _Node((room, shard), self._random.random())), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room of at least ``size``, as (room, shard)."""
        found, node = None, self._root
        while node:
            if node.key >= (size, -1):
                found, node = node.key, node.left
            else:
                node = node.right
        if found:
            low, rest = _split(self._root, found)
            _, high = _split(rest, (found[0], found[1] + 1))
            self._root = _merge(low, high)
        return found


def plan_shards(classes: list[tuple[int, int]], capacity: int) -> list[list[tuple[int, int]]]:
    """Best-fit decreasing over ``(size, count)`` classes in falling order of size.

    Returns for each class its runs ``(shard, count)``. As many groups of a
    class as fit go to the tightest shard at once; one by one they would all go
    there too. A new shard is opened where no open one has room.
    """
    tree, shards, plan = RoomTree(), 0, []
    for size, count in classes:
        runs = []
        while count:
            room, shard = tree.take_tightest(size) or (max(capacity, size), shards)
            shards = max(shards, shard + 1)
            placed = min(count, room // size) if size else count
            runs.append((shard, placed))
            count -= placed
            if room > placed * size:
                tree.add(room - placed * size, shard)
        plan.append(runs)
    return plan


def plan_even_shards(classes: list[tuple[int, int]], n_shards: int) -> list[list[tuple[int, int]]]:
    """The plan of the smallest capacity, to one part in a million, that needs at most ``n_shards``."""
    total = sum(size * count for size, count in classes)

    def fits(capacity: int) -> list | None:
        plan = plan_shards(classes, capacity)
        return plan if all(shard < n_shards for runs in plan for shard, _ in runs) else None

    low = max(-(-total // n_shards), classes[0][0]) if classes else 1
    if (plan := fits(low)) is not None:
        return plan
    high = low
    while (best := fits(high)) is None:
        high += max(1, high // 64)
    while high - low > max(1, low // 1_000_000):
        middle = (low + high) // 2
        if (plan := fits(middle)) is not None:
            best, high = plan, middle
        else:
            low = middle
    return best


def _size_class(size: Column) -> Column:
    """The size, rounded up so that at most ``CLASS_STEPS`` classes lie between it and its double."""
    step = F.greatest(F.lit(0), F.floor(F.log2(F.greatest(size, F.lit(1)) / F.lit(CLASS_STEPS)))).cast("int")
    width = F.pow(F.lit(2.0), step).cast("long")
    return (F.ceil(size / width) * width).cast("long")


def assign_shards(rows: DataFrame, n_shards: int = 40, split_large: bool = True) -> DataFrame:
    """Give every row a ``shard`` from 0 to ``n_shards - 1`` and a ``slot`` there, gapless from 0.

    ``rows`` has a ``size`` (a positive number of bytes) and a ``group``: rows
    of one group come into one shard, and shards get near-equal bytes. A group
    larger than an even share would make its shard larger than the others, so with
    ``split_large`` such a group is split, and no other. Without it none ever is.
    ``rows`` also needs ``row_id``, by which slots are dealt; equal ids are fine.
    An empty table gives an empty result. Columns ``shard`` and ``slot`` that are
    there are replaced.
    """
    spark = rows.sparkSession
    rows = stage(rows.drop("shard", "slot"), "shard-rows")
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    share = -(-total // n_shards)
    # Fewer than n_shards groups can be larger than an even share.
    large = groups.filter((F.col("bytes") > share) & F.lit(split_large)).select("group").collect()
    large = [row["group"] for row in large]
    split = F.pmod(F.xxhash64("row_id", "size"), F.lit(SPLIT_PARTS)).cast("int")
    part = F.when(F.col("group").isin(large), split).otherwise(-1) if large else F.lit(-1)
    units = rows.withColumn("_unit", part).groupBy("group", "_unit").agg(_size_class(F.sum("size")).alias("class"))
    units = stage(units, "shard-units")
    # The number of classes depends on the range of sizes, not on the number of rows.
    classes = [(r["class"], r["count"]) for r in units.groupBy("class").count().orderBy(F.desc("class")).collect()]
    runs = []
    for (size, _), found in zip(classes, plan_even_shards(classes, n_shards)):
        first = 0
        for shard, count in found:
            runs.append((size, first, first + count, shard))
            first += count
    plan = spark.createDataFrame(runs, "class long, first long, after long, shard int")
    ranked = with_position(units, ["class"], F.struct("group", "_unit"), "rank")
    placed = ranked.join(
        F.broadcast(plan),
        (ranked["class"] == plan["class"]) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("after")),
    ).select("group", "_unit", "shard")
    sharded = rows.withColumn("_unit", part).join(placed, ["group", "_unit"]).drop("_unit")
    return with_position(stage(sharded, "sharded-rows"), ["shard"], F.col("row_id"), "slot")
