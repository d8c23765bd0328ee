"""Gapless row numbers within groups, where a group may hold any share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that a group's rows are counted in; each part is numbered in one task.
PARTS = 256


def with_position(rows: DataFrame, groups: list[str], by: Column, name: str, parts: int = PARTS) -> DataFrame:
    """Add ``name``: each row's number in its group, from 0 without gaps, in no set order.

    Rows of a group are spread over ``parts`` by the hash of ``by``, numbered
    there, and moved up by the rows of the parts before. ``rows`` is read
    twice, so it should be a stored table.
    """
    spread = rows.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(parts)).cast("int"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = spread.groupBy(*groups, "_part").agg(F.count(F.lit(1)).alias("_rows"))
    bases = counts.select(*groups, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_base"))
    in_part = Window.partitionBy(*groups, "_part").orderBy(by)
    return (
        spread.withColumn("_number", F.row_number().over(in_part) - 1)
        .join(bases, [*groups, "_part"])
        .withColumn(name, (F.col("_base") + F.col("_number")).cast("long"))
        .drop("_part", "_base", "_number")
    )
