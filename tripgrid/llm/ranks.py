"""Numbering the members of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SLICES = 4096


def rank_within(rows: DataFrame, group: list[str], order: list[str], seed: int = 0) -> DataFrame:
    """Add ``rank``: each row's place within its group, from 0, in a seeded random order.

    Groups are dealt into 4,096 slices by a hash of ``order``; rows are numbered within
    their slice, and the sizes of earlier slices are added. One group may hold most of
    the rows without landing in one task. Equal rows get the places between them.
    """
    dealt = rows.withColumn("slice", F.pmod(F.xxhash64(F.lit(seed), *order), F.lit(_SLICES)).cast("int"))
    sizes = dealt.groupBy(*group, "slice").agg(F.count("*").alias("members"))
    earlier = Window.partitionBy(*group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*[F.col(g).alias(f"_{g}") for g in group], F.col("slice").alias("_slice"), F.coalesce(F.sum("members").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy(*group, "slice").orderBy(F.xxhash64(F.lit(seed + 1), *order), *order))
    same = F.col("slice") == F.col("_slice")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"_{g}"))
    return dealt.withColumn("within", within).join(offsets, same).select(*rows.columns, (F.col("before") + F.col("within") - 1).alias("rank"))
