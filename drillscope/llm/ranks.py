"""Positions within groups, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts of a group that are numbered apart.
PARTS = 1024


def with_rank(df: DataFrame, group: str, keys: list[str], rank: str = "rank") -> DataFrame:
    """Number the rows of each group from 0 without a gap, in an order fixed by ``keys``.

    A group is dealt into ``PARTS`` parts by those. Each part is numbered by itself, after
    the rows of the parts before it, so that no task needs a whole group. Rows with equal keys
    share a part and are numbered in any order.
    """
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*keys), F.lit(PARTS)).cast("int"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (dealt.groupBy(group, "_part").agg(F.count("*").alias("_rows"))
             .select(group, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    own = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*keys))
    return dealt.join(parts, [group, "_part"]).withColumn(rank, F.col("_before") + own - 1).drop("_part", "_before")
