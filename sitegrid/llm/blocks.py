"""Deal the members of candidate groups to tasks that compare them block against block."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deal_blocks(members: DataFrame, group: str, item: str, block: int, weight: Column | None = None, most_weight: int = 1) -> DataFrame:
    """Rows ``item, part, crossed, cell``: any two items of a group meet in exactly one cell.

    Groups of up to ``block`` items share cells. A larger group (or one whose ``weight`` adds up
    to more than ``most_weight``) is split into parts with a cell for each pair of parts: where
    ``crossed``, only items of different ``part`` count as meeting. ``members`` has one row for
    each group and item and should be cheap to read several times.
    """
    heavy = F.sum(weight) / most_weight if weight is not None else F.lit(0.0)
    groups = members.groupBy(group).agg(F.ceil(F.greatest(F.count(F.lit(1)) / block, heavy)).cast("int").alias("parts"))
    cells = max(1, members.count() // block)
    part = F.pmod(F.xxhash64(item), F.col("parts")).cast("int")
    dealt = members.select(group, item).join(groups, group).withColumn("part", part)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    together = F.pmod(F.xxhash64(group), F.lit(cells))
    pair = F.xxhash64(group, F.least("part", "other"), F.greatest("part", "other"))
    # The cell of a part with itself is a cell of its own; crossed cells hold two parts.
    return dealt.select(item, "part", (F.col("part") != F.col("other")).alias("crossed"), F.when(F.col("parts") == 1, together).otherwise(pair).alias("cell"))
