"""As-of join: for each row the next event of its key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .sizing import work_folder


def next_event(requests: DataFrame, events: DataFrame, key: str, order: str, out_col: str) -> DataFrame:
    """Add ``out_col`` to ``requests``: the lowest ``order`` among the key's ``events`` above the row's own.

    It is NULL where no event follows. Both tables are cut into ranges of (key, order), so a key that
    holds a large share of all rows is searched by many tasks. A request at the end of a range takes the first
    event of the key's later ranges; only keys that reach over a border, two for each range at most, need that.
    """
    work_folder(requests.sparkSession, "as-of")  # ensures a reliable checkpoint folder
    asked = requests.select(key, order, F.struct(*requests.columns).alias("_request"))
    both = asked.unionByName(events.where(F.col(key).isNotNull()).select(key, order), allowMissingColumns=True)
    ranged = both.repartitionByRange(key, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    is_event = F.col("_request").isNull()

    # From the highest order down; at the same order requests come first, since an event must be above.
    downwards = Window.partitionBy("_range", key).orderBy(F.col(order).desc(), is_event).rowsBetween(Window.unboundedPreceding, 0)
    inside = ranged.withColumn("_next", F.last(F.when(is_event, F.col(order)), ignorenulls=True).over(downwards)).where(~is_event)

    ends = ranged.groupBy("_range").agg(F.array(F.min(key), F.max(key)).alias("_ends"))
    bordering = ends.select(F.explode("_ends").alias(key)).distinct()
    later = Window.partitionBy(key).orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    first = ranged.where(is_event).join(F.broadcast(bordering), key, "left_semi").groupBy(key, "_range").agg(F.min(order).alias("_first"))
    every = ranged.join(F.broadcast(bordering), key, "left_semi").select(key, "_range").distinct().join(first, [key, "_range"], "left")
    carried = every.withColumn("_later", F.last("_first", ignorenulls=True).over(later)).select(key, "_range", "_later")
    found = inside.join(F.broadcast(carried), [key, "_range"], "left")
    return found.select("_request.*", F.coalesce("_next", "_later").alias(out_col))
