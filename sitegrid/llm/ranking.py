"""Number all rows of a table in one order, spread over tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.sizing import work_folder

_ROW_BITS = 33  # monotonically_increasing_id() puts the partition above these bits


def number_all(rows: DataFrame, order: list[Column], out_col: str) -> DataFrame:
    """Add ``out_col``, the place (1, 2, 3 and so on) of each row in ``order``.

    Rows are cut into ranges and numbered inside each; only the size of every range is brought
    together. The ranges are checkpointed, so numbers stay the same when an executor is lost.
    """
    work_folder(rows.sparkSession, "ranking")  # ensures a reliable checkpoint folder
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftrightunsigned("_row", _ROW_BITS)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # One row for each partition, whatever the table's size.
    placed = ranged.join(F.broadcast(starts), part == F.col("_part"))
    inside = F.col("_row") - F.shiftleft("_part", _ROW_BITS)
    return placed.withColumn(out_col, inside + F.col("_before") + 1).drop("_row", "_part", "_before")
