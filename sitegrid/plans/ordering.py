"""Numbering rows in a total order within a key, without sending a key's rows to one task.

A window ``row_number() OVER (PARTITION BY site ORDER BY ...)`` puts every row of a site in
one task; one site can hold a large share of all rows. So the largest key is measured
first: when every key is proven small the window is used, otherwise rows are
range-partitioned on (key, order), numbered inside each range, and each range is shifted
by the number of rows of the same key in earlier ranges. Only a small per-(range, key)
count table is combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small, work_folder

# monotonically_increasing_id() puts the partition index above the low 33 bits.
_ROW_BITS = 33
# Keys with at most this many rows are numbered by a plain window in one task each.
DEFAULT_WINDOW_ROWS = 1_000_000


def number_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    out_col: str = "row_no",
    num_partitions: int | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    max_window_rows: int = DEFAULT_WINDOW_ROWS,
) -> DataFrame:
    """Add ``out_col``: 1-based position of each row within its key, by ``order_cols``.

    ``key_cols + order_cols`` must identify a row, so the numbering is the same however the
    input is partitioned. The ranged copy is checkpointed to the shared checkpoint folder, so
    the range bounds (sampled once) and row ids stay fixed even if executors are lost.
    """
    largest = df.groupBy(*key_cols).count().agg(F.max("count")).first()[0] or 0
    if largest <= max_window_rows:
        w = Window.partitionBy(*key_cols).orderBy(*order_cols)
        return df.withColumn(out_col, F.row_number().over(w))
    return _number_rows_by_range(df, key_cols, order_cols, out_col, num_partitions, max_broadcast_rows)


def _number_rows_by_range(df, key_cols, order_cols, out_col, num_partitions, max_broadcast_rows) -> DataFrame:
    spark = df.sparkSession
    work_folder(spark, "numbering")  # ensures a reliable checkpoint folder exists
    keys = list(key_cols) + list(order_cols)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_range", F.shiftrightunsigned(F.col("_rid"), _ROW_BITS))
        .checkpoint(eager=True)
    )
    per_range = ranged.groupBy("_range", *key_cols).agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*key_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "_range", *key_cols, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = _join_offsets(ranged, offsets, key_cols, max_broadcast_rows)
    return numbered.withColumn(
        out_col, (F.col("_rid") - F.col("_first") + F.col("_offset") + 1).cast("int")
    ).drop("_rid", "_range", "_first", "_offset")


def _join_offsets(rows: DataFrame, offsets: DataFrame, key_cols: Sequence[str], max_broadcast_rows: int) -> DataFrame:
    """Attach each range's offset for its keys; NULL keys are keys like any other."""
    offsets = offsets.withColumnsRenamed({c: f"_of_{c}" for c in ["_range", *key_cols]})
    same = rows["_range"] == offsets["_of__range"]
    for key in key_cols:
        same = same & rows[key].eqNullSafe(offsets[f"_of_{key}"])
    return rows.join(broadcast_if_small(offsets, max_broadcast_rows), same).drop("_of__range", *[f"_of_{c}" for c in key_cols])


def running_sum(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    out_col: str,
    num_partitions: int | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    max_window_rows: int = DEFAULT_WINDOW_ROWS,
) -> DataFrame:
    """Add ``out_col``: running sum of ``value_col`` within each key, in ``order_cols`` order.

    As ``number_rows``: a plain window when every key is proven small; otherwise sums are
    taken inside key ranges (each range bounded in size) and shifted by the totals of the
    same key in earlier ranges. ``key_cols + order_cols`` must identify a row.
    """
    largest = df.groupBy(*key_cols).count().agg(F.max("count")).first()[0] or 0
    if largest <= max_window_rows:
        w = Window.partitionBy(*key_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumn(out_col, F.sum(value_col).over(w))
    spark = df.sparkSession
    work_folder(spark, "running-sums")
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *key_cols, *order_cols)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local_w = Window.partitionBy("_range", *key_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum(value_col).over(local_w))
    totals = ranged.groupBy("_range", *key_cols).agg(F.sum(value_col).alias("_total"))
    before = Window.partitionBy(*key_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", *key_cols, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    return (
        _join_offsets(local, offsets, key_cols, max_broadcast_rows)
        .withColumn(out_col, F.col("_local") + F.col("_offset"))
        .drop("_range", "_local", "_offset")
    )
