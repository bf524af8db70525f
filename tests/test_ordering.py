"""Distributed row numbering equals a window row_number, whatever the partitioning."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from sitegrid.plans.ordering import number_rows, running_sum


def test_number_rows_matches_window(spark):
    rng = random.Random(7)
    # a hot key holding most rows, plus many small keys (made-up values)
    rows = [("hot" if rng.random() < 0.6 else f"k{rng.randrange(40)}", rng.randrange(1000), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v int, id int")
    w = Window.partitionBy("k").orderBy("v", "id")
    want = {(r.k, r.id): r.rn for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    for parts in (1, 3, 7):
        for window_rows in (0, 10_000):  # 0 forces the range-partitioned path
            got = number_rows(df.repartition(parts), ["k"], ["v", "id"], num_partitions=parts + 2,
                              max_window_rows=window_rows)
            assert {(r.k, r.id): r.row_no for r in got.collect()} == want


def test_running_sum_matches_window(spark):
    rng = random.Random(11)
    # made-up rows: a hot key and small keys, values 0/1 like session starts
    rows = [("hot" if rng.random() < 0.6 else f"k{rng.randrange(30)}", rng.randrange(500), i, rng.randrange(2))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, v int, id int, x int")
    w = Window.partitionBy("k").orderBy("v", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = {(r.k, r.id): r.s for r in df.withColumn("s", F.sum("x").over(w)).collect()}
    for window_rows in (0, 10_000):
        got = running_sum(df.repartition(5), ["k"], ["v", "id"], "x", "s", num_partitions=6, max_window_rows=window_rows)
        assert {(r.k, r.id): r.s for r in got.collect()} == want


def test_null_keys_are_numbered_by_ranges_as_by_window(spark):
    rows = [(None, i) for i in range(5)] + [("a", i) for i in range(4)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(3)
    for limit in (0, 100):
        numbered = number_rows(df, ["k"], ["v"], max_window_rows=limit).collect()
        assert sorted((r["k"] or "", r["v"], r["row_no"]) for r in numbered) == sorted((k or "", v, v + 1) for k, v in rows)
        summed = running_sum(df, ["k"], ["v"], "v", "total", max_window_rows=limit).collect()
        assert sorted((r["k"] or "", r["v"], r["total"]) for r in summed) == sorted((k or "", v, v * (v + 1) // 2) for k, v in rows)
