"""Approximate load-time percentiles land within 1 % of the exact rank."""

import math
import os

from pyspark.sql import functions as F

from sitegrid import jobs
from sitegrid.functions.urls import site_of_url


def test_latency_percentiles_rank_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    events = spark.read.parquet(os.path.join(folder, "capture_events.parquet")).dropDuplicates(["event_id"])
    loads = events.filter((F.col("event_type") == "loaded") & F.col("elapsed_ms").isNotNull())
    values = {}
    for r in loads.select(site_of_url(F.col("url")).alias("s"), "elapsed_ms").collect():
        values.setdefault(r.s, []).append(r.elapsed_ms)
    got = jobs.fetch_latency_percentiles(spark, folder).collect()
    assert {r.site_url for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.site_url])
        n = len(vals)
        assert r.n_loads == n
        slack = max(1, int(0.01 * n))
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
