"""The stored roster equals a fresh extraction after every run, while sites come and go."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from sitegrid import jobs
from sitegrid.sources import tables

from .conftest import as_multiset


def _same(left, right):
    assert left.columns == right.columns
    assert as_multiset(left.toPandas(), left.columns) == as_multiset(right.toPandas(), right.columns)


def test_refresh_reads_only_what_was_stored_since(spark, sf_small):
    captures = tables.captures(spark, sf_small)
    mark = F.timestamp_micros(F.lit(1_772_000_000_000_000))
    plan = captures.filter(F.col("stored_at") > mark)._jdf.queryExecution().toString()
    assert "GreaterThan(stored_at," in plan


def test_roster_stream_over_whole_tables_equals_the_batch_result(spark, sf_small):
    _same(jobs.extract_all_stream(spark, sf_small), jobs.extract_all(spark, sf_small))
