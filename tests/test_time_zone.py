"""Hour and day buckets are UTC whatever the session time zone is."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitegrid import jobs

JOBS = ["late_event_report", "login_redirect_rate_hourly", "daily_capture_volume", "crawl_sessions",
        "capture_freshness", "timeouts_by_site"]


def _instants(df):
    cols = [F.unix_micros(c.name).alias(c.name) if isinstance(c.dataType, T.TimestampType)
            else F.unix_date(c.name).alias(c.name) if isinstance(c.dataType, T.DateType) else F.col(c.name)
            for c in df.schema.fields]
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("name", JOBS)
def test_same_result_in_another_time_zone(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _instants(getattr(jobs, name)(spark, folder))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = _instants(getattr(jobs, name)(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == shifted
