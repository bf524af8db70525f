"""Reports over the crawl: the fetch log, crawl runs and capture volumes.

Hour and day buckets are computed from epoch microseconds, so they are UTC whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.urls import is_login_page, site_of_url
from ..layout import DEFAULT_LAYOUT, PageLayout
from .ordering import number_rows, running_sum

HOUR_US = 3_600_000_000
DAY_US = 86_400_000_000


def utc_hour(ts: Column) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / HOUR_US) * HOUR_US)


def utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / DAY_US).cast("int"))


def distinct_events(events: DataFrame) -> DataFrame:
    """The fetch log without redelivered copies (copies share an event_id and are identical)."""
    return events.dropDuplicates(["event_id"])


def timeouts_by_site(events: DataFrame) -> DataFrame:
    """Pages that timed out per site: events, distinct URLs, last time."""
    t = distinct_events(events.filter(F.col("event_type") == "timeout").select("event_id", "url", "event_time"))
    return t.groupBy(site_of_url(F.col("url")).alias("site_url")).agg(
        F.count(F.lit(1)).alias("n_timeouts"), F.count_distinct("url").alias("n_urls"), F.max("event_time").alias("last_timeout_at")
    )


def fetch_latency_percentiles(events: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p90 and p99 load time per site, over distinct loaded events.

    ``accuracy`` 1000 bounds the rank error by 0.1 % of a site's loads, with a sketch of a
    few thousand entries per site however many loads it has.
    """
    loads = distinct_events(
        events.filter((F.col("event_type") == "loaded") & F.col("elapsed_ms").isNotNull()).select("event_id", "url", "elapsed_ms")
    )
    q = F.percentile_approx("elapsed_ms", [0.5, 0.9, 0.99], accuracy)
    return loads.groupBy(site_of_url(F.col("url")).alias("site_url")).agg(F.count(F.lit(1)).alias("n_loads"), q.alias("q")).select(
        "site_url", "n_loads",
        F.col("q")[0].cast("bigint").alias("p50_ms"), F.col("q")[1].cast("bigint").alias("p90_ms"),
        F.col("q")[2].cast("bigint").alias("p99_ms"),
    )


def late_event_report(events: DataFrame, allowed_lateness_hours: int = 2) -> DataFrame:
    """Events that arrived after their hourly window's end plus the allowed lateness, per day."""
    e = distinct_events(events.select("event_id", "event_time", "ingest_time"))
    deadline_us = F.floor(F.unix_micros("event_time") / HOUR_US) * HOUR_US + (1 + allowed_lateness_hours) * HOUR_US
    late = e.filter(F.unix_micros("ingest_time") > deadline_us)
    delay_s = F.floor((F.unix_micros("ingest_time") - F.unix_micros("event_time")) / 1_000_000).cast("bigint")
    return late.groupBy(utc_day(F.col("event_time")).alias("event_day")).agg(
        F.count(F.lit(1)).alias("n_late"), F.max(delay_s).alias("max_delay_s")
    )


def login_redirect_rate_hourly(events: DataFrame) -> DataFrame:
    """Share of requests bounced to sign-in, per site and UTC hour (all events, however late)."""
    e = distinct_events(
        events.filter(F.col("event_type").isin("requested", "redirected")).select("event_id", "url", "event_type", "event_time")
    )
    counts = e.groupBy(site_of_url(F.col("url")).alias("site_url"), utc_hour(F.col("event_time")).alias("hour")).agg(
        F.count(F.when(F.col("event_type") == "requested", 1)).alias("n_requested"),
        F.count(F.when(F.col("event_type") == "redirected", 1)).alias("n_redirected"),
    )
    return counts.filter(F.col("n_requested") > 0).withColumn(
        "redirect_rate", F.col("n_redirected").cast("double") / F.col("n_requested")
    )


def crawl_sessions(events: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """Split each crawl's events into sessions separated by more than ``gap_minutes`` of quiet.

    Events are numbered per crawl (``number_rows``), each is joined to the previous one on
    (crawl_id, number - 1), and session numbers are a running count of session starts, so
    a crawl with a large share of all events is still spread over many tasks.
    """
    e = distinct_events(events.select("event_id", "crawl_id", "url", "event_type", "event_time"))
    seq = number_rows(e, ["crawl_id"], ["event_time", "event_id"], "seq")
    prev = seq.select("crawl_id", (F.col("seq") + 1).alias("seq"), F.col("event_time").alias("prev_time"))
    gap_us = gap_minutes * 60_000_000
    starts = seq.join(prev, ["crawl_id", "seq"], "left").withColumn(
        "_start",
        F.when(F.col("prev_time").isNull() | (F.unix_micros("event_time") - F.unix_micros("prev_time") > gap_us), 1)
        .otherwise(0),
    )
    numbered = running_sum(starts, ["crawl_id"], ["seq"], "_start", "session_no")
    return numbered.groupBy("crawl_id", F.col("session_no").cast("int").alias("session_no")).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("url").alias("n_urls"),
        F.count(F.when(F.col("event_type") == "timeout", 1)).alias("n_timeouts"),
    )


def crawl_coverage(crawls: DataFrame, captures: DataFrame, events: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per crawl run: pages requested, captured, redirected to sign-in, without html, timed out."""
    zero = F.lit(0).cast("bigint")
    req = events.filter(F.col("event_type") == "requested").groupBy("crawl_id").agg(F.count_distinct("url").alias("n_requested"))
    tmo = events.filter(F.col("event_type") == "timeout").groupBy("crawl_id").agg(F.count_distinct("url").alias("n_timeouts"))
    caps = (
        captures.select("crawl_id", "capture_id", is_login_page(F.col("final_url"), layout.login_host).alias("login"),
                        F.col("html").isNull().alias("html_null"))
        .dropDuplicates(["capture_id"])
        .groupBy("crawl_id")
        .agg(
            F.count(F.lit(1)).alias("n_captured"),
            F.count(F.when(F.col("login"), 1)).alias("n_login"),
            F.count(F.when(F.col("html_null"), 1)).alias("n_html_null"),
        )
    )
    out = crawls.select("crawl_id", "site_url", "status")
    for part in (req, caps, tmo):
        out = out.join(part, "crawl_id", "left")
    return out.select(
        "crawl_id", "site_url", "status",
        *[F.coalesce(c, zero).alias(c) for c in ("n_requested", "n_captured", "n_login", "n_html_null", "n_timeouts")],
    )


def daily_capture_volume(captures: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Captures per site and UTC day, listing captures among them, and bytes of page source."""
    caps = captures.select(
        "capture_id", "url", "captured_at", F.coalesce(F.octet_length("html"), F.lit(0)).cast("bigint").alias("bytes")
    ).dropDuplicates(["capture_id"])
    return caps.groupBy(site_of_url(F.col("url")).alias("site_url"), utc_day(F.col("captured_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_captures"),
        F.count(F.when(F.col("url").endswith("ManageGroups.aspx"), 1)).alias("n_listing"),
        F.sum("bytes").alias("html_bytes"),
    )


def event_capture_reconciliation(captures: DataFrame, events: DataFrame) -> DataFrame:
    """Capture ids known to only one of the capture store and the fetch log.

    The log side keeps, per id, the URL of its lowest event_id (``min_by`` aggregates
    partially, so a hot URL is combined map-side).
    """
    a = captures.groupBy("capture_id").agg(F.any_value("url").alias("cap_url"))
    b = (
        events.filter(F.col("event_type").isin("loaded", "failed") & F.col("capture_id").isNotNull())
        .groupBy("capture_id")
        .agg(F.min_by("url", "event_id").alias("ev_url"))
    )
    joined = a.join(b, "capture_id", "full_outer")
    return joined.filter(F.col("cap_url").isNull() | F.col("ev_url").isNull()).select(
        "capture_id",
        F.when(F.col("ev_url").isNull(), F.lit("capture_only")).otherwise(F.lit("event_only")).alias("side"),
        F.coalesce("cap_url", "ev_url").alias("url"),
    )


# Reference SQL (DuckDB, tables as views under their names) for the crawl and fetch-log
# reports. Buckets are computed from epoch microseconds, as above, so they are UTC.
_SITE_SQL = ("CASE WHEN strpos(url, '_layouts/15/PWA/Admin/') > 0 "
             "THEN left(url, strpos(url, '_layouts/15/PWA/Admin/') - 1) END")
_EVENTS = "(SELECT DISTINCT * FROM capture_events)"
_HOUR_SQL = "make_timestamptz(CAST(floor(epoch_us({c}) / 3600000000) * 3600000000 AS BIGINT))"

TIMEOUTS_BY_SITE_SQL = f"""
SELECT {_SITE_SQL} AS site_url, count(*) AS n_timeouts, count(DISTINCT url) AS n_urls, max(event_time) AS last_timeout_at
FROM {_EVENTS} WHERE event_type = 'timeout' GROUP BY 1
"""
LATE_EVENT_REPORT_SQL = f"""
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000) AS INTEGER) AS event_day,
       count(*) AS n_late, max(CAST(floor((epoch_us(ingest_time) - epoch_us(event_time)) / 1000000) AS BIGINT)) AS max_delay_s
FROM {_EVENTS}
WHERE epoch_us(ingest_time) > floor(epoch_us(event_time) / 3600000000) * 3600000000 + 3 * 3600000000
GROUP BY 1
"""
LOGIN_REDIRECT_RATE_HOURLY_SQL = f"""
SELECT site_url, hour, n_requested, n_redirected, n_redirected / n_requested AS redirect_rate FROM (
  SELECT {_SITE_SQL} AS site_url, {_HOUR_SQL.format(c='event_time')} AS hour,
         count(*) FILTER (WHERE event_type = 'requested') AS n_requested,
         count(*) FILTER (WHERE event_type = 'redirected') AS n_redirected
  FROM {_EVENTS} GROUP BY 1, 2
) WHERE n_requested > 0
"""
CRAWL_SESSIONS_SQL = f"""
WITH e AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 300000000 THEN 1 ELSE 0 END AS s
  FROM {_EVENTS} WINDOW w AS (PARTITION BY crawl_id ORDER BY event_time, event_id)
), n AS (
  SELECT *, CAST(sum(s) OVER (PARTITION BY crawl_id ORDER BY event_time, event_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session_no
  FROM e
)
SELECT crawl_id, session_no, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS n_events, count(DISTINCT url) AS n_urls, count(*) FILTER (WHERE event_type = 'timeout') AS n_timeouts
FROM n GROUP BY 1, 2
"""
CRAWL_COVERAGE_SQL = """
WITH c AS (SELECT DISTINCT capture_id, crawl_id, final_url, html IS NULL AS html_null FROM captures)
SELECT r.crawl_id, r.site_url, r.status,
  (SELECT count(DISTINCT url) FROM capture_events e WHERE e.crawl_id = r.crawl_id AND event_type = 'requested') AS n_requested,
  (SELECT count(*) FROM c WHERE c.crawl_id = r.crawl_id) AS n_captured,
  (SELECT count(*) FROM c WHERE c.crawl_id = r.crawl_id
     AND coalesce(contains(final_url, 'login.microsoftonline.com'), false)) AS n_login,
  (SELECT count(*) FROM c WHERE c.crawl_id = r.crawl_id AND html_null) AS n_html_null,
  (SELECT count(DISTINCT url) FROM capture_events e WHERE e.crawl_id = r.crawl_id AND event_type = 'timeout') AS n_timeouts
FROM crawl_runs r
"""
DAILY_CAPTURE_VOLUME_SQL = f"""
SELECT {_SITE_SQL} AS site_url,
       DATE '1970-01-01' + CAST(floor(epoch_us(captured_at) / 86400000000) AS INTEGER) AS day,
       count(*) AS n_captures, count(*) FILTER (WHERE suffix(url, 'ManageGroups.aspx')) AS n_listing,
       CAST(sum(coalesce(octet_length(encode(html)), 0)) AS BIGINT) AS html_bytes
FROM (SELECT DISTINCT capture_id, url, captured_at, html FROM captures) GROUP BY 1, 2
"""
EVENT_CAPTURE_RECONCILIATION_SQL = """
WITH a AS (SELECT capture_id, any_value(url) AS url FROM captures GROUP BY 1),
b AS (SELECT capture_id, arg_min(url, event_id) AS url FROM capture_events
      WHERE event_type IN ('loaded', 'failed') AND capture_id IS NOT NULL GROUP BY 1)
SELECT coalesce(a.capture_id, b.capture_id) AS capture_id,
       CASE WHEN b.capture_id IS NULL THEN 'capture_only' ELSE 'event_only' END AS side,
       coalesce(a.url, b.url) AS url
FROM a FULL OUTER JOIN b ON a.capture_id = b.capture_id
WHERE a.capture_id IS NULL OR b.capture_id IS NULL
"""
