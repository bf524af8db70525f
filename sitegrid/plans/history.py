"""Roster over time: changes between consecutive captures, validity intervals, freshness.

Consecutive captures of one URL are paired by numbering each URL's ready captures with
``number_rows`` (range-partitioned, so a URL captured constantly is spread over many
tasks) and joining capture ``n`` to capture ``n - 1`` on (url, number).
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.urls import site_of_page
from ..layout import DEFAULT_LAYOUT, DETAIL_MARKER, PageLayout
from .ordering import number_rows
from .roster import Roster, is_group_row, parsed_detail_pages, parsed_listing_pages


def ready_captures(parsed: DataFrame) -> DataFrame:
    """Ready captures only; kept (memory, then disk) because several branches read the parse."""
    ready = parsed.filter(~F.col("html_null") & ~F.col("login") & F.coalesce(F.col("gate"), F.lit(False)))
    return ready.persist(StorageLevel.MEMORY_AND_DISK)


def capture_sequence(ready: DataFrame) -> DataFrame:
    """``url, capture_id, captured_at, seq`` with seq 1.. per URL in capture_id order."""
    caps = ready.select("url", "capture_id", "captured_at").dropDuplicates(["capture_id"])
    return number_rows(caps, ["url"], ["capture_id"], "seq")


def _pairs(seq: DataFrame) -> DataFrame:
    """Each ready capture with the previous ready capture of its URL."""
    prev = seq.select("url", (F.col("seq") + 1).alias("seq"), F.col("capture_id").alias("prev_capture_id"))
    return seq.join(prev, ["url", "seq"])


def _member_uids(parsed_details: DataFrame) -> DataFrame:
    """Distinct uids of the users list per capture, with the name of the first option carrying each."""
    opts = parsed_details.select("capture_id", F.posexplode("users").alias("pos", "o")).select(
        "capture_id", "pos", F.col("o.uid").alias("user_uid"), F.col("o.name").alias("user_name")
    )
    return opts.groupBy("capture_id", "user_uid").agg(F.min_by("user_name", "pos").alias("user_name"))


def _any_detail_url(layout: PageLayout) -> PageLayout:
    """Layout that treats every URL with the edit-page marker as a group page, accepted site or not."""
    return replace(layout, detail_path=DETAIL_MARKER)


def membership_changes(captures: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Members added or removed between consecutive ready captures of each group page."""
    ready = ready_captures(parsed_detail_pages(captures, _any_detail_url(layout)))
    pairs = _pairs(capture_sequence(ready)).select("url", "capture_id", "prev_capture_id", "captured_at")
    uids = _member_uids(ready).dropDuplicates(["capture_id", "user_uid"])
    prev_uids = uids.select(F.col("capture_id").alias("prev_capture_id"), "user_uid")
    cur_uids = uids.select("capture_id", "user_uid")
    added = (
        pairs.join(uids, "capture_id")
        .join(prev_uids, ["prev_capture_id", "user_uid"], "left_anti")
        .withColumn("change", F.lit("added"))
    )
    removed = (
        pairs.join(uids.withColumnRenamed("capture_id", "prev_capture_id"), "prev_capture_id")
        .join(cur_uids, ["capture_id", "user_uid"], "left_anti")
        .withColumn("change", F.lit("removed"))
    )
    cols = ["url", "capture_id", "prev_capture_id", "user_uid", "user_name", "change", "captured_at"]
    return added.select(*cols).unionByName(removed.select(*cols))


def _grid_groups(ready_listings: DataFrame, layout: PageLayout) -> DataFrame:
    """Per ready listing capture and uid: the cells of its first kept grid row."""
    rows = ready_listings.select("capture_id", F.posexplode("rows").alias("pos", "r")).filter(is_group_row(F.col("r"), layout))
    state = F.struct(
        F.get(F.col("r.cells"), 1).alias("group_name"), F.get(F.col("r.cells"), 2).alias("group_description"),
        F.get(F.col("r.cells"), 3).alias("ad_group"), F.get(F.col("r.cells"), 4).alias("last_synchronized"),
    )
    return rows.groupBy("capture_id", F.col("r.row_key").alias("group_uid")).agg(F.min_by(state, "pos").alias("s"))


def group_changes(captures: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Groups added, removed or renamed between consecutive ready captures of each listing page."""
    ready = ready_captures(parsed_listing_pages(captures, layout))
    pairs = _pairs(capture_sequence(ready)).select("url", "capture_id", "prev_capture_id")
    groups = _grid_groups(ready, layout).dropDuplicates(["capture_id", "group_uid"])
    cur = groups.select("capture_id", "group_uid", F.col("s.group_name").alias("new_name"))
    prev = groups.select(F.col("capture_id").alias("prev_capture_id"), "group_uid", F.col("s.group_name").alias("old_name"))
    removed = pairs.join(prev, "prev_capture_id").join(cur, ["capture_id", "group_uid"], "left_anti").select(
        "url", "capture_id", "prev_capture_id", "group_uid", F.lit("removed").alias("change"), "old_name",
        F.lit(None).cast("string").alias("new_name"),
    )
    present = pairs.join(cur, "capture_id").join(prev, ["prev_capture_id", "group_uid"], "left")
    added = present.filter(F.col("old_name").isNull()).select(
        "url", "capture_id", "prev_capture_id", "group_uid", F.lit("added").alias("change"),
        F.lit(None).cast("string").alias("old_name"), "new_name",
    )
    renamed = present.filter(F.col("old_name").isNotNull() & (F.col("old_name") != F.col("new_name"))).select(
        "url", "capture_id", "prev_capture_id", "group_uid", F.lit("renamed").alias("change"), "old_name", "new_name"
    )
    return added.unionByName(removed).unionByName(renamed)


def validity_spans(present: DataFrame, key_cols: list[str], seq: DataFrame) -> DataFrame:
    """Runs of consecutive sequence numbers per key, with validity timestamps.

    A run is a maximal stretch of consecutive ready captures; ``seq - rank within the key``
    is constant along a run (gaps and islands).
    """
    ranked = number_rows(present, key_cols, ["seq"], "_rank")
    runs = ranked.groupBy(*key_cols, (F.col("seq") - F.col("_rank")).alias("_island")).agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )
    at = seq.select("url", F.col("seq").alias("first_seq"), F.col("captured_at").alias("valid_from"))
    after = seq.select("url", (F.col("seq") - 1).alias("last_seq"), F.col("captured_at").alias("valid_to"))
    return (
        runs.join(at, ["url", "first_seq"])
        .join(after, ["url", "last_seq"], "left")
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def group_history(captures: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Slowly changing history of each group's listed attributes, with validity intervals."""
    ready = ready_captures(parsed_listing_pages(captures, layout))
    seq = capture_sequence(ready)
    groups = _grid_groups(ready, layout).dropDuplicates(["capture_id", "group_uid"])
    present = groups.join(seq, "capture_id").select(
        "url", "group_uid", "seq", "s.group_name", "s.group_description", "s.ad_group", "s.last_synchronized"
    )
    keys = ["url", "group_uid", "group_name", "group_description", "ad_group", "last_synchronized"]
    return validity_spans(present, keys, seq).select(
        "url", "group_uid", "valid_from", "valid_to", "group_name", "group_description", "ad_group",
        "last_synchronized", "is_current",
    )


def membership_history(captures: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Validity intervals of each uid's presence in each group page's users list."""
    ready = ready_captures(parsed_detail_pages(captures, _any_detail_url(layout)))
    seq = capture_sequence(ready)
    uids = _member_uids(ready).select("capture_id", "user_uid").dropDuplicates(["capture_id", "user_uid"])
    present = uids.join(seq, "capture_id").select("url", "user_uid", "seq")
    return validity_spans(present, ["url", "user_uid"], seq).select("url", "user_uid", "valid_from", "valid_to", "is_current")


DEFAULT_NOW = _dt.datetime(2026, 6, 29, tzinfo=_dt.timezone.utc)


def capture_freshness(sites: DataFrame, captures: DataFrame, now: _dt.datetime = DEFAULT_NOW,
                      layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """How old each accepted site's newest listing and detail captures are; stale after 30 days."""
    url = F.col("url")
    per_site = captures.select(
        site_of_page(url, layout.listing_path, layout.detail_path).alias("site_url"),
        url.endswith(layout.listing_path).alias("is_listing"),
        "captured_at",
    ).groupBy("site_url").agg(
        F.max(F.when(F.col("is_listing"), F.col("captured_at"))).alias("last_listing_at"),
        F.max(F.when(~F.col("is_listing"), F.col("captured_at"))).alias("last_detail_at"),
    )
    now_us = int(now.timestamp() * 1_000_000)
    age = F.floor((F.lit(now_us) - F.unix_micros("last_listing_at")) / 86_400_000_000).cast("int")
    return (
        sites.select("site_url")
        .join(per_site, "site_url", "left")
        .withColumn("listing_age_days", age)
        .withColumn("stale", F.col("listing_age_days").isNull() | (F.col("listing_age_days") > 30))
    )


def orphan_detail_pages(roster: Roster, captures: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Captured group pages whose group is not on the site's current listing."""
    detail = captures.filter(F.col("url").contains(layout.detail_path)).select(
        "url", site_of_page(F.col("url"), layout.listing_path, layout.detail_path).alias("site_url"), "captured_at"
    )
    per_url = detail.groupBy("url", "site_url").agg(F.max("captured_at").alias("last_captured_at"))
    listed_sites = roster.listings.filter(F.col("reason").isNull()).select("site_url", "detail_prefix")
    expected = roster.expected.select("url")
    return (
        per_url.join(listed_sites, "site_url")
        .join(expected, "url", "left_anti")
        .select(
            "site_url", "url",
            F.col("url").substr(F.length("detail_prefix") + 1, F.length("url")).alias("group_uid"),
            "last_captured_at",
        )
    )


def detail_urls(roster: Roster, captures: DataFrame) -> DataFrame:
    """One detail URL per group row, and whether any capture has exactly that URL."""
    captured = captures.select("url").distinct().withColumn("captured", F.lit(True))
    return roster.expected.join(captured, "url", "left").select(
        "site_url", "group_pos", "group_uid", "url", F.coalesce("captured", F.lit(False)).alias("captured")
    )


def member_turnover_monthly(changes: DataFrame) -> DataFrame:
    """Members added and removed per group page and UTC month, from ``membership_changes``.

    ``month`` is the first day of the month of the later capture of each pair.
    """
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_micros("captured_at") / 86_400_000_000).cast("int")), "month")
    return changes.groupBy("url", month.alias("month")).agg(
        F.count(F.when(F.col("change") == "added", 1)).alias("n_added"),
        F.count(F.when(F.col("change") == "removed", 1)).alias("n_removed"),
        F.count_distinct("capture_id").alias("n_changed_captures"),
    )


# Reference SQL (DuckDB, tables as views under their names) for capture_freshness with the
# default ``now``.
CAPTURE_FRESHNESS_SQL = r"""
WITH sites AS (
  SELECT DISTINCT rtrim(trim(raw_url, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) ||
         chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) ||
         chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) ||
         chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), '/') || '/' AS site_url
  FROM site_inputs
), accepted AS (
  SELECT site_url FROM sites
  WHERE regexp_full_match(site_url, 'https://[a-zA-Z0-9-]+\.sharepoint\.com/sites/[a-zA-Z0-9_-]+/')
), last AS (
  SELECT a.site_url,
    (SELECT max(captured_at) FROM captures c WHERE c.url = a.site_url || '_layouts/15/PWA/Admin/ManageGroups.aspx')
      AS last_listing_at,
    (SELECT max(captured_at) FROM captures c
      WHERE starts_with(c.url, a.site_url || '_layouts/15/PWA/Admin/AddModifyGroup.aspx?groupUid=')) AS last_detail_at
  FROM accepted a
)
SELECT site_url, last_listing_at, last_detail_at,
  CAST(floor((epoch_us(TIMESTAMPTZ '2026-06-29 00:00:00+00') - epoch_us(last_listing_at)) / 86400000000) AS INTEGER)
    AS listing_age_days,
  last_listing_at IS NULL OR
    floor((epoch_us(TIMESTAMPTZ '2026-06-29 00:00:00+00') - epoch_us(last_listing_at)) / 86400000000) > 30 AS stale
FROM last
"""


def stale_memberships(roster: Roster, now: _dt.datetime = DEFAULT_NOW, max_age_days: int = 30) -> DataFrame:
    """Users rows whose group page was last read more than ``max_age_days`` before ``now``.

    ``page_captured_at`` is the capture the membership was read from; ``age_days`` whole
    days (floor) from it to ``now``. Access reviews use it to spot memberships that rest on
    old page captures.
    """
    now_us = int(now.timestamp() * 1_000_000)
    pages = roster.details.filter(F.col("reason").isNull()).select(
        "site_url", "group_pos", F.col("captured_at").alias("page_captured_at")
    )
    age = F.floor((F.lit(now_us) - F.unix_micros("page_captured_at")) / 86_400_000_000).cast("int")
    return (
        roster.users.join(pages, ["site_url", "group_pos"])
        .withColumn("age_days", age)
        .filter(F.col("age_days") > max_age_days)
        .select("site_url", "group_uid", "user_uid", "user_name", "group_pos", "option_pos", "page_captured_at", "age_days")
    )
