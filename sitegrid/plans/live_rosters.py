"""Rosters whose pages belong together: each listing with the group pages captured right after it.

The current roster takes the latest capture of every page, so a listing may be read with member
lists that are weeks older. Here each captured listing gets the pages that a crawl reading it live would have seen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.urls import site_of_page
from ..layout import DEFAULT_LAYOUT, PageLayout
from ..operators.captures import dedupe_captures
from .asof import next_event
from .roster import is_group_row, page_reason, parsed_detail_pages, parsed_listing_pages
from .sizing import work_folder

ONE_DAY = _dt.timedelta(hours=24)


def rosters_at_listing_time(captures: DataFrame, max_gap: _dt.timedelta = ONE_DAY, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One row for each group of each readable listing capture, with its members soon afterwards.

    The members come from the first readable capture of the group's page after the listing. If that
    came more than ``max_gap`` later, or never, ``detail_capture_id``, ``gap_s`` (whole seconds between both) and
    ``user_uids`` are NULL. ``user_uids`` is in page order, repeats included. Repeated capture rows count once.
    """
    work_folder(captures.sparkSession, "live-rosters")  # ensures a reliable checkpoint folder
    distinct = dedupe_captures(captures)
    ready = page_reason(F.col("capture_id"), F.col("login"), F.col("html_null"), F.col("gate")).isNull()
    uids = F.coalesce(F.col("users.uid"), F.array().cast("array<string>"))  # a readable page may lack the list itself
    pages = parsed_detail_pages(distinct, layout).where(ready).select("url", "capture_id", "captured_at", uids.alias("user_uids")).checkpoint()

    rows = parsed_listing_pages(distinct, layout).where(ready).select(
        "capture_id", "captured_at", site_of_page(F.col("url"), layout.listing_path, layout.detail_path).alias("site_url"),
        F.posexplode("rows").alias("group_pos", "row"),
    ).where(is_group_row(F.col("row"), layout))
    groups = rows.select(
        "capture_id", "captured_at", "site_url", "group_pos", F.col("row.row_key").alias("group_uid"), F.get("row.cells", F.lit(1)).alias("group_name"),
        F.concat("site_url", F.lit(layout.detail_path), "row.row_key").alias("url"),
    )
    followed = next_event(groups, pages.select("url", "capture_id"), "url", "capture_id", "detail_capture_id").withColumnRenamed("capture_id", "listing_capture_id")

    read = pages.select(F.col("capture_id").alias("detail_capture_id"), F.col("captured_at").alias("_read_at"), "user_uids")
    gap = F.unix_micros("_read_at") - F.unix_micros("captured_at")
    timely = followed.join(read, "detail_capture_id").withColumn("gap_us", gap)
    soon = F.col("gap_us") <= int(max_gap.total_seconds() * 1_000_000)
    columns = ["listing_capture_id", "site_url", "group_pos", "group_uid", "group_name"]
    found = timely.select(
        *columns, *(F.when(soon, value).alias(name) for name, value in (
            ("detail_capture_id", F.col("detail_capture_id")), ("gap_s", F.floor(F.col("gap_us") / 1_000_000)), ("user_uids", F.col("user_uids")),
        )),
    )
    # Groups without any later page stay out of the join, where they would all have the same empty key.
    return found.unionByName(followed.where("detail_capture_id IS NULL").select(*columns), allowMissingColumns=True)
