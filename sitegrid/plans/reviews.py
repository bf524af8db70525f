"""Reports for access reviews: access gained and lost, and directory groups that stopped syncing."""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..layout import DEFAULT_LAYOUT, PageLayout
from ..operators.captures import latest_per_url
from ..sources.sites import accepted_sites, site_endpoints
from .reports import sorted_distinct
from .roster import (
    PAGE_COLUMNS, Roster, assemble_roster, page_reason, parsed_detail_pages, parsed_listing_pages, restrict_to_sites,
)

SYNC_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}) ([AaPp])[Mm]\z"
_DAY_US = 86_400_000_000


def _access(roster: Roster) -> DataFrame:
    """Each user's categories with the groups that grant them and a name for either."""
    ready = roster.details.filter(F.col("reason").isNull())
    pairs = ready.select("site_url", "group_uid", "categories", F.explode(F.array_distinct("users")).alias("u")).select(
        "site_url", "group_uid", "u", F.explode(F.array_distinct("categories")).alias("c")
    )
    return pairs.groupBy("site_url", F.col("u.uid").alias("user_uid"), F.col("c.uid").alias("category_uid")).agg(
        sorted_distinct("group_uid").alias("via_groups"), F.min("u.name").alias("user_name"), F.min("c.name").alias("category_name")
    )


def access_review_diff(
    site_inputs: DataFrame, captures: DataFrame, start: _dt.datetime, end: _dt.datetime, layout: PageLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Which users gained or lost access to which categories from ``start`` to ``end``.

    At either moment a page is what its latest readable capture up to then says, so a failed
    capture takes nobody's access away. Sites whose listing can't be read at both moments are left
    out. ``unverified`` marks changes that may be older than they look: at the moment without the
    access, one of the groups was listed but its page had never been read.

    Every capture up to the later moment is parsed once, since only the page itself shows
    whether it is readable; both moments are read from the same parse.
    """
    sites = site_endpoints(accepted_sites(site_inputs, layout), layout)
    pages = restrict_to_sites(captures.filter(F.col("captured_at") <= F.lit(max(start, end))), sites, layout)
    reason = page_reason(F.col("capture_id"), F.col("login"), F.col("html_null"), F.col("gate"))
    listings, details = (
        parsed.filter(reason.isNull()).persist(StorageLevel.MEMORY_AND_DISK)
        for parsed in (parsed_listing_pages(pages, layout), parsed_detail_pages(pages, layout))
    )

    def roster_at(moment: _dt.datetime) -> Roster:
        until = F.col("captured_at") <= F.lit(moment)
        return assemble_roster(
            sites, latest_per_url(listings.filter(until), [*PAGE_COLUMNS, "rows"]),
            latest_per_url(details.filter(until), [*PAGE_COLUMNS, "users", "categories"]), layout,
        )

    def only_in(one: Roster, other: Roster, change: str) -> DataFrame:
        key = ["site_url", "user_uid", "category_uid"]
        listed = other.listings.filter(F.col("reason").isNull()).select("site_url")
        changed = _access(one).join(listed, "site_url", "left_semi").join(_access(other).select(*key), key, "left_anti")
        unread = other.details.filter(F.col("reason").isNotNull()).select("site_url", "group_uid").distinct()
        open_ = changed.select(*key, F.explode("via_groups").alias("group_uid")).join(unread, ["site_url", "group_uid"], "left_semi")
        marked = changed.join(open_.select(*key).distinct().withColumn("_open", F.lit(True)), key, "left")
        return marked.select(*key, F.lit(change).alias("change"), "via_groups", F.col("_open").isNotNull().alias("unverified"), "user_name", "category_name")

    before, after = roster_at(start), roster_at(end)
    return only_in(after, before, "gained").unionByName(only_in(before, after, "lost"))


def stale_directory_syncs(roster: Roster, max_age_days: int = 30) -> DataFrame:
    """Groups fed from a directory group that was not synchronised lately, with their member count.

    ``sync_state`` is ``never``, ``unreadable`` (the text is no date) or ``stale`` (older than
    ``max_age_days`` when the listing was captured). Dates are read as month/day/year with a
    twelve-hour clock, in UTC.
    """
    text = F.coalesce("last_synchronized", F.lit(""))
    part = lambda i: F.regexp_extract(text, SYNC_PATTERN, i)
    number = lambda i: F.nullif(part(i), F.lit("")).cast("int")
    hour = F.when(number(4).between(1, 12), number(4) % 12 + F.when(F.lower(part(6)) == "p", 12).otherwise(0))
    year = F.when(number(3) > 0, number(3))
    synced = F.try_make_timestamp(year, number(1), number(2), hour, F.when(number(5) < 60, number(5)), F.lit(0).cast("decimal(16,6)"), F.lit("UTC"))
    seen = roster.listings.select("site_url", F.col("captured_at").alias("_seen"))
    age = F.floor((F.unix_micros("_seen") - F.unix_micros("synced_at")) / _DAY_US).cast("int")
    state = (
        F.when(F.lower(text).isin("", "never"), "never").when(F.col("synced_at").isNull(), "unreadable").when(F.col("age_days") > max_age_days, "stale")
    )
    groups = roster.groups.filter(F.col("ad_group") != "").withColumn("synced_at", synced).join(seen, "site_url").withColumn("age_days", age)
    members = roster.details.filter(F.col("reason").isNull()).select("site_url", "group_pos", F.size(F.array_distinct("users.uid")).alias("_n"))
    return groups.withColumn("sync_state", state).filter(F.col("sync_state").isNotNull()).join(members, ["site_url", "group_pos"], "left").select(
        "site_url", "group_pos", "group_uid", "group_name", "ad_group", "sync_state", "synced_at", "age_days",
        F.greatest(F.coalesce("_n", F.lit(0)), F.lit(0)).cast("bigint").alias("n_users"),
    )
