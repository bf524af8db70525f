"""The roster: accepted sites and their captured admin pages to Groups, Users, Categories.

Plan, for any number of sites in one job::

    captures ─ listing URLs ─ parse ─ latest per URL ─┐
    site_inputs ─ normalise, validate, distinct ──────┴ left join ─ ready? ─ posexplode rows ─► groups
    captures ─ detail URLs ─ parse ─ latest per URL ───┐                                     │
    groups ─ detail URL ───────────────────────────────┴ left join ─ ready? ─┬─ posexplode ─► users, categories
                                                                             └─ not ready ──► failures

Captures of other sites, and superseded captures of a URL, are dropped in the scan by
broadcast semi-joins whenever the site list and the latest-id list are proven small, so
each current page is parsed once, on the executor that scanned it; only the compact parse
result (row keys and cell texts, option values and names) reaches a shuffle. The latest
capture of a URL is picked *before* any readiness test, so a failed new capture is never
hidden by an older good one. Positions come from ``posexplode``, so the order of grid rows
and options never depends on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.htmlscan import Selector
from ..functions.urls import is_login_page, site_of_page
from ..layout import DEFAULT_LAYOUT, PageLayout
from ..operators.captures import latest_per_url
from ..operators.elements import grid_rows_column, match_html, options_column
from ..sources.sites import accepted_sites, site_endpoints
from .sizing import DEFAULT_BROADCAST_ROWS, DEFAULT_ID_BROADCAST_ROWS, broadcast_if_small, spread_for_parse

PAGE_COLUMNS = ["capture_id", "captured_at", "login", "html_null", "parse_error", "gate"]


def listing_selectors(layout: PageLayout = DEFAULT_LAYOUT) -> tuple[Selector, ...]:
    return (
        Selector("gate", None, "id", layout.row_id, exists_only=True),
        Selector("rows", "tr", "id", layout.row_id, child_tag="td"),
    )


def detail_selectors(layout: PageLayout = DEFAULT_LAYOUT) -> tuple[Selector, ...]:
    return (
        Selector("gate", None, "id", layout.users_id, exists_only=True),
        Selector("users", "td", "id", layout.users_id, child_tag="option", first_only=True),
        Selector("categories", "td", "id", layout.categories_id, child_tag="option", first_only=True),
    )


def _parse(captures: DataFrame, selectors: tuple[Selector, ...], layout: PageLayout) -> DataFrame:
    """Capture rows with the match result ``m``; the html column goes no further."""
    captures = spread_for_parse(captures.select("url", "capture_id", "captured_at", "final_url", "html"))
    return captures.select(
        "url",
        "capture_id",
        "captured_at",
        is_login_page(F.col("final_url"), layout.login_host).alias("login"),
        F.col("html").isNull().alias("html_null"),
        match_html(F.col("html"), selectors).alias("m"),
    )


def parsed_listing_pages(captures: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Every listing capture, parsed: page flags, ``gate`` and ``rows`` (row_key, cells)."""
    listing = captures.filter(F.col("url").endswith(layout.listing_path))
    parsed = _parse(listing, listing_selectors(layout), layout)
    return parsed.select(
        "url", "capture_id", "captured_at", "login", "html_null",
        F.col("m.error").isNotNull().alias("parse_error"),
        F.col("m.gate").alias("gate"),
        grid_rows_column(F.col("m.rows")).alias("rows"),
    )


def parsed_detail_pages(captures: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Every detail capture, parsed: page flags, ``gate``, ``users`` and ``categories`` options."""
    detail = captures.filter(F.col("url").contains(layout.detail_path))
    parsed = _parse(detail, detail_selectors(layout), layout)
    return parsed.select(
        "url", "capture_id", "captured_at", "login", "html_null",
        F.col("m.error").isNotNull().alias("parse_error"),
        F.col("m.gate").alias("gate"),
        options_column(F.get(F.col("m.users"), 0)).alias("users"),
        options_column(F.get(F.col("m.categories"), 0)).alias("categories"),
    )


def latest_listing_pages(captures: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    return latest_per_url(parsed_listing_pages(captures, layout), PAGE_COLUMNS + ["rows"])


def latest_detail_pages(captures: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    return latest_per_url(parsed_detail_pages(captures, layout), PAGE_COLUMNS + ["users", "categories"])


def page_reason(capture_id: Column, login: Column, html_null: Column, gate: Column) -> Column:
    """Why an expected page cannot be read, or NULL when it is ready.

    The first that applies of page_missing (no capture), login_page (ended on the sign-in
    host) and not_ready (no html, or no element with the gate id).
    """
    return (
        F.when(capture_id.isNull(), F.lit("page_missing"))
        .when(login, F.lit("login_page"))
        .when(html_null | ~F.coalesce(gate, F.lit(False)), F.lit("not_ready"))
    )


def is_group_row(row: Column, layout: PageLayout = DEFAULT_LAYOUT) -> Column:
    """Whether a grid row names a group: it has enough cells and a key."""
    return (F.size(row["cells"]) >= layout.min_cells) & row["row_key"].isNotNull() & (row["row_key"] != "")


def restrict_to_sites(
    captures: DataFrame, sites: DataFrame, layout: PageLayout = DEFAULT_LAYOUT,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Keep the captures of the given sites before parsing.

    A site list that is proven small is broadcast, so no page source is shuffled; a larger one
    is joined by shuffling, which costs far less than parsing other sites' pages.
    """
    site_keys = broadcast_if_small(sites.select(F.col("site_url").alias("_site")), max_broadcast_rows)
    return captures.join(site_keys, site_of_page(F.col("url"), layout.listing_path, layout.detail_path) == F.col("_site"), "left_semi")


def keep_latest_captures(captures: DataFrame, max_broadcast_rows: int = DEFAULT_ID_BROADCAST_ROWS) -> DataFrame:
    """Drop superseded captures before parsing.

    The latest capture id per URL comes from the two narrow columns only. If that list has
    at most ``max_broadcast_rows`` ids it is broadcast and semi-joined in the scan's tasks,
    so a URL captured thousands of times is parsed once and no page source is shuffled.
    A longer list is joined by shuffling captures once on their unskewed ids, so only current
    pages are parsed at any size.
    """
    latest_ids = captures.groupBy("url").agg(F.max("capture_id").alias("capture_id")).select("capture_id")
    latest_ids = latest_ids.persist(StorageLevel.MEMORY_AND_DISK)  # counted, then broadcast: one pass
    return captures.join(broadcast_if_small(latest_ids, max_broadcast_rows), "capture_id", "left_semi")


@dataclass
class Roster:
    """Intermediate and final DataFrames of one roster extraction (all lazy)."""

    sites: DataFrame
    listings: DataFrame
    groups: DataFrame
    expected: DataFrame  # the address of each group's page, whether captured or not
    details: DataFrame
    users: DataFrame
    categories: DataFrame
    failures: DataFrame


def build_roster(
    site_inputs: DataFrame, captures: DataFrame, layout: PageLayout = DEFAULT_LAYOUT, restrict: bool = True
) -> Roster:
    """Plan the whole extraction for every accepted site of ``site_inputs``."""
    return read_roster(accepted_sites(site_inputs, layout), captures, layout, restrict)


def read_roster(sites: DataFrame, captures: DataFrame, layout: PageLayout = DEFAULT_LAYOUT, restrict: bool = True) -> Roster:
    """Plan the whole extraction for the given sites (distinct ``site_url`` values).

    The latest parsed page per URL is persisted (memory, spilling to disk): groups, users,
    categories and failures all read it, and without it each branch would parse again.
    """
    sites = site_endpoints(sites, layout)
    if restrict:
        captures = keep_latest_captures(restrict_to_sites(captures, sites, layout))
    listing = latest_listing_pages(captures, layout).persist(StorageLevel.MEMORY_AND_DISK)
    detail = latest_detail_pages(captures, layout).persist(StorageLevel.MEMORY_AND_DISK)
    return assemble_roster(sites, listing, detail, layout)


def assemble_roster(
    sites: DataFrame, listing_pages: DataFrame, detail_pages: DataFrame, layout: PageLayout = DEFAULT_LAYOUT
) -> Roster:
    """Join sites to their latest parsed pages and read the three tables and the failures.

    ``sites`` has ``site_url, listing_url, detail_prefix``; the page frames are one row per
    URL as made by ``latest_listing_pages`` and ``latest_detail_pages`` (or kept in a store).
    """
    pages = listing_pages
    listings = sites.join(pages, sites["listing_url"] == pages["url"], "left").select(
        "site_url", "listing_url", "detail_prefix", "capture_id", "captured_at",
        page_reason(F.col("capture_id"), F.col("login"), F.col("html_null"), F.col("gate")).alias("reason"),
        "rows",
    )

    exploded = listings.filter(F.col("reason").isNull()).select(
        "site_url", "detail_prefix", F.posexplode("rows").alias("group_pos", "row")
    )
    groups = exploded.filter(is_group_row(F.col("row"), layout)).select(
        "site_url",
        F.col("row.row_key").alias("group_uid"),
        F.get(F.col("row.cells"), 1).alias("group_name"),
        F.get(F.col("row.cells"), 2).alias("group_description"),
        F.get(F.col("row.cells"), 3).alias("ad_group"),
        F.get(F.col("row.cells"), 4).alias("last_synchronized"),
        F.col("group_pos").cast("int").alias("group_pos"),
        F.concat("detail_prefix", F.col("row.row_key")).alias("url"),
    )

    dpages = detail_pages.select("url", *PAGE_COLUMNS, "users", "categories")
    details = groups.join(dpages, "url", "left").select(
        "site_url", "group_pos", "group_uid", "group_name", "url", "capture_id", "captured_at",
        page_reason(F.col("capture_id"), F.col("login"), F.col("html_null"), F.col("gate")).alias("reason"),
        "users", "categories",
    )
    ready = details.filter(F.col("reason").isNull())
    users = ready.select(
        "site_url", "group_uid", "group_name", "group_pos", F.posexplode("users").alias("option_pos", "o")
    ).select(
        "site_url", "group_uid", "group_name",
        F.col("o.uid").alias("user_uid"), F.col("o.name").alias("user_name"),
        "group_pos", F.col("option_pos").cast("int").alias("option_pos"),
    )
    categories = ready.select(
        "site_url", "group_uid", "group_name", "group_pos", F.posexplode("categories").alias("option_pos", "o")
    ).select(
        "site_url",
        F.col("o.uid").alias("category_uid"), F.col("o.name").alias("category_name"),
        "group_uid", "group_name", "group_pos", F.col("option_pos").cast("int").alias("option_pos"),
    )
    failures = listings.filter(F.col("reason").isNotNull()).select(
        "site_url", F.lit(None).cast("string").alias("group_uid"), F.col("listing_url").alias("url"), "reason"
    ).unionByName(details.filter(F.col("reason").isNotNull()).select("site_url", "group_uid", "url", "reason"))

    return Roster(
        sites=sites,
        listings=listings,
        groups=groups.drop("url"),
        expected=groups.select("site_url", "group_pos", "group_uid", "url"),
        details=details,
        users=users,
        categories=categories,
        failures=failures,
    )


def roster_union(roster: Roster) -> DataFrame:
    """Groups, Users and Categories in one table, tagged by ``table_name``."""
    return roster_union_of(roster.groups, roster.users, roster.categories)


def roster_union_of(groups: DataFrame, users: DataFrame, categories: DataFrame) -> DataFrame:
    """The three roster tables in one, tagged by ``table_name``; absent fields are NULL."""
    null = F.lit(None).cast("string")
    groups = groups.select(
        F.lit("groups").alias("table_name"), "site_url", "group_uid", "group_name", "group_description", "ad_group",
        "last_synchronized", null.alias("member_uid"), null.alias("member_name"), "group_pos",
        F.lit(None).cast("int").alias("option_pos"),
    )
    users = users.select(
        F.lit("users").alias("table_name"), "site_url", "group_uid", "group_name", null.alias("group_description"),
        null.alias("ad_group"), null.alias("last_synchronized"), F.col("user_uid").alias("member_uid"),
        F.col("user_name").alias("member_name"), "group_pos", "option_pos",
    )
    categories = categories.select(
        F.lit("categories").alias("table_name"), "site_url", "group_uid", "group_name", null.alias("group_description"),
        null.alias("ad_group"), null.alias("last_synchronized"), F.col("category_uid").alias("member_uid"),
        F.col("category_name").alias("member_name"), "group_pos", "option_pos",
    )
    return groups.unionByName(users).unionByName(categories)


def roster_tables(roster: Roster) -> dict[str, DataFrame]:
    """The three output tables, in the column order of the Groups, Users and Categories schemas."""
    return {
        "groups": roster.groups.select(
            "site_url", "group_uid", "group_name", "group_description", "ad_group", "last_synchronized", "group_pos"
        ),
        "users": roster.users,
        "categories": roster.categories,
    }
