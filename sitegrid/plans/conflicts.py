"""Users who could reach two categories that one person must not hold together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.urls import site_of_page
from ..layout import DEFAULT_LAYOUT, PageLayout
from ..sources.sites import accepted_sites, site_endpoints
from .history import capture_sequence, ready_captures, validity_spans
from .roster import is_group_row, parsed_detail_pages, parsed_listing_pages, restrict_to_sites
from .sizing import work_folder
from .spans import covered_spans, overlapping_spans

CONFLICTS = (("Budget 2026", "Vendor Work"), ("Capex <Review>", "Vendor Work"))


def _spans(present: DataFrame, keys: list[str], sequence: DataFrame) -> DataFrame:
    """From when to when something stood on a page, whatever captures showed it in between."""
    return validity_spans(present, keys, sequence).withColumnsRenamed({"valid_from": "held_from", "valid_to": "held_to"}).drop("first_seq", "last_seq", "is_current").checkpoint()


def conflicting_access(
    site_inputs: DataFrame, captures: DataFrame, conflicts: Sequence[tuple[str, str]] = CONFLICTS, layout: PageLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """For each user and conflicting pair of category names the spans in which the user held both.

    At any moment a page is what its latest readable capture says. A user holds a category while a listed group has
    both among its members and categories; the two categories may come from different groups. ``held_to`` is NULL if
    the last captures still show both. Names are compared exactly, and the names of a pair must differ.
    """
    if any(a == b for a, b in conflicts):
        raise ValueError("a category cannot conflict with itself")
    work_folder(captures.sparkSession, "conflicts")  # ensures a reliable checkpoint folder
    pages = restrict_to_sites(captures, site_endpoints(accepted_sites(site_inputs, layout), layout), layout)
    listings = ready_captures(parsed_listing_pages(pages, layout))
    details = ready_captures(parsed_detail_pages(pages, layout))

    site = site_of_page(F.col("url"), layout.listing_path, layout.detail_path)
    rows = listings.select("capture_id", site.alias("site_url"), F.explode("rows").alias("row")).where(is_group_row(F.col("row"), layout))
    listed_groups = rows.select("capture_id", "site_url", F.concat("site_url", F.lit(layout.detail_path), "row.row_key").alias("page_url")).distinct()
    listing_order = capture_sequence(listings).checkpoint()
    listed = _spans(listed_groups.join(listing_order, "capture_id").select("url", "site_url", "page_url", "seq"), ["url", "site_url", "page_url"], listing_order)

    names = sorted({name for pair in conflicts for name in pair})
    held_names = F.array_intersect(F.transform("categories", lambda c: c["name"]), F.array(*map(F.lit, names)))
    granted = details.select("capture_id", F.array_distinct("users.uid").alias("uids"), F.explode(held_names).alias("category_name"))
    granted = granted.select("capture_id", F.explode("uids").alias("user_uid"), "category_name").where("user_uid <> ''").distinct()
    page_order = capture_sequence(details).checkpoint()
    keys = ["url", "user_uid", "category_name"]
    grants = _spans(granted.join(page_order, "capture_id").select(*keys, "seq"), keys, page_order)

    held = overlapping_spans(listed.drop("url"), grants.withColumnRenamed("url", "page_url"), ["page_url"])
    held = covered_spans(held, ["site_url", "user_uid", "category_name"])
    pairs = F.array(*(F.struct(F.lit(a).alias("category_a"), F.lit(b).alias("category_b")) for a, b in conflicts))
    concerned = F.filter(pairs, lambda p: (p["category_a"] == F.col("category_name")) | (p["category_b"] == F.col("category_name")))
    in_pairs = held.withColumn("_pair", F.explode(concerned)).select("site_url", "user_uid", "_pair.*", "held_from", "held_to")
    return covered_spans(in_pairs, ["site_url", "user_uid", "category_a", "category_b"], least=2)
