"""What extraction leaves out of pages that it could read, and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.htmlscan import Selector
from ..functions.text import text_trimmed
from ..layout import DEFAULT_LAYOUT, PageLayout
from ..operators.elements import match_html
from .roster import Roster
from .sizing import broadcast_if_small, spread_for_parse

COLUMNS = ("site_url", "url", "record_kind", "pos", "reason", "label")


def _dropped_options(cell: Column, element: Column) -> Column:
    """Options left out of a list: those without a value, or all if no table cell holds the list."""
    options = lambda box, reason: F.transform(
        box["children"], lambda o, i: F.struct(i.cast("int").alias("pos"), reason(o).alias("reason"), text_trimmed(o["texts"]).alias("label"))
    )
    unvalued = options(cell, lambda o: F.when(~F.map_contains_key(o["attrs"], "value"), F.lit("no_value")))
    found = F.when(cell.isNotNull(), unvalued).otherwise(options(element, lambda o: F.lit("not_a_cell")))
    return F.filter(found, lambda o: o["reason"].isNotNull())


def dropped_records(roster: Roster, captures: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One row for each grid row or option of a current, readable page that is in no roster table.

    Grid rows are left out for having too few cells or no key, options for having no value or
    standing in a list whose container is not a table cell. ``pos`` counts all grid rows of the
    page, or all options of the list, from 0. Group pages are read once more for this, since the
    roster keeps only the options that it takes.
    """
    row = F.col("row")
    reason = F.when(F.size(row["cells"]) < layout.min_cells, "too_few_cells").when(F.coalesce(row["row_key"], F.lit("")) == "", "no_key")
    groups = roster.listings.filter(F.col("reason").isNull()).select("site_url", F.col("listing_url").alias("url"), F.posexplode("rows").alias("pos", "row"))
    groups = groups.select(
        "site_url", "url", F.lit("group").alias("record_kind"), "pos", reason.alias("reason"), F.get(row["cells"], F.lit(1)).alias("label")
    ).filter(F.col("reason").isNotNull())

    lists = {"user": layout.users_id, "category": layout.categories_id}
    selectors = [
        Selector(f"{kind}_{tag or 'any'}", tag, "id", value, child_tag="option", first_only=True) for kind, value in lists.items() for tag in ("td", None)
    ]
    pages = roster.details.filter(F.col("reason").isNull()).select("site_url", "url", "capture_id").distinct()
    html = captures.select("capture_id", "html").join(broadcast_if_small(pages), "capture_id")
    parsed = spread_for_parse(html).select("capture_id", "site_url", "url", match_html(F.col("html"), selectors).alias("m"))
    left_out = parsed.select(
        "capture_id", "site_url", "url",
        *[_dropped_options(F.get(F.col(f"m.{kind}_td"), F.lit(0)), F.get(F.col(f"m.{kind}_any"), F.lit(0))).alias(kind) for kind in lists],
    ).filter((F.size("user") > 0) | (F.size("category") > 0)).dropDuplicates(["capture_id"])
    for kind in lists:
        groups = groups.unionByName(left_out.select("site_url", "url", F.lit(kind).alias("record_kind"), F.inline(kind)))
    return groups.select(*COLUMNS)
