"""Which captures of a page say something new, so that the others need not be kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.urls import page_kind
from ..layout import DEFAULT_LAYOUT, PageLayout
from .ordering import number_rows, running_sum
from .roster import page_reason, parsed_detail_pages, parsed_listing_pages
from .sizing import DEFAULT_ID_BROADCAST_ROWS, broadcast_if_small, work_folder


def page_statements(captures: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """``capture_id, url, says``: why a page can't be read, or a digest of what the roster takes from it.

    ``says`` is NULL for pages that the roster doesn't read. Pages are parsed where they are
    scanned; only this narrow result is moved. Repeated rows count once.
    """
    kind = page_kind(F.col("url"), layout.listing_path, layout.detail_path)
    reason = page_reason(F.col("capture_id"), F.col("login"), F.col("html_null"), F.col("gate"))
    group = lambda r, i: F.struct(i.alias("pos"), r["row_key"].alias("key"), F.slice(r["cells"], 2, 4).alias("cells"), F.size(r["cells"]).alias("n"))
    taken = F.filter(F.transform("rows", group), lambda g: (g["n"] >= layout.min_cells) & (g["key"] != ""))
    groups = F.transform(taken, lambda g: F.struct(g["pos"], g["key"], g["cells"]))
    # A list that is missing and an empty one both give the roster nothing.
    options = lambda c: F.coalesce(F.transform(c, lambda o: F.struct(o["uid"], o["name"])), F.array().cast("array<struct<uid:string,name:string>>"))
    digest = lambda *parts: F.sha2(F.to_json(F.struct(*parts)), 256)
    says = lambda pages, *parts: pages.select("capture_id", "url", F.coalesce(reason, digest(*parts)).alias("says"))
    return (
        says(parsed_listing_pages(captures.filter(kind == "listing"), layout), groups.alias("groups"))
        .union(says(parsed_detail_pages(captures.filter(kind == "detail"), layout), options("users").alias("users"), options("categories").alias("categories")))
        .union(captures.filter(kind == "other").select("capture_id", "url", F.lit(None).cast("string")))
        .dropDuplicates(["capture_id"])
    )


def thin_captures(captures: DataFrame, layout: PageLayout = DEFAULT_LAYOUT, **sizes: int) -> DataFrame:
    """One row for each capture: whether it is ``kept``, else ``same_as``, the kept one it repeats.

    A capture is dropped when the previous capture of the same URL says the same, so every
    roster, past or present, can be read from the kept ones. A URL's first capture and pages that
    the roster doesn't read are always kept. ``sizes`` are passed to ``number_rows`` and
    ``running_sum``, which spread a URL that is captured constantly over many tasks.
    """
    work_folder(captures.sparkSession, "thinning")  # ensures a reliable checkpoint folder
    said = page_statements(captures, layout).checkpoint()
    numbered = number_rows(said, ["url"], ["capture_id"], "_seq", **sizes)
    previous = numbered.select("url", (F.col("_seq") + 1).alias("_seq"), F.col("says").alias("_before"))
    kept = F.col("says").isNull() | F.col("_before").isNull() | (F.col("says") != F.col("_before"))
    judged = numbered.join(previous, ["url", "_seq"], "left").select("capture_id", "url", kept.alias("kept")).checkpoint()
    runs = running_sum(judged.withColumn("_new", F.col("kept").cast("int")), ["url"], ["capture_id"], "_new", "_run", **sizes)
    first = runs.filter("kept").select("url", "_run", F.col("capture_id").alias("_first"))
    dropped = runs.filter("not kept").join(first, ["url", "_run"]).select("capture_id", "url", "kept", F.col("_first").alias("same_as"))
    return judged.filter("kept").select("*", F.lit(None).cast("bigint").alias("same_as")).union(dropped)


def without_repeats(captures: DataFrame, thinned: DataFrame) -> DataFrame:
    """The captures that ``thin_captures`` keeps, with all their columns."""
    dropped = broadcast_if_small(thinned.filter("not kept").select("capture_id"), DEFAULT_ID_BROADCAST_ROWS)
    return captures.join(dropped, "capture_id", "left_anti").select(*captures.columns)
