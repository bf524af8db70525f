"""How often a page that could not be read was fetched again with success."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.htmlscan import Selector
from ..functions.urls import is_login_page, page_kind, site_of_page
from ..layout import DEFAULT_LAYOUT, PageLayout
from ..operators.elements import match_html
from .sizing import spread_for_parse


def capture_retry_effectiveness(captures: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per site and page kind: failed captures, and how many a later one of the same crawl made good.

    A capture failed when it has no page source, ended on the sign-in host or lacks the element
    that its kind of page must hold. It is recovered when the same crawl captured the same URL
    successfully later on. Every page is parsed once, before rows are moved; afterwards only
    ids and flags are shuffled.
    """
    kind = page_kind(F.col("url"), layout.listing_path, layout.detail_path)
    pages = captures.select("capture_id", "crawl_id", "url", "final_url", "html").filter(kind != "other")
    gates = match_html(F.col("html"), (
        Selector("listing", None, "id", layout.row_id, exists_only=True),
        Selector("detail", None, "id", layout.users_id, exists_only=True),
    ))
    parsed = spread_for_parse(pages).select(
        "capture_id", "crawl_id", "url", is_login_page(F.col("final_url"), layout.login_host).alias("sign_in"), gates.alias("gates")
    )
    gate = F.when(kind == "listing", F.col("gates.listing")).otherwise(F.col("gates.detail"))
    tried = parsed.select(
        "capture_id", "crawl_id", "url", "sign_in", (~F.col("sign_in") & F.coalesce(gate, F.lit(False))).alias("ready")
    ).dropDuplicates(["capture_id"]).persist(StorageLevel.MEMORY_AND_DISK)

    last_ready = tried.filter("ready").groupBy("crawl_id", "url").agg(F.max("capture_id").alias("last_ready"))
    failed = tried.filter("not ready").join(last_ready, ["crawl_id", "url"], "left")
    site = site_of_page(F.col("url"), layout.listing_path, layout.detail_path)
    return failed.groupBy(site.alias("site_url"), kind.alias("page_kind")).agg(
        F.count(F.lit(1)).alias("n_failed"),
        F.count_if("sign_in").alias("n_sign_in"),
        F.count_if(F.col("last_ready") > F.col("capture_id")).alias("n_recovered"),
    ).withColumn("recovery_rate", F.col("n_recovered") / F.col("n_failed"))
