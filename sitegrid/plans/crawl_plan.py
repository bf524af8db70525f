"""Plan the next crawl: which crawler fetches which page, and in what order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.urls import detail_prefix
from ..layout import DEFAULT_LAYOUT, PageLayout
from ..sources.sites import site_endpoints
from .events import distinct_events
from .ordering import number_rows, running_sum
from .sizing import work_folder

LISTING_WAIT_MS = 20_000  # a page that was never seen loading may take as long as a crawler waits for it
DETAIL_WAIT_MS = 10_000


def load_times(events: DataFrame) -> DataFrame:
    """``url, est_ms``: the mean time that each page took to load."""
    loads = events.where("event_type = 'loaded' and elapsed_ms >= 0").select("event_id", "url", "elapsed_ms")
    return distinct_events(loads).groupBy("url").agg(F.avg("elapsed_ms").alias("est_ms"))


def share_out(sites: DataFrame, crawlers: int) -> DataFrame:
    """Add ``crawler``, from 1, to rows of ``site_url, site_ms``.

    The sites are laid end to end and the whole is cut into equal lengths. A site goes to the crawler in whose length it
    starts, so none has more than its share and one site.
    """
    total = sites.agg(F.sum("site_ms")).first()[0]
    if not total:
        return sites.withColumn("crawler", F.lit(1))
    laid = running_sum(sites.withColumn("_all", F.lit(0)), ["_all"], ["site_url"], "site_ms", "_end")
    place = F.floor((F.col("_end") - F.col("site_ms")) * crawlers / F.lit(float(total))).cast("int") + 1
    return laid.withColumn("crawler", F.greatest(F.lit(1), F.least(place, F.lit(crawlers)))).drop("_all", "_end")


def plan_next_crawl(sites: DataFrame, groups: DataFrame, events: DataFrame, crawlers: int = 8, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Every page to fetch with its ``crawler``, its ``step`` within the site and the expected time.

    The listing of each site comes first, then the pages of its ``groups`` in the order of the grid, each once. A site
    needs a sign-in of its own, so all its pages go to one crawler.
    """
    if crawlers < 1:
        raise ValueError("a crawl needs at least one crawler")
    work_folder(sites.sparkSession, "crawl_plan")  # ensures a reliable checkpoint folder
    listings = site_endpoints(sites, layout).select("site_url", F.col("listing_url").alias("url"), F.lit(-1).alias("_pos"), F.lit(LISTING_WAIT_MS).alias("_wait"))
    details = groups.select("site_url", F.concat(detail_prefix(F.col("site_url"), layout.detail_path), "group_uid").alias("url"), "group_pos")
    details = details.groupBy("site_url", "url").agg(F.min("group_pos").alias("_pos")).withColumn("_wait", F.lit(DETAIL_WAIT_MS))
    pages = listings.unionByName(details).join(load_times(events), "url", "left")
    pages = pages.withColumn("est_ms", F.coalesce("est_ms", F.col("_wait").cast("double"))).checkpoint()
    shared = share_out(pages.groupBy("site_url").agg(F.sum("est_ms").alias("site_ms")), crawlers)
    steps = number_rows(pages, ["site_url"], ["_pos", "url"], "step")
    return steps.join(shared, "site_url").select("crawler", "site_url", "step", "url", "est_ms")
