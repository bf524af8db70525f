"""Every crawl as a run of its own: what it would have saved from its own captures alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..layout import DEFAULT_LAYOUT, PageLayout
from .roster import Roster, read_roster, roster_tables


def _in_run(address: str) -> Column:
    """An address with its crawl's number before it, so that no two runs share a page."""
    return F.concat_ws(" ", "crawl_id", address)


def replay_roster(runs: DataFrame, captures: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> Roster:
    """The roster of all runs at once; in its tables ``site_url`` starts with the crawl's number.

    A run sees only captures made by its own crawl. Of a page captured several times in the
    run, the latest capture counts.
    """
    return read_roster(runs.select(_in_run("site_url").alias("site_url")), captures.withColumn("url", _in_run("url")), layout)


def run_tables(roster: Roster) -> dict[str, DataFrame]:
    """Groups, users and categories of a replay, with ``crawl_id`` as first column."""
    space = F.instr("site_url", " ")
    own = {"crawl_id": F.substring("site_url", F.lit(1), space - 1).cast("bigint"), "site_url": F.substring("site_url", space + 1, F.length("site_url"))}
    return {name: rows.withColumns(own).select("crawl_id", *rows.columns) for name, rows in roster_tables(roster).items()}


def replay_outcomes(runs: DataFrame, roster: Roster) -> DataFrame:
    """One row for each run: the size of its three tables, and whether they are complete.

    ``outcome`` is ``nothing_saved`` without a readable listing, ``partial`` when some listed
    group's page could not be read (``n_unread`` of them), else ``complete``.
    """
    options = lambda column: F.coalesce(F.sum(F.when(F.col("reason").isNull() & F.col(column).isNotNull(), F.size(column))), F.lit(0))
    counts = roster.details.groupBy("site_url").agg(
        F.count(F.lit(1)).alias("n_groups"), options("users").alias("n_users"), options("categories").alias("n_categories"),
        F.count("reason").alias("n_unread"),
    )
    listed = roster.listings.filter(F.col("reason").isNull()).select("site_url", F.lit(True).alias("listed"))
    found = listed.join(counts, "site_url", "left").withColumnRenamed("site_url", "_run")
    outcome = F.when(F.col("listed").isNull(), "nothing_saved").when(F.col("n_unread") > 0, "partial").otherwise("complete")
    numbers = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_groups", "n_users", "n_categories", "n_unread")]
    return runs.join(found, _in_run("site_url") == F.col("_run"), "left").select("crawl_id", "site_url", "status", outcome.alias("outcome"), *numbers)
