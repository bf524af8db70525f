"""Ready-to-run jobs: each takes a SparkSession and the folder holding the input tables.

The folder holds ``site_inputs``, ``captures``, ``crawl_runs``, ``capture_events`` and
``pages`` as ``{name}.parquet``. Every job returns a DataFrame (lazy unless it writes);
jobs that write put their output under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.text import strip_whitespace, text_compact, text_trimmed
from .functions.urls import normalize_url as normalize_url_col
from .functions.urls import validate_site_url as validate_site_url_col
from .layout import DETAIL_MARKER, LISTING_PATH, OUTPUT_NAME, ROW_ID, USERS_ID
from .operators import captures as cap_ops
from .operators import elements as el
from .plans import cleanups, conflicts, crawl_plan, dropped
from .plans import events as ev
from .plans import graph
from .plans import history as hist
from .plans import reports as rep
from .plans import live_rosters, replays, retries, reviews, roles, suggestions, thinning
from .plans.roster import Roster, build_roster, keep_latest_captures, roster_tables, roster_union_of
from .sinks import tables as sink_tables
from .sinks import workbooks
from .sources import sites as site_src
from .sources import tables
from .streaming import alarms, streams
from .streaming.incremental import refresh_roster
from .streaming.roster_store import RosterStore
from .plans.sizing import work_folder

AS_OF = _dt.datetime(2026, 4, 1, tzinfo=_dt.timezone.utc)
REVIEWED_AT = _dt.datetime(2026, 6, 29, tzinfo=_dt.timezone.utc)


def _roster(spark: SparkSession, folder: str, captures: DataFrame | None = None) -> Roster:
    caps = tables.captures(spark, folder) if captures is None else captures
    return build_roster(tables.site_inputs(spark, folder), caps)


# -- site intake and URLs ----------------------------------------------------------------
def load_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise and validate every input; write accepted distinct sites and rejected inputs."""
    inputs = tables.site_inputs(spark, folder)
    sink_tables.publish_tables(
        {"accepted_sites": site_src.accepted_sites(inputs), "rejected_inputs": site_src.rejected_inputs(inputs)},
        work_folder(spark, "site_intake"), f"run-{uuid.uuid4().hex[:12]}",
    )
    return site_src.load_sites(inputs)


def normalize_url(spark: SparkSession, folder: str) -> DataFrame:
    inputs = tables.site_inputs(spark, folder)
    return inputs.select("input_id", normalize_url_col(F.col("raw_url")).alias("site_url"))


def strip_whitespace_job(spark: SparkSession, folder: str) -> DataFrame:
    inputs = tables.site_inputs(spark, folder)
    return inputs.select("input_id", strip_whitespace(F.col("raw_url")).alias("stripped"))


def validate_site_url(spark: SparkSession, folder: str) -> DataFrame:
    inputs = tables.site_inputs(spark, folder)
    return inputs.select("input_id", validate_site_url_col(F.col("raw_url")).alias("valid"))


def site_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    return site_src.site_endpoints(site_src.accepted_sites(tables.site_inputs(spark, folder)))


def suggest_intended_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted sites that whoever typed a rejected address most likely meant."""
    return suggestions.suggest_intended_sites(tables.site_inputs(spark, folder))


# -- captures --------------------------------------------------------------------------------
def latest_captures(spark: SparkSession, folder: str) -> DataFrame:
    return cap_ops.latest_captures(tables.captures(spark, folder))


def flag_login_pages(spark: SparkSession, folder: str) -> DataFrame:
    return cap_ops.flag_login_pages(tables.captures(spark, folder))


def parse_capture_urls(spark: SparkSession, folder: str) -> DataFrame:
    return cap_ops.parse_capture_urls(tables.captures(spark, folder))


def capture_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean captures and quarantined captures (with their issue) apart; report each capture."""
    caps = tables.captures(spark, folder)
    clean, quarantined = cap_ops.split_by_quality(cap_ops.dedupe_captures(caps))
    sink_tables.publish_tables(
        {"clean": clean, "quarantined": quarantined}, work_folder(spark, "capture_quality"), f"run-{uuid.uuid4().hex[:12]}"
    )
    return cap_ops.capture_quality_report(caps)


def dedupe_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write the capture store without replayed copies and return what was written."""
    run = sink_tables.publish_tables(
        {"captures": cap_ops.dedupe_captures(tables.captures(spark, folder))},
        work_folder(spark, "dedupe_captures"), f"run-{uuid.uuid4().hex[:12]}",
    )
    return spark.read.schema(tables.CAPTURES_DDL).parquet(f"{run}/captures")


# -- HTML elements -------------------------------------------------------------------------
def select_elements(spark: SparkSession, folder: str) -> DataFrame:
    return el.select_elements(tables.captures(spark, folder), "tr", "id", ROW_ID)


def select_first(spark: SparkSession, folder: str) -> DataFrame:
    return el.select_first(tables.captures(spark, folder), "td", USERS_ID)


def has_element(spark: SparkSession, folder: str) -> DataFrame:
    return el.has_element(tables.captures(spark, folder), ROW_ID)


def table_rows(spark: SparkSession, folder: str) -> DataFrame:
    return el.table_rows(tables.captures(spark, folder), ROW_ID)


def list_options(spark: SparkSession, folder: str) -> DataFrame:
    return el.list_options(tables.captures(spark, folder), USERS_ID)


def element_attr(spark: SparkSession, folder: str) -> DataFrame:
    return el.element_attribute(select_elements(spark, folder), "rowid")


def require_cells(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return table_rows(spark, folder).filter(F.col("n_cells") >= n)


def require_key(spark: SparkSession, folder: str) -> DataFrame:
    return table_rows(spark, folder).filter(F.col("row_key").isNotNull() & (F.col("row_key") != ""))


def project_cells(spark: SparkSession, folder: str) -> DataFrame:
    rows = require_cells(spark, folder)
    return rows.select(
        "capture_id", "row_pos",
        *[F.get(F.col("cells"), i).alias(name) for i, name in
          enumerate(("group_name", "group_description", "ad_group", "last_synchronized"), start=1)],
    )


def _latest_pages_of_kind(spark: SparkSession, folder: str, listing: bool) -> DataFrame:
    url = F.col("url")
    pages = tables.captures(spark, folder).filter(url.endswith(LISTING_PATH) if listing else url.contains(DETAIL_MARKER))
    return keep_latest_captures(pages)


def text_compact_job(spark: SparkSession, folder: str) -> DataFrame:
    cells = el.select_elements(_latest_pages_of_kind(spark, folder, True), "td", None, None)
    return cells.select("capture_id", F.col("elem_pos").alias("td_pos"), text_compact(F.col("texts")).alias("text"))


def text_trimmed_job(spark: SparkSession, folder: str) -> DataFrame:
    opts = el.select_elements(_latest_pages_of_kind(spark, folder, False), "option", None, None)
    return opts.select("capture_id", F.col("elem_pos").alias("option_pos"), text_trimmed(F.col("texts")).alias("text"))


def page_links(spark: SparkSession, folder: str) -> DataFrame:
    links = el.select_elements(tables.web_pages(spark, folder), "a", None, None, id_col="page_id")
    return links.select(
        "page_id", F.col("elem_pos").alias("link_pos"), F.col("attrs")["href"].alias("href"),
        text_compact(F.col("texts")).alias("link_text"),
    )


def first_ad_block(spark: SparkSession, folder: str) -> DataFrame:
    first = el.select_first(tables.web_pages(spark, folder), "div", "ad", id_col="page_id", attr="class")
    return first.select("page_id", F.when(F.col("found"), text_compact(F.col("texts"))).alias("ad_text"))


# -- roster ------------------------------------------------------------------------------
def extract_groups(spark: SparkSession, folder: str) -> DataFrame:
    return _roster(spark, folder).groups


def extract_users(spark: SparkSession, folder: str) -> DataFrame:
    return _roster(spark, folder).users


def extract_categories(spark: SparkSession, folder: str) -> DataFrame:
    return _roster(spark, folder).categories


def extraction_failures(spark: SparkSession, folder: str) -> DataFrame:
    return _roster(spark, folder).failures


def join_listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    listings = _roster(spark, folder).listings
    return listings.filter(F.col("reason").isNull()).select("site_url", "listing_url", "capture_id")


def join_detail_pages(spark: SparkSession, folder: str) -> DataFrame:
    details = _roster(spark, folder).details
    return details.filter(F.col("reason").isNull()).select("site_url", "group_pos", "group_uid", "url", "capture_id")


def attach_parent(spark: SparkSession, folder: str) -> DataFrame:
    return rep.attach_parent(_roster(spark, folder))


def detail_urls(spark: SparkSession, folder: str) -> DataFrame:
    caps = tables.captures(spark, folder)
    return hist.detail_urls(_roster(spark, folder, caps), caps)


def extract_all(spark: SparkSession, folder: str) -> DataFrame:
    """Whole run: publish groups, users, categories, failures and the site intake, then
    return the three roster tables (read back from what was published) in one table."""
    inputs = tables.site_inputs(spark, folder)
    roster = _roster(spark, folder)
    out = roster_tables(roster)
    out["failures"] = roster.failures
    out["accepted_sites"] = roster.sites
    out["rejected_inputs"] = site_src.rejected_inputs(inputs)
    run = sink_tables.publish_tables(out, work_folder(spark, "extract_all"), f"run-{uuid.uuid4().hex[:12]}")
    published = {name: spark.read.parquet(f"{run}/{name}") for name in ("groups", "users", "categories")}
    return roster_union_of(published["groups"], published["users"], published["categories"])


def roster_as_of(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    caps = tables.captures(spark, folder).filter(F.col("captured_at") <= F.lit(as_of))
    return _roster(spark, folder, caps).users


def union_memberships(spark: SparkSession, folder: str, split: _dt.datetime = AS_OF) -> DataFrame:
    caps = tables.captures(spark, folder)
    run1 = _roster(spark, folder, caps.filter(F.col("captured_at") < F.lit(split))).users
    run2 = _roster(spark, folder, caps).users
    return run1.select(F.lit(1).alias("run_no"), "*").unionByName(run2.select(F.lit(2).alias("run_no"), "*"))


def sort_categories(spark: SparkSession, folder: str) -> DataFrame:
    return rep.sort_categories(_roster(spark, folder).categories)


def document_order(spark: SparkSession, folder: str) -> DataFrame:
    return rep.document_order(_roster(spark, folder).users)


# -- roster reports ------------------------------------------------------------------------
def group_member_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rep.group_member_counts(_roster(spark, folder))


def empty_groups(spark: SparkSession, folder: str) -> DataFrame:
    return rep.empty_groups(_roster(spark, folder))


def duplicate_group_uids(spark: SparkSession, folder: str) -> DataFrame:
    return rep.duplicate_group_uids(_roster(spark, folder).groups)


def duplicate_memberships(spark: SparkSession, folder: str) -> DataFrame:
    return rep.duplicate_memberships(_roster(spark, folder).users)


def user_group_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rep.user_group_counts(_roster(spark, folder).users)


def user_category_access(spark: SparkSession, folder: str) -> DataFrame:
    return rep.user_category_access(_roster(spark, folder))


def category_group_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rep.category_group_counts(_roster(spark, folder).categories)


def ad_group_links(spark: SparkSession, folder: str) -> DataFrame:
    return rep.ad_group_links(_roster(spark, folder).groups)


def cross_site_users(spark: SparkSession, folder: str) -> DataFrame:
    return rep.cross_site_users(_roster(spark, folder).users)


def group_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return rep.group_name_collisions(_roster(spark, folder).groups)


def site_roster_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rep.site_roster_summary(_roster(spark, folder))


def failure_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rep.failure_summary(_roster(spark, folder).failures)


def top_users_by_groups(spark: SparkSession, folder: str) -> DataFrame:
    return rep.top_users_by_groups(_roster(spark, folder).users)


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return rep.top_categories(_roster(spark, folder).categories)


def approx_distinct_users_per_site(spark: SparkSession, folder: str) -> DataFrame:
    return rep.approx_distinct_users_per_site(_roster(spark, folder).users)


def approx_group_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return rep.approx_group_size_quantiles(_roster(spark, folder))


def capture_freshness(spark: SparkSession, folder: str) -> DataFrame:
    sites = site_src.accepted_sites(tables.site_inputs(spark, folder))
    return hist.capture_freshness(sites, tables.captures(spark, folder))


def orphan_detail_pages(spark: SparkSession, folder: str) -> DataFrame:
    caps = tables.captures(spark, folder)
    return hist.orphan_detail_pages(_roster(spark, folder, caps), caps)


def dropped_records(spark: SparkSession, folder: str) -> DataFrame:
    """Groups, users and categories that extraction leaves out of pages that it could read."""
    caps = tables.captures(spark, folder)
    return dropped.dropped_records(_roster(spark, folder, caps), caps)


def stale_directory_syncs(spark: SparkSession, folder: str) -> DataFrame:
    """Groups fed from a directory group whose synchronisation has stopped."""
    return reviews.stale_directory_syncs(_roster(spark, folder))


def access_review_diff(
    spark: SparkSession, folder: str, start: _dt.datetime = AS_OF, end: _dt.datetime = REVIEWED_AT
) -> DataFrame:
    """Users who gained or lost access to categories between two moments."""
    return reviews.access_review_diff(tables.site_inputs(spark, folder), tables.captures(spark, folder), start, end)


def conflicting_access(spark: SparkSession, folder: str) -> DataFrame:
    """When which users could reach two categories that one person must not hold together."""
    return conflicts.conflicting_access(tables.site_inputs(spark, folder), tables.captures(spark, folder))


def fewest_groups_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """As few groups as possible that still give each user every category they reach now."""
    return cleanups.fewest_groups_per_user(user_category_access(spark, folder))


def rosters_at_listing_time(spark: SparkSession, folder: str, max_gap: _dt.timedelta = live_rosters.ONE_DAY) -> DataFrame:
    """Every captured listing with the member lists that were read soonest after it."""
    return live_rosters.rosters_at_listing_time(tables.captures(spark, folder), max_gap)


# -- history ---------------------------------------------------------------------------
def membership_changes(spark: SparkSession, folder: str) -> DataFrame:
    return hist.membership_changes(tables.captures(spark, folder))


def group_changes(spark: SparkSession, folder: str) -> DataFrame:
    return hist.group_changes(tables.captures(spark, folder))


def group_history(spark: SparkSession, folder: str) -> DataFrame:
    return hist.group_history(tables.captures(spark, folder))


def membership_history(spark: SparkSession, folder: str) -> DataFrame:
    return hist.membership_history(tables.captures(spark, folder))


def thin_capture_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write the captures that changed what their page says, and tell which ones these are."""
    caps = tables.captures(spark, folder)
    thinned = thinning.thin_captures(caps).checkpoint()
    kept = cap_ops.dedupe_captures(thinning.without_repeats(caps, thinned))
    sink_tables.publish_tables({"captures": kept}, work_folder(spark, "thin_captures"), f"run-{uuid.uuid4().hex[:12]}")
    return thinned


# -- crawl and fetch log -------------------------------------------------------------------
def replay_crawl_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tables that each crawl alone would have saved, and tell how complete they are."""
    runs = tables.crawl_runs(spark, folder)
    roster = replays.replay_roster(runs, tables.captures(spark, folder))
    sink_tables.publish_tables(replays.run_tables(roster), work_folder(spark, "crawl_replays"), f"run-{uuid.uuid4().hex[:12]}")
    return replays.replay_outcomes(runs, roster)


def plan_next_crawl(spark: SparkSession, folder: str, crawlers: int = 8) -> DataFrame:
    """Every page to fetch next, shared out so that all crawlers finish at about the same time."""
    roster = _roster(spark, folder)
    return crawl_plan.plan_next_crawl(roster.sites, roster.groups, tables.capture_events(spark, folder), crawlers)


def crawl_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return ev.crawl_coverage(tables.crawl_runs(spark, folder), tables.captures(spark, folder),
                             tables.capture_events(spark, folder))


def crawl_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return ev.crawl_sessions(tables.capture_events(spark, folder))


def daily_capture_volume(spark: SparkSession, folder: str) -> DataFrame:
    return ev.daily_capture_volume(tables.captures(spark, folder))


def fetch_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return ev.fetch_latency_percentiles(tables.capture_events(spark, folder))


def timeouts_by_site(spark: SparkSession, folder: str) -> DataFrame:
    return ev.timeouts_by_site(tables.capture_events(spark, folder))


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    return ev.late_event_report(tables.capture_events(spark, folder))


def capture_retry_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    return retries.capture_retry_effectiveness(tables.captures(spark, folder))


def login_redirect_rate_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return ev.login_redirect_rate_hourly(tables.capture_events(spark, folder))


def event_capture_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return ev.event_capture_reconciliation(tables.captures(spark, folder), tables.capture_events(spark, folder))



# -- incremental -----------------------------------------------------------------------------
def incremental_roster_refresh(
    spark: SparkSession, folder: str, root: str | None = None, cutoff: _dt.datetime | None = None
) -> DataFrame:
    """Bring the roster kept under ``root`` up to the captures stored by ``cutoff``, and return it.

    Call it again with the same ``root`` to read only what was stored since. Without a ``root`` a
    new roster is started under the shared checkpoint folder; without a ``cutoff`` everything
    stored so far counts.
    """
    caps = tables.captures(spark, folder)
    if cutoff is None:
        newest = caps.agg(F.max(F.unix_micros("stored_at"))).first()[0]
        cutoff = _dt.datetime.fromtimestamp((newest or 0) / 1_000_000, tz=_dt.timezone.utc)
    return refresh_roster(spark, tables.site_inputs(spark, folder), caps, root or _run_folder(spark, "roster"), cutoff).roster()


# -- streams ---------------------------------------------------------------------------------
# Each job takes up all files that are there, stops, and returns what its output then holds.
def extract_all_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The whole roster, folded together from the stream of captures."""
    out = _run_folder(spark, "roster-stream")
    store = RosterStore(spark, f"{out}/store", tables.site_inputs(spark, folder))
    arriving = tables.stream_table(spark, folder, "captures", tables.CAPTURES_DDL)
    streams.roster_stream(arriving, store, f"{out}/progress").awaitTermination()
    return store.roster()


def latest_capture_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The latest capture of every URL, from the stream of captures."""
    out = _run_folder(spark, "latest-stream")
    arriving = tables.stream_table(spark, folder, "captures", tables.CAPTURES_DDL)
    streams.latest_per_url(arriving, f"{out}/urls", f"{out}/progress").awaitTermination()
    return streams.newest_rows(spark, f"{out}/urls", ["url"])


def dedupe_capture_events(spark: SparkSession, folder: str) -> DataFrame:
    """The fetch log without redelivered events, from its stream."""
    out = _run_folder(spark, "events-stream")
    arriving = tables.stream_table(spark, folder, "capture_events", tables.EVENTS_DDL)
    streams.dedupe_events(arriving, f"{out}/events", f"{out}/progress").awaitTermination()
    return spark.read.schema(tables.EVENTS_DDL).parquet(f"{out}/events")


def fetch_outcomes_windowed(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly event counts by type, from the stream of the fetch log, open windows included."""
    out = _run_folder(spark, "outcomes-stream")
    arriving = tables.stream_table(spark, folder, "capture_events", tables.EVENTS_DDL)
    streams.fetch_outcomes(arriving, f"{out}/windows", f"{out}/progress").awaitTermination()
    return streams.read_outcomes(spark, f"{out}/windows").drop("closed")


def overdue_page_alarms(spark: SparkSession, folder: str, wait: _dt.timedelta = alarms.ONE_DAY) -> DataFrame:
    """One alarm for each group page that was listed but not captured in time, from the stream of captures."""
    out = _run_folder(spark, "alarm-stream")
    arriving = tables.stream_table(spark, folder, "captures", tables.CAPTURES_DDL)
    alarms.overdue_pages(arriving, f"{out}/alarms", f"{out}/progress", wait).awaitTermination()
    return spark.read.schema(alarms.ALARMS_DDL).parquet(f"{out}/alarms")


# -- sinks -------------------------------------------------------------------------------------
def _run_folder(spark: SparkSession, name: str) -> str:
    return work_folder(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def write_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write Groups, Users and Categories under a fresh output folder and verify the read-back."""
    return sink_tables.write_tables(roster_tables(_roster(spark, folder)), _run_folder(spark, "tables"))


def write_versioned(spark: SparkSession, folder: str, output: str | None = None, base: str = OUTPUT_NAME) -> DataFrame:
    """Write the three tables as a run under the first free name ``base``, ``base_1``, ... in ``output``.

    Without ``output`` runs gather under the session's shared checkpoint folder.
    """
    return sink_tables.write_versioned(roster_tables(_roster(spark, folder)), output or work_folder(spark, "runs"), base)


def export_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Write one workbook per site and return the cells read back from the written workbooks."""
    r = _roster(spark, folder)
    return workbooks.export_workbooks(r.groups, r.users, r.categories, _run_folder(spark, "workbooks"))


# -- graph -------------------------------------------------------------------------------------
def group_access_components(spark: SparkSession, folder: str) -> DataFrame:
    r = _roster(spark, folder)
    return graph.group_access_components(r.groups, r.users)


def user_access_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.user_access_components(_roster(spark, folder).users)


def group_overlap_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return graph.group_overlap_pairs(_roster(spark, folder).users)


def similar_groups_approx(spark: SparkSession, folder: str) -> DataFrame:
    return graph.similar_groups_approx(_roster(spark, folder).users)


def group_role_clusters(spark: SparkSession, folder: str) -> DataFrame:
    r = _roster(spark, folder)
    return roles.group_role_clusters(r.groups, r.users, r.categories)


def membership_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    r = _roster(spark, folder)
    return roles.membership_anomaly_scores(r.users, r.categories)


def member_turnover_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return hist.member_turnover_monthly(hist.membership_changes(tables.captures(spark, folder)))


def stale_memberships(spark: SparkSession, folder: str) -> DataFrame:
    return hist.stale_memberships(_roster(spark, folder))


def site_access_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return rep.site_access_matrix(_roster(spark, folder))
