"""The capture store: one current page per URL, duplicates, quality checks."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.urls import is_login_page, page_kind, requested_group_uid, site_of_page, validate_site_url
from ..layout import DEFAULT_LAYOUT, PageLayout
from ..plans.sizing import DEFAULT_ID_BROADCAST_ROWS, has_at_most

# Size of the bitmap that tells repeated captures: 2**30 bits are 128 MB at most, enough for 16 million repeated ids.
MOST_FILTER_BITS = 1 << 30
CHOSEN_COLUMNS = ("capture_id", "final_url", "status_code", "html", "captured_at")


def latest_per_url(df: DataFrame, payload: list[str], key: str = "url", order: str = "capture_id") -> DataFrame:
    """Per ``key``, the payload of the row with the highest ``order`` value.

    ``max_by`` aggregates partially on the map side, so a URL captured millions of times
    sends one row per task to the shuffle instead of all its captures.
    """
    chosen = F.max_by(F.struct(*payload), F.col(order)).alias("chosen")
    return df.groupBy(key).agg(chosen).select(key, "chosen.*")


def latest_captures(captures: DataFrame, with_html: bool = True) -> DataFrame:
    """One row per distinct URL with its latest capture (highest capture_id) and ``n_captures``.

    The latest ids come from two narrow columns, so page source is never sorted, and only copies
    of one capture are brought together. Repeated identical rows count once. A list of ids too long to be sent to
    all tasks is joined by hash: current pages move once, as they are.
    """
    cols = [c for c in CHOSEN_COLUMNS if with_html or c != "html"]
    ids = captures.groupBy("url").agg(F.max("capture_id").alias("capture_id"), F.count_distinct("capture_id").alias("n_captures"))
    ids = ids.drop("url").persist(StorageLevel.MEMORY_AND_DISK)  # counted, then joined: one pass
    ids = F.broadcast(ids) if has_at_most(ids, DEFAULT_ID_BROADCAST_ROWS) else ids.hint("shuffle_hash")
    return dedupe_captures(captures).select("url", *cols).join(ids, "capture_id").select("url", *cols, "n_captures")


def _id_filter(ids: DataFrame, most_bits: int) -> tuple[DataFrame, int]:
    """A bitmap of hashed ids in rows of 4 KB, and how many bits it has: 64 for each id, up to ``most_bits``."""
    n_bits = min(most_bits, 64 * max(1, ids.count()))
    slot = F.pmod(F.xxhash64("capture_id"), F.lit(n_bits))
    bits = ids.groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits"))
    return bits, n_bits


def split_copies(captures: DataFrame, most_bits: int = MOST_FILTER_BITS) -> tuple[DataFrame, DataFrame]:
    """(captures that are there once, captures that may be there several times), without moving any.

    Repeated ids are found from the id column alone and put into a bitmap of hashed ids, which has a
    fixed greatest size whatever the store holds and is sent to all tasks. The second part holds all copies, and
    the few other captures that fall on the same bits.
    """
    repeated = captures.groupBy("capture_id").count().filter(F.col("count") > 1).select("capture_id").persist(StorageLevel.MEMORY_AND_DISK)
    bits, n_bits = _id_filter(repeated, most_bits)
    slot = F.pmod(F.xxhash64("capture_id"), F.lit(n_bits))
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_at div 8 as int) + 1, 1)")), 16, 10).cast("int")
    tagged = captures.withColumns({"_bucket": F.bitmap_bucket_number(slot), "_at": F.bitmap_bit_position(slot)})
    tagged = tagged.join(F.broadcast(bits), "_bucket", "left").withColumn("_byte", byte)
    listed = F.coalesce(F.expr("getbit(_byte, cast(_at % 8 as int)) = 1"), F.lit(False))
    return tagged.filter(~listed).select(*captures.columns), tagged.filter(listed).select(*captures.columns)


def dedupe_captures(captures: DataFrame, most_bits: int = MOST_FILTER_BITS) -> DataFrame:
    """The capture store without replayed copies: one row per capture_id, all columns.

    Only copies are brought together; nearly all rows, with their page source, stay in their task.
    """
    singles, copies = split_copies(captures, most_bits)
    return singles.unionByName(copies.dropDuplicates(["capture_id"]))


def flag_login_pages(captures: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """``capture_id, login``: whether the capture ended on the sign-in host."""
    return captures.select("capture_id", is_login_page(F.col("final_url"), layout.login_host).alias("login")).dropDuplicates(
        ["capture_id"]
    )


def capture_issues(captures: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per capture row: ``page_kind`` and the first ``issue`` that makes it unusable, else NULL.

    Issues in order: html_null, login_page, http_error (status NULL or >= 400), truncated
    (no closing html tag). A NULL final_url alone is no issue.
    """
    issue = (
        F.when(F.col("html").isNull(), F.lit("html_null"))
        .when(is_login_page(F.col("final_url"), layout.login_host), F.lit("login_page"))
        .when(F.col("status_code").isNull() | (F.col("status_code") >= 400), F.lit("http_error"))
        .when(~F.lower(F.col("html")).contains("</html>"), F.lit("truncated"))
    )
    return captures.withColumn("page_kind", page_kind(F.col("url"), layout.listing_path, layout.detail_path)).withColumn(
        "issue", issue
    )


def capture_quality_report(captures: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per distinct capture: ``capture_id, url, page_kind, issue, quarantined``."""
    checked = capture_issues(captures, layout).select("capture_id", "url", "page_kind", "issue")
    return checked.dropDuplicates(["capture_id"]).withColumn("quarantined", F.col("issue").isNotNull())


def split_by_quality(captures: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> tuple[DataFrame, DataFrame]:
    """(clean captures, quarantined captures with their ``issue``), both as capture rows."""
    checked = capture_issues(captures, layout)
    clean = checked.filter(F.col("issue").isNull()).drop("issue", "page_kind")
    quarantined = checked.filter(F.col("issue").isNotNull()).drop("page_kind")
    return clean, quarantined


def parse_capture_urls(captures: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per distinct URL: ``page_kind``, ``site_url``, requested ``group_uid``, ``site_valid``."""
    url = F.col("url")
    kind = page_kind(url, layout.listing_path, layout.detail_path)
    site = site_of_page(url, layout.listing_path, layout.detail_path)
    return (
        captures.select("url")
        .distinct()
        .select(
            "url",
            kind.alias("page_kind"),
            F.when(kind != "other", site).alias("site_url"),
            F.when(kind == "detail", requested_group_uid(url, layout.detail_path)).alias("group_uid"),
        )
        .withColumn("site_valid", validate_site_url(F.col("site_url"), layout.site_pattern))
    )


# Reference SQL (DuckDB, tables as views under their names) for the capture-store queries.
_DISTINCT_CAPTURES = "(SELECT DISTINCT * FROM captures)"
LATEST_CAPTURES_SQL = f"""
SELECT url, capture_id, final_url, status_code, html, captured_at, n_captures
FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY capture_id DESC) AS rn,
         count(*) OVER (PARTITION BY url) AS n_captures
  FROM {_DISTINCT_CAPTURES}
) WHERE rn = 1
"""
FLAG_LOGIN_PAGES_SQL = f"""
SELECT capture_id, coalesce(contains(final_url, 'login.microsoftonline.com'), false) AS login
FROM {_DISTINCT_CAPTURES}
"""
DEDUPE_CAPTURES_SQL = f"""
SELECT capture_id, crawl_id, url, final_url, status_code, html, captured_at, stored_at FROM {_DISTINCT_CAPTURES}
"""
_KIND_SQL = """CASE WHEN suffix(url, '_layouts/15/PWA/Admin/ManageGroups.aspx') THEN 'listing'
            WHEN contains(url, '_layouts/15/PWA/Admin/AddModifyGroup.aspx?groupUid=') THEN 'detail'
            ELSE 'other' END"""
CAPTURE_QUALITY_REPORT_SQL = f"""
SELECT capture_id, url, {_KIND_SQL} AS page_kind, issue, issue IS NOT NULL AS quarantined
FROM (
  SELECT *, CASE WHEN html IS NULL THEN 'html_null'
                 WHEN coalesce(contains(final_url, 'login.microsoftonline.com'), false) THEN 'login_page'
                 WHEN status_code IS NULL OR status_code >= 400 THEN 'http_error'
                 WHEN NOT contains(lower(html), '</html>') THEN 'truncated' END AS issue
  FROM {_DISTINCT_CAPTURES}
)
"""
PARSE_CAPTURE_URLS_SQL = r"""
SELECT url, page_kind, site_url, group_uid,
       coalesce(regexp_full_match(site_url, 'https://[a-zA-Z0-9-]+\.sharepoint\.com/sites/[a-zA-Z0-9_-]+/'), false)
         AS site_valid
FROM (
  SELECT url,
    CASE WHEN suffix(url, '_layouts/15/PWA/Admin/ManageGroups.aspx') THEN 'listing'
         WHEN contains(url, '_layouts/15/PWA/Admin/AddModifyGroup.aspx?groupUid=') THEN 'detail'
         ELSE 'other' END AS page_kind,
    CASE WHEN suffix(url, '_layouts/15/PWA/Admin/ManageGroups.aspx')
           THEN left(url, length(url) - length('_layouts/15/PWA/Admin/ManageGroups.aspx'))
         WHEN contains(url, '_layouts/15/PWA/Admin/AddModifyGroup.aspx?groupUid=')
           THEN left(url, strpos(url, '_layouts/15/PWA/Admin/AddModifyGroup.aspx?groupUid=') - 1) END AS site_url,
    CASE WHEN NOT suffix(url, '_layouts/15/PWA/Admin/ManageGroups.aspx')
          AND contains(url, '_layouts/15/PWA/Admin/AddModifyGroup.aspx?groupUid=')
           THEN substr(url, strpos(url, '_layouts/15/PWA/Admin/AddModifyGroup.aspx?groupUid=')
                            + length('_layouts/15/PWA/Admin/AddModifyGroup.aspx?groupUid=')) END AS group_uid
  FROM (SELECT DISTINCT url FROM captures)
)
"""
