"""Site intake: normalise and validate the site addresses people asked for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.urls import detail_prefix, listing_url, normalize_url, validate_site_url
from ..layout import DEFAULT_LAYOUT, WS, PageLayout


def load_sites(site_inputs: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per input: ``input_id, raw_url, site_url, accepted``.

    ``site_url`` is the normalised address and ``accepted`` whether it is a valid site URL;
    NULL input gives NULL and false. Repeated copies of one input_id count once.
    """
    site_url = normalize_url(F.col("raw_url"))
    return (
        site_inputs.select("input_id", "raw_url")
        .dropDuplicates(["input_id"])
        .select("input_id", "raw_url", site_url.alias("site_url"))
        .withColumn("accepted", validate_site_url(F.col("site_url"), layout.site_pattern))
    )


def accepted_sites(site_inputs: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Distinct accepted ``site_url`` values (exact comparison)."""
    site_url = normalize_url(F.col("raw_url"))
    return (
        site_inputs.select(site_url.alias("site_url"))
        .filter(validate_site_url(F.col("site_url"), layout.site_pattern))
        .distinct()
    )


def rejected_inputs(site_inputs: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Inputs that are not valid site addresses after normalising, kept for follow-up."""
    return load_sites(site_inputs, layout).filter(~F.col("accepted"))


def site_endpoints(sites: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """``site_url, listing_url, detail_prefix`` for each accepted site."""
    return sites.select(
        "site_url",
        listing_url(F.col("site_url"), layout.listing_path).alias("listing_url"),
        detail_prefix(F.col("site_url"), layout.detail_path).alias("detail_prefix"),
    )


# Reference SQL (DuckDB, tables as views under their names) stating what the site-intake
# queries return; tests compare the Spark jobs with them.
_WS_SQL = "".join(f"chr({ord(c)})" if i == 0 else f" || chr({ord(c)})" for i, c in enumerate(WS))
_NORMALIZED_SQL = f"rtrim(trim(raw_url, {_WS_SQL}), '/') || '/'"
_VALID_SQL = r"coalesce(regexp_full_match({col}, 'https://[a-zA-Z0-9-]+\.sharepoint\.com/sites/[a-zA-Z0-9_-]+/'), false)"

NORMALIZE_URL_SQL = f"SELECT input_id, {_NORMALIZED_SQL} AS site_url FROM site_inputs"
STRIP_WHITESPACE_SQL = f"SELECT input_id, trim(raw_url, {_WS_SQL}) AS stripped FROM site_inputs"
VALIDATE_SITE_URL_SQL = f"SELECT input_id, {_VALID_SQL.format(col='raw_url')} AS valid FROM site_inputs"
LOAD_SITES_SQL = f"""
SELECT DISTINCT input_id, raw_url, site_url, {_VALID_SQL.format(col='site_url')} AS accepted
FROM (SELECT input_id, raw_url, {_NORMALIZED_SQL} AS site_url FROM site_inputs)
"""
SITE_ENDPOINTS_SQL = f"""
SELECT site_url, site_url || '_layouts/15/PWA/Admin/ManageGroups.aspx' AS listing_url,
       site_url || '_layouts/15/PWA/Admin/AddModifyGroup.aspx?groupUid=' AS detail_prefix
FROM (SELECT DISTINCT {_NORMALIZED_SQL} AS site_url FROM site_inputs)
WHERE {_VALID_SQL.format(col='site_url')}
"""
