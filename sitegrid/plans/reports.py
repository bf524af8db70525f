"""Reports over the roster tables: counts, duplicates, access, rankings, site summaries.

Each function takes the Groups, Users or Categories DataFrames (or a Roster) and returns a
DataFrame. Aggregations are plain ``groupBy`` with map-side partial aggregation, so a site
or user holding a large share of the rows is pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..layout import WS
from .ordering import number_rows
from .roster import Roster


def sorted_distinct(col: str):
    """Distinct values of a column as an array sorted by code point."""
    return F.array_sort(F.collect_set(col))


# -- per group -------------------------------------------------------------------------
def group_member_counts(roster: Roster) -> DataFrame:
    """Per group row: user rows, distinct users, distinct categories, and detail page state."""
    return roster.details.select(
        "site_url", "group_pos", "group_uid", "group_name",
        _n_listed(F.col("users")).alias("n_user_rows"),
        _n_listed(F.array_distinct("users.uid")).alias("n_users"),
        _n_listed(F.array_distinct("categories.uid")).alias("n_categories"),
        F.coalesce(F.col("reason"), F.lit("ready")).alias("detail_status"),
    )


def _n_listed(options: Column) -> Column:
    """Entries of a list on a group's page; 0 when the page could not be read."""
    return F.when(F.col("reason").isNull(), F.coalesce(F.array_size(options), F.lit(0))).otherwise(F.lit(0)).cast("bigint")


def empty_groups(roster: Roster) -> DataFrame:
    """Groups whose detail page was read but lists no members."""
    empty = roster.details.filter(F.col("reason").isNull() & (_n_listed(F.col("users")) == 0))
    return empty.select("site_url", "group_pos", "group_uid", "group_name")


def duplicate_group_uids(groups: DataFrame) -> DataFrame:
    """Group uids listed more than once in one site's grid, with their names."""
    return (
        groups.groupBy("site_url", "group_uid")
        .agg(F.count(F.lit(1)).alias("n_rows"), sorted_distinct("group_name").alias("group_names"))
        .filter(F.col("n_rows") >= 2)
    )


def duplicate_memberships(users: DataFrame) -> DataFrame:
    """Users listed more than once in one group row's member list."""
    return (
        users.groupBy("site_url", "group_pos", "user_uid")
        .agg(F.any_value("group_uid").alias("group_uid"), F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") >= 2)
        .select("site_url", "group_pos", "group_uid", "user_uid", "n_rows")
    )


def group_name_key(name):
    """Lower-case, collapse whitespace runs (WS and U+200B) to one space, trim the ends."""
    ws_class = "[" + "".join(f"\\x{{{ord(c):04X}}}" for c in WS + "​") + "]+"
    return F.btrim(F.regexp_replace(F.lower(name), ws_class, " "), F.lit(" "))


def group_name_collisions(groups: DataFrame) -> DataFrame:
    """Different group uids of one site whose names differ only in case and spacing."""
    return (
        groups.select("site_url", "group_uid", group_name_key(F.col("group_name")).alias("name_key"))
        .groupBy("site_url", "name_key")
        .agg(F.count_distinct("group_uid").alias("n_uids"), sorted_distinct("group_uid").alias("group_uids"))
        .filter(F.col("n_uids") >= 2)
    )


# -- per user / category -----------------------------------------------------------------
def user_group_counts(users: DataFrame) -> DataFrame:
    """Per site user: distinct groups, their uids and the user's name spellings."""
    return users.groupBy("site_url", "user_uid").agg(
        F.count_distinct("group_uid").alias("n_groups"),
        sorted_distinct("group_uid").alias("group_uids"),
        sorted_distinct("user_name").alias("user_names"),
    )


def category_group_counts(categories: DataFrame) -> DataFrame:
    """Per site category: distinct granting groups, rows, and name spellings."""
    return categories.groupBy("site_url", "category_uid").agg(
        F.count_distinct("group_uid").alias("n_groups"),
        F.count(F.lit(1)).alias("n_rows"),
        sorted_distinct("category_name").alias("category_names"),
    )


def _members_with_categories(roster: Roster) -> DataFrame:
    """Each distinct member of a group row, with the group's distinct categories as a list."""
    ready = roster.details.filter(F.col("reason").isNull())
    return ready.select(
        "site_url", "group_uid", F.array_distinct("categories.uid").alias("category_uids"),
        F.explode(F.array_distinct("users.uid")).alias("user_uid"),
    )


def user_category_access(roster: Roster) -> DataFrame:
    """Which categories each user reaches, and through which groups.

    A group's page lists both its members and its categories, so they are paired on their
    own row, without a join.
    """
    return (
        _members_with_categories(roster)
        .select("site_url", "group_uid", "user_uid", F.explode("category_uids").alias("category_uid"))
        .groupBy("site_url", "user_uid", "category_uid")
        .agg(F.count_distinct("group_uid").alias("n_groups"), sorted_distinct("group_uid").alias("via_groups"))
    )


def site_access_matrix(roster: Roster) -> DataFrame:
    """Per site user: every category reachable through any of the user's groups, sorted.

    Users in groups without categories get an empty list; '' uids are kept as in Users.
    """
    reach = _members_with_categories(roster).select("site_url", "user_uid", F.explode_outer("category_uids").alias("category_uid"))
    per_user = reach.groupBy("site_url", "user_uid").agg(sorted_distinct("category_uid").alias("categories"))
    return per_user.select("site_url", "user_uid", F.size("categories").cast("bigint").alias("n_categories"), "categories")


def ad_group_links(groups: DataFrame) -> DataFrame:
    """Directory groups synchronised into project groups, across all sites."""
    return (
        groups.filter(F.col("ad_group") != "")
        .groupBy("ad_group")
        .agg(
            F.count_distinct("site_url").alias("n_sites"),
            F.count(F.lit(1)).alias("n_group_rows"),
            sorted_distinct("site_url").alias("sites"),
        )
    )


def cross_site_users(users: DataFrame) -> DataFrame:
    """Users who are members on two or more sites."""
    per_site = users.filter(F.col("user_uid") != "").select("user_uid", "site_url", "group_uid").distinct()
    return (
        per_site.groupBy("user_uid")
        .agg(
            F.count_distinct("site_url").alias("n_sites"),
            sorted_distinct("site_url").alias("sites"),
            F.count(F.lit(1)).alias("n_groups"),
        )
        .filter(F.col("n_sites") >= 2)
    )


def top_users_by_groups(users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users in most groups on each site (ties by uid).

    ``row_number() <= k`` lets Spark keep only the top ``k`` per site in each task before
    the shuffle, so a large site never reaches one task whole.
    """
    counts = user_group_counts(users).filter(F.col("user_uid") != "")
    w = Window.partitionBy("site_url").orderBy(F.col("n_groups").desc(), F.col("user_uid"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("site_url", "rank", "user_uid", "n_groups")
    )


def top_categories(categories: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` categories granted to most groups on each site (ties by uid)."""
    counts = category_group_counts(categories)
    w = Window.partitionBy("site_url").orderBy(F.col("n_groups").desc(), F.col("category_uid"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("site_url", "rank", "category_uid", F.get(F.col("category_names"), 0).alias("category_name"), "n_groups")
    )


def approx_distinct_users_per_site(users: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct member uids per site ('' counts as a value)."""
    return users.groupBy("site_url").agg(F.approx_count_distinct("user_uid", rsd).cast("double").alias("est_users"))


def approx_group_size_quantiles(roster: Roster, accuracy: int = 1000) -> DataFrame:
    """Per site: group rows, and approximate median and 95th percentile of member rows."""
    sizes = group_member_counts(roster)
    q = F.percentile_approx("n_user_rows", [0.5, 0.95], accuracy)
    return sizes.groupBy("site_url").agg(F.count(F.lit(1)).alias("n_groups"), q.alias("q")).select(
        "site_url", "n_groups", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p95")
    )


# -- per site --------------------------------------------------------------------------
def failure_summary(failures: DataFrame) -> DataFrame:
    """Unreadable pages per site, page kind and reason."""
    kind = F.when(F.col("group_uid").isNull(), F.lit("listing")).otherwise(F.lit("detail"))
    return failures.groupBy("site_url", kind.alias("page_kind"), "reason").agg(F.count(F.lit(1)).alias("n_pages"))


def site_roster_summary(roster: Roster) -> DataFrame:
    """One line per accepted site: listing state, row counts, distinct users, failed details."""
    zero = F.lit(0).cast("bigint")
    g = roster.groups.groupBy("site_url").agg(F.count(F.lit(1)).alias("n_group_rows"))
    u = roster.users.groupBy("site_url").agg(
        F.count(F.lit(1)).alias("n_user_rows"), F.count_distinct("user_uid").alias("n_users")
    )
    c = roster.categories.groupBy("site_url").agg(F.count(F.lit(1)).alias("n_category_rows"))
    f = roster.failures.filter(F.col("group_uid").isNotNull()).groupBy("site_url").agg(
        F.count(F.lit(1)).alias("n_failed_details")
    )
    listing = roster.listings.select("site_url", F.coalesce(F.col("reason"), F.lit("ready")).alias("listing_status"))
    out = listing
    for part in (g, u, c, f):
        out = out.join(part, "site_url", "left")
    return out.select(
        "site_url", "listing_status",
        *[F.coalesce(c, zero).alias(c) for c in ("n_group_rows", "n_user_rows", "n_category_rows", "n_users", "n_failed_details")],
    )


# -- ordered outputs ---------------------------------------------------------------------
def sort_categories(categories: DataFrame) -> DataFrame:
    """Categories with ``row_no`` per site by name (code point), then group_pos, option_pos."""
    return number_rows(categories, ["site_url"], ["category_name", "group_pos", "option_pos"]).select(
        *categories.columns, "row_no"
    )


def document_order(users: DataFrame) -> DataFrame:
    """Users with ``row_no`` per site in page order: grid position, then option position."""
    return number_rows(users, ["site_url"], ["group_pos", "option_pos"]).select(*users.columns, "row_no")


def attach_parent(roster: Roster) -> DataFrame:
    """Both option lists of each ready detail page, with the group row's uid and name."""
    ready = roster.details.filter(F.col("reason").isNull())
    parts = []
    for list_name in ("users", "categories"):
        parts.append(
            ready.select(
                "site_url", "group_pos", "group_uid", "group_name", F.lit(list_name).alias("list"),
                F.posexplode(list_name).alias("option_pos", "o"),
            ).select(
                "site_url", "group_pos", "group_uid", "group_name", "list",
                F.col("option_pos").cast("int").alias("option_pos"), F.col("o.uid").alias("uid"), F.col("o.name").alias("name"),
            )
        )
    return parts[0].unionByName(parts[1])


# Reference SQL (DuckDB) for the reports, over views of the roster tables named groups,
# users, categories and failures. Tests compare the Spark reports with them.
GROUP_MEMBER_COUNTS_SQL = """
SELECT g.site_url, g.group_pos, g.group_uid, g.group_name,
  (SELECT count(*) FROM users u WHERE u.site_url = g.site_url AND u.group_pos = g.group_pos) AS n_user_rows,
  (SELECT count(DISTINCT user_uid) FROM users u WHERE u.site_url = g.site_url AND u.group_pos = g.group_pos) AS n_users,
  (SELECT count(DISTINCT category_uid) FROM categories c WHERE c.site_url = g.site_url AND c.group_pos = g.group_pos)
    AS n_categories,
  coalesce((SELECT any_value(reason) FROM failures f WHERE f.site_url = g.site_url AND f.group_uid = g.group_uid),
           'ready') AS detail_status
FROM groups g
"""
EMPTY_GROUPS_SQL = """
SELECT g.site_url, g.group_pos, g.group_uid, g.group_name FROM groups g
WHERE NOT EXISTS (SELECT 1 FROM failures f WHERE f.site_url = g.site_url AND f.group_uid = g.group_uid)
  AND NOT EXISTS (SELECT 1 FROM users u WHERE u.site_url = g.site_url AND u.group_pos = g.group_pos)
"""
DUPLICATE_GROUP_UIDS_SQL = """
SELECT site_url, group_uid, count(*) AS n_rows, list_sort(list(DISTINCT group_name)) AS group_names
FROM groups GROUP BY 1, 2 HAVING count(*) >= 2
"""
DUPLICATE_MEMBERSHIPS_SQL = """
SELECT site_url, group_pos, any_value(group_uid) AS group_uid, user_uid, count(*) AS n_rows
FROM users GROUP BY site_url, group_pos, user_uid HAVING count(*) >= 2
"""
USER_GROUP_COUNTS_SQL = """
SELECT site_url, user_uid, count(DISTINCT group_uid) AS n_groups, list_sort(list(DISTINCT group_uid)) AS group_uids,
       list_sort(list(DISTINCT user_name)) AS user_names
FROM users GROUP BY 1, 2
"""
CATEGORY_GROUP_COUNTS_SQL = """
SELECT site_url, category_uid, count(DISTINCT group_uid) AS n_groups, count(*) AS n_rows,
       list_sort(list(DISTINCT category_name)) AS category_names
FROM categories GROUP BY 1, 2
"""
USER_CATEGORY_ACCESS_SQL = """
SELECT u.site_url, u.user_uid, c.category_uid, count(DISTINCT u.group_uid) AS n_groups,
       list_sort(list(DISTINCT u.group_uid)) AS via_groups
FROM users u JOIN categories c ON u.site_url = c.site_url AND u.group_pos = c.group_pos
GROUP BY 1, 2, 3
"""
AD_GROUP_LINKS_SQL = """
SELECT ad_group, count(DISTINCT site_url) AS n_sites, count(*) AS n_group_rows, list_sort(list(DISTINCT site_url)) AS sites
FROM groups WHERE ad_group <> '' GROUP BY 1
"""
CROSS_SITE_USERS_SQL = """
SELECT user_uid, count(DISTINCT site_url) AS n_sites, list_sort(list(DISTINCT site_url)) AS sites,
       count(DISTINCT (site_url, group_uid)) AS n_groups
FROM users WHERE user_uid <> '' GROUP BY 1 HAVING count(DISTINCT site_url) >= 2
"""
TOP_USERS_BY_GROUPS_SQL = """
SELECT site_url, CAST(rank AS INTEGER) AS rank, user_uid, n_groups FROM (
  SELECT site_url, user_uid, n_groups,
         row_number() OVER (PARTITION BY site_url ORDER BY n_groups DESC, user_uid) AS rank
  FROM (SELECT site_url, user_uid, count(DISTINCT group_uid) AS n_groups FROM users WHERE user_uid <> '' GROUP BY 1, 2)
) WHERE rank <= 10
"""
TOP_CATEGORIES_SQL = """
SELECT site_url, CAST(rank AS INTEGER) AS rank, category_uid, category_name, n_groups FROM (
  SELECT site_url, category_uid, min(category_name) AS category_name, count(DISTINCT group_uid) AS n_groups,
         row_number() OVER (PARTITION BY site_url ORDER BY count(DISTINCT group_uid) DESC, category_uid) AS rank
  FROM categories GROUP BY 1, 2
) WHERE rank <= 3
"""
FAILURE_SUMMARY_SQL = """
SELECT site_url, CASE WHEN group_uid IS NULL THEN 'listing' ELSE 'detail' END AS page_kind, reason, count(*) AS n_pages
FROM failures GROUP BY 1, 2, 3
"""
SORT_CATEGORIES_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY site_url ORDER BY category_name, group_pos, option_pos) AS INTEGER) AS row_no
FROM categories
"""
DOCUMENT_ORDER_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY site_url ORDER BY group_pos, option_pos) AS INTEGER) AS row_no FROM users
"""
GROUP_NAME_COLLISIONS_SQL = r"""
SELECT site_url, name_key, count(DISTINCT group_uid) AS n_uids, list_sort(list(DISTINCT group_uid)) AS group_uids
FROM (
  SELECT site_url, group_uid,
    trim(regexp_replace(lower(group_name),
      '[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200B}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+',
      ' ', 'g'), ' ') AS name_key
  FROM groups
) GROUP BY 1, 2 HAVING count(DISTINCT group_uid) >= 2
"""
ATTACH_PARENT_SQL = """
SELECT site_url, group_pos, group_uid, group_name, 'users' AS list, option_pos, user_uid AS uid, user_name AS name FROM users
UNION ALL
SELECT site_url, group_pos, group_uid, group_name, 'categories', option_pos, category_uid, category_name FROM categories
"""
SITE_ROSTER_SUMMARY_SQL = """
SELECT s.site_url,
  coalesce((SELECT any_value(reason) FROM failures f WHERE f.site_url = s.site_url AND f.group_uid IS NULL), 'ready')
    AS listing_status,
  (SELECT count(*) FROM groups g WHERE g.site_url = s.site_url) AS n_group_rows,
  (SELECT count(*) FROM users u WHERE u.site_url = s.site_url) AS n_user_rows,
  (SELECT count(*) FROM categories c WHERE c.site_url = s.site_url) AS n_category_rows,
  (SELECT count(DISTINCT user_uid) FROM users u WHERE u.site_url = s.site_url) AS n_users,
  (SELECT count(*) FROM failures f WHERE f.site_url = s.site_url AND f.group_uid IS NOT NULL) AS n_failed_details
FROM sites s
"""
SITE_ACCESS_MATRIX_SQL = """
SELECT m.site_url, m.user_uid,
  (SELECT count(DISTINCT c.category_uid) FROM users u JOIN categories c
     ON u.site_url = c.site_url AND u.group_pos = c.group_pos
   WHERE u.site_url = m.site_url AND u.user_uid = m.user_uid) AS n_categories,
  coalesce((SELECT list_sort(list(DISTINCT c.category_uid)) FROM users u JOIN categories c
     ON u.site_url = c.site_url AND u.group_pos = c.group_pos
   WHERE u.site_url = m.site_url AND u.user_uid = m.user_uid), []) AS categories
FROM (SELECT DISTINCT site_url, user_uid FROM users) m
"""
