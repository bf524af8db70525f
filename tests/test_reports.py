"""Report jobs against their DuckDB SQL over the same roster tables."""

from __future__ import annotations

import os

import duckdb
import pandas as pd
import pytest

from sitegrid.plans import reports as rep
from sitegrid.plans.roster import build_roster
from sitegrid.sources import tables

from .conftest import as_multiset


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def roster_and_db(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    roster = build_roster(tables.site_inputs(spark, folder), tables.captures(spark, folder))
    con = duckdb.connect()
    for name in ("groups", "users", "categories", "failures", "sites"):
        frame = getattr(roster, name).toPandas()
        con.register(f"{name}_frame", frame)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {name}_frame")
    yield roster, con
    con.close()


CASES = {
    "group_member_counts": (lambda r: rep.group_member_counts(r), rep.GROUP_MEMBER_COUNTS_SQL),
    "empty_groups": (lambda r: rep.empty_groups(r), rep.EMPTY_GROUPS_SQL),
    "duplicate_group_uids": (lambda r: rep.duplicate_group_uids(r.groups), rep.DUPLICATE_GROUP_UIDS_SQL),
    "duplicate_memberships": (lambda r: rep.duplicate_memberships(r.users), rep.DUPLICATE_MEMBERSHIPS_SQL),
    "user_group_counts": (lambda r: rep.user_group_counts(r.users), rep.USER_GROUP_COUNTS_SQL),
    "category_group_counts": (lambda r: rep.category_group_counts(r.categories), rep.CATEGORY_GROUP_COUNTS_SQL),
    "user_category_access": (lambda r: rep.user_category_access(r), rep.USER_CATEGORY_ACCESS_SQL),
    "ad_group_links": (lambda r: rep.ad_group_links(r.groups), rep.AD_GROUP_LINKS_SQL),
    "cross_site_users": (lambda r: rep.cross_site_users(r.users), rep.CROSS_SITE_USERS_SQL),
    "top_users_by_groups": (lambda r: rep.top_users_by_groups(r.users), rep.TOP_USERS_BY_GROUPS_SQL),
    "top_categories": (lambda r: rep.top_categories(r.categories), rep.TOP_CATEGORIES_SQL),
    "failure_summary": (lambda r: rep.failure_summary(r.failures), rep.FAILURE_SUMMARY_SQL),
    "sort_categories": (lambda r: rep.sort_categories(r.categories), rep.SORT_CATEGORIES_SQL),
    "document_order": (lambda r: rep.document_order(r.users), rep.DOCUMENT_ORDER_SQL),
    "group_name_collisions": (lambda r: rep.group_name_collisions(r.groups), rep.GROUP_NAME_COLLISIONS_SQL),
    "attach_parent": (lambda r: rep.attach_parent(r), rep.ATTACH_PARENT_SQL),
    "site_roster_summary": (lambda r: rep.site_roster_summary(r), rep.SITE_ROSTER_SUMMARY_SQL),
    "site_access_matrix": (lambda r: rep.site_access_matrix(r), rep.SITE_ACCESS_MATRIX_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_equals_sql(roster_and_db, name):
    roster, con = roster_and_db
    build, sql = CASES[name]
    got = build(roster).toPandas()
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    want = pd.DataFrame.from_records(result.fetchall(), columns=columns)
    assert columns == list(got.columns)
    assert as_multiset(got, columns) == as_multiset(want, columns)


def test_approximate_reports_within_bounds(roster_and_db):
    roster, con = roster_and_db
    exact = dict(con.execute("SELECT site_url, count(DISTINCT user_uid) FROM users GROUP BY 1").fetchall())
    for row in rep.approx_distinct_users_per_site(roster.users).collect():
        assert abs(row.est_users - exact[row.site_url]) <= 0.05 * exact[row.site_url]
    sizes = {}
    for row in rep.group_member_counts(roster).collect():
        sizes.setdefault(row.site_url, []).append(row.n_user_rows)
    for row in rep.approx_group_size_quantiles(roster).collect():
        values = sorted(sizes[row.site_url])
        n = len(values)
        assert row.n_groups == n
        for q, got in ((0.5, row.p50), (0.95, row.p95)):
            target = -(-int(q * 100) * n // 100)  # ceil(q * n)
            slack = max(1, int(0.02 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= slack
