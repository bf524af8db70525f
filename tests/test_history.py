"""Changes and validity intervals across captures of one page (pages made up for the test)."""

import datetime as dt

from sitegrid.plans.history import (
    group_changes,
    group_history,
    member_turnover_monthly,
    membership_changes,
    membership_history,
)
from sitegrid.sources.tables import CAPTURES_DDL

SITE = "https://a.sharepoint.com/sites/p/"
DETAIL = SITE + "_layouts/15/PWA/Admin/AddModifyGroup.aspx?groupUid=g1"
LISTING = SITE + "_layouts/15/PWA/Admin/ManageGroups.aspx"
USERS = "ctl00_ctl00_PlaceHolderMain_PWA_PlaceHolderMain_idFormSectionUsers_ctl02_idSwpUsers_BetaList_Container"


def _at(day):
    return dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc)


def _detail(uids):
    opts = "".join(f'<option value="{u}">{u.upper()}</option>' for u in uids)
    return f'<table><tr><td id="{USERS}"><select>{opts}</select></td></tr></table>'


def _listing(rows):
    return "<table>" + "".join(
        f'<tr id="GridDataRow" rowid="{uid}"><td></td><td>{name}</td><td>d</td><td>a</td><td>s</td></tr>'
        for uid, name in rows) + "</table>"


def _caps(spark, rows):
    return spark.createDataFrame(
        [(cid, 1, url, final, 200, html, _at(day), _at(day)) for cid, url, final, html, day in rows], CAPTURES_DDL)


def test_membership_changes_skip_unready_captures(spark):
    caps = _caps(spark, [
        (1, DETAIL, None, _detail(["u1", "u2"]), 1),
        (2, DETAIL, "https://login.microsoftonline.com/", _detail([]), 2),  # not ready: skipped
        (3, DETAIL, None, _detail(["u2", "u3", "u3"]), 3),
        (3, DETAIL, None, _detail(["u2", "u3", "u3"]), 3),  # replayed copy
        (4, DETAIL, None, _detail(["u1", "u2", "u3"]), 4),
    ])
    changes = sorted((r.capture_id, r.prev_capture_id, r.user_uid, r.user_name, r.change)
                     for r in membership_changes(caps).collect())
    assert changes == [(3, 1, "u1", "U1", "removed"), (3, 1, "u3", "U3", "added"), (4, 3, "u1", "U1", "added")]
    history = sorted((r.user_uid, r.valid_from.day, r.valid_to.day if r.valid_to else None, r.is_current)
                     for r in membership_history(caps).collect())
    assert history == [("u1", 1, 3, False), ("u1", 4, None, True), ("u2", 1, None, True), ("u3", 3, None, True)]
    turnover = [(r.n_added, r.n_removed, r.n_changed_captures) for r in member_turnover_monthly(membership_changes(caps)).collect()]
    assert turnover == [(2, 1, 2)]


def test_group_changes_and_history(spark):
    caps = _caps(spark, [
        (1, LISTING, None, _listing([("g1", "A"), ("g2", "B")]), 1),
        (2, LISTING, None, _listing([("g1", "A2"), ("g3", "C"), ("g1", "ignored second row")]), 2),
        (3, LISTING, None, "<html>no grid</html>", 3),  # not ready
        (4, LISTING, None, _listing([("g1", "A"), ("g3", "C")]), 4),
    ])
    changes = sorted((r.capture_id, r.group_uid, r.change, r.old_name, r.new_name) for r in group_changes(caps).collect())
    assert changes == [
        (2, "g1", "renamed", "A", "A2"), (2, "g2", "removed", "B", None), (2, "g3", "added", None, "C"),
        (4, "g1", "renamed", "A2", "A"),
    ]
    history = sorted((r.group_uid, r.group_name, r.valid_from.day, r.valid_to.day if r.valid_to else None)
                     for r in group_history(caps).collect())
    assert history == [("g1", "A", 1, 2), ("g1", "A", 4, None), ("g1", "A2", 2, 4), ("g2", "B", 1, 2), ("g3", "C", 2, None)]


def test_stale_memberships(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from sitegrid.plans.history import DEFAULT_NOW, stale_memberships
    from sitegrid.plans.roster import build_roster
    from sitegrid.sources import tables

    folder = os.path.join(data_root, "sf0.01")
    roster = build_roster(tables.site_inputs(spark, folder), tables.captures(spark, folder))
    got = {(r.site_url, r.group_pos, r.option_pos): r.age_days for r in stale_memberships(roster).collect()}
    pages = {(r.site_url, r.group_pos): r.captured_at
             for r in roster.details.filter(F.col("reason").isNull()).collect()}
    now = DEFAULT_NOW.replace(tzinfo=None)  # collected timestamps are naive UTC in this session
    want = {}
    for u in roster.users.collect():
        age = (now - pages[(u.site_url, u.group_pos)]).days
        if age > 30:
            want[(u.site_url, u.group_pos, u.option_pos)] = age
    assert got == want and want
