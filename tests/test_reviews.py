"""Access reviews over pages made up for the test."""

from sitegrid.plans.reviews import access_review_diff, stale_directory_syncs
from sitegrid.plans.roster import build_roster

from .made_pages import LISTING, SIGN_IN, SITE, captures, day, detail, detail_url, inputs, listing


def test_access_gained_and_lost_between_two_moments(spark):
    groups = listing(("g1", "A", "", ""), ("g2", "B", "", ""))
    caps = captures(spark, [
        (1, 1, LISTING, None, groups, 1),
        (2, 1, detail_url("g1"), None, detail(["u1", "u2"], ["c1"]), 1),
        (3, 2, LISTING, SIGN_IN, None, 8),  # can't be read, so the older page still counts
        (4, 2, detail_url("g1"), None, detail(["u2", "u3"], ["c1"]), 8),
        (5, 2, detail_url("g2"), None, detail(["u4"], ["c2"]), 8),  # never read before
    ])
    diff = lambda a, b: sorted(tuple(r) for r in access_review_diff(inputs(spark, SITE), caps, a, b).collect())
    forward = diff(day(5), day(9))
    assert forward == [
        (SITE, "u1", "c1", "lost", ["g1"], False, "U1", "C1"),
        (SITE, "u3", "c1", "gained", ["g1"], False, "U3", "C1"),
        (SITE, "u4", "c2", "gained", ["g2"], True, "U4", "C2"),
    ]
    swap = {"gained": "lost", "lost": "gained"}
    assert diff(day(9), day(5)) == [(*r[:3], swap[r[3]], *r[4:]) for r in forward]
    assert diff(day(5), day(5)) == []


def test_directory_groups_that_stopped_syncing(spark):
    texts = ["3/9/2026 12:05 AM", "1/31/2026 12:05 pm", "2/30/2026 1:00 AM", "never", "", "1/1/2026 13:00 AM", "01/02/2026 1:00 PM", "1/2/2026 1:00 PM "]
    rows = [(f"g{i}", "A", "SG", text) for i, text in enumerate(texts)] + [("h", "no directory group", "", "never")]
    caps = captures(spark, [(1, 1, LISTING, None, listing(*rows), 10), (2, 1, detail_url("g1"), None, detail(["u1", "u1", "u2"]), 10)])
    stale = stale_directory_syncs(build_roster(inputs(spark, SITE), caps)).collect()
    assert {r.group_uid: (r.sync_state, r.age_days, r.n_users) for r in stale} == {
        "g1": ("stale", 37, 2), "g2": ("unreadable", None, 0), "g3": ("never", None, 0), "g4": ("never", None, 0),
        "g5": ("unreadable", None, 0), "g6": ("stale", 66, 0), "g7": ("stale", 66, 0),  # cells are stripped when they are read
    }
    assert {r.group_uid: r.synced_at.hour for r in stale if r.synced_at} == {"g1": 12, "g6": 13, "g7": 13}
