"""Crawls replayed as runs of their own, on pages made up for the test."""

from sitegrid.plans.replays import replay_outcomes, replay_roster, run_tables

from .made_pages import LISTING, SITE, captures, detail, detail_url, listing


def test_each_run_sees_only_its_own_captures(spark):
    runs = spark.createDataFrame([(1, SITE, "completed"), (2, SITE, "aborted"), (3, SITE, "running"), (4, SITE, None)], "crawl_id long, site_url string, status string")
    one, two = listing(("g1", "A", "", "")), listing(("g1", "A", "", ""), ("g2", "B", "", ""))
    caps = captures(spark, [
        (1, 1, LISTING, None, two, 1), (2, 1, LISTING, None, one, 1),  # the later capture counts
        (3, 1, detail_url("g1"), None, detail(["u1", "u1"], ["c1"]), 1), (3, 1, detail_url("g1"), None, detail(["u1", "u1"], ["c1"]), 1),
        (4, 2, LISTING, None, two, 2), (5, 2, detail_url("g2"), None, detail(["u2"]), 2),
        (6, 3, detail_url("g1"), None, detail(["u3"]), 3),  # no listing
        (7, 9, LISTING, None, two, 3),  # of no known run
    ])
    roster = replay_roster(runs, caps)
    assert {tuple(r) for r in replay_outcomes(runs, roster).collect()} == {
        (1, SITE, "completed", "complete", 1, 2, 1, 0), (2, SITE, "aborted", "partial", 2, 1, 0, 1),
        (3, SITE, "running", "nothing_saved", 0, 0, 0, 0), (4, SITE, None, "nothing_saved", 0, 0, 0, 0),
    }
    saved = {name: sorted((r.crawl_id, r.site_url, r.group_uid) for r in rows.collect()) for name, rows in run_tables(roster).items()}
    assert saved == {
        "groups": [(1, SITE, "g1"), (2, SITE, "g1"), (2, SITE, "g2")],
        "users": [(1, SITE, "g1"), (1, SITE, "g1"), (2, SITE, "g2")], "categories": [(1, SITE, "g1")],
    }
