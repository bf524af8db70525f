"""The roster plan against a row-by-row Python roster, on generated and hand-made pages."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sitegrid.plans.roster import build_roster, roster_union
from sitegrid.sources import tables

from .roster_bruteforce import CATS, DETAIL, LISTING, USERS, brute_roster


def _collect(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_roster_matches_row_by_row_python(spark, data_root, folder):
    path = os.path.normpath(os.path.join(data_root, folder))
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    inputs = tables.site_inputs(spark, path)
    caps = tables.captures(spark, path)
    roster = build_roster(inputs, caps)
    groups, users, cats, failures, ready_listings, ready_details = brute_roster(
        [r.asDict() for r in inputs.collect()], [r.asDict() for r in caps.collect()]
    )
    assert _collect(roster.groups) == sorted(groups)
    assert _collect(roster.users) == sorted(users)
    assert _collect(roster.categories) == sorted(cats)
    assert sorted(roster.failures.collect(), key=repr) == sorted(failures, key=repr)
    assert roster_union(roster).count() == len(groups) + len(users) + len(cats)
    listings = roster.listings.filter(F.col("reason").isNull()).select("site_url", "listing_url", "capture_id")
    assert _collect(listings) == sorted(ready_listings)
    details = roster.details.filter(F.col("reason").isNull()).select("site_url", "group_pos", "group_uid", "url", "capture_id")
    assert _collect(details) == sorted(ready_details)


SITE = "https://t1.sharepoint.com/sites/pwa/"


def _listing(rows):
    return f"<html><body><table><tbody>{rows}</tbody></table></body></html>"


def _row(uid_attr, cells):
    return f"<tr id=\"GridDataRow\" {uid_attr}>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"


def _detail(users_html, cats_html, users_tag="td"):
    users = f'<{users_tag} id="{USERS}"><select>{users_html}</select></{users_tag}>' if users_html is not None else ""
    cats = f'<td id="{CATS}"><select>{cats_html}</select></td>' if cats_html is not None else ""
    return f'<html><body><table><tr><td id="other"><option value="decoy">x</option></td>{users}{cats}</tr></table></body></html>'


def test_planted_faults(spark):
    # Pages, uids and names below are made up for this test.
    cells5 = ["", "<a>Alpha</a>", "R&amp;D", "AD-1", "01/02/2025"]
    listing = _listing(
        _row('rowid="g1"', cells5)
        + _row('rowid="g2"', cells5[:4])  # four cells: dropped
        + _row('rowid=""', cells5)  # empty key: dropped
        + _row('rowid=" "', cells5)  # blank key: kept as " "
        + _row('rowid="g1"', ["", "Alpha again", "", "", "Never"])  # repeated uid: kept
        + _row('rowid="g6"', cells5)
        + _row('rowid="g7"', cells5)
        + _row('rowid="g8"', cells5)
    )
    pages = [
        (1, SITE + LISTING, SITE + LISTING, listing),
        (2, SITE + DETAIL + "g1", None, _detail('<option value=" u1 "> Ana  Lima </option><option>skip</option>'
                                               '<option value>bare<option value=u2>B', '<option value="c1">Z</option>')),
        (3, SITE + DETAIL + "g1", None, _detail("", "")),  # older capture of g1: ignored
        (4, SITE + DETAIL + " ", None, _detail('<option value="u3">C</option>', None)),  # no categories list
        (5, SITE + DETAIL + "g6", "https://login.microsoftonline.com/x", _detail("", "")),
        (6, SITE + DETAIL + "g8", None, _detail('<option value="u4">D</option>', '<option value="c2">Y</option>', "div")),
    ]
    # capture 3 is older than 2 only by id order: give it the lower id
    pages[2] = (0,) + pages[2][1:]
    caps = spark.createDataFrame(
        [(cid, 1, url, final, 200, html, None, None) for cid, url, final, html in pages],
        "capture_id bigint, crawl_id bigint, url string, final_url string, status_code int, html string, "
        "captured_at timestamp, stored_at timestamp",
    )
    inputs = spark.createDataFrame(
        [(1, "  https://t1.sharepoint.com/sites/pwa//\t"), (2, None), (3, "https://t2.sharepoint.com/sites/none/")],
        "input_id bigint, raw_url string",
    ).withColumn("submitted_at", F.current_timestamp()).withColumn("submitted_by", F.lit(None).cast("string"))
    r = build_roster(inputs, caps)
    groups = _collect(r.groups.select("group_uid", "group_name", "group_description", "group_pos"))
    assert groups == sorted([
        ("g1", "Alpha", "R&D", 0), (" ", "Alpha", "R&D", 3), ("g1", "Alpha again", "", 4),
        ("g6", "Alpha", "R&D", 5), ("g7", "Alpha", "R&D", 6), ("g8", "Alpha", "R&D", 7),
    ])
    users = _collect(r.users.select("group_pos", "user_uid", "user_name", "option_pos"))
    assert users == sorted([
        (0, "u1", "Ana  Lima", 0), (0, "", "bare", 1), (0, "u2", "B", 2),
        (4, "u1", "Ana  Lima", 0), (4, "", "bare", 1), (4, "u2", "B", 2),
        (3, "u3", "C", 0),
    ])
    cats = _collect(r.categories.select("group_pos", "category_uid", "category_name"))
    assert cats == sorted([(0, "c1", "Z"), (4, "c1", "Z"), (7, "c2", "Y")])
    failures = sorted(r.failures.collect(), key=repr)
    assert failures == sorted([
        (SITE, "g6", SITE + DETAIL + "g6", "login_page"),
        (SITE, "g7", SITE + DETAIL + "g7", "page_missing"),
        ("https://t2.sharepoint.com/sites/none/", None,
         "https://t2.sharepoint.com/sites/none/" + LISTING, "page_missing"),
    ], key=repr)
