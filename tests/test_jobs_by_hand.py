"""Jobs over one small capture store, with results worked out by hand."""

from __future__ import annotations

import tempfile

import pytest

from sitegrid import jobs
from sitegrid.layout import ROW_ID

from .made_pages import LISTING, SITE, captures, day, detail, detail_url, inputs, listing

GRID = f"""<table>
<tr id="{ROW_ID}" rowid="g1"><td></td><td> A <b>b</b></td><td>about</td><td>SG</td><td>never</td></tr>
<tr id="{ROW_ID}" rowid="g2"><td></td><td>four</td><td>cells</td><td>only</td></tr>
<tr id="{ROW_ID}" rowid=""><td></td><td>no key</td><td></td><td></td><td></td></tr>
<tr id="{ROW_ID}"><td></td><td>none</td><td></td><td></td><td></td><td>sixth</td></tr>
<tr id="{ROW_ID}" rowid=" "><td></td><td>blank key</td><td></td><td></td><td></td></tr>
</table>"""


@pytest.fixture(scope="module")
def store(spark):
    """Two listings and three group pages; capture 5 came twice."""
    folder = tempfile.mkdtemp(prefix="sitegrid-by-hand-")
    rows = [
        (1, 1, LISTING, None, listing(("g1", "Old", "", ""), ("g9", "Gone", "", "")), 1),
        (2, 1, detail_url("g1"), None, detail(["u1", "u2"], ["c1"]), 1),
        (3, 1, detail_url("g9"), None, detail(["u9"]), 2),
        (4, 2, LISTING, None, GRID, 20),
        (5, 2, detail_url("g1"), None, detail(["u2"], ["c1"]), 20),
        (5, 2, detail_url("g1"), None, detail(["u2"], ["c1"]), 20),
    ]
    captures(spark, rows).write.parquet(f"{folder}/captures.parquet")
    inputs(spark, SITE).write.parquet(f"{folder}/site_inputs.parquet")
    return folder


def _rows(df, *columns):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.select(*columns).collect()), key=repr)


def test_rows_with_enough_cells(spark, store):
    assert _rows(jobs.require_cells(spark, store), "capture_id", "row_pos", "n_cells") == [(1, 0, 5), (1, 1, 5), (4, 0, 5), (4, 2, 5), (4, 3, 6), (4, 4, 5)]


def test_rows_with_a_key(spark, store):
    assert _rows(jobs.require_key(spark, store), "capture_id", "row_pos", "row_key") == [(1, 0, "g1"), (1, 1, "g9"), (4, 0, "g1"), (4, 1, "g2"), (4, 4, " ")]


def test_named_cells(spark, store):
    named = jobs.project_cells(spark, store)
    assert named.columns == ["capture_id", "row_pos", "group_name", "group_description", "ad_group", "last_synchronized"]
    assert _rows(named.where("capture_id = 4"), *named.columns[1:]) == [
        (0, "Ab", "about", "SG", "never"), (2, "no key", "", "", ""), (3, "none", "", "", ""), (4, "blank key", "", "", ""),
    ]


def test_addresses_of_group_pages(spark, store):
    assert _rows(jobs.detail_urls(spark, store), "group_pos", "group_uid", "url", "captured") == [
        (0, "g1", detail_url("g1"), True), (4, " ", detail_url(" "), False),
    ]


def test_roster_at_a_past_moment(spark, store):
    columns = ("group_uid", "group_name", "user_uid", "option_pos")
    assert _rows(jobs.roster_as_of(spark, store, day(1)), *columns) == [("g1", "Old", "u1", 0), ("g1", "Old", "u2", 1)]
    assert _rows(jobs.roster_as_of(spark, store, day(19)), *columns) == [("g1", "Old", "u1", 0), ("g1", "Old", "u2", 1), ("g9", "Gone", "u9", 0)]


def test_two_runs_side_by_side(spark, store):
    both = jobs.union_memberships(spark, store, split=day(20))
    assert _rows(both, "run_no", "group_uid", "user_uid") == [(1, "g1", "u1"), (1, "g1", "u2"), (1, "g9", "u9"), (2, "g1", "u2")]


def test_pages_of_groups_no_longer_listed(spark, store):
    assert _rows(jobs.orphan_detail_pages(spark, store), "site_url", "url", "group_uid", "last_captured_at") == [
        (SITE, detail_url("g9"), "g9", day(2).replace(tzinfo=None)),
    ]


def test_cell_and_option_texts(spark, store):
    cells = {(r.capture_id, r.td_pos): r.text for r in jobs.text_compact_job(spark, store).collect()}
    assert (cells[4, 1], cells[4, 6], len(cells)) == ("Ab", "four", 25)  # the latest listing only
    assert _rows(jobs.text_trimmed_job(spark, store), "capture_id", "option_pos", "text") == [(3, 0, "U9"), (5, 0, "U2"), (5, 1, "C1")]
