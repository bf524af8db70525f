"""Records left out of readable pages, on pages made up for the test."""

from sitegrid.layout import CATEGORIES_ID, ROW_ID, USERS_ID
from sitegrid.plans.dropped import dropped_records
from sitegrid.plans.roster import build_roster

from .made_pages import LISTING, SITE, captures, detail_url, inputs


def test_left_out_rows_and_options_have_a_reason(spark):
    cells = "<td></td><td>A</td><td></td><td></td><td></td>"
    grid = f'<table><tr id="{ROW_ID}" rowid="g1">{cells}</tr><tr id="{ROW_ID}" rowid="">{cells}</tr><tr id="{ROW_ID}" rowid="g2"><td>x</td></tr>' \
           f'<tr id="{ROW_ID}" rowid="g1">{cells}</tr></table>'
    lists = f'<div id="{CATEGORIES_ID}"><option value="c">C</option></div>' \
            f'<div id="{USERS_ID}"><option>other</option></div><table><tr><td id="{USERS_ID}"><option value>ok<option> No value </option></td></tr></table>'
    caps = captures(spark, [(1, 1, LISTING, None, grid, 1), (2, 1, detail_url("g1"), None, lists, 1), (2, 1, detail_url("g1"), None, lists, 1)])
    found = dropped_records(build_roster(inputs(spark, SITE), caps), caps).collect()
    assert sorted(tuple(r)[1:] for r in found) == sorted([
        (LISTING, "group", 1, "no_key", "A"), (LISTING, "group", 2, "too_few_cells", None),
        (detail_url("g1"), "category", 0, "not_a_cell", "C"), (detail_url("g1"), "user", 1, "no_value", "No value"),
    ])
