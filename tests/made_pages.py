"""Admin pages made up for tests."""

import datetime as dt

from sitegrid.layout import CATEGORIES_ID, DETAIL_PATH, LISTING_PATH, ROW_ID, USERS_ID
from sitegrid.sources.tables import CAPTURES_DDL

SITE = "https://a.sharepoint.com/sites/p/"
LISTING = SITE + LISTING_PATH
SIGN_IN = "https://login.microsoftonline.com/x"


def day(n):
    return dt.datetime(2026, 3, n, tzinfo=dt.timezone.utc)


def detail_url(uid):
    return SITE + DETAIL_PATH + uid


def listing(*rows):
    """A grid with a row for each (uid, name, directory group, last synchronised)."""
    row = '<tr id="{}" rowid="{}"><td></td><td>{}</td><td>d</td><td>{}</td><td>{}</td></tr>'
    return "<table>" + "".join(row.format(ROW_ID, *r) for r in rows) + "</table>"


def detail(users=(), categories=()):
    """A group page with both lists; every option's text is its upper-cased value."""
    box = lambda id_, uids: f'<td id="{id_}">' + "".join(f'<option value="{u}">{u.upper()}</option>' for u in uids) + "</td>"
    return f"<table><tr>{box(USERS_ID, users)}{box(CATEGORIES_ID, categories)}</tr></table>"


def captures(spark, rows):
    """Captures from (capture_id, crawl_id, url, final_url, html, day)."""
    return spark.createDataFrame([(i, crawl, url, final, 200, html, day(d), day(d)) for i, crawl, url, final, html, d in rows], CAPTURES_DDL)


def inputs(spark, *sites):
    return spark.createDataFrame([(i, s, day(1), None) for i, s in enumerate(sites)], "input_id long, raw_url string, submitted_at timestamp, submitted_by string")
