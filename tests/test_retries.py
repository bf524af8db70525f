"""Retries of captures that failed, on pages made up for the test."""

import datetime as dt

from sitegrid.layout import DETAIL_PATH, LISTING_PATH, ROW_ID
from sitegrid.plans.retries import capture_retry_effectiveness
from sitegrid.sources.tables import CAPTURES_DDL

SITE = "https://a.sharepoint.com/sites/p/"
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_failures_are_recovered_only_by_later_captures_of_the_same_crawl_and_url(spark):
    listing, detail = SITE + LISTING_PATH, SITE + DETAIL_PATH + "g1"
    good = f'<table><tr id="{ROW_ID}"></tr></table>'
    rows = [
        (1, 1, listing, None, 500, None),
        (2, 1, listing, "https://login.microsoftonline.com/x", 200, good),
        (2, 1, listing, "https://login.microsoftonline.com/x", 200, good),  # stored twice
        (3, 1, listing, None, 404, good),  # its status doesn't matter
        (4, 1, listing, None, 200, "<p>late</p>"),  # nothing after it
        (5, 2, listing, None, 200, None),  # another crawl
        (6, 1, detail, None, 200, good),  # lacks the members list
        (7, 1, "https://a.sharepoint.com/other", None, 200, None),
    ]
    captures = spark.createDataFrame([(*r, T0, T0) for r in rows], CAPTURES_DDL)
    got = {r.page_kind: tuple(r)[2:] for r in capture_retry_effectiveness(captures).collect()}
    assert got == {"listing": (4, 1, 2, 0.5), "detail": (1, 0, 0, 0.0)}
