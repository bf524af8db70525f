"""Text and URL column functions against Python's own string rules."""

import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sitegrid.functions.text import strip_whitespace, text_compact, text_trimmed
from sitegrid.functions.urls import normalize_url, validate_site_url
from sitegrid.layout import WS

EDGE_CHARS = WS + "​﻿ab /é"


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=EDGE_CHARS, max_size=12), min_size=1, max_size=20))
def test_strip_whitespace_equals_python_strip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(strip_whitespace(F.col("s"))).collect()]
    assert got == [v.strip() for v in values]


def test_normalize_url_cases_and_idempotence(spark):
    cases = {
        "https://a.sharepoint.com/sites/p/": "https://a.sharepoint.com/sites/p/",
        "https://a.sharepoint.com/sites/p": "https://a.sharepoint.com/sites/p/",
        "  https://a-1.sharepoint.com/sites/P_x-2///\t": "https://a-1.sharepoint.com/sites/P_x-2/",
        "": "/",
        None: None,
        "​https://a.sharepoint.com/sites/p/": "​https://a.sharepoint.com/sites/p/",
    }
    df = spark.createDataFrame([(k,) for k in cases], "u string")
    once = df.select("u", normalize_url(F.col("u")).alias("n"))
    twice = once.select("u", "n", normalize_url(F.col("n")).alias("nn")).collect()
    for row in twice:
        assert row["n"] == cases[row["u"]]
        assert row["nn"] == row["n"]


@pytest.mark.parametrize(
    "url,valid",
    [
        ("https://a.sharepoint.com/sites/p/", True),
        ("https://a-1.sharepoint.com/sites/P_x-2/", True),
        ("http://a.sharepoint.com/sites/p/", False),
        ("https://a.SharePoint.com/sites/p/", False),
        ("https://a_b.sharepoint.com/sites/p/", False),
        ("https://a.sharepoint.com/teams/p/", False),
        ("https://a.sharepoint.com/sites/p/sub/", False),
        ("https://a.sharepoint.com/sites/p/?x=1", False),
        ("https://a.sharepoint.com/sites/gestão/", False),
        ("https://a.sharepoint.com/sites/p /", False),
        ("https://a.sharepoint.com/sites/p/\n", False),
        ("", False),
        (None, False),
    ],
)
def test_validate_site_url(spark, url, valid):
    df = spark.createDataFrame([(url,)], "u string")
    assert df.select(validate_site_url(F.col("u"))).first()[0] is valid


def test_text_modes(spark):
    df = spark.createDataFrame([(["Project ", "Managers"],), ([" Ana  Lima "],), (["\xa0"],)], "t array<string>")
    rows = df.select(text_compact(F.col("t")).alias("c"), text_trimmed(F.col("t")).alias("t")).collect()
    assert [(r.c, r.t) for r in rows] == [("ProjectManagers", "Project Managers"), ("Ana  Lima", "Ana  Lima"), ("", "")]


def test_ws_is_exactly_python_whitespace():
    assert sorted(WS) == sorted(c for c in map(chr, range(0x110000)) if c.strip() == "")
    assert not set(string.ascii_letters) & set(WS)
