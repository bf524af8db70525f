"""Datasets, versioned runs and workbooks: read back what was written."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest

from sitegrid.layout import TABLE_SCHEMAS


def _tables(spark, with_rows=True):
    # values made up for the test, including text that looks like a formula or a number
    groups = [("https://a.sharepoint.com/sites/p/", "007", "=1+1", "", "AD", "Never", 0),
              ("https://a.sharepoint.com/sites/p/", "g2", "Área", "d", "", "1/1/2026", 1)]
    users = [("https://a.sharepoint.com/sites/p/", "007", "=1+1", "", "x\x01y", 0, 0),
             ("https://a.sharepoint.com/sites/p/", "007", "=1+1", "u1", "Ana  Lima", 0, 1)]
    cats = [("https://a.sharepoint.com/sites/p/", c, n, "007", "=1+1", 0, i)
            for i, (c, n) in enumerate([("c1", "b"), ("c2", "Z"), ("c3", "a"), ("c4", "Área"), ("c5", ""),
                                         ("c6", "10"), ("c7", "9")])]
    data = {"groups": groups, "users": users, "categories": cats}
    return {name: spark.createDataFrame(data[name] if with_rows else [], TABLE_SCHEMAS[name]) for name in data}


def test_scan_pages_reads_parquet_and_json(spark):
    from sitegrid.sources.tables import scan_pages

    folder = tempfile.mkdtemp(prefix="sitegrid-pages-")
    rows = [(1, "https://x/a", "<p>a</p>"), (2, "https://x/b", None)]  # made-up pages
    spark.createDataFrame(rows, "page_id bigint, url string, html string").write.parquet(f"{folder}/p")
    spark.createDataFrame(rows, "page_id bigint, url string, html string").write.json(f"{folder}/j")
    for df in (scan_pages(spark, f"{folder}/p"), scan_pages(spark, f"{folder}/j", "json")):
        assert df.columns == ["page_id", "url", "html", "final_url"]
        assert sorted((r.page_id, r.html, r.final_url) for r in df.collect()) == [(1, "<p>a</p>", None), (2, None, None)]
