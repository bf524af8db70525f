"""Element jobs against per-page Python over the html.parser reference scanner."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest

from sitegrid import jobs
from sitegrid.functions.htmlscan import Selector
from sitegrid.operators import elements

from . import htmlparser_reference as ref
from .roster_bruteforce import USERS

FOLDERS = ["sf0.01", "odd"]


def _compact(texts):
    return "".join(t.strip() for t in texts)


def _pages(spark, folder, table, key):
    rows = spark.read.parquet(os.path.join(folder, f"{table}.parquet")).select(key, "html").collect()
    seen = {}
    for row in rows:
        seen[row[key]] = row["html"]
    return seen


@pytest.mark.parametrize("name", FOLDERS)
def test_capture_element_jobs(spark, data_root, name):
    folder = os.path.join(data_root, name)
    pages = _pages(spark, folder, "captures", "capture_id")
    rows_sel = ref.Selector("r", "tr", "id", "GridDataRow", child_tag="td")
    gate = ref.Selector("g", None, "id", "GridDataRow", exists_only=True)
    box = ref.Selector("b", "td", "id", USERS, child_tag="option", first_only=True)
    want_rows, want_opts, want_gate, want_first = [], [], {}, {}
    for cid, html in pages.items():
        if html is None:
            want_gate[cid] = False
            want_first[cid] = (False, None)
            continue
        rows, present, first = ref.scan_page(html, (rows_sel, gate, box))
        want_gate[cid] = present
        want_first[cid] = (bool(first), first[0]["texts"] if first else None)
        for pos, row in enumerate(rows):
            cells = [_compact(c["texts"]) for c in row["children"]]
            want_rows.append((cid, pos, row["attrs"].get("rowid"), tuple(cells), len(cells)))
        if first:
            opts = [c for c in first[0]["children"] if "value" in c["attrs"]]
            for pos, o in enumerate(opts):
                raw = o["attrs"]["value"]
                want_opts.append((cid, pos, raw, raw.strip(), "".join(o["texts"]).strip()))
    got_rows = sorted((r.capture_id, r.row_pos, r.row_key, tuple(r.cells), r.n_cells) for r in jobs.table_rows(spark, folder).collect())
    assert got_rows == sorted(want_rows, key=lambda r: (r[0], r[1]))
    got_opts = sorted(tuple(r) for r in jobs.list_options(spark, folder).collect())
    assert got_opts == sorted(want_opts)
    assert {r.capture_id: r.present for r in jobs.has_element(spark, folder).collect()} == want_gate
    got_first = {r.capture_id: (r.found, list(r.texts) if r.texts is not None else None)
                 for r in jobs.select_first(spark, folder).collect()}
    assert got_first == want_first
    elements = {(r.capture_id, r.elem_pos): r.value for r in jobs.element_attr(spark, folder).collect()}
    assert elements == {(r[0], r[1]): r[2] for r in want_rows}


@pytest.mark.parametrize("name", FOLDERS)
def test_page_jobs(spark, data_root, name):
    folder = os.path.join(data_root, name)
    pages = _pages(spark, folder, "pages", "page_id")
    links, ads = [], {}
    for pid, html in pages.items():
        if html is None:
            ads[pid] = None
            continue
        found, ad = ref.scan_page(html, (ref.Selector("a", "a", None, None), ref.Selector("d", "div", "class", "ad", first_only=True)))
        links += [(pid, pos, a["attrs"].get("href"), _compact(a["texts"])) for pos, a in enumerate(found)]
        ads[pid] = _compact(ad[0]["texts"]) if ad else None
    assert sorted(tuple(r) for r in jobs.page_links(spark, folder).collect()) == sorted(links, key=lambda r: (r[0], r[1]))
    assert {r.page_id: r.ad_text for r in jobs.first_ad_block(spark, folder).collect()} == ads


def test_few_pages_are_matched_at_a_time():
    matcher = elements._matcher((Selector("cells", "td", None),)).func
    small, large = "<td>a</td>", "<td>b</td>" + " " * elements.CHARS_AT_ONCE
    pages = [small] * (elements.PAGES_AT_ONCE + 1) + [large, None, large, small]
    parts = list(matcher(iter([pa.array(pages), pa.array([small])])))
    assert [len(part) for part in parts] == [elements.PAGES_AT_ONCE, 2, 2, 1, 1]
    texts = [row["cells"] and row["cells"][0]["texts"] for part in parts for row in part.to_pylist()]
    assert texts == [page and [page[4]] for page in [*pages, small]]
