"""Jobs that follow pages through time, against plain Python over the same captures."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict

import pytest

from sitegrid import jobs
from sitegrid.functions.htmlscan import Selector, scan_page
from sitegrid.plans.asof import next_event
from sitegrid.plans.conflicts import CONFLICTS, conflicting_access
from sitegrid.plans.live_rosters import rosters_at_listing_time
from sitegrid.plans.spans import covered_spans, overlapping_spans
from sitegrid.sources import tables
from sitegrid.streaming import alarms
from sitegrid.streaming.alarms import ALARMS_DDL, overdue_pages

from .made_pages import LISTING, SITE, captures, day, detail, detail_url, inputs, listing
from .roster_bruteforce import CATS, DETAIL, ROW_ID, USERS, _options, _reason, brute_roster
from .roster_bruteforce import LISTING as LISTING_PATH

DAY = dt.timedelta(hours=24)


def _rows(spark, path):
    found = {r["capture_id"]: r.asDict() for r in tables.captures(spark, path).collect()}
    return [found[i] for i in sorted(found)]


def _groups(page):
    """Position, uid and name of each group of a readable listing capture; nothing of other pages."""
    if not page["url"].endswith(LISTING_PATH) or _reason(page, ROW_ID):
        return []
    rows = scan_page(page["html"], (Selector("r", "tr", "id", ROW_ID, child_tag="td"),))[0]
    cells = [["".join(t.strip() for t in c["texts"]) for c in row["children"]] for row in rows]
    return [(i, row["attrs"]["rowid"], text[1]) for i, (row, text) in enumerate(zip(rows, cells, strict=True)) if len(text) >= 5 and row["attrs"].get("rowid")]


def _at(n):
    return day(n).replace(tzinfo=None)  # collected times are in UTC and don't say so


def _site(page):
    return page["url"][: -len(LISTING_PATH)]


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_each_listing_gets_the_members_read_next(spark, folder):
    rows = _rows(spark, folder)
    read = defaultdict(list)
    for page in rows:
        if DETAIL in page["url"] and not _reason(page, USERS):
            read[page["url"]].append(page)
    want = []
    for page in rows:
        for pos, uid, name in _groups(page):
            after = next((p for p in read[_site(page) + DETAIL + uid] if p["capture_id"] > page["capture_id"]), None)
            found = (None, None, None)
            if after and after["captured_at"] - page["captured_at"] <= DAY:
                gap = (after["captured_at"] - page["captured_at"]) // dt.timedelta(seconds=1)
                found = (after["capture_id"], gap, [u for u, _ in _options(after["html"], USERS)])
            want.append((page["capture_id"], _site(page), pos, uid, name, *found))
    got = [tuple(r) for r in jobs.rosters_at_listing_time(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and any(r[5] for r in got)


def test_next_event_of_a_key_that_fills_many_ranges(spark):
    asked = [("hot", i, f"r{i}") for i in range(0, 3000, 2)] + [("a", 5, "x"), ("z", 5, "y"), ("hot", 9000, "last"), (None, 1, "no key")]
    events = [("hot", i) for i in (10, 11, 700, 2100, 8000, 9000)] + [("a", 5), ("a", 6), ("z", 4), (None, 3)]
    got = next_event(spark.createDataFrame(asked, "k string, n long, name string"), spark.createDataFrame(events, "k string, n long"), "k", "n", "found")
    want = {(k, n, name): min((m for e, m in events if e == k and m > n and k), default=None) for k, n, name in asked}
    assert {tuple(r)[:3]: r["found"] for r in got.collect()} == want


def _overdue(rows, wait=DAY):
    captured = defaultdict(list)
    for page in rows:
        captured[page["url"]].append(page)
    last, alarms = max((p["stored_at"] for p in rows), default=None), {}
    for page in rows:
        due = page["stored_at"] + wait
        for _, uid, _ in _groups(page):
            url = _site(page) + DETAIL + uid
            if due < last and not any(p["capture_id"] > page["capture_id"] and p["stored_at"] <= due for p in captured[url]):
                alarms[url] = min(alarms.get(url, (due, page["capture_id"])), (due, page["capture_id"]))
    return {(url, url.split(DETAIL)[0], url.split(DETAIL, 1)[1], i, due) for url, (due, i) in alarms.items()}


def test_one_alarm_for_each_page_that_never_came(spark, folder):
    got = [tuple(r) for r in jobs.overdue_page_alarms(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == _overdue(_rows(spark, folder)) and got


@pytest.mark.parametrize("parts", [2, 5])
def test_alarms_are_the_same_after_restarts(spark, data_root, parts):
    """The stream stops after each part of the store and goes on where it left off."""
    folder = os.path.join(data_root, "sf0.001")
    rows = sorted(_rows(spark, folder), key=lambda r: (r["stored_at"], r["capture_id"]))
    base = tempfile.mkdtemp(prefix="sitegrid-alarms-")
    seen, columns = 0, tables.CAPTURE_COLUMNS
    for k in range(parts):
        part = rows[len(rows) * k // parts : len(rows) * (k + 1) // parts]
        spark.createDataFrame([tuple(r[c] for c in columns) for r in part], tables.CAPTURES_DDL).coalesce(1).write.mode("append").parquet(f"{base}/in")
        overdue_pages(spark.readStream.schema(tables.CAPTURES_DDL).parquet(f"{base}/in"), f"{base}/out", f"{base}/progress").awaitTermination()
        raised = [tuple(r) for r in spark.read.schema(ALARMS_DDL).parquet(f"{base}/out").collect()]
        # What was due by now has been raised already, not only at the end.
        assert len(raised) == len(set(raised)) and set(raised) == _overdue(rows[: len(rows) * (k + 1) // parts])
        assert len(raised) >= seen
        seen = len(raised)


def test_waiting_pages_share_few_states(spark, data_root, monkeypatch):
    monkeypatch.setattr(alarms, "PAGE_GROUPS", 3)
    folder = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="sitegrid-alarms-")
    query = overdue_pages(tables.stream_table(spark, folder, "captures", tables.CAPTURES_DDL), f"{out}/alarms", f"{out}/progress")
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 3
    got = [tuple(r) for r in spark.read.schema(ALARMS_DDL).parquet(f"{out}/alarms").collect()]
    assert len(got) == len(set(got)) and set(got) == _overdue(_rows(spark, folder))


def _conflicts(sites, rows):
    """Who holds both names of a pair, looked up anew after every single capture."""
    held, spans = defaultdict(dict), []
    pages, order = {}, sorted(rows, key=lambda r: (r["captured_at"], r["capture_id"]))
    for n, page in enumerate(order):
        site = page["url"].split("_layouts/")[0]
        if _reason(page, USERS if DETAIL in page["url"] else ROW_ID):
            continue
        pages[page["url"]] = page if page["url"].endswith(LISTING_PATH) else ({u for u, _ in _options(page["html"], USERS) if u}, {c for _, c in _options(page["html"], CATS)})
        if site not in sites or site + LISTING_PATH not in pages or (n + 1 < len(order) and order[n + 1]["captured_at"] == page["captured_at"] and order[n + 1]["url"].startswith(site)):
            continue
        names = defaultdict(set)
        for _, uid, _ in _groups(pages[site + LISTING_PATH]):
            users, categories = pages.get(site + DETAIL + uid, ((), ()))
            for user in users:
                names[user] |= categories
        now = {(site, user, a, b) for user, own in names.items() for a, b in CONFLICTS if a in own and b in own}
        for key in [k for k in held[site] if k not in now]:
            spans.append((*key, held[site].pop(key), page["captured_at"]))
        for key in now:
            held[site].setdefault(key, page["captured_at"])
    return spans + [(*key, start, None) for open_ in held.values() for key, start in open_.items()]


def test_conflicting_access_equals_a_replay_of_all_captures(spark, folder):
    rows = _rows(spark, folder)
    site_rows = [r.asDict() for r in tables.site_inputs(spark, folder).collect()]
    groups = brute_roster(site_rows, [])[3]  # every accepted site fails without captures
    got = [tuple(r) for r in jobs.conflicting_access(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(_conflicts({site for site, *_ in groups}, rows), key=repr)


def test_conflicts_span_changes_of_group_and_page(spark):
    """The user moves from one group to another at once; later the listing drops the group."""
    pages = captures(spark, [
        (1, 1, LISTING, None, listing(("g1", "A", "", ""), ("g2", "B", "", "")), 1),
        (2, 1, detail_url("g1"), None, detail(["u", ""], ["x", "y"]), 2),
        (3, 1, detail_url("g2"), None, detail(["u"], ["x"]), 3),
        (4, 1, detail_url("g2"), None, detail(["u"], ["x", "y"]), 4),
        (5, 1, detail_url("g1"), None, detail(["v"], ["x", "y"]), 5),
        (6, 1, LISTING, None, listing(("g1", "A", "", "")), 6),
    ])
    got = conflicting_access(inputs(spark, SITE), pages, [("X", "Y"), ("Y", "Z")]).collect()
    assert sorted(tuple(r)[1:] for r in got) == [("u", "X", "Y", _at(2), _at(6)), ("v", "X", "Y", _at(5), None)]
    with pytest.raises(ValueError):
        conflicting_access(inputs(spark, SITE), pages, [("X", "X")])


def test_spans_that_touch_are_one_and_empty_ones_none(spark):
    ddl = "k string, held_from timestamp, held_to timestamp"
    spans = spark.createDataFrame([("a", day(1), day(3)), ("a", day(3), day(4)), ("a", day(2), day(3)), ("a", day(9), None), ("b", day(5), day(5))], ddl)
    assert sorted(tuple(r) for r in covered_spans(spans, ["k"]).collect()) == [("a", _at(1), _at(4)), ("a", _at(9), None)]
    assert [tuple(r) for r in covered_spans(spans, ["k"], least=2).collect()] == [("a", _at(2), _at(3))]
    other = spark.createDataFrame([("a", day(2), day(20)), ("b", day(1), None)], ddl)
    met = overlapping_spans(spans, other, ["k"], cell_days=1)
    assert sorted(tuple(r) for r in met.collect()) == [("a", _at(2), _at(3)), ("a", _at(2), _at(3)), ("a", _at(3), _at(4)), ("a", _at(9), _at(20))]


def test_timelines_of_empty_tables(spark):
    none = captures(spark, [])
    assert rosters_at_listing_time(none).count() == 0 and conflicting_access(inputs(spark, SITE), none).count() == 0
