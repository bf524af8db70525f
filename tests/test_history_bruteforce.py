"""History jobs against plain Python over the stored captures (html.parser reference scanner)."""

from __future__ import annotations

import os

import pytest

from sitegrid.plans import history
from sitegrid.sources import tables

from . import htmlparser_reference as ref
from .roster_bruteforce import USERS

LOGIN = "login.microsoftonline.com"


def _ready_captures(rows, marker, gate_id, ends=False):
    seen = {}
    for r in rows:
        url = r["url"]
        if (url.endswith(marker) if ends else marker in url) and r["capture_id"] not in seen:
            seen[r["capture_id"]] = r
    ready = {}
    for cid, r in seen.items():
        if r["html"] is None or (r["final_url"] is not None and LOGIN in r["final_url"]):
            continue
        if not ref.scan_page(r["html"], (ref.Selector("g", None, "id", gate_id, exists_only=True),))[0]:
            continue
        ready.setdefault(r["url"], []).append(r)
    return {url: sorted(caps, key=lambda c: c["capture_id"]) for url, caps in ready.items()}


def _members(html):
    box = ref.scan_page(html, (ref.Selector("b", "td", "id", USERS, child_tag="option", first_only=True),))[0]
    out = {}
    if box:
        for o in box[0]["children"]:
            if "value" in o["attrs"]:
                out.setdefault(o["attrs"]["value"].strip(), "".join(o["texts"]).strip())
    return out


def _groups(html):
    rows = ref.scan_page(html, (ref.Selector("r", "tr", "id", "GridDataRow", child_tag="td"),))[0]
    out = {}
    for row in rows:
        cells = ["".join(t.strip() for t in c["texts"]) for c in row["children"]]
        key = row["attrs"].get("rowid")
        if len(cells) >= 5 and key:
            out.setdefault(key, tuple(cells[1:5]))
    return out


def _runs(seq_states):
    """Maximal runs of equal non-None states over a capture sequence: (state, start, end_index_or_None)."""
    runs, start = [], None
    for i, state in enumerate(seq_states + [None]):
        prev = seq_states[i - 1] if i > 0 else None
        if start is not None and state != prev:
            runs.append((prev, start, i if i < len(seq_states) else None))
            start = None
        if state is not None and start is None:
            start = i
    return runs


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_history_jobs_match_python(spark, data_root, name):
    folder = os.path.join(data_root, name)
    caps = tables.captures(spark, folder)
    rows = [r.asDict() for r in caps.select("capture_id", "url", "final_url", "html", "captured_at").collect()]

    details = _ready_captures(rows, "AddModifyGroup.aspx?groupUid=", USERS)
    want_changes, want_mhist = set(), set()
    for url, seq in details.items():
        sets = [_members(c["html"]) for c in seq]
        for prev, cur, c in zip(sets, sets[1:], seq[1:]):
            for uid in cur.keys() - prev.keys():
                want_changes.add((url, c["capture_id"], uid, cur[uid], "added"))
            for uid in prev.keys() - cur.keys():
                want_changes.add((url, c["capture_id"], uid, prev[uid], "removed"))
        for uid in set().union(*sets):
            for _, start, end in _runs([True if uid in s else None for s in sets]):
                want_mhist.add((url, uid, seq[start]["captured_at"], seq[end]["captured_at"] if end is not None else None))
    got_changes = {(r.url, r.capture_id, r.user_uid, r.user_name, r.change) for r in history.membership_changes(caps).collect()}
    assert got_changes == want_changes
    got_mhist = {(r.url, r.user_uid, r.valid_from, r.valid_to) for r in history.membership_history(caps).collect()}
    assert got_mhist == want_mhist

    listings = _ready_captures(rows, "_layouts/15/PWA/Admin/ManageGroups.aspx", "GridDataRow", ends=True)
    want_gchanges, want_ghist = set(), set()
    for url, seq in listings.items():
        grids = [_groups(c["html"]) for c in seq]
        for prev, cur, c in zip(grids, grids[1:], seq[1:]):
            for uid in cur.keys() - prev.keys():
                want_gchanges.add((url, c["capture_id"], uid, "added", None, cur[uid][0]))
            for uid in prev.keys() - cur.keys():
                want_gchanges.add((url, c["capture_id"], uid, "removed", prev[uid][0], None))
            for uid in cur.keys() & prev.keys():
                if cur[uid][0] != prev[uid][0]:
                    want_gchanges.add((url, c["capture_id"], uid, "renamed", prev[uid][0], cur[uid][0]))
        for uid in set().union(*grids):
            for state, start, end in _runs([g.get(uid) for g in grids]):
                want_ghist.add((url, uid, seq[start]["captured_at"], seq[end]["captured_at"] if end is not None else None) + state)
    got_gchanges = {(r.url, r.capture_id, r.group_uid, r.change, r.old_name, r.new_name) for r in history.group_changes(caps).collect()}
    assert got_gchanges == want_gchanges
    got_ghist = {(r.url, r.group_uid, r.valid_from, r.valid_to, r.group_name, r.group_description, r.ad_group,
                  r.last_synchronized) for r in history.group_history(caps).collect()}
    assert got_ghist == want_ghist
