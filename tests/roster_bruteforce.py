"""A plain-Python roster over collected rows, to check the Spark plan against.

It shares only the page scanner with the library; site intake, picking the latest capture,
gating, positions, trimming and the failure reasons are written out again row by row.
"""

from __future__ import annotations

import re

from sitegrid.functions.htmlscan import Selector, scan_page

LISTING = "_layouts/15/PWA/Admin/ManageGroups.aspx"
DETAIL = "_layouts/15/PWA/Admin/AddModifyGroup.aspx?groupUid="
ROW_ID = "GridDataRow"
USERS = "ctl00_ctl00_PlaceHolderMain_PWA_PlaceHolderMain_idFormSectionUsers_ctl02_idSwpUsers_BetaList_Container"
CATS = "ctl00_ctl00_PlaceHolderMain_PWA_PlaceHolderMain_idFormSectionCategories_ctl02_idSwpCategories_BetaList_Container"
SITE = re.compile(r"https://[a-zA-Z0-9-]+\.sharepoint\.com/sites/[a-zA-Z0-9_-]+/")


def _gate(html, element_id):
    return scan_page(html, (Selector("g", None, "id", element_id, exists_only=True),))[0]


def _reason(page, element_id):
    if page is None:
        return "page_missing"
    if page["final_url"] is not None and "login.microsoftonline.com" in page["final_url"]:
        return "login_page"
    if page["html"] is None or not _gate(page["html"], element_id):
        return "not_ready"
    return None


def _options(html, container_id):
    box = scan_page(html, (Selector("b", "td", "id", container_id, child_tag="option", first_only=True),))[0]
    if not box:
        return []
    opts = [c for c in box[0]["children"] if "value" in c["attrs"]]
    return [(o["attrs"]["value"].strip(), "".join(o["texts"]).strip()) for o in opts]


def brute_roster(site_inputs: list[dict], captures: list[dict]):
    sites = set()
    for row in site_inputs:
        if row["raw_url"] is None:
            continue
        url = row["raw_url"].strip().rstrip("/") + "/"
        if SITE.fullmatch(url):
            sites.add(url)
    latest = {}
    for row in captures:
        if row["url"] not in latest or row["capture_id"] > latest[row["url"]]["capture_id"]:
            latest[row["url"]] = row
    groups, users, cats, failures = [], [], [], []
    ready_listings, ready_details = [], []
    for site in sorted(sites):
        page = latest.get(site + LISTING)
        reason = _reason(page, ROW_ID)
        if reason:
            failures.append((site, None, site + LISTING, reason))
            continue
        ready_listings.append((site, site + LISTING, page["capture_id"]))
        rows = scan_page(page["html"], (Selector("r", "tr", "id", ROW_ID, child_tag="td"),))[0]
        for pos, row in enumerate(rows):
            cells = ["".join(t.strip() for t in c["texts"]) for c in row["children"]]
            key = row["attrs"].get("rowid")
            if len(cells) < 5 or not key:
                continue
            groups.append((site, key, cells[1], cells[2], cells[3], cells[4], pos))
            detail_url = site + DETAIL + key
            detail = latest.get(detail_url)
            reason = _reason(detail, USERS)
            if reason:
                failures.append((site, key, detail_url, reason))
                continue
            ready_details.append((site, pos, key, detail_url, detail["capture_id"]))
            for opos, (uid, name) in enumerate(_options(detail["html"], USERS)):
                users.append((site, key, cells[1], uid, name, pos, opos))
            for opos, (uid, name) in enumerate(_options(detail["html"], CATS)):
                cats.append((site, uid, name, key, cells[1], pos, opos))
    return groups, users, cats, failures, ready_listings, ready_details
