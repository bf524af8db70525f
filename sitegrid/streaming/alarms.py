"""Alarms for group pages that a listing names but no crawler has captured in time.

Of each page the newest capture is kept, and the listings that still wait for one. Pages are dealt by
their address to a fixed number of groups with a state each, since a call for every page costs far more than the
work in it. A timer on the stream's own clock, the time at which captures are stored, raises the alarms of a group
when its first wait is over.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.text import element_attr
from ..functions.urls import is_login_page, requested_group_uid, site_of_page
from ..layout import DEFAULT_LAYOUT, PageLayout
from ..operators.elements import match_html
from ..plans.roster import is_group_row, listing_selectors

ONE_DAY = _dt.timedelta(hours=24)
ALARMS_DDL = "url string, site_url string, group_uid string, listing_capture_id bigint, due_at timestamp"
PAGE_GROUPS = 4096  # groups of pages with a state each; a stream's checkpoint holds for one number only
# Pages with their newest capture, and the waits for them: index of the page, capture of the listing, end of the wait.
_STATE = "url array<string>, newest array<bigint>, page array<bigint>, listing array<bigint>, due array<bigint>"
_ALARMED = np.iinfo(np.int64).max  # stands for the newest capture once the alarm is raised, so no listing waits any more


def page_requests(captures: DataFrame, wait: _dt.timedelta, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """``stored_at, url, capture_id, asked, at``: group pages asked for by listings, and captures of group pages.

    ``at`` is when a page that is ``asked`` for must be there, or when the capture was stored, in epoch microseconds.
    """
    url = F.col("url")
    is_listing = url.endswith(layout.listing_path) & ~is_login_page(F.col("final_url"), layout.login_host)
    read = captures.select("url", "capture_id", "stored_at", match_html(F.when(is_listing, F.col("html")), listing_selectors(layout)).alias("m"))
    site = site_of_page(url, layout.listing_path, layout.detail_path)
    # Only the number of cells counts here, so their texts are not put together.
    rows = F.transform("m.rows", lambda row: F.struct(element_attr(row["attrs"], "rowid").alias("row_key"), row["children"].alias("cells")))
    listed = F.transform(F.filter(rows, lambda row: is_group_row(row, layout)), lambda row: F.concat(site, F.lit(layout.detail_path), row["row_key"]))
    asked = url.endswith(layout.listing_path)
    pages = F.when(asked, F.array_distinct(listed)).when(url.contains(layout.detail_path), F.array(url))
    at = F.unix_micros("stored_at") + F.when(asked, int(wait.total_seconds() * 1_000_000)).otherwise(0)
    return read.select("stored_at", F.explode(pages).alias("url"), "capture_id", asked.alias("asked"), at.alias("at"))


def _unmet(page: np.ndarray, listing: np.ndarray, due: np.ndarray, of: np.ndarray, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether no capture (page ``of``, ``ids``, ``at``) with a higher id than the listing's was stored by the time it was due."""
    # Ranks after the number of the page put all pages in one order, in which each page's values stay apart.
    size, n = len(of) + len(page), len(of)
    rank = lambda captured, wanted: np.unique(np.concatenate([captured, wanted]), return_inverse=True)[1] + size * np.concatenate([of, page])
    by_id, by_time = rank(ids, listing), rank(at, due)
    order = np.argsort(by_id[:n])
    earliest = np.append(np.minimum.accumulate(by_time[:n][order][::-1])[::-1], np.iinfo(np.int64).max)
    return earliest[np.searchsorted(by_id[:n][order], by_id[n:], side="right")] > by_time[n:]


def _watch_pages(key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    urls, *kept = state.get if state.exists else [[]] * 5
    urls = np.array(urls, object)
    newest, page, listing, due = (np.array(x, np.int64) for x in kept)
    if not state.hasTimedOut:
        rows = pd.concat([batch[["url", "capture_id", "asked", "at"]] for batch in batches]).drop_duplicates()
        codes, urls = pd.factorize(np.concatenate([urls, rows["url"].to_numpy(object)]))
        of, ids, asked, at = codes[len(newest) :], rows["capture_id"].to_numpy(), rows["asked"].to_numpy(bool), rows["at"].to_numpy()
        newest = np.append(newest, np.full(len(urls) - len(newest), -1))
        fresh = asked & (ids >= newest[of])  # an earlier capture may be newer than the listing
        page, listing, due = (np.concatenate([old, new[fresh]]) for old, new in ((page, of), (listing, ids), (due, at)))
        open_ = _unmet(page, listing, due, of[~asked], ids[~asked], at[~asked])
        page, listing, due = page[open_], listing[open_], due[open_]
        np.maximum.at(newest, of[~asked], ids[~asked])
    order = np.lexsort((listing, due, page))
    first = order[np.unique(page[order], return_index=True)[1]]
    over = first[due[first] // 1000 - 1 < state.getCurrentWatermarkMs()]
    if len(over):
        yield pd.DataFrame({"url": urls[page[over]], "listing_capture_id": listing[over], "due": due[over]})
        newest[page[over]] = _ALARMED
        open_ = newest[page] != _ALARMED
        page, listing, due = page[open_], listing[open_], due[open_]
    state.update((urls.tolist(), newest.tolist(), page.tolist(), listing.tolist(), due.tolist()))
    if len(due):
        state.setTimeoutTimestamp(int(due.min() // 1000 - 1))


def overdue_pages(
    captures: DataFrame, out_path: str, checkpoint: str, wait: _dt.timedelta = ONE_DAY, layout: PageLayout = DEFAULT_LAYOUT, available_now: bool = True
) -> StreamingQuery:
    """Append one alarm (``ALARMS_DDL``) for each group page that was not captured within ``wait`` of being listed.

    ``captures`` arrive in the order in which they were stored. A listing asks for the page of each of its groups;
    a capture of that page with a higher id meets it, readable or not, also if it arrived before the listing. The alarm names the listing
    whose wait ended first, and comes once the stream has passed that time (to the millisecond). Later captures don't withdraw
    it and later listings don't repeat it. State and timers live in the checkpoint and the sink notes
    finished batches, so a restart neither loses nor repeats an alarm. The listings of one page that wait at the same time
    are held together; files taken up at once (``maxFilesPerTrigger``) bound how many there are.
    """
    # A watermark drops rows that are not above it; the millisecond keeps those stored at the same time as the last one.
    events = page_requests(captures, wait, layout).withWatermark("stored_at", "1 millisecond")
    dealt = events.withColumn("pages", F.pmod(F.xxhash64("url"), F.lit(PAGE_GROUPS)))
    raised = dealt.groupBy("pages").applyInPandasWithState(
        _watch_pages, "url string, listing_capture_id bigint, due bigint", _STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    url = F.col("url")
    alarms = raised.select(
        "url", site_of_page(url, layout.listing_path, layout.detail_path).alias("site_url"), requested_group_uid(url, layout.detail_path).alias("group_uid"),
        "listing_capture_id", F.timestamp_micros("due").alias("due_at"),
    )
    writer = alarms.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint).outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer).start()
