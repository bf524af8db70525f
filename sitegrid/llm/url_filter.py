"""Allow or block URLs by pattern rules, looked up by their rarest literal token.

A rule names the literal tokens that every URL it fits must hold. It is filed under the one
of them that is rarest among the URLs at hand; a URL's own tokens then fetch the few rules
that could fit it, and only their regular expressions run.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Host labels of unwanted sites by category. A label with a hyphen is two tokens.
HOST_LABELS = {
    "adult": ("adult", "porn", "xxx", "sex", "escort"),
    "gambling": ("casino", "bets", "poker", "slots", "jackpot", "lottery"),
    "pharmacy": ("pills", "viagra", "cialis", "pharma-online"),
    "tracking": ("ads", "adserver", "tracker", "ads-track", "doubleclick"),
    "spam": ("spam", "spam-farm", "link-farm", "warez", "payday-loans"),
}
_TOKEN = r"[^A-Za-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """A regular expression over host and path, the tokens it needs, and what follows from it.

    Of several rules that fit, the one with the highest ``rank`` decides, then the first name.
    """

    name: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    rank: int = 0
    category: str | None = None


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule for a host with all its subdomains and the start of a path, like ``net/docs/``.

    Longer rules win over shorter ones and over every host label.
    """
    host, _, path = site.partition("/")
    start = "/" + path
    # The last piece of a path may go on in the URL, so only tokens that end in the rule count.
    tokens = tuple(t for t in re.split(_TOKEN, host.lower() + re.sub(r"[A-Za-z0-9]+$", "", start)) if t)
    return UrlRule(site, rf"^(?:[^/]*\.)?{re.escape(host.lower())}{re.escape(start)}", tokens, verdict, len(site), "site")


def label_rules(labels: dict[str, Sequence[str]] = HOST_LABELS) -> list[UrlRule]:
    """Rules that block hosts holding one of the labels, alone or between hyphens."""
    return [
        UrlRule(label, rf"^[^/]*(?<![A-Za-z0-9]){re.escape(label)}(?![A-Za-z0-9])[^/]*", tuple(label.split("-")), "block", 0, category)
        for category, names in labels.items()
        for label in names
    ]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path: what stands between the first ``://`` and a ``/``, ``?`` or ``#``, with A
    to Z lower-cased, and from there to ``?`` or ``#``. Both are empty for NULL or without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(text, parts, 1), upper, upper.lower()), F.regexp_extract(text, parts, 2)


def _filed_rules(rules: Sequence[UrlRule], counts: dict[str, int]) -> Column:
    """All rules as one constant: a hash table of slots, each with the rules of its tokens."""
    slots: list[list[dict]] = [[] for _ in range(max(16, 2 * len(rules)))]
    for rule in rules:
        token = min(rule.tokens, key=lambda t: (counts.get(t, 0), t))
        slots[zlib.crc32(token.encode()) % len(slots)].append(
            {"token": token, "pattern": rule.pattern, "rank": rule.rank, "name": rule.name, "verdict": rule.verdict, "category": rule.category}
        )
    kind = "array<array<struct<token:string,pattern:string,rank:int,name:string,verdict:string,category:string>>>"
    return F.from_json(F.lit(json.dumps(slots)), kind)


def filter_urls(pages: DataFrame, rules: Sequence[UrlRule], url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``category`` and ``verdict`` to every row.

    ``rule`` is the name of the deciding rule, NULL if none fits; the verdict is then
    ``otherwise``. NULL and malformed URLs have an empty host and path and fit no rule. Input
    columns with the names of added columns are replaced. ``rules`` is a configured list that
    travels with the plan; it may hold some tens of thousands.
    """
    if any(not rule.tokens for rule in rules):
        raise ValueError("every rule needs a literal token")
    host, path = split_url(F.col(url_col))
    parted = pages.withColumns({"host": host, "path": path})
    target = F.concat("host", "path")
    tokens = F.array_distinct(F.split(target, _TOKEN))
    wanted = sorted({t for rule in rules for t in rule.tokens})
    found = parted.select(F.explode(tokens).alias("token")).where(F.col("token").isin(wanted)).groupBy("token").count()
    counts = {r["token"]: r["count"] for r in found.collect()}  # one row for each token of a rule at most

    filed, n_slots = _filed_rules(rules, counts), max(16, 2 * len(rules))
    fetched = F.flatten(F.transform(tokens, lambda t: F.filter(F.get(filed, (F.crc32(t) % n_slots).cast("int")), lambda r: r["token"] == t)))
    fitting = F.filter(fetched, lambda r: F.rlike(target, r["pattern"]))
    first = F.get(F.array_sort(F.transform(fitting, lambda r: F.struct((-r["rank"]).alias("order"), r["name"].alias("name"), r["verdict"].alias("verdict"), r["category"].alias("category")))), F.lit(0))
    judged = parted.withColumn("_rule", first)
    return judged.withColumns({
        "rule": F.col("_rule.name"), "category": F.col("_rule.category"), "verdict": F.coalesce("_rule.verdict", F.lit(otherwise))
    }).drop("_rule")
