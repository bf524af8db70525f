"""Plain page reader for tests: build the whole tree of a page, then look through it.

The library matches elements while it reads and never holds a tree, so the two agree only if both
nest a page in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple
from xml.etree.ElementTree import HTML_EMPTY


class Selector(NamedTuple):
    """Elements to collect, by tag and by one attribute; None stands for any."""

    name: str
    tag: str | None
    attr: str | None = "id"
    value: str | None = None
    child_tag: str | None = None
    first_only: bool = False
    exists_only: bool = False


class Node:
    def __init__(self, tag: str, attrs: dict[str, str], parent: Node | None):
        self.tag, self.attrs, self.parent = tag, attrs, parent
        self.content: list[Node | str] = []

    def upwards(self) -> Iterator[Node]:
        """This element and those around it, without the page itself."""
        node = self
        while node.parent is not None:
            yield node
            node = node.parent

    def below(self) -> Iterator[Node | str]:
        """Elements and texts inside, in reading order; templates are not part of the page."""
        for item in self.content:
            if isinstance(item, str):
                yield item
            elif item.tag != "template":
                yield item
                yield from item.below()

    def elements(self, tag: str | None = None) -> list[Node]:
        return [n for n in self.below() if isinstance(n, Node) and tag in (None, n.tag)]

    def found(self) -> dict:
        return {"attrs": self.attrs, "texts": [t for t in self.below() if isinstance(t, str)]}


def _ended_by(tag: str, inside: Node) -> Node | None:
    """The open element that ends where ``tag`` starts: cells end cells, rows end rows, and so on."""
    alike = ("td", "th") if tag in ("td", "th") else (tag,)
    if alike[0] not in ("td", "tr", "li", "p", "option"):
        return None
    borders = ["table", "ul", "ol"] + ["select", "datalist"] * (tag == "option")
    nearest = next((n for n in inside.upwards() if n.tag in alike or n.tag in borders), None)
    return nearest if nearest and nearest.tag in alike else None


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.page = self.inside = Node("", {}, None)
        self.joins = False  # whether the next text continues the last one

    def handle_data(self, data: str) -> None:
        if self.inside.tag in ("script", "style"):
            return
        if self.joins:
            data = self.inside.content.pop() + data
        self.inside.content.append(data)
        self.joins = True

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.joins = False
        in_template = any(n.tag == "template" for n in self.inside.upwards())
        if in_template and tag != "template":
            return
        ended = None if tag == "template" else _ended_by(tag, self.inside)
        if ended:
            self.inside = ended.parent
        node = Node(tag, {k: v or "" for k, v in reversed(attrs)}, self.inside)  # of repeated attributes the first counts
        self.inside.content.append(node)
        if tag not in HTML_EMPTY:
            self.inside = node

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # "/>" closes nothing in HTML
        if tag in ("script", "style"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.joins = False
        in_template = any(n.tag == "template" for n in self.inside.upwards())
        closed = next((n for n in self.inside.upwards() if n.tag == tag), None)
        if closed and (tag == "template" or not in_template):
            self.inside = closed.parent

    def _interrupt(self, _: str) -> None:
        self.joins = False

    handle_comment = handle_decl = handle_pi = unknown_decl = _interrupt


def scan_page(html: str, selectors: tuple[Selector, ...]) -> list:
    """For each selector its elements in reading order, or whether there is one."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    everything, results = builder.page.elements(), []
    for s in selectors:
        nodes = [n for n in everything if s.tag in (None, n.tag) and (s.attr is None or n.attrs.get(s.attr) == s.value)]
        children = lambda n, tag=s.child_tag: [c.found() for c in n.elements(tag)] if tag else None
        matches = [{**n.found(), "children": children(n)} for n in (nodes[:1] if s.first_only else nodes)]
        results.append(bool(nodes) if s.exists_only else matches)
    return results
