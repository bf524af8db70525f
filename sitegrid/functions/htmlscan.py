"""Element matching over one HTML document.

This is the small per-page helper behind the Arrow-batched matching UDF in
``sitegrid.operators.elements``. It tokenises a page once and, for several selectors at
a time, returns the matching elements with their attributes and text nodes. All
trimming, filtering and projection happen afterwards in Spark.

Ordinary tags, comments and text are read in one quick loop. A page with any other construct
(cut-off tags, stray angle brackets, marked sections and the like) is read by the standard
library's ``html.parser`` instead; both feed the same matcher.

Rules, chosen to read a browser-serialised page or raw HTML alike:

* tag and attribute names ignore case (they are lower-cased); values do not;
* entities are decoded in text and attribute values; in a value, a name without ``;`` is no
  entity before ``=`` or within a longer word, so query strings stay; a valueless attribute is "";
  of two attributes with one name the first wins;
* comments and the content of ``script``, ``style`` and ``template`` hold no text and
  no elements;
* adjacent text is merged into one text node; a tag or comment ends a text node;
* void elements close at once; stray end tags are ignored; an end tag closes every
  element opened inside its element; unclosed elements end with their parent or input;
* an open ``option``, ``td``/``th``, ``tr``, ``li`` or ``p`` closes when a sibling of
  its kind starts, but not across a nested table or list.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape
from html.entities import html5
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    ("area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "meta", "param",
     "source", "track", "wbr")
)
RAW_TEXT_TAGS = frozenset(("script", "style"))
# Elements that close when a sibling of the same kind opens (td and th are one kind).
SIBLING_KIND = {"td": "cell", "th": "cell", "tr": "tr", "option": "option", "li": "li", "p": "p"}
# The implicit close above does not reach outside these elements.
SCOPE_TAGS = frozenset(("table", "ul", "ol"))
OPTION_SCOPE_TAGS = SCOPE_TAGS | {"select", "datalist"}


@dataclass(frozen=True)
class Selector:
    """What to collect from a page.

    An element matches when its ``attr`` attribute equals ``value`` exactly (any element
    when ``attr`` is None) and, unless ``tag`` is None, its tag is ``tag``. With
    ``exists_only`` the result is whether any element matches. With ``child_tag`` every matched element also lists its descendant
    elements of that tag. With ``first_only`` only the first match (in document order)
    is kept.
    """

    name: str
    tag: str | None
    attr: str | None = "id"
    value: str | None = None
    child_tag: str | None = None
    first_only: bool = False
    exists_only: bool = False


_NONE: tuple = ()


def _attr_map(attrs: list) -> dict[str, str]:
    """Attribute map: first of repeated names wins; a valueless attribute is ''."""
    amap: dict[str, str] = {}
    for key, val in attrs:
        if key not in amap:
            amap[key] = "" if val is None else val
    return amap


def _first_attr(attrs: list, name: str) -> str | None:
    for key, val in attrs:
        if key == name:
            return "" if val is None else val
    return None


class _Matcher:
    """Receives tokens in document order and collects what the selectors ask for."""

    def __init__(self, selectors: tuple[Selector, ...]):
        self.selectors = selectors
        # Selector fields as plain tuples, indexed by tag: a start tag is checked only
        # against the selectors of its own tag and those that accept any tag.
        self.by_tag: dict[str, list] = {}
        self.any_tag: list = []
        for i, s in enumerate(selectors):
            entry = (i, s.attr, s.value, s.exists_only, s.first_only, s.child_tag)
            if s.tag is None:
                self.any_tag.append(entry)
            else:
                self.by_tag.setdefault(s.tag, []).append(entry)
        self.results: list = [False if s.exists_only else [] for s in selectors]
        # Each open element: [tag, records it opened, containers it opened].
        self.stack: list[list] = []
        self.open_texts: list[list] = []
        self.open_containers: list[tuple[str, dict]] = []
        self.pending: list[str] = []
        self.in_raw = False
        self.template_depth = 0

    # -- text --------------------------------------------------------------------
    def _flush(self) -> None:
        if self.pending:
            text = self.pending[0] if len(self.pending) == 1 else "".join(self.pending)
            self.pending.clear()
            for texts in self.open_texts:
                texts.append(text)

    def handle_data(self, data: str) -> None:
        if not self.in_raw and not self.template_depth and self.open_texts:
            self.pending.append(data)

    def handle_comment(self, data: str) -> None:
        self._flush()

    # -- structure ---------------------------------------------------------------
    def _pop_to(self, index: int) -> None:
        while len(self.stack) > index:
            _, n_texts, n_containers = self.stack.pop()
            if n_texts:
                del self.open_texts[-n_texts:]
            if n_containers:
                del self.open_containers[-n_containers:]

    def _close_sibling(self, kind: str) -> None:
        scope = OPTION_SCOPE_TAGS if kind == "option" else SCOPE_TAGS
        for j in range(len(self.stack) - 1, -1, -1):
            open_tag = self.stack[j][0]
            if SIBLING_KIND.get(open_tag) == kind:
                self._pop_to(j)
                return
            if open_tag in scope:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self._flush()
        if self.template_depth:
            if tag == "template":
                self.template_depth += 1
            return
        if tag == "template":
            self.template_depth = 1
            return
        kind = SIBLING_KIND.get(tag)
        if kind is not None and self.stack:
            self._close_sibling(kind)
        is_void = tag in VOID_TAGS
        amap = None
        n_texts = 0
        # Descendants of open containers come first: an element is not its own child.
        for child_tag, record in self.open_containers:
            if child_tag == tag:
                if amap is None:
                    amap = _attr_map(attrs)
                child = {"attrs": amap, "texts": []}
                record["children"].append(child)
                if not is_void:
                    self.open_texts.append(child["texts"])
                    n_texts += 1
        n_containers = 0
        candidates = self.by_tag.get(tag, _NONE)
        if attrs and self.any_tag:
            candidates = [*candidates, *self.any_tag] if candidates else self.any_tag
        for i, sel_attr, sel_value, exists_only, first_only, child_tag in candidates:
            if sel_attr is not None and _first_attr(attrs, sel_attr) != sel_value:
                continue
            if exists_only:
                self.results[i] = True
                continue
            found = self.results[i]
            if first_only and found:
                continue
            if amap is None:
                amap = _attr_map(attrs)
            record = {"attrs": amap, "texts": [], "children": [] if child_tag else None}
            found.append(record)
            if not is_void:
                self.open_texts.append(record["texts"])
                n_texts += 1
                if child_tag:
                    self.open_containers.append((child_tag, record))
                    n_containers += 1
        if tag in RAW_TEXT_TAGS:
            self.in_raw = True
        if not is_void:
            self.stack.append([tag, n_texts, n_containers])

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        # As in a browser, "/>" does not close a non-void element. Raw text does not
        # start after a self-closed script or style.
        self.handle_starttag(tag, attrs)
        if tag in RAW_TEXT_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self._flush()
        if self.template_depth:
            if tag == "template":
                self.template_depth -= 1
            return
        if tag in RAW_TEXT_TAGS:
            self.in_raw = False
        for j in range(len(self.stack) - 1, -1, -1):
            if self.stack[j][0] == tag:
                self._pop_to(j)
                return

    def finish(self) -> list:
        self._flush()
        self._pop_to(0)
        return self.results


# What the quick loop reads: a tag with well-formed attributes, an end tag, a comment without
# inner dashes, or a document type.
_TOKEN = re.compile(
    r"""<(?:
        (?P<open>[a-z][a-z0-9]*) (?P<attrs>(?:\s+[a-z_:][-\w:.]*(?:="[^"]*"|='[^']*'|=[-\w.:\#%]+(?=[\s>]))?)*) \s* (?P<slash>/?)>
        | /(?P<close>[a-z][a-z0-9]*)>
        | !--(?P<comment>(?!-?>)(?:[^-]|-(?!-))*)-->
        | !doctype\b[^<>\[\]]*>
    )""",
    re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:=("[^"]*"|'[^']*'|\S+))?""")
_RAW_END = {tag: re.compile(rf"</{tag}(>)?", re.IGNORECASE) for tag in RAW_TEXT_TAGS}
_ENTITY = re.compile(r"&(?:#[xX]?[0-9a-fA-F]+;?|([a-zA-Z][a-zA-Z0-9]*)(;?))")


def decode_attribute(value: str) -> str:
    """Decode entities in an attribute value; ``&section=2`` and ``&copyright`` stay as they are."""

    def decode(found: re.Match) -> str:
        name, end = found.groups()
        if name is None:
            return unescape(found[0])
        follows_equals = value[found.end() : found.end() + 1] == "="
        known = name + ";" in html5 if end else name in html5 and not follows_equals
        return unescape(found[0]) if known else found[0]

    return _ENTITY.sub(decode, value) if "&" in value else value


class _LibraryParser(HTMLParser):
    """Hands the tokens of the standard library's parser to a matcher."""

    def __init__(self, matcher: _Matcher):
        super().__init__(convert_charrefs=True)
        self.handle_data = matcher.handle_data
        self.handle_endtag = matcher.handle_endtag
        self.handle_comment = self.handle_decl = self.handle_pi = self.unknown_decl = matcher.handle_comment
        self.matcher = matcher

    def _decoded(self, attrs: list) -> list:
        """Attributes with values decoded by this module's rule, from the tag as written."""
        written = self.get_starttag_text() or ""
        if "&" not in written:
            return attrs
        values = {name.lower(): value for name, value in reversed(_ATTRIBUTE.findall(written)) if value[:1] in ("'", '"')}
        return [(name, decode_attribute(values[name][1:-1]) if name in values else value) for name, value in attrs]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.matcher.handle_starttag(tag, self._decoded(attrs))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.matcher.handle_startendtag(tag, self._decoded(attrs))


def _scan_plain(page: str, matcher: _Matcher) -> bool:
    """Read a page of ordinary constructs only; False as soon as there is any other."""
    at = 0
    while True:
        tag_at = page.find("<", at)
        text = page[at:] if tag_at < 0 else page[at:tag_at]
        if text:
            matcher.handle_data(unescape(text) if "&" in text else text)
        if tag_at < 0:
            return True
        token = _TOKEN.match(page, tag_at)
        if token is None:
            return False
        at = token.end()
        name = token["open"]
        if name is None:
            if token["close"]:
                matcher.handle_endtag(token["close"].lower())
            else:
                matcher.handle_comment("")
            continue
        tag, attrs = name.lower(), []
        if token["attrs"]:
            for key, value in _ATTRIBUTE.findall(token["attrs"]):
                bare = value[1:-1] if value[:1] in ("'", '"') else value
                attrs.append((key.lower(), decode_attribute(bare)))
        if token["slash"]:
            matcher.handle_startendtag(tag, attrs)
            continue
        matcher.handle_starttag(tag, attrs)
        if tag in RAW_TEXT_TAGS:
            end = _RAW_END[tag].search(page, at)
            if end is None or not end[1]:
                return False
            matcher.handle_endtag(tag)
            at = end.end()


def scan_page(html: str, selectors: tuple[Selector, ...]) -> list:
    """Match ``selectors`` against one document; one result per selector.

    A result is a bool for an ``exists_only`` selector, else a list of
    ``{"attrs": dict, "texts": list[str], "children": list | None}`` in document order.
    """
    matcher = _Matcher(selectors)
    if not _scan_plain(html, matcher):
        matcher = _Matcher(selectors)
        parser = _LibraryParser(matcher)
        parser.feed(html)
        parser.close()
    return matcher.finish()
