"""HTML to rows.

``match_html`` runs the page scanner over a column of HTML, a few pages at a time, and returns,
per page, one field per selector. The UDF is marked nondeterministic so Catalyst never
duplicates it into two projections (which would parse every page twice); filters placed
before it still reach the scan. Everything else here is built-in Spark expressions over
its result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.htmlscan import Selector, scan_page
from ..functions.text import element_attr, strip_whitespace, text_compact, text_trimmed
from ..layout import ROW_ID, USERS_ID
from ..plans.sizing import spread_for_parse

# Pages that are matched at a time: at most so many characters of source (or one page), and so many pages.
CHARS_AT_ONCE = 1 << 20
PAGES_AT_ONCE = 500

NODE = T.StructType(
    [
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
        T.StructField("texts", T.ArrayType(T.StringType())),
    ]
)
ELEMENT = T.StructType(NODE.fields + [T.StructField("children", T.ArrayType(NODE))])


def _result_type(selectors: tuple[Selector, ...]) -> T.StructType:
    fields = [
        T.StructField(s.name, T.BooleanType() if s.exists_only else T.ArrayType(ELEMENT)) for s in selectors
    ]
    return T.StructType(fields + [T.StructField("error", T.StringType())])


@lru_cache(maxsize=64)
def _matcher(selectors: tuple[Selector, ...]):
    names = [s.name for s in selectors]
    if len(set(names)) != len(names) or "error" in names:
        raise ValueError(f"selector names must be distinct and not 'error': {names}")
    empty = [False if s.exists_only else None for s in selectors]
    node = [("attrs", pa.map_(pa.string(), pa.string())), ("texts", pa.list_(pa.string()))]
    elements = pa.list_(pa.struct([*node, ("children", pa.list_(pa.struct(node)))]))
    kind = pa.struct([*((s.name, pa.bool_() if s.exists_only else elements) for s in selectors), ("error", pa.string())])

    def match_page(html: str | None) -> dict:
        if html is None:
            return dict(zip(names, empty), error=None)
        try:
            return dict(zip(names, scan_page(html, selectors)), error=None)
        except Exception as exc:  # a page that cannot be tokenised fails alone
            return dict(zip(names, empty), error=f"{type(exc).__name__}: {exc}")

    def match_html(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # The elements of a page take many times its size as Python objects, so few pages are held at a time.
        for batch in batches:
            found, chars = [], 0
            for page in batch:
                html = page.as_py()
                found.append(match_page(html))
                chars += len(html or "")
                if chars >= CHARS_AT_ONCE or len(found) >= PAGES_AT_ONCE:
                    yield pa.array(found, kind)
                    found, chars = [], 0
            if found:
                yield pa.array(found, kind)

    return F.arrow_udf(match_html, _result_type(selectors)).asNondeterministic()


def match_html(html: Column, selectors: Sequence[Selector]) -> Column:
    """Struct column with one field per selector (``array<element>`` or boolean) and ``error``.

    NULL html gives false gates and NULL element arrays. A page the tokenizer rejects gets
    the same, plus its error text.
    """
    return _matcher(tuple(selectors))(html)


def _with_html(pages: DataFrame, id_col: str, html_col: str) -> DataFrame:
    return spread_for_parse(pages.select(id_col, html_col).filter(F.col(html_col).isNotNull()))


def _once_per_id(parsed: DataFrame, id_col: str) -> DataFrame:
    """Collapse repeated copies of a page (same id) after parsing, so that no HTML is shuffled."""
    value_cols = [c for c in parsed.columns if c != id_col]
    return parsed.groupBy(id_col).agg(*[F.any_value(c).alias(c) for c in value_cols])


def select_elements(
    pages: DataFrame,
    tag: str | None = "tr",
    attr: str | None = "id",
    value: str | None = ROW_ID,
    id_col: str = "capture_id",
    html_col: str = "html",
) -> DataFrame:
    """One row per element with the tag and attribute value, in document order.

    Columns: ``id_col``, ``elem_pos`` (0-based among the page's matches; nested matches each
    count), ``attrs`` (names lower-cased), ``texts`` (descendant text nodes, untrimmed).
    """
    sel = Selector("found", tag.lower() if tag else None, attr.lower() if attr else None, value)
    parsed = _with_html(pages, id_col, html_col).select(id_col, match_html(F.col(html_col), [sel]).alias("m"))
    per_page = _once_per_id(parsed.select(id_col, F.col("m.found").alias("found")), id_col)
    return per_page.select(id_col, F.posexplode("found").alias("elem_pos", "el")).select(
        id_col, "elem_pos", F.col("el.attrs").alias("attrs"), F.col("el.texts").alias("texts")
    )


def select_first(
    pages: DataFrame,
    tag: str = "td",
    id_value: str = USERS_ID,
    id_col: str = "capture_id",
    html_col: str = "html",
    attr: str = "id",
) -> DataFrame:
    """The first element with the tag and id (or other ``attr``) on each page.

    One row per distinct page: ``found``, and the element's ``attrs`` and ``texts`` (NULL
    when there is none). Elements of other tags with the value are ignored.
    """
    sel = Selector("first", tag.lower(), attr.lower(), id_value, first_only=True)
    parsed = spread_for_parse(pages.select(id_col, html_col)).select(id_col, match_html(F.col(html_col), [sel]).alias("m"))
    first = F.get(F.col("m.first"), 0)
    per_page = _once_per_id(parsed.select(id_col, first.alias("el")), id_col)
    return per_page.select(
        id_col,
        F.col("el").isNotNull().alias("found"),
        F.col("el.attrs").alias("attrs"),
        F.col("el.texts").alias("texts"),
    )


def has_element(pages: DataFrame, id_value: str = ROW_ID, id_col: str = "capture_id", html_col: str = "html") -> DataFrame:
    """Readiness gate: whether any element, of any tag, has exactly this id. NULL html is false."""
    sel = Selector("present", None, "id", id_value, exists_only=True)
    parsed = spread_for_parse(pages.select(id_col, html_col)).select(id_col, match_html(F.col(html_col), [sel]).alias("m"))
    return _once_per_id(parsed.select(id_col, F.col("m.present").alias("present")), id_col)


def grid_rows_column(rows: Column, key_attr: str = "rowid") -> Column:
    """Project matched grid rows to ``array<struct<row_key, cells>>`` (cells = text_compact of each td)."""
    return F.transform(
        rows,
        lambda r: F.struct(
            element_attr(r["attrs"], key_attr).alias("row_key"),
            F.transform(r["children"], lambda c: text_compact(c["texts"])).alias("cells"),
        ),
    )


def options_column(container: Column) -> Column:
    """Options with a ``value`` attribute inside a container: ``array<struct<raw_value, uid, name>>``.

    A NULL container (absent on the page) gives NULL, which explodes to no rows.
    """
    with_value = F.filter(container["children"], lambda c: F.map_contains_key(c["attrs"], "value"))
    return F.transform(
        with_value,
        lambda c: F.struct(
            c["attrs"]["value"].alias("raw_value"),
            strip_whitespace(c["attrs"]["value"]).alias("uid"),
            text_trimmed(c["texts"]).alias("name"),
        ),
    )


def table_rows(
    pages: DataFrame,
    row_id: str = ROW_ID,
    key_attr: str = "rowid",
    id_col: str = "capture_id",
    html_col: str = "html",
) -> DataFrame:
    """One row per grid row (``tr`` with the row id): ``row_pos``, ``row_key``, ``cells``, ``n_cells``.

    Cells are every descendant ``td`` (nested tables included, ``th`` excluded), each read
    with text_compact.
    """
    sel = Selector("rows", "tr", "id", row_id, child_tag="td")
    parsed = _with_html(pages, id_col, html_col).select(id_col, match_html(F.col(html_col), [sel]).alias("m"))
    per_page = _once_per_id(parsed.select(id_col, grid_rows_column(F.col("m.rows"), key_attr).alias("rows")), id_col)
    return per_page.select(id_col, F.posexplode("rows").alias("row_pos", "r")).select(
        id_col,
        "row_pos",
        F.col("r.row_key").alias("row_key"),
        F.col("r.cells").alias("cells"),
        F.size("r.cells").alias("n_cells"),
    )


def list_options(
    pages: DataFrame,
    container_id: str = USERS_ID,
    id_col: str = "capture_id",
    html_col: str = "html",
) -> DataFrame:
    """One row per option with a value inside the first ``td`` with the container id.

    Columns: ``option_pos`` (0-based among options with a value), ``raw_value`` (as decoded),
    ``uid`` (raw_value stripped) and ``name`` (text_trimmed). No container gives no rows.
    """
    sel = Selector("box", "td", "id", container_id, child_tag="option", first_only=True)
    parsed = _with_html(pages, id_col, html_col).select(id_col, match_html(F.col(html_col), [sel]).alias("m"))
    opts = options_column(F.get(F.col("m.box"), 0))
    per_page = _once_per_id(parsed.select(id_col, opts.alias("opts")), id_col)
    return per_page.select(id_col, F.posexplode("opts").alias("option_pos", "o")).select(
        id_col, "option_pos", "o.raw_value", "o.uid", "o.name"
    )


def element_attribute(elements: DataFrame, name: str = "rowid", keys: Sequence[str] = ("capture_id", "elem_pos")) -> DataFrame:
    """Read one attribute of each selected element; NULL when absent, '' when valueless."""
    return elements.select(*keys, element_attr(F.col("attrs"), name).alias("value"))


def elements_text(elements: DataFrame, keys: Sequence[str], compact: bool = True) -> DataFrame:
    """Text of each element: text_compact (cells) or text_trimmed (options)."""
    reader = text_compact if compact else text_trimmed
    return elements.select(*keys, reader(F.col("texts")).alias("text"))
