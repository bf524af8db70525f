"""The library's tokenizer agrees with the html.parser-based reference on every stored page."""

import os

import pyarrow.parquet as pq
import pytest

from sitegrid.functions import htmlscan as fast

from . import htmlparser_reference as ref

USERS = "ctl00_ctl00_PlaceHolderMain_PWA_PlaceHolderMain_idFormSectionUsers_ctl02_idSwpUsers_BetaList_Container"


def _selectors(mod):
    return (
        mod.Selector("rows", "tr", "id", "GridDataRow", child_tag="td"),
        mod.Selector("gate", None, "id", "GridDataRow", exists_only=True),
        mod.Selector("ugate", None, "id", USERS, exists_only=True),
        mod.Selector("users", "td", "id", USERS, child_tag="option", first_only=True),
        mod.Selector("a", "a", None, None),
        mod.Selector("td", "td", None, None),
        mod.Selector("opt", "option", None, None),
        mod.Selector("ad", "div", "class", "ad"),
        mod.Selector("p", "p", None, None),
        mod.Selector("li", "li", None, None),
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", ["captures", "pages"])
def test_same_matches_as_reference(data_root, folder, table):
    docs = pq.read_table(os.path.join(data_root, folder, f"{table}.parquet"), columns=["html"]).column("html").to_pylist()
    for doc in filter(None, docs):
        assert fast.scan_page(doc, _selectors(fast)) == ref.scan_page(doc, _selectors(ref))


@pytest.mark.parametrize(
    "doc",
    [
        "<a href='x'>t",  # unclosed at end of input
        "text <b",  # start tag cut off
        "<!-- never closed <tr id='GridDataRow'>",
        "<script>var a = '<td>';",  # raw text to the end
        "a</>b</ d>c</!x>d",
        "<p <q>x</p>",
        "<div a=\"1\"b='2' c=3 d/>x",
        "&amp;&lt;&#x41;&#66;&bogus; <p>&nbsp;x</p>",
        "<![CDATA[<td>x</td>]]><td>y</td>",
        "<?pi x?><!DOCTYPE html><td>z",
        "<",
        "x<",
        "<STYLE>td{}</Style><TD ID='GridDataRow'>w</td>",
    ],
)
def test_edge_inputs_match_reference(doc):
    # inputs made up to probe cut-off and malformed constructs
    assert fast.scan_page(doc, _selectors(fast)) == ref.scan_page(doc, _selectors(ref))
