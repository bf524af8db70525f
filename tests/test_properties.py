"""Properties: escaped text survives render and extract; results ignore partitioning and order."""

from __future__ import annotations

import html
import os

from hypothesis import given, settings
from hypothesis import strategies as st

from sitegrid.functions.htmlscan import Selector, scan_page
from sitegrid.plans.roster import build_roster, roster_union
from sitegrid.sources import tables

ROWS = Selector("rows", "tr", "id", "GridDataRow", child_tag="td")
# text made up by the generator: markup characters, entities' ingredients, accents, CJK, whitespace
TEXT = st.text(alphabet=st.sampled_from(list("ab <>&\"';=#/\\é李\t\n\xa0_x0")), max_size=30)


@settings(max_examples=200, deadline=None)
@given(name=TEXT, key=TEXT)
def test_escaped_values_survive_render_and_extract(name, key):
    page = (f'<table><tr id="GridDataRow" rowid="{html.escape(key, quote=True)}">'
            f"<td>{html.escape(name, quote=False)}</td></tr></table>")
    rows = scan_page(page, (ROWS,))[0]
    assert rows[0]["attrs"]["rowid"] == key
    texts = rows[0]["children"][0]["texts"]
    assert "".join(t.strip() for t in texts) == name.strip()


def test_roster_ignores_partitioning_and_row_order(spark, data_root):
    folder = os.path.join(data_root, "odd")
    inputs = tables.site_inputs(spark, folder)
    caps = tables.captures(spark, folder)
    base = sorted(map(tuple, roster_union(build_roster(inputs, caps)).collect()), key=repr)
    shuffled = caps.repartition(7).sortWithinPartitions("stored_at", ascending=False)
    again = sorted(map(tuple, roster_union(build_roster(inputs.repartition(3), shuffled)).collect()), key=repr)
    assert again == base
