"""The page scanner on small hand-written pages (made up for these tests)."""

from sitegrid.functions.htmlscan import Selector, scan_page

ROWS = Selector("rows", "tr", "id", "GridDataRow", child_tag="td")
GATE = Selector("gate", None, "id", "GridDataRow", exists_only=True)
BOX = Selector("box", "td", "id", "U", child_tag="option", first_only=True)


def cells(html):
    return [[c["texts"] for c in r["children"]] for r in scan_page(html, (ROWS,))[0]]


def test_tag_and_attribute_names_ignore_case_values_do_not():
    rows = scan_page('<TR ID="GridDataRow" RowID="g"><td>a</td></TR><tr id="griddatarow"><td>b</td></tr>', (ROWS,))[0]
    assert len(rows) == 1
    assert rows[0]["attrs"] == {"id": "GridDataRow", "rowid": "g"}


def test_comments_scripts_and_styles_hold_no_elements_or_text():
    html = ('<!-- <tr id="GridDataRow"><td>x</td></tr> --><script>if(a<b&&"</td>"){}</script>'
            '<style>td{}</style><tr id="GridDataRow"><td>a <!-- x --> b<script>y</script></td></tr>')
    assert cells(html) == [[["a ", " b"]]]
    assert scan_page("<!-- <div id='GridDataRow'></div> -->", (GATE,)) == [False]


def test_template_content_is_ignored():
    assert scan_page('<template><tr id="GridDataRow"><td>x</td></tr></template>', (ROWS, GATE)) == [[], False]


def test_entities_are_decoded_and_adjacent_text_merges():
    assert cells('<tr id="GridDataRow"><td>R&amp;D</td><td>a < b</td><td>a &lt; b</td><td>&nbsp;</td></tr>') == [
        [["R&D"], ["a < b"], ["a < b"], ["\xa0"]]
    ]


def test_nested_table_cells_count_and_th_is_not_a_cell():
    html = '<table><tr id="GridDataRow"><td>x<td>N<table><tr><td>I</td></tr></table><td>D<th>H</th><td>A<td>S</tr></table>'
    assert cells(html) == [[["x"], ["N", "I"], ["I"], ["D"], ["A"], ["S"]]]


def test_unclosed_options_close_at_their_sibling_and_only_the_first_container_counts():
    html = ('<td id="U"><select><option value=" u1 "> Ana  Lima </option><option>x</option><option value>b'
            '<option value=a>A<option value=b>B</select></td><td id="U"><option value="no">n</option></td>')
    box = scan_page(html, (BOX,))[0]
    assert len(box) == 1
    assert [(c["attrs"], c["texts"]) for c in box[0]["children"]] == [
        ({"value": " u1 "}, [" Ana  Lima "]), ({}, ["x"]), ({"value": ""}, ["b"]), ({"value": "a"}, ["A"]),
        ({"value": "b"}, ["B"]),
    ]


def test_first_duplicate_attribute_wins_and_void_elements_close():
    found = scan_page('<input id="GridDataRow" id="other"><br><p id="GridDataRow" class="x">t', (Selector("any", None, "id", "GridDataRow"),))[0]
    assert [f["attrs"] for f in found] == [{"id": "GridDataRow"}, {"id": "GridDataRow", "class": "x"}]
    assert found[0]["texts"] == [] and found[1]["texts"] == ["t"]


def test_stray_end_tags_are_ignored_and_end_tags_close_inner_elements():
    html = '<div id="d"></span>a<b>b</div>c'
    found = scan_page(html, (Selector("d", "div", "id", "d"),))[0]
    assert found[0]["texts"] == ["a", "b"]


def test_sibling_close_does_not_cross_a_nested_list():
    html = '<ul><li id="o">a<ul><li>b</li></ul>c<li>d</ul>'
    found = scan_page(html, (Selector("li", "li", "id", "o"),))[0]
    assert found[0]["texts"] == ["a", "b", "c"]


def test_gate_accepts_any_tag():
    assert scan_page('<div id="GridDataRow"></div>', (GATE,)) == [True]


def test_query_strings_in_attributes_are_not_entities():
    for odd in ("", "<broken"):  # read by the quick loop, and by the standard library's parser
        page = '<a href="/p?x=1&section=2&copy=3&amp;y=&lt;&copyright&copy">t</a>' + odd
        (found,) = scan_page(page, (Selector("a", "a", None),))
        assert found[0]["attrs"]["href"] == "/p?x=1&section=2&copy=3&y=<&copyright©"
