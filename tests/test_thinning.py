"""Thinning the capture store."""

import pytest
from pyspark.sql import functions as F

from sitegrid.plans.roster import build_roster, roster_union
from sitegrid.plans.thinning import thin_captures, without_repeats
from sitegrid.sources import tables

from .conftest import as_multiset
from .made_pages import LISTING, SIGN_IN, captures, detail, detail_url, listing


@pytest.mark.parametrize("sizes", [{}, {"max_window_rows": 0}])
def test_only_captures_that_say_something_new_are_kept(spark, sizes):
    a, b = listing(("g1", "A", "", "")), listing(("g1", "B", "", ""))
    caps = captures(spark, [
        (1, 1, LISTING, None, a, 1), (2, 1, LISTING, None, a + "<p>footer</p>", 2), (2, 1, LISTING, None, a + "<p>footer</p>", 2),
        (3, 1, LISTING, SIGN_IN, a, 3), (4, 1, LISTING, SIGN_IN, None, 4), (5, 1, LISTING, None, a, 5), (6, 1, LISTING, None, b, 6),
        (7, 1, detail_url("g1"), None, detail(["u1"]), 1), (8, 1, detail_url("g1"), None, detail(["u1"], ["c1"]), 2), (9, 1, detail_url("g1"), None, detail(["u1"], ["c1"]), 3),
        (10, 1, "https://a.example/other", None, None, 1), (11, 1, "https://a.example/other", None, None, 2),
    ])
    thinned = {r.capture_id: r.same_as for r in thin_captures(caps, **sizes).collect()}
    assert thinned == {1: None, 2: 1, 3: None, 4: 3, 5: None, 6: None, 7: None, 8: None, 9: 8, 10: None, 11: None}


def test_every_roster_is_the_same_without_the_dropped_captures(spark, sf_mid):
    caps, inputs = tables.captures(spark, sf_mid), tables.site_inputs(spark, sf_mid)
    thinned = thin_captures(caps).checkpoint()
    kept = without_repeats(caps, thinned).checkpoint()
    assert 0 < kept.select("capture_id").distinct().count() < thinned.count()
    assert thin_captures(kept).filter("not kept").count() == 0
    for share in (0.4, 1.0):
        limit = thinned.agg(F.percentile_approx("capture_id", share)).first()[0]
        both = [build_roster(inputs, store.filter(F.col("capture_id") <= limit)) for store in (caps, kept)]
        for read in (roster_union, lambda r: r.failures):
            one, other = (read(r).toPandas() for r in both)
            assert as_multiset(one, one.columns) == as_multiset(other, one.columns)
