"""Connected components against union-find, and a long chain."""

from __future__ import annotations

import random

from sitegrid.plans.components import connected_components


def test_components_match_union_find(spark):
    rng = random.Random(0)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(160)] + [(1000 + i, 1001 + i) for i in range(500)] + [(None, 3), (7, 7)]
    label = {v: v for e in edges for v in e if None not in e and e[0] != e[1]}

    def find(v):
        while label[v] != v:
            v = label[v]
        return v

    for a, b in edges:
        if a in label and b in label:
            low, high = sorted((find(a), find(b)))
            label[high] = low
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r["vertex"]: r["component"] for r in found} == {v: find(v) for v in label}
    assert len(found) == len(label)
