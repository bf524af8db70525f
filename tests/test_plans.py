"""Plan shape: one parse per page kind, no row-at-a-time Python, no page source in a shuffle."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sitegrid import jobs
from sitegrid.operators.captures import dedupe_captures, split_copies
from sitegrid.plans.roster import build_roster, roster_union
from sitegrid.sources import tables


def _executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_roster_parses_each_kind_once_and_keeps_html_out_of_shuffles(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    roster = build_roster(tables.site_inputs(spark, folder), tables.captures(spark, folder))
    plan = _executed(roster_union(roster).unionByName(roster_union(roster)))
    assert "BatchEvalPython" not in plan
    outside_cache = plan.split("InMemoryRelation")[0]
    assert "ArrowEvalPython" not in outside_cache  # every branch reads the cached parse
    cached = roster_union(roster)._jdf.queryExecution().optimizedPlan().toString()
    assert cached.count("InMemoryRelation") >= 2
    for line in plan.splitlines():
        if "Exchange" in line and "hashpartitioning" in line:
            assert "html" not in line


def test_listing_filter_reaches_the_scan(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = jobs.extract_groups(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "StringEndsWith(url,_layouts/15/PWA/Admin/ManageGroups.aspx)" in plan


def test_top_k_is_limited_before_the_shuffle(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = _executed(jobs.top_users_by_groups(spark, folder))
    assert "WindowGroupLimit" in plan


def _moved_columns(df) -> list[str]:
    """The input columns of every shuffle and sort of an executed plan."""
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    plan = plan.split("Initial Plan")[0] + plan[plan.index("\n(1)") :]
    steps = [step for step in plan.split("\n\n") if step.startswith("(") and ("Exchange" in step.split("\n")[0] or ") Sort" in step.split("\n")[0])]
    return [step for step in steps if "Broadcast" not in step.split("\n")[0] and "RoundRobin" not in step]


@pytest.mark.parametrize("job", [jobs.text_compact_job, jobs.text_trimmed_job])
def test_page_source_is_parsed_before_it_is_moved(spark, data_root, job):
    steps = _moved_columns(job(spark, os.path.join(data_root, "sf0.001")))
    assert steps and not any("html#" in step for step in steps)


def test_only_copies_of_captures_are_moved(spark, data_root):
    captures = tables.captures(spark, os.path.join(data_root, "sf0.01"))
    repeated = captures.groupBy("capture_id").count().where("count > 1").agg(F.sum("count")).first()[0]
    singles, copies = split_copies(captures)
    assert not any("html#" in step for step in _moved_columns(singles))
    assert repeated <= copies.count() < repeated + 0.05 * captures.count()


def test_a_crowded_filter_drops_no_capture(spark, data_root):
    captures = tables.captures(spark, os.path.join(data_root, "odd"))
    distinct = captures.select("capture_id").distinct().count()
    for bits in (1, 64, 1 << 30):
        kept = dedupe_captures(captures, bits)
        assert kept.count() == kept.select("capture_id").distinct().count() == distinct < captures.count()
