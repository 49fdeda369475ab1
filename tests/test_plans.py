"""Plan invariants: reports stay in the JVM, never pair rows all-against-all, and do not depend on partitioning."""

from __future__ import annotations

import inspect
import os
import re

import pytest

from listlens import reports
from tests.compare import rows_of_spark, same_bag

# Jobs that write tables or run streams as part of building their result.
WRITING_JOBS = {"load_tables", "attribute_sources", "metrics_snapshot", "comparison_snapshot", "publish_dashboard",
                "erase_deleted", "churn_risk", "click_ingest_stream", "click_daily_counts_stream", "attribution_upsert_stream"}
FORBIDDEN_NODES = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _report_jobs():
    for name, fn in inspect.getmembers(reports, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if (fn.__module__ == reports.__name__ and not name.startswith("_")
                and params[:2] == ["spark", "root"] and name not in WRITING_JOBS):
            yield name, fn


def test_report_plans_have_no_python_or_all_pairs_nodes(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    checked = 0
    for name, fn in _report_jobs():
        plan = fn(spark, root)._jdf.queryExecution().executedPlan().toString()
        for node in FORBIDDEN_NODES:
            assert node not in plan, f"{name} plans a {node}"
        checked += 1
    assert checked > 80


@pytest.mark.parametrize("name", ["acquisition_quality", "survival_by_cohort", "content_drill",
                                  "weekly_digest", "retention_overall", "raw_clicks_by_weekday"])
def test_results_do_not_depend_on_shuffle_partitions(spark, odd, name):
    fn = getattr(reports, name)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of_spark(fn(spark, odd))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of_spark(fn(spark, odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert same_bag(one, many)


def test_machine_clicks_deal_out_single_clicks_once(spark, sf001):
    """By mailbox and hour; what follows are sums by issue and mailbox, and by issue."""
    plan = reports.machine_clicks(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3


def test_also_clicked_deals_out_clicks_by_reader_only(spark, sf001):
    """A reader's repeated links are merged on the way, not dealt out by themselves before."""
    plan = reports.also_clicked(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(reader#\d+, \d+\)", plan)
    assert not re.search(r"hashpartitioning\(reader#\d+, link", plan)
