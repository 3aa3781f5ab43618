"""Physical plans stay JVM-side, prune and push down, and never pair all rows."""

from __future__ import annotations

import io
import os
import re
from contextlib import redirect_stdout

import pytest

from temporada import jobs

REPORTS = [
    "region_stage_funnel",
    "partner_season_snapshot",
    "seller_status_transitions",
    "category_status_transitions",
    "category_grid",
    "category_adoption_flag",
    "reference_integrity_counts",
    "adoption_transition_history",
    "user_partner_right_join",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.filterwarnings("ignore::UserWarning")
@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_pairing_of_all_rows(spark, data_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plan holds {node}"


def test_season_filter_reaches_the_leads_scan(spark, data_dir):
    plan = plan_text(jobs.seller_status_transitions(spark, os.path.join(data_dir, "sf0.001")))
    leads_scans = [b for b in plan.split("\n\n") if "leads.parquet" in b]
    assert leads_scans
    for scan in leads_scans:
        assert "GreaterThanOrEqual(season" in scan or "EqualTo(season" in scan, scan


def test_largest_table_is_read_with_two_columns(spark, data_dir):
    plan = plan_text(jobs.category_status_transitions(spark, os.path.join(data_dir, "sf0.001")))
    scans = [b for b in plan.split("\n\n") if "own_adoptions.parquet" in b]
    assert scans
    for scan in scans:
        assert "ReadSchema: struct<lead_id:bigint,cali_product_id:bigint>" in scan


def test_reference_tables_are_broadcast(spark, data_dir):
    plan = plan_text(jobs.seller_status_transitions(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("BroadcastHashJoin") >= 3


def test_funnel_needs_no_distinct_expand(spark, data_dir):
    plan = plan_text(jobs.region_stage_funnel(spark, os.path.join(data_dir, "sf0.001")))
    assert "Expand" not in plan


def test_large_reference_table_is_not_broadcast(spark):
    from tests import golden

    t = golden.tables(spark)
    t.broadcast_rows = 3  # geo has 7 rows, over this bound
    from temporada.functions.season import Season
    from temporada.plans import schools

    plan = plan_text(schools.partner_season_snapshot(t, Season.of(golden.SEASON)))
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan


def test_school_rollup_aggregates_before_the_shuffle(spark, data_dir):
    plan = plan_text(jobs.seller_status_transitions(spark, os.path.join(data_dir, "sf0.001")))
    assert "partial_max((season" in plan
    plan = plan_text(jobs.region_stage_funnel(spark, os.path.join(data_dir, "sf0.001")))
    assert "partial_sum" in plan and "partial_count" in plan


def test_sorted_reports_spread_ties(spark, data_dir):
    plan = plan_text(jobs.category_status_transitions(spark, os.path.join(data_dir, "sf0.001")))
    assert re.search(r"rangepartitioning\(name#\d+ ASC NULLS LAST, category#\d+ ASC NULLS LAST, _tie", plan)


@pytest.mark.parametrize(("name", "shared"), [("category_status_transitions", "partner_id"), ("category_adoption_flag", "lead_id")])
def test_category_reports_read_the_adoptions_once(spark, data_dir, name, shared):
    """The active categories come from the shuffle that the report itself reads."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert re.search(rf"ReusedExchange \[{shared}#\d+L, buf", plan)
