"""Physical-plan checks: pruning, pushdown, no Python in the hot path,
no exchange for the bucketed join, no single-task windows."""

import pytest

from quayside.plans import lake_reports, quality_reports, revenue_reports, star_reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_prunes_columns_and_pushes_snapshot_filter(spark, mid_dir):
    plan = plan_of(revenue_reports.daily_category_revenue_report(spark, mid_dir))
    assert "ReadSchema: struct<order_id:string,product_id:string,quantity:bigint," \
           "line_total:double,dt:date>" in plan
    assert "EqualTo(dt,ScalarSubquery" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


@pytest.mark.parametrize("report", [
    revenue_reports.daily_category_revenue_report,
    revenue_reports.top_categories_report,
    quality_reports.dq_row_outcomes_report,
    quality_reports.dq_rule_outcomes_report,
    star_reports.category_revenue_report,
    lake_reports.parse_order_timestamps_report,
    lake_reports.inconsistent_line_totals_report,
])
def test_no_python_in_plan(spark, small_dir, report):
    plan = plan_of(report(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_uniqueness_check_has_no_window(spark, small_dir):
    plan = plan_of(quality_reports.dq_row_outcomes_report(spark, small_dir))
    assert "Window" not in plan


def test_bucketed_join_moves_no_rows(spark, mid_dir):
    df = star_reports.bucketed_fact_product_join_report(spark, mid_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("product_id" in line for line in exchanges)


def test_time_order_numbering_has_no_global_window(spark, small_dir):
    plan = plan_of(lake_reports.clickstream_time_order_report(spark, small_dir))
    assert "Window" not in plan
