"""Plan shape: no Python evaluation, no cartesian products, pruned scans."""

import pytest

from vellum import jobs
from vellum.functions.time import ts_literal
from vellum.operators.bronze import bronze_rows
from vellum.sources.stage import files_to_load, scan_lines
from vellum.sources.tables import Tables

PLANNED = ["daily_sales", "customer_summary", "facts_with_current_customer",
           "sales_by_city_as_of_order", "daily_sales_by_city", "json_document_scan",
           "parse_order_lines", "changed_current_customers", "scd2_apply_clean",
           "new_order_lines", "daily_sales_changes_by_delivery",
           "rebuild_dimension_from_deliveries", "repeated_fact_keys"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_and_no_cartesian(spark, small, name):
    plan = plan_of(getattr(jobs, name)(spark, small))
    for forbidden in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                      "BroadcastNestedLoopJoin"]:
        assert forbidden not in plan, forbidden


def test_daily_sales_reads_only_needed_columns(spark, small):
    plan = plan_of(jobs.daily_sales(spark, small))
    assert "ReadSchema: struct<order_id:bigint,total_item_cost:double,order_date:timestamp_ntz>" \
        in plan


def test_as_of_filter_is_pushed_to_the_scan(spark, small):
    plan = plan_of(jobs.customers_as_of(spark, small))
    assert "PushedFilters: [IsNotNull(start_date), LessThanOrEqual(start_date" in plan


@pytest.mark.parametrize("name", ["bronze_batch", "changed_current_customers", "parse_customer_documents"])
def test_lines_of_other_files_are_dropped_before_parsing(spark, small, name):
    if name == "bronze_batch":
        t = Tables(spark, small)
        df = bronze_rows(files_to_load(t.stage_files, t.load_history), t.stage_lines, ts_literal("2026-01-01 06:00:00"))
    else:
        df = getattr(jobs, name)(spark, small)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    _, parse, below = plan.rpartition("parseJson")
    assert parse and "Join" in below


def test_a_line_is_trimmed_once(spark, small):
    plan = plan_of(scan_lines(Tables(spark, small).stage_lines))
    assert plan.count("regexp_replace(") == 1


def test_orders_are_dealt_out_before_they_are_counted_by_city(spark, small):
    plan = jobs.daily_sales_by_city(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    above, join, _ = plan.partition("Join")
    assert join and above.rfind("RepartitionByExpression") > above.rfind("Aggregate")
