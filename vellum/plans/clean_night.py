"""A night that can pass its own checks.

The customer history is repaired first and then kept by the clean type 2 rules.
Rows that would fail a check are set aside in tables of their own: customers
without an id, and order lines of negative cost. Steps are written once, so a
stopped night can be repeated with the same folder and batch time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum import storage
from vellum.functions.time import ts_literal
from vellum.operators import bronze as br
from vellum.operators import marts, merge, quality, scd2
from vellum.plans.nightly import RunResult, WarehouseState, customer_batch, order_batch
from vellum.sources.stage import files_to_load

CUSTOMERS_SET_ASIDE, LINES_SET_ASIDE = "customers_without_id", "lines_of_negative_cost"


def clean_night(stage_files: DataFrame, stage_lines: DataFrame, state: WarehouseState, batch_ts: str,
                run_dir: str) -> RunResult:
    """Run one night into ``run_dir`` and return its tables.

    The rows set aside are in the folders ``CUSTOMERS_SET_ASIDE`` (old versions and
    new documents) and ``LINES_SET_ASIDE`` (old and new lines) below it.
    """
    ts = ts_literal(batch_ts)

    def step(name: str, df: DataFrame) -> DataFrame:
        return storage.write_once(df, f"{run_dir}/{name}")

    files = step("files", files_to_load(stage_files, state.load_history))
    bronze = step("bronze", br.bronze_rows(files, stage_lines, ts))
    logged = step("load_log_added", br.load_log_rows(files, ts))
    skipped = step("skipped", br.skipped_lines_after_load(files, stage_lines, bronze))
    feeds = step("feeds", bronze.agg(*[F.coalesce(F.max(F.col("entity") == entity), F.lit(False)).alias(f"{entity}_ready")
                                       for entity in ("customers", "orders")]))

    versions, documents = state.dimension.select(*scd2.DIMENSION_COLUMNS), step("customer_batch", customer_batch(bronze))
    named = F.col("customer_id").isNotNull()
    step(CUSTOMERS_SET_ASIDE, versions.where(~named).unionByName(scd2.new_versions(documents.where(~named), ts)))
    repaired = step("repaired_dimension", scd2.repaired(versions))
    dimension = step("dimension", scd2.apply_clean(repaired, documents.where(named), ts))

    lines = merge.insert_only(state.facts, step("order_batch", order_batch(bronze)), ts)
    refund = F.coalesce(F.col("total_item_cost") < 0, F.lit(False))
    facts = step("facts", lines.where(~refund))
    step(LINES_SET_ASIDE, lines.where(refund))

    daily = step("daily_sales", merge.upsert(state.daily_sales.select(*marts.DAILY_SALES_COLUMNS),
                                             marts.daily_sales(facts), ["sales_date"]))
    summary = step("customer_summary", merge.checked_upsert(state.customer_summary.select(*marts.SUMMARY_COLUMNS),
                                                            marts.customer_summary(facts, dimension), "customer_id"))
    checks = step("checks", quality.check_report(dimension, facts))
    failed = quality.failed_checks(checks)
    new_state = WarehouseState(load_history=state.load_history.select(*br.LOAD_LOG_COLUMNS).unionByName(logged),
                               dimension=dimension, facts=facts, daily_sales=daily, customer_summary=summary)
    return RunResult(state=new_state, bronze=bronze, feeds=feeds, skipped=skipped, checks=checks,
                     failures=["data-quality checks failed: " + ", ".join(failed)] if failed else [])
