"""A night that sets aside what would fail its checks, and one that touches only some partitions."""

import pytest

from tests.compare import rows_match
from vellum import jobs, storage
from vellum.operators import scd2
from vellum.plans import clean_night as plan
from vellum.session import new_run_dir
from vellum.sources.tables import Tables


@pytest.fixture(scope="module")
def night(spark, small):
    t, run = Tables(spark, small), new_run_dir(spark, "test-clean")
    run_once = lambda: plan.clean_night(t.stage_files, t.stage_lines, jobs.initial_state(t), jobs.NIGHTLY_BATCH_TS, run)
    return run_once(), run_once, run


def test_every_check_passes_and_nothing_is_lost(spark, small, night):
    result, _, run = night
    result.raise_for_failures()
    assert all(row.passed for row in result.checks.collect()) and scd2.interval_audit(result.state.dimension).count() == 0
    literal = jobs.silver_orders_flatten(spark, small)
    aside = storage.read(spark, f"{run}/{plan.LINES_SET_ASIDE}", result.state.facts.schema)
    assert aside.count() > 0 and aside.where("total_item_cost >= 0 or total_item_cost is null").count() == 0
    assert literal.exceptAll(result.state.facts.unionByName(aside)).count() == 0
    assert literal.count() == result.state.facts.count() + aside.count()
    known = jobs.silver_customers_scd2(spark, small).where("customer_id is not null").select("customer_id").distinct()
    current = scd2.current_customers(result.state.dimension).select("customer_id")
    assert current.count() == known.count() and current.exceptAll(known).count() == 0


def test_the_summary_takes_the_new_totals_and_keeps_the_rest(spark, small, night):
    result, again, _ = night
    new = {row.customer_id: tuple(row) for row in jobs.marts.customer_summary(result.state.facts, result.state.dimension).collect()}
    old = [tuple(row) for row in Tables(spark, small).customer_summary_prior.collect()]
    expected = [new.get(row[0], row) for row in old] + [row for key, row in new.items() if key not in {row[0] for row in old}]
    assert rows_match([tuple(row) for row in result.state.customer_summary.collect()], expected) is None
    repeated = again()
    assert repeated.state.facts.exceptAll(result.state.facts).count() == 0


def test_partitioned_tables_end_in_the_same_daily_sales(spark, small):
    rows = [[tuple(row) for row in job(spark, small).collect()] for job in (jobs.incremental_nightly_run, jobs.daily_medallion_run)]
    assert rows_match(*rows) is None
