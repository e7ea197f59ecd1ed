"""The nightly run: resuming after a stop and a second run with no new files."""

import pytest

from tests.compare import rows_match
from vellum import jobs
from vellum.plans.nightly import nightly_run
from vellum.session import new_run_dir
from vellum.sources.tables import Tables



def rows(df):
    return [tuple(r) for r in df.collect()]


def run(spark, tables, run_dir, after_step=None):
    t = Tables(spark, tables)
    return nightly_run(t.stage_files, t.stage_lines, jobs.initial_state(t),
                       jobs.NIGHTLY_BATCH_TS, run_dir, after_step=after_step)


class Stop(Exception):
    pass


@pytest.fixture(scope="module")
def uninterrupted(spark, small):
    return run(spark, small, new_run_dir(spark, "test-night"))


@pytest.mark.parametrize("stop_after", ["bronze", "facts_added", "daily_sales"])
def test_resume_gives_the_same_tables(spark, small, uninterrupted, stop_after):
    run_dir = new_run_dir(spark, "test-resume")

    def stop(name):
        if name == stop_after:
            raise Stop(name)

    with pytest.raises(Stop):
        run(spark, small, run_dir, after_step=stop)
    resumed = run(spark, small, run_dir)
    for table in ["load_history", "dimension", "facts", "daily_sales", "customer_summary"]:
        a = rows(getattr(resumed.state, table))
        b = rows(getattr(uninterrupted.state, table))
        assert rows_match(a, b) is None, table
    assert rows_match(rows(resumed.bronze), rows(uninterrupted.bronze)) is None


def test_run_loads_each_new_file_once(spark, small, uninterrupted):
    t = Tables(spark, small)
    files = jobs.files_to_load(spark, small).count()
    assert uninterrupted.state.load_history.count() == t.load_history.count() + files
    bronze = uninterrupted.bronze
    assert bronze.count() == bronze.dropDuplicates(["entity", "file_id", "line_no"]).count()


def test_second_run_without_new_files(spark, small, uninterrupted):
    second = nightly_run(Tables(spark, small).stage_files, Tables(spark, small).stage_lines,
                         uninterrupted.state, jobs.NEXT_NIGHT_BATCH_TS,
                         new_run_dir(spark, "test-night2"))
    assert second.bronze.count() == 0
    assert rows_match(rows(second.state.dimension), rows(uninterrupted.state.dimension)) is None
    assert rows_match(rows(second.state.facts), rows(uninterrupted.state.facts)) is None
    first_daily = rows(uninterrupted.state.daily_sales)
    second_daily = rows(second.state.daily_sales)
    null_days = uninterrupted.state.facts.where("order_date is null").count()
    assert len(second_daily) == len(first_daily) + (1 if null_days else 0)


def test_failures_are_collected_after_writes(spark, small, uninterrupted):
    assert uninterrupted.checks.count() == 3
    names = {r.check_name for r in uninterrupted.checks.collect() if not r.passed}
    for name in names:
        assert any(name in f for f in uninterrupted.failures)


def test_nightly_daily_sales_is_the_upsert_over_new_facts(spark, small):
    import duckdb

    from vellum import sql
    facts = jobs.silver_orders_flatten(spark, small).toPandas()
    con = duckdb.connect()
    con.register("order_facts", facts)
    con.execute(f"create view daily_sales_prior as select * from "
                f"'{small}/daily_sales_prior.parquet'")
    expected = con.sql(sql.load("gold_daily_sales")).fetchall()
    got = rows(jobs.daily_medallion_run(spark, small))
    assert rows_match(got, expected) is None


def test_null_safe_gold_keeps_one_null_date_row(spark, small, uninterrupted):
    t = Tables(spark, small)
    second = nightly_run(t.stage_files, t.stage_lines, uninterrupted.state,
                         jobs.NEXT_NIGHT_BATCH_TS, new_run_dir(spark, "test-night-nullsafe"),
                         null_safe_gold=True)
    before = uninterrupted.state.daily_sales.where("sales_date is null").count()
    assert second.state.daily_sales.where("sales_date is null").count() == before
