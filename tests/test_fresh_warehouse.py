"""A first nightly run over a folder that holds only the stage."""

from pyspark.sql import functions as F

from vellum import jobs, schemas
from vellum.plans.nightly import nightly_run
from vellum.session import new_run_dir
from vellum.sources.tables import Tables


def test_first_run_needs_only_the_stage(spark, small):
    given = Tables(spark, small)
    fresh_dir = new_run_dir(spark, "test-fresh")
    given.stage_files.write.parquet(f"{fresh_dir}/stage_files.parquet")
    given.read("stage_lines").write.parquet(f"{fresh_dir}/stage_lines.parquet")
    fresh = Tables(spark, fresh_dir)
    assert fresh.customer_versions.schema == schemas.CUSTOMER_VERSIONS
    assert fresh.order_facts.count() == 0
    result = nightly_run(fresh.stage_files, fresh.stage_lines, jobs.initial_state(fresh),
                         jobs.NIGHTLY_BATCH_TS, new_run_dir(spark, "test-fresh-run"))
    routed = jobs.file_pattern_routing(spark, fresh_dir).where("to_customers or to_orders")
    assert result.state.load_history.count() == routed.count()
    dimension = result.state.dimension
    assert dimension.count() == dimension.where("is_current").count()
    assert result.state.facts.count() > 0
    assert result.state.daily_sales.count() == result.state.facts.select(
        F.to_date("order_date")).distinct().count()


def test_conform_fills_defaults(spark):
    rows = spark.createDataFrame([(1, "Ann")], "customer_id bigint, name string")
    shaped = schemas.conform(rows, schemas.CUSTOMER_VERSIONS, schemas.DIMENSION_DEFAULTS)
    assert shaped.schema.simpleString() == schemas.CUSTOMER_VERSIONS.simpleString()
    row = shaped.collect()[0]
    assert (row.customer_id, row.name, row.is_current, row.end_date) == (1, "Ann", True, None)
