"""Jobs over a folder of warehouse tables, one function per report or step.

Every job takes ``(spark, tables_dir)``, reads whole tables from
``tables_dir`` (see ``vellum.sources.tables``) and returns a DataFrame. Jobs
that write (loads, merges, exports, the nightly run) put their tables in a
fresh folder below ``spark.checkpoint.dir`` and return what they wrote.

The fixed moments below are the parameters of this warehouse's scheduled
jobs: the nightly run's batch time, the point in time of the historical
dimension report and the change feed's consumer offset.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum import schemas, storage
from vellum.functions.time import ts_literal
from vellum.operators import audit, bronze as br, changes, export, marts, merge, quality, reconcile, scd2
from vellum.operators import items, segments, sketches
from vellum.operators import parse
from vellum.plans import deliveries
from vellum.plans.clean_night import clean_night
from vellum.plans.incremental import IncrementalWarehouse
from vellum.plans.nightly import WarehouseState, nightly_run
from vellum.plans.rollback import roll_back
from vellum.session import new_run_dir
from vellum.sources import stage
from vellum.sources.tables import Tables

# Batch time of the nightly run.
NIGHTLY_BATCH_TS = "2026-01-01 06:00:00"
# Batch time of the following night's run.
NEXT_NIGHT_BATCH_TS = "2026-01-02 06:00:00"
# Batch time of the first night of a warehouse set up in the middle of the month.
FIRST_NIGHT_BATCH_TS = "2025-12-16 06:00:00"
# Runs from this batch time on are undone by a rollback.
ROLL_BACK_TO = "2025-11-01 00:00:00"
# Moment at which the historical dimension is reconstructed.
DIMENSION_AS_OF = "2025-06-30 12:00:00"
# Last offset the change-feed consumer has read.
FEED_OFFSET = "2025-12-20 00:00:00"
# First delivery day of the stage; files modified earlier belong to it.
FIRST_DELIVERY = date(2025, 12, 1)
# First day of the demand forecast, and how many days it covers.
FORECAST_START, FORECAST_DAYS = date(2025, 11, 3), 28


# ---------------------------------------------------------------- gold and silver reports

def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per calendar day from the order-line facts."""
    return marts.daily_sales(Tables(spark, tables_dir).order_facts)


def customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime totals per (customer, current name)."""
    t = Tables(spark, tables_dir)
    return marts.customer_summary(t.order_facts, t.customer_versions)


def facts_with_current_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact lines with their customer's current attributes."""
    t = Tables(spark, tables_dir)
    return marts.facts_with_current_customer(t.order_facts, t.customer_versions)


def daily_sales_merge_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily sales upsert split into matched, source-only and target-only rows."""
    t = Tables(spark, tables_dir)
    source = marts.daily_sales(t.order_facts)
    return merge.merge_classes(t.daily_sales_prior, source, "sales_date",
                               ["total_orders", "total_revenue"]).select(
        "sales_date", "merge_class", F.col("target_total_orders").alias("target_orders"),
        F.col("target_total_revenue").alias("target_revenue"),
        F.col("source_total_orders").alias("source_orders"),
        F.col("source_total_revenue").alias("source_revenue"))


def daily_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily sales by date, NULL dates last."""
    return Tables(spark, tables_dir).daily_sales_prior.orderBy(F.asc_nulls_last("sales_date"))


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer version by customer (NULL first), then start time."""
    return Tables(spark, tables_dir).customer_versions.select(
        "customer_id", "city", "is_current", "start_date", "end_date").orderBy(
        F.asc_nulls_first("customer_id"), F.asc("start_date"))


def daily_sales_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per day and current city of the customer."""
    t = Tables(spark, tables_dir)
    return marts.daily_sales_by_city(t.order_facts, t.customer_versions)


def sales_by_city_as_of_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per city of the customer version valid when each order was placed."""
    t = Tables(spark, tables_dir)
    return marts.sales_by_city_as_of_order(t.order_facts, t.customer_versions)


def daily_revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days where the stored daily sales disagree with totals recomputed from the facts."""
    t = Tables(spark, tables_dir)
    return reconcile.daily_revenue(t.daily_sales_prior, marts.daily_sales(t.order_facts))


def item_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, orders, units and revenue per day and exact item name."""
    return marts.item_daily_sales(Tables(spark, tables_dir).order_facts)


def customers_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension as it stood at ``DIMENSION_AS_OF``."""
    return scd2.as_of(Tables(spark, tables_dir).customer_versions, ts_literal(DIMENSION_AS_OF))


def customer_summary_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose stored summary disagrees with totals recomputed from the facts."""
    t = Tables(spark, tables_dir)
    source = marts.customer_summary(t.order_facts, t.customer_versions)
    return reconcile.customer_summary(t.customer_summary_prior, source)


def orders_of_unknown_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact lines whose customer has no current row: in daily sales, not in the summary."""
    t = Tables(spark, tables_dir)
    return marts.orders_of_unknown_customers(t.order_facts, t.customer_versions)


def customers_without_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customers with no fact line, who are absent from the summary."""
    t = Tables(spark, tables_dir)
    return marts.customers_without_orders(t.order_facts, t.customer_versions)


def approx_daily_distinct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily order counts estimated with a sketch, with exact revenue."""
    return sketches.approx_daily_distinct_orders(Tables(spark, tables_dir).order_facts)


def approx_daily_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily distinct ordering customers estimated with a sketch."""
    return sketches.approx_daily_active_customers(Tables(spark, tables_dir).order_facts)


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each first-order month order again in later months."""
    return marts.customer_retention(Tables(spark, tables_dir).order_facts)


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items found in the same order, and how much more often than by chance."""
    return marts.items_bought_together(Tables(spark, tables_dir).order_facts)


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer scored by how recently, how often and for how much they bought."""
    return segments.customer_segments(Tables(spark, tables_dir).order_facts)


def forecast_item_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units each item will sell a day over ``FORECAST_DAYS`` days, beside what it did sell."""
    return items.demand_forecast(Tables(spark, tables_dir).order_facts, FORECAST_START, FORECAST_DAYS)


# ---------------------------------------------------------------- load log and stage

def rewritten_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged files loaded before under the same path but another size or time."""
    t = Tables(spark, tables_dir)
    return audit.rewritten_files(t.stage_files, t.load_history)


def repeated_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File versions the load log shows loaded more than once (duplicated raw rows)."""
    return audit.repeated_loads(Tables(spark, tables_dir).load_history)


def file_pattern_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which load (customers, orders, both, neither) takes each staged file."""
    return audit.routing_report(Tables(spark, tables_dir).stage_files)


def files_to_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed staged files the next load must read."""
    t = Tables(spark, tables_dir)
    return stage.files_to_load(t.stage_files, t.load_history)


def json_document_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank staged line: whether it is one well-formed JSON document."""
    return stage.json_document_scan(Tables(spark, tables_dir).stage_lines)


def malformed_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good, malformed and blank line counts for every staged file."""
    t = Tables(spark, tables_dir)
    return stage.malformed_line_report(t.stage_files, t.stage_lines)


def unknown_document_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level fields the typed projections do not read, for schema drift review."""
    t = Tables(spark, tables_dir)
    docs = stage.object_documents(stage.routed_documents(t.stage_files, t.stage_lines))
    return audit.unknown_fields(docs)


def repeated_bronze_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document texts delivered more than once per entity."""
    t = Tables(spark, tables_dir)
    return audit.repeated_documents(stage.routed_documents(t.stage_files, t.stage_lines))


def feed_has_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each feed has documents not yet loaded (the nightly run's probe)."""
    t = Tables(spark, tables_dir)
    return stage.feed_has_data(t.stage_files, t.stage_lines, t.load_history)


def pending_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that arrived after the change-feed consumer's last offset."""
    t = Tables(spark, tables_dir)
    return stage.pending_feed_rows(t.stage_files, t.stage_lines, ts_literal(FEED_OFFSET))


def late_order_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery day: order documents that arrived late or dated in the future."""
    t = Tables(spark, tables_dir)
    orders = stage.object_documents(stage.routed_documents(t.stage_files, t.stage_lines, stage.ORDERS))
    return audit.late_order_arrivals(parse.order_headers(orders, ["modified_at"]))


def delivery_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order file: which delivered lines never reached the facts, and their worth."""
    t = Tables(spark, tables_dir)
    order_files = stage.route_files(t.stage_files).where("to_orders")
    return reconcile.delivered_lines(order_files, t.load_history, _all_order_lines(t), t.order_facts)


# ---------------------------------------------------------------- checks and audits

def dq_no_null_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness check on the dimension's customer ids."""
    return quality.no_null_customer_ids(Tables(spark, tables_dir).customer_versions)


def dq_no_duplicate_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniqueness check: at most one current row per customer."""
    return quality.no_duplicate_active(Tables(spark, tables_dir).customer_versions)


def dq_no_negative_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity check: no fact line with a negative cost."""
    return quality.no_negative_revenue(Tables(spark, tables_dir).order_facts)


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three checks, written as a report; failures are raised by ``enforce``."""
    t = Tables(spark, tables_dir)
    report = quality.check_report(t.customer_versions, t.order_facts)
    return storage.write(report, f"{new_run_dir(spark, 'quality_gate')}/checks")


def duplicate_current_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids holding several current rows, the detail behind the uniqueness check."""
    return audit.duplicate_current_customers(Tables(spark, tables_dir).customer_versions)


def repeated_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(order_id, item_name) pairs on several fact lines."""
    return audit.repeated_fact_keys(Tables(spark, tables_dir).order_facts)


def scd2_interval_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose history has wrong current counts, overlaps, gaps or contradictions."""
    return scd2.interval_audit(Tables(spark, tables_dir).customer_versions)


def customer_attribute_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which attributes change between consecutive versions of each customer."""
    return scd2.attribute_changes(Tables(spark, tables_dir).customer_versions)


def current_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every customer."""
    return scd2.current_customers(Tables(spark, tables_dir).customer_versions)


# ---------------------------------------------------------------- parsing

def parse_customer_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed customer columns of every customer document in the stage."""
    t = Tables(spark, tables_dir)
    customers = stage.object_documents(stage.routed_documents(t.stage_files, t.stage_lines, stage.CUSTOMERS))
    return parse.parse_customers(customers, ["file_id", "line_no"])


def parse_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order lines of every order document in the stage."""
    t = Tables(spark, tables_dir)
    docs = stage.object_documents(stage.routed_documents(t.stage_files, t.stage_lines, stage.ORDERS))
    return parse.parse_order_lines(docs, ["file_id", "line_no"])


def _all_order_lines(t: Tables) -> DataFrame:
    """Order lines of the whole stage, loaded before or not, parsed once."""
    docs = stage.object_documents(stage.routed_documents(t.stage_files, t.stage_lines, stage.ORDERS))
    return storage.checkpoint(parse.parse_order_lines(docs, ["modified_at", "file_id", "line_no"]))


def quarantine_unconvertible_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with unconvertible values; written to a side table."""
    t = Tables(spark, tables_dir)
    docs = stage.object_documents(stage.routed_documents(t.stage_files, t.stage_lines))
    held = storage.write(parse.quarantine(docs),
                         f"{new_run_dir(spark, 'quarantine')}/documents")
    return held.select("entity", "file_id", "line_no", "field")


# ---------------------------------------------------------------- one night's batch

def _load_batch(t: Tables):
    files = stage.files_to_load(t.stage_files, t.load_history)
    return files, br.bronze_rows(files, t.stage_lines, ts_literal(NIGHTLY_BATCH_TS))


def _customer_batch(t: Tables) -> DataFrame:
    files = stage.files_to_load(t.stage_files, t.load_history)
    docs = stage.object_documents(stage.entity_documents(files, t.stage_lines, entity=stage.CUSTOMERS))
    return parse.parse_customers(docs, ["file_id", "path", "line_no"])


def _order_batch(t: Tables) -> DataFrame:
    files = stage.files_to_load(t.stage_files, t.load_history)
    docs = stage.object_documents(stage.entity_documents(files, t.stage_lines, entity=stage.ORDERS))
    return parse.parse_order_lines(docs, ["file_id", "line_no"])


def _bronze_load(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    """Append one entity's raw rows, record the files read, count skipped lines."""
    t = Tables(spark, tables_dir)
    ts = ts_literal(NIGHTLY_BATCH_TS)
    flag = "to_customers" if entity == stage.CUSTOMERS else "to_orders"
    run = new_run_dir(spark, f"bronze_{entity}")
    files = storage.write(stage.files_to_load(t.stage_files, t.load_history).where(flag),
                          f"{run}/files")
    rows = br.entity_rows(br.bronze_rows(files, t.stage_lines, ts), entity)
    raw = storage.write(rows, f"{run}/{entity}_raw")
    storage.write(br.load_log_rows(files, ts), f"{run}/load_log_added")
    storage.write(br.skipped_lines_after_load(files, t.stage_lines, raw), f"{run}/skipped")
    return raw


def bronze_load_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load new customer files into the raw customer table; returns the rows written."""
    return _bronze_load(spark, tables_dir, stage.CUSTOMERS)


def bronze_load_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load new order files into the raw order table; returns the rows written."""
    return _bronze_load(spark, tables_dir, stage.ORDERS)


def ingest_stage_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every new staged file into both raw tables (one run of the load)."""
    t = Tables(spark, tables_dir)
    ts = ts_literal(NIGHTLY_BATCH_TS)
    run = new_run_dir(spark, "ingest")
    files = storage.write(stage.files_to_load(t.stage_files, t.load_history), f"{run}/files")
    raw = storage.write(br.bronze_rows(files, t.stage_lines, ts), f"{run}/bronze")
    storage.write(br.load_log_rows(files, ts), f"{run}/load_log_added")
    storage.write(br.skipped_lines_after_load(files, t.stage_lines, raw), f"{run}/skipped")
    return raw


def changed_current_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows the night's customer documents change in city or email."""
    t = Tables(spark, tables_dir)
    return scd2.changed_current(t.customer_versions, _customer_batch(t))


def scd2_close_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension with the changed current rows closed at the batch time."""
    t = Tables(spark, tables_dir)
    return scd2.close_changed(t.customer_versions, _customer_batch(t),
                              ts_literal(NIGHTLY_BATCH_TS))


def scd2_insert_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension plus every new customer document as an open version."""
    t = Tables(spark, tables_dir)
    return scd2.insert_versions(t.customer_versions, _customer_batch(t),
                                ts_literal(NIGHTLY_BATCH_TS))


def silver_customers_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension after the batch under the literal rules, written.

    The batch is written first: both statements read the same rows, parsed once.
    """
    t = Tables(spark, tables_dir)
    run = new_run_dir(spark, "silver_customers")
    customers = storage.write(_customer_batch(t), f"{run}/customer_batch")
    dim = scd2.apply_literal(t.customer_versions, customers, ts_literal(NIGHTLY_BATCH_TS))
    return storage.write(dim, f"{run}/dimension")


def dimension_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the night changes in the dimension, as inserted and deleted rows that another system can replay."""
    before = Tables(spark, tables_dir).customer_versions.select(*scd2.DIMENSION_COLUMNS)
    feed = changes.row_changes(before, silver_customers_scd2(spark, tables_dir))
    return storage.write(feed, f"{new_run_dir(spark, 'dimension_changes')}/feed")


def scd2_apply_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension after the batch under the clean rules, written.

    The parsed batch feeds several branches, so it is checkpointed (written to
    the checkpoint folder) and parsed once.
    """
    t = Tables(spark, tables_dir)
    dim = scd2.apply_clean(t.customer_versions, storage.checkpoint(_customer_batch(t)),
                           ts_literal(NIGHTLY_BATCH_TS))
    return storage.write(dim, f"{new_run_dir(spark, 'scd2_clean')}/dimension")


def new_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The night's order lines whose (order_id, item_name) no fact has."""
    t = Tables(spark, tables_dir)
    return merge.new_order_lines(storage.checkpoint(_order_batch(t)), t.order_facts)


def ignored_order_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-sent order lines that differ from the facts but which the insert-only merge ignores."""
    t = Tables(spark, tables_dir)
    return merge.ignored_corrections(storage.checkpoint(_order_batch(t)), t.order_facts)


def silver_orders_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after the insert-only merge; only the new lines are written."""
    t = Tables(spark, tables_dir)
    ts = ts_literal(NIGHTLY_BATCH_TS)
    added = merge.new_order_lines(storage.checkpoint(_order_batch(t)), t.order_facts).select(
        "order_id", "customer_id", "item_name", "price", "qty", "total_item_cost",
        "order_date", ts.alias("loaded_at"))
    written = storage.write(added, f"{new_run_dir(spark, 'silver_orders')}/facts_added")
    return t.order_facts.select(*marts.FACT_COLUMNS).unionByName(written)


def build_item_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item, however its name was typed, over the facts after the night's merge.

    The facts under the items' names are written as well.
    """
    run = new_run_dir(spark, "items")
    facts = silver_orders_flatten(spark, tables_dir)
    names = items.item_names(facts)
    named = storage.write(items.with_item_names(facts, names), f"{run}/facts")
    return storage.write(items.item_dimension(named, names), f"{run}/items")


def upsert_corrected_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table with each delivered order in its latest state, written."""
    t = Tables(spark, tables_dir)
    facts = merge.replace_orders(t.order_facts, _all_order_lines(t), ts_literal(NIGHTLY_BATCH_TS))
    return storage.write(facts, f"{new_run_dir(spark, 'corrected_orders')}/facts")


def repair_customer_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension with its history repaired, written; rows without an id go to a side table."""
    versions = Tables(spark, tables_dir).customer_versions
    run = new_run_dir(spark, "repaired")
    storage.write(versions.where(F.col("customer_id").isNull()), f"{run}/without_id")
    return storage.write(scd2.repaired(versions), f"{run}/dimension")


def gold_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily sales upserted with totals of all facts, written."""
    t = Tables(spark, tables_dir)
    gold = merge.upsert(t.daily_sales_prior.select(*marts.DAILY_SALES_COLUMNS),
                        marts.daily_sales(t.order_facts), ["sales_date"])
    return storage.write(gold, f"{new_run_dir(spark, 'gold_daily_sales')}/daily_sales")


def customer_summary_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored summary rows whose customer two or more recomputed rows match.

    The detail behind a failed customer summary merge: per stored row, how
    many recomputed (customer, current name) rows and distinct names meet it.
    """
    t = Tables(spark, tables_dir)
    source = marts.customer_summary(t.order_facts, t.customer_versions)
    per_customer = source.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count_distinct("name").alias("source_names")).where(F.col("source_rows") > 1)
    return t.customer_summary_prior.select("customer_id", "name").join(
        per_customer, "customer_id")


def load_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file the next load reads: the malformed and blank lines it will skip."""
    t = Tables(spark, tables_dir)
    return br.skipped_lines(stage.files_to_load(t.stage_files, t.load_history), t.stage_lines)


def gold_customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raises ``MergeConflictError`` (writing nothing) when a stored customer
    meets several recomputed rows."""
    t = Tables(spark, tables_dir)
    source = marts.customer_summary(t.order_facts, t.customer_versions)
    gold = merge.checked_upsert(t.customer_summary_prior.select(*marts.SUMMARY_COLUMNS),
                                source, "customer_id")
    return storage.write(gold, f"{new_run_dir(spark, 'gold_summary')}/customer_summary")


# ---------------------------------------------------------------- the nightly run

def initial_state(t: Tables) -> WarehouseState:
    """The tables a run starts from, as given in the folder."""
    return WarehouseState(load_history=t.load_history, dimension=t.customer_versions,
                          facts=t.order_facts, daily_sales=t.daily_sales_prior,
                          customer_summary=t.customer_summary_prior)


def empty_state(spark: SparkSession) -> WarehouseState:
    """The tables of a warehouse that has never run."""
    return WarehouseState(*[schemas.empty(spark, schema) for schema in (
        schemas.LOAD_HISTORY, schemas.CUSTOMER_VERSIONS, schemas.ORDER_FACTS, schemas.DAILY_SALES,
        schemas.CUSTOMER_SUMMARY)])


def daily_medallion_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nightly run; returns the new daily sales table.

    The run's failures (merge conflict, failed checks) are kept in its result
    and raised by ``RunResult.raise_for_failures``; the daily sales rows do
    not depend on them.
    """
    t = Tables(spark, tables_dir)
    result = nightly_run(t.stage_files, t.stage_lines, initial_state(t), NIGHTLY_BATCH_TS,
                         new_run_dir(spark, "nightly"))
    return result.state.daily_sales


def clean_nightly_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A night whose checks pass; returns the new customer summary."""
    t = Tables(spark, tables_dir)
    result = clean_night(t.stage_files, t.stage_lines, initial_state(t), NIGHTLY_BATCH_TS, new_run_dir(spark, "clean_night"))
    result.raise_for_failures()
    return result.state.customer_summary


def incremental_nightly_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The night on partitioned tables, touching only what its batch changes; returns the new daily sales."""
    t, run = Tables(spark, tables_dir), new_run_dir(spark, "incremental")
    warehouse = IncrementalWarehouse(spark, f"{run}/warehouse", customer_parts=16)
    warehouse.start_from(initial_state(t))
    warehouse.run(storage.checkpoint(_customer_batch(t)), storage.checkpoint(_order_batch(t)), NIGHTLY_BATCH_TS)
    storage.write(warehouse.check_report(), f"{run}/checks")
    gold = merge.upsert(t.daily_sales_prior.select(*marts.DAILY_SALES_COLUMNS), warehouse.daily_sales(), ["sales_date"])
    return storage.write(gold, f"{run}/daily_sales")


class _Stop(Exception):
    pass


def resume_interrupted_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop a nightly run after its silver writes, start it again, return daily sales."""
    t = Tables(spark, tables_dir)
    run_dir = new_run_dir(spark, "resumed")

    def stop_after_silver(name: str) -> None:
        if name == "facts_added":
            raise _Stop(name)

    try:
        nightly_run(t.stage_files, t.stage_lines, initial_state(t), NIGHTLY_BATCH_TS, run_dir,
                    after_step=stop_after_silver)
    except _Stop:
        pass
    result = nightly_run(t.stage_files, t.stage_lines, initial_state(t), NIGHTLY_BATCH_TS,
                         run_dir)
    return result.state.daily_sales


def rerun_without_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two nights on an unchanged stage; returns daily sales after the second."""
    t = Tables(spark, tables_dir)
    first = nightly_run(t.stage_files, t.stage_lines, initial_state(t), NIGHTLY_BATCH_TS,
                        new_run_dir(spark, "night1"))
    second = nightly_run(t.stage_files, t.stage_lines, first.state, NEXT_NIGHT_BATCH_TS,
                         new_run_dir(spark, "night2"))
    return second.state.daily_sales


def initial_then_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension after two nights that start from an empty warehouse.

    The first night sees the files delivered before it; the second continues
    from its tables and load log and reads the rest.
    """
    t = Tables(spark, tables_dir)
    early = t.stage_files.where(F.col("modified_at") < ts_literal(FIRST_NIGHT_BATCH_TS))
    first = nightly_run(early, t.stage_lines, empty_state(spark), FIRST_NIGHT_BATCH_TS,
                        new_run_dir(spark, "first_night"))
    second = nightly_run(t.stage_files, t.stage_lines, first.state, NIGHTLY_BATCH_TS,
                         new_run_dir(spark, "second_night"))
    return second.state.dimension


def roll_back_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undo every run since ``ROLL_BACK_TO``; returns the restored dimension."""
    return roll_back(initial_state(Tables(spark, tables_dir)), ts_literal(ROLL_BACK_TO),
                     new_run_dir(spark, "rolled_back")).dimension


# ---------------------------------------------------------------- replaying deliveries

def rebuild_dimension_from_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension rebuilt from nothing by applying every customer delivery
    in date order with the clean type 2 rules."""
    t = Tables(spark, tables_dir)
    docs = deliveries.delivered_customers(t.stage_files, t.stage_lines, FIRST_DELIVERY)
    return scd2.rebuild_from_batches(storage.checkpoint(docs))


def daily_sales_changes_by_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sales days each order delivery changed, with their new totals."""
    t = Tables(spark, tables_dir)
    lines = deliveries.delivered_order_lines(t.stage_files, t.stage_lines, FIRST_DELIVERY)
    inserted = storage.checkpoint(deliveries.inserted_lines(t.order_facts,
                                                              storage.checkpoint(lines)))
    return deliveries.daily_sales_changes(t.order_facts, inserted)


def dimension_growth_by_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer versions each delivery opens and closes under the literal type 2 rules."""
    t = Tables(spark, tables_dir)
    docs = deliveries.delivered_customers(t.stage_files, t.stage_lines, FIRST_DELIVERY)
    return scd2.growth_by_batch(t.customer_versions, storage.checkpoint(docs),
                                deliveries.delivery_dates(t.stage_files, FIRST_DELIVERY))


# ---------------------------------------------------------------- exports

def _written_documents(spark: SparkSession, docs: DataFrame, label: str, key: str) -> DataFrame:
    """Write documents as JSON Lines and return (key, doc) read back from the files."""
    path = f"{new_run_dir(spark, label)}/documents"
    export.write_json_lines(docs, path)
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", f"$.{key}").cast("bigint").alias(key),
                        F.col("value").alias("doc"))


def export_order_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts assembled into one order document per order, written as JSON Lines."""
    docs = export.order_documents(Tables(spark, tables_dir).order_facts)
    return _written_documents(spark, docs, "export_orders", "order_id")


def export_customer_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's current version as a document, written as JSON Lines."""
    docs = export.customer_documents(Tables(spark, tables_dir).customer_versions)
    return _written_documents(spark, docs, "export_customers", "customer_id")
