"""The nightly run: bronze, silver, gold, then the quality gate.

Steps, in order, each written to its own folder below the run folder:

1. ``files``: the staged files to load (fixed before the load log changes);
2. ``bronze``: raw customer and order rows; ``load_log_added``: one load-log
   row per file read (the load log is the old one plus these);
   ``skipped``: malformed and blank lines per file; ``feeds``: which feeds
   had data;
3. ``customer_batch``: the typed customer documents (read by both type 2
   statements, so parsed once); ``dimension``: the customer dimension after
   the batch (literal type 2 rules by default, or the clean ones);
   ``order_batch``: the typed order lines; ``facts_added``: the lines the
   insert-only merge adds (the fact table is the old one plus these);
4. ``daily_sales`` and ``customer_summary``: both summaries upserted from
   all facts and the new dimension;
5. ``checks``: the three data-quality checks.

A step whose folder holds a finished write is read back instead of being run
again, so a run stopped at any point and started again with the same inputs,
folder and batch time ends with the same tables and never loads a file
twice. Failures (a customer summary merge conflict, failed checks) are
collected and raised only after everything else is written.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum import storage
from vellum.functions.time import ts_literal
from vellum.operators import bronze as br
from vellum.operators import marts, merge, quality, scd2
from vellum.operators.parse import parse_customers, parse_order_lines
from vellum.sources.stage import files_to_load


class RunFailed(RuntimeError):
    """The run wrote its tables but a merge or a data-quality check failed."""


@dataclass
class WarehouseState:
    """The tables a run reads and the next run inherits."""

    load_history: DataFrame
    dimension: DataFrame
    facts: DataFrame
    daily_sales: DataFrame
    customer_summary: DataFrame


@dataclass
class RunResult:
    """What a nightly run wrote, and the failures it collected."""

    state: WarehouseState
    bronze: DataFrame
    feeds: DataFrame
    skipped: DataFrame
    checks: DataFrame
    failures: list[str] = field(default_factory=list)

    def raise_for_failures(self) -> None:
        """Raise ``RunFailed`` naming every failure, if any."""
        if self.failures:
            raise RunFailed("; ".join(self.failures))


def run_name(batch_ts: str) -> str:
    """The folder name of a batch time; names sort by time."""
    return batch_ts.replace(" ", "T").replace(":", "-")


def continued_state(spark: SparkSession, base: WarehouseState, runs_dir: str, batch_ts: str) -> WarehouseState:
    """The tables as the finished runs below ``runs_dir`` before ``batch_ts`` left them.

    ``base`` is what the first run started from. A run counts once its check
    report, its last step, is written, whether or not the checks passed; until
    then the tables of the run before stay in force.
    """
    finished = [name for name in storage.list_children(spark, runs_dir)
                if name < run_name(batch_ts) and storage.is_complete(spark, f"{runs_dir}/{name}/checks")]

    def appended(step: str, table: DataFrame) -> DataFrame:
        folders = [f"{runs_dir}/{name}/{step}" for name in finished]
        return table.unionByName(spark.read.schema(table.schema).parquet(*folders)) if folders else table

    def latest(step: str, table: DataFrame) -> DataFrame:
        folders = [f"{runs_dir}/{name}/{step}" for name in finished
                   if storage.is_complete(spark, f"{runs_dir}/{name}/{step}")]
        return storage.read(spark, folders[-1], table.schema) if folders else table

    return WarehouseState(
        load_history=appended("load_log_added", base.load_history.select(*br.LOAD_LOG_COLUMNS)),
        dimension=latest("dimension", base.dimension.select(*scd2.DIMENSION_COLUMNS)),
        facts=appended("facts_added", base.facts.select(*marts.FACT_COLUMNS)),
        daily_sales=latest("daily_sales", base.daily_sales.select(*marts.DAILY_SALES_COLUMNS)),
        customer_summary=latest("customer_summary", base.customer_summary.select(*marts.SUMMARY_COLUMNS)))


def customer_batch(bronze: DataFrame) -> DataFrame:
    """Typed customer documents of the run's raw customer rows."""
    docs = br.documents_of(br.customer_rows(bronze)).withColumnRenamed("file_name", "path")
    return parse_customers(docs, ["file_id", "path", "line_no"])


def order_batch(bronze: DataFrame) -> DataFrame:
    """Typed order lines of the run's raw order rows."""
    docs = br.documents_of(br.order_rows(bronze))
    return parse_order_lines(docs, ["file_id", "line_no"])


def nightly_run(stage_files: DataFrame, stage_lines: DataFrame, state: WarehouseState,
                batch_ts: str, run_dir: str, clean_dimension: bool = False,
                after_step: Callable[[str], None] | None = None,
                null_safe_gold: bool = False) -> RunResult:
    """Run the nightly load into ``run_dir`` and return the new tables.

    ``clean_dimension`` applies the clean type 2 rules instead of the literal
    ones; ``null_safe_gold`` lets the NULL-date daily sales row be updated
    instead of added again on every run. ``after_step`` is called with each
    step's name once its output is written (used to stop a run part way in
    recovery tests).
    """
    ts = ts_literal(batch_ts)
    done = after_step or (lambda _name: None)

    def step(name: str, df: DataFrame) -> DataFrame:
        out = storage.write_once(df, f"{run_dir}/{name}")
        done(name)
        return out

    files = step("files", files_to_load(stage_files, state.load_history))
    bronze = step("bronze", br.bronze_rows(files, stage_lines, ts))
    logged = step("load_log_added", br.load_log_rows(files, ts))
    load_log = state.load_history.select(*br.LOAD_LOG_COLUMNS).unionByName(logged)
    skipped = step("skipped", br.skipped_lines_after_load(files, stage_lines, bronze))
    feeds = step("feeds", bronze.agg(
        F.coalesce(F.max(F.col("entity") == "customers"), F.lit(False)).alias("customers_ready"),
        F.coalesce(F.max(F.col("entity") == "orders"), F.lit(False)).alias("orders_ready")))

    customers = step("customer_batch", customer_batch(bronze))
    apply = scd2.apply_clean if clean_dimension else scd2.apply_literal
    dimension = step("dimension", apply(state.dimension.select(*scd2.DIMENSION_COLUMNS),
                                        customers, ts))
    orders = step("order_batch", order_batch(bronze))
    added = step("facts_added", merge.new_order_lines(orders, state.facts).select(
        "order_id", "customer_id", "item_name", "price", "qty", "total_item_cost",
        "order_date", ts.alias("loaded_at")))
    facts = state.facts.select(*marts.FACT_COLUMNS).unionByName(added)

    daily = step("daily_sales", merge.upsert(
        state.daily_sales.select(*marts.DAILY_SALES_COLUMNS), marts.daily_sales(facts),
        ["sales_date"], null_safe=null_safe_gold))
    failures: list[str] = []
    summary_target = state.customer_summary.select(*marts.SUMMARY_COLUMNS)
    source = marts.customer_summary(facts, dimension).persist()
    try:
        summary = step("customer_summary",
                       merge.checked_upsert(summary_target, source, "customer_id"))
    except merge.MergeConflictError as error:
        failures.append(f"customer summary not written: {error}")
        summary = summary_target
    finally:
        source.unpersist()
    checks = step("checks", quality.check_report(dimension, facts))
    failed = quality.failed_checks(checks)
    if failed:
        failures.append("data-quality checks failed: " + ", ".join(failed))
    new_state = WarehouseState(load_history=load_log, dimension=dimension, facts=facts,
                               daily_sales=daily, customer_summary=summary)
    return RunResult(state=new_state, bronze=bronze, feeds=feeds, skipped=skipped,
                     checks=checks, failures=failures)
