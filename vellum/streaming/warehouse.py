"""The warehouse kept up to date by a Structured Streaming query.

Landed stage lines arrive as Parquet files in a landing folder, one row per
line with its file's metadata and delivery day (``LANDED_SCHEMA``). A file
stream reads them with a checkpoint, so each landed file is processed once
across restarts, and ``foreachBatch`` applies every micro-batch with the same
operators as the nightly batch run:

* raw rows appended to bronze; malformed and blank lines counted in a
  per-batch report;
* customer documents applied to the dimension (close changed current rows,
  then insert every document: the literal type 2 rules);
* order lines merged insert-only into the facts;
* both summaries upserted from all facts as they stand after the batch (no
  watermark: a late order corrects its own past day); after the first batch,
  totals are kept by adding what the batch's own lines change, and the
  customer summary recomputes only the customers it touched; a stored customer that two
  recomputed rows match keeps its row (``unmerged_customers`` lists it);
* the three data-quality checks reported.

A micro-batch is applied delivery by delivery. Every output of delivery ``i`` of
micro-batch ``n`` goes to ``<state>/<table>/batch=<n * 10000 + i>``, written by overwrite, and inputs are read only from finished folders of
earlier batches. A batch retried after a failure therefore rewrites exactly
its own output, which makes ``foreachBatch``'s at-least-once delivery
effectively exactly-once.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vellum import schemas, storage
from vellum.functions.time import ts_literal
from vellum.operators import marts, merge, quality, scd2
from vellum.operators.joins import broadcast_if_small
from vellum.operators.parse import parse_customers, parse_order_lines
from vellum.plans.nightly import WarehouseState
from vellum.sources.stage import (CUSTOMERS, ORDERS, good_documents, object_documents, routed_lines,
                                  scan_lines)

LANDED_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("delivery_date", T.DateType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("body", T.StringType()),
])

BRONZE = "bronze"
DIMENSION = "dimension"
FACTS_ADDED = "facts_added"
DAILY_SALES = "daily_sales"
CUSTOMER_SUMMARY = "customer_summary"
CHECKS = "checks"
DAY_CHANGES = "day_changes"
CUSTOMER_CHANGES = "customer_changes"
BATCH_REPORT = "batch_report"
UNMERGED_CUSTOMERS = "unmerged_customers"
DELIVERIES_PER_BATCH = 10_000
# A delivery is dealt out over all cores, but no task gets fewer lines than it is worth or more than it should hold.
LEAST_LINES_PER_TASK = 1_000
MOST_LINES_PER_TASK = 100_000

ALL_OUTPUTS = frozenset({BRONZE, DIMENSION, FACTS_ADDED, DAILY_SALES, CUSTOMER_SUMMARY, CHECKS})
_NEEDS = {DAILY_SALES: {FACTS_ADDED}, CUSTOMER_SUMMARY: {DIMENSION, FACTS_ADDED},
          CHECKS: {DIMENSION, FACTS_ADDED}}
_BATCH_FOLDER = re.compile(r"^batch=(\d+)$")


class StreamingWarehouse:
    """Warehouse state kept in ``state_dir``, advanced one micro-batch at a time.

    ``base`` holds the tables the stream starts from; ``outputs`` names the
    tables to maintain (dependencies are added).
    """

    def __init__(self, spark: SparkSession, state_dir: str, base: WarehouseState,
                 outputs=ALL_OUTPUTS):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.base = base
        wanted = set(outputs)
        for name in list(wanted):
            wanted |= _NEEDS.get(name, set())
        self.outputs = frozenset(wanted)

    # ------------------------------------------------------------ state access

    def _batches(self, table: str, before: int | None = None) -> list[int]:
        ids = []
        for child in storage.list_children(self.spark, f"{self.state_dir}/{table}"):
            match = _BATCH_FOLDER.match(child)
            if match and (before is None or int(match.group(1)) < before):
                if storage.is_complete(self.spark, self._folder(table, int(match.group(1)))):
                    ids.append(int(match.group(1)))
        return sorted(ids)

    def _folder(self, table: str, batch_id: int) -> str:
        return f"{self.state_dir}/{table}/batch={batch_id}"

    def _latest(self, table: str, base: DataFrame, before: int | None) -> DataFrame:
        ids = self._batches(table, before)
        if not ids:
            return base
        return storage.read(self.spark, self._folder(table, ids[-1]), base.schema)

    def _appended(self, table: str, base: DataFrame, before: int | None) -> DataFrame:
        ids = self._batches(table, before)
        if not ids:
            return base
        paths = [self._folder(table, i) for i in ids]
        return base.unionByName(self.spark.read.schema(base.schema).parquet(*paths))

    def dimension(self, before: int | None = None) -> DataFrame:
        """The dimension after the last finished batch (before ``before``)."""
        return self._latest(DIMENSION, self.base.dimension.select(*scd2.DIMENSION_COLUMNS),
                            before)

    def facts(self, before: int | None = None) -> DataFrame:
        """The fact table after the last finished batch (before ``before``)."""
        return self._appended(FACTS_ADDED, self.base.facts.select(*marts.FACT_COLUMNS), before)

    def daily_sales(self, before: int | None = None) -> DataFrame:
        """Daily sales after the last finished batch (before ``before``)."""
        return self._latest(DAILY_SALES,
                            self.base.daily_sales.select(*marts.DAILY_SALES_COLUMNS), before)

    def customer_summary(self, before: int | None = None) -> DataFrame:
        """The customer summary after the last finished batch (before ``before``)."""
        return self._latest(CUSTOMER_SUMMARY,
                            self.base.customer_summary.select(*marts.SUMMARY_COLUMNS), before)

    def bronze(self) -> DataFrame:
        """Every raw row the stream has written."""
        empty = schemas.empty(self.spark, schemas.BRONZE)
        return self._appended(BRONZE, empty, None)

    def checks(self) -> DataFrame:
        """The check report of the latest batch."""
        ids = self._batches(CHECKS)
        if not ids:
            return quality.check_report(self.dimension(), self.facts())
        return storage.read(self.spark, self._folder(CHECKS, ids[-1]), _checks_schema())

    def table(self, name: str) -> DataFrame:
        """A maintained table as it stands after the last finished batch."""
        return {DIMENSION: self.dimension, FACTS_ADDED: self.facts,
                DAILY_SALES: self.daily_sales, CUSTOMER_SUMMARY: self.customer_summary,
                BRONZE: self.bronze, CHECKS: self.checks}[name]()

    def unmerged_customers(self) -> DataFrame:
        """Every customer whose stored summary row a batch kept because two recomputed rows matched it."""
        return self._appended(UNMERGED_CUSTOMERS, self.customer_summary().select("customer_id").limit(0),
                              None).distinct()

    def batch_reports(self) -> DataFrame:
        """Per delivery: its micro-batch, time, malformed and blank line counts, and failures."""
        schema = T.StructType([T.StructField("batch_id", T.LongType()),
                               T.StructField("batch_ts", T.TimestampNTZType()),
                               T.StructField("malformed_lines", T.LongType()),
                               T.StructField("blank_lines", T.LongType()),
                               T.StructField("note", T.StringType())])
        return self._appended(BATCH_REPORT, self.spark.createDataFrame([], schema), None)

    def _all_changes(self, table: str, totals: DataFrame, changes: DataFrame, batch_id: int) -> DataFrame:
        """``totals`` of all facts as of some batch, followed by the ``changes`` of all later ones.

        Only the first batch writes ``totals``, the others what their own lines
        add. A batch that left out this table makes the next one start again.
        """
        starts = self._batches(f"{table}_start", batch_id)
        later = [i for i in self._batches(FACTS_ADDED, batch_id) if starts and i > starts[-1]]
        if starts and set(later) <= set(self._batches(table, batch_id)):
            written = storage.write(changes, self._folder(table, batch_id))
            paths = [self._folder(f"{table}_start", starts[-1]), *[self._folder(table, i) for i in later + [batch_id]]]
            return self.spark.read.schema(written.schema).parquet(*paths)
        return storage.write(totals, self._folder(f"{table}_start", batch_id))

    def _changed_customers(self, totals: DataFrame, dimension: DataFrame, added: DataFrame,
                           customers: DataFrame, batch_id: int):
        """Totals and dimension rows of the customers whose summary a batch can change.

        The first batch recomputes every customer. Afterwards a customer's
        recomputed row changes only when the batch adds fact lines for it or
        brings a document for it (only those keys change in the dimension),
        so only those customers are recomputed and upserted.
        """
        if not self._batches(CUSTOMER_SUMMARY, batch_id):
            return totals, dimension
        touched = broadcast_if_small(
            added.select("customer_id").unionByName(customers.select("customer_id"))
            .where(F.col("customer_id").isNotNull()).distinct())
        return (totals.join(touched, "customer_id", "left_semi"),
                dimension.join(touched, "customer_id", "left_semi"))

    def _check_report(self, dimension: DataFrame, facts: DataFrame, added: DataFrame,
                      customers: DataFrame, batch_id: int) -> DataFrame:
        """The three checks after a batch, without rescanning the facts.

        The first batch, and one after a batch without checks, evaluates every
        check. Otherwise two counts only grow: the dimension gains exactly one
        row per NULL-id document, and facts are append-only, so NULL ids and
        negative costs are the previous report's counts plus the batch's.
        Duplicated current rows can appear or disappear, but only for the
        customers of the batch, so these alone are counted before and after it.
        """
        previous = self._batches(CHECKS, batch_id)
        if not previous or previous[-1] != self._batches(DIMENSION, batch_id)[-1]:
            return quality.check_report(dimension, facts)
        before = {r.check_name: r.violations for r in storage.read(
            self.spark, self._folder(CHECKS, previous[-1]), _checks_schema()).collect()}
        nulls = before[quality.NO_NULL_CUSTOMER_IDS] + customers.where(
            F.col("customer_id").isNull()).count()
        negative = before[quality.NO_NEGATIVE_REVENUE] + added.where(
            F.col("total_item_cost") < 0).count()
        touched = broadcast_if_small(customers.select(F.col("customer_id").alias("touched_id")).distinct())
        now, then = (quality.no_duplicate_active(versions.join(
            touched, F.col("customer_id").eqNullSafe(F.col("touched_id")), "left_semi")).first().violations
            for versions in (dimension, self.dimension(before=batch_id)))
        duplicates = before[quality.NO_DUPLICATE_ACTIVE] + now - then
        counted = {quality.NO_NULL_CUSTOMER_IDS: nulls, quality.NO_DUPLICATE_ACTIVE: duplicates,
                   quality.NO_NEGATIVE_REVENUE: negative}
        return self.spark.range(0, 1, 1, 1).select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("check_name"), F.lit(violations).cast("bigint").alias("violations"),
                     F.lit(violations == 0).alias("passed")) for name, violations in counted.items()])))

    # ------------------------------------------------------------ one micro-batch

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` body: apply one micro-batch of landed lines.

        Deliveries that piled up are applied one at a time in date order, each
        under its own batch time, as if each had come alone. A retried batch
        holds the same deliveries and rewrites the same folders. Lines without
        a delivery date raise an error before anything is written.
        """
        batch = batch.persist()
        try:
            days = dict(map(tuple, batch.groupBy("delivery_date").count().collect()))
            if None in days:
                raise ValueError("landed lines without a delivery date")
            if len(days) > DELIVERIES_PER_BATCH:
                raise ValueError(f"more than {DELIVERIES_PER_BATCH} deliveries in one micro-batch")
            for number, day in enumerate(sorted(days)):
                delivery = batch.where(F.col("delivery_date") == F.lit(day)).repartition(self._tasks(days[day]))
                self._apply(delivery, batch_id, batch_id * DELIVERIES_PER_BATCH + number,
                            ts_literal(f"{day.isoformat()} 06:00:00"))
        finally:
            batch.unpersist()

    def _tasks(self, lines: int) -> int:
        """How many tasks parse so many lines; a delivery often lands as one file, which one task would read."""
        return max(min(self.spark.sparkContext.defaultParallelism, -(-lines // LEAST_LINES_PER_TASK)),
                   -(-lines // MOST_LINES_PER_TASK))

    def _apply(self, delivery: DataFrame, micro_batch: int, batch_id: int, ts) -> None:
        scanned = scan_lines(routed_lines(delivery.select(
            "file_id", "path", "modified_at", "line_no", "body"))).persist()
        # Parses every line once, before jobs that run side by side ask for the same lines.
        skipped = scanned.agg(F.count_if(F.col("status") == "bad").alias("malformed"),
                              F.count_if(F.col("status") == "blank").alias("blank")).first()
        docs = good_documents(scanned)
        notes: list[str] = []
        if BRONZE in self.outputs:
            storage.write(docs.select("entity", "file_id", F.col("path").alias("file_name"),
                                      "line_no", "raw_data", ts.alias("loaded_at")),
                          self._folder(BRONZE, batch_id))
        objects = object_documents(docs)
        dimension = customers = None
        if DIMENSION in self.outputs:
            customers = parse_customers(objects.where(F.col("entity") == CUSTOMERS),
                                        ["file_id", "path", "line_no"]).persist()
            dimension = storage.write(
                scd2.apply_literal(self.dimension(before=batch_id), customers, ts),
                self._folder(DIMENSION, batch_id))
        facts = known = None
        if FACTS_ADDED in self.outputs:
            previous_facts = self.facts(before=batch_id)
            lines = parse_order_lines(objects.where(F.col("entity") == ORDERS),
                                      ["file_id", "line_no"]).persist()
            dates = ["order_date"] if DAILY_SALES in self.outputs else []
            known = merge.known_lines(lines, previous_facts.select(*merge.ORDER_KEY, *dates)).persist()
            added = lines.join(known.select(*merge.ORDER_KEY), merge.ORDER_KEY, "left_anti").select(
                "order_id", "customer_id", "item_name", "price", "qty", "total_item_cost",
                "order_date", ts.alias("loaded_at"))
            written = storage.write(added, self._folder(FACTS_ADDED, batch_id))
            lines.unpersist()
            facts = previous_facts.unionByName(written)
        if DAILY_SALES in self.outputs:
            changes = self._all_changes(DAY_CHANGES, schemas.conform(marts.day_totals(facts), schemas.DAY_CHANGES),
                                        schemas.conform(marts.day_changes(written, known), schemas.DAY_CHANGES), batch_id)
            storage.write(merge.upsert(self.daily_sales(before=batch_id), marts.sales_of_changes(changes),
                                       ["sales_date"]),
                          self._folder(DAILY_SALES, batch_id))
        if known is not None:
            known.unpersist()
        if CUSTOMER_SUMMARY in self.outputs:
            totals = self._all_changes(CUSTOMER_CHANGES, marts.customer_totals(facts), marts.customer_totals(written), batch_id)
            totals, current = self._changed_customers(totals, dimension, written, customers, batch_id)
            source = marts.summary_of_totals(marts.merged_totals(totals), current).persist()
            summary, conflicts = merge.upsert_skipping_conflicts(
                self.customer_summary(before=batch_id), source, "customer_id")
            storage.write(summary, self._folder(CUSTOMER_SUMMARY, batch_id))
            kept = storage.write(conflicts, self._folder(UNMERGED_CUSTOMERS, batch_id)).count()
            source.unpersist()
            if kept:
                notes.append(f"customer summary kept for {kept} customers matched twice")
        if CHECKS in self.outputs:
            report = storage.write(
                self._check_report(dimension, facts, written, customers, batch_id),
                self._folder(CHECKS, batch_id))
            failed = quality.failed_checks(report)
            if failed:
                notes.append("checks failed: " + ", ".join(failed))
        if customers is not None:
            customers.unpersist()
        if BRONZE in self.outputs or notes:
            note = F.lit("; ".join(notes) if notes else "ok")
            storage.write(self.spark.range(0, 1, 1, 1).select(
                F.lit(micro_batch).cast("bigint").alias("batch_id"), ts.alias("batch_ts"),
                F.lit(skipped.malformed).cast("bigint").alias("malformed_lines"),
                F.lit(skipped.blank).cast("bigint").alias("blank_lines"), note.alias("note")),
                self._folder(BATCH_REPORT, batch_id))
        scanned.unpersist()


def _checks_schema() -> T.StructType:
    return T.StructType([T.StructField("check_name", T.StringType()),
                         T.StructField("violations", T.LongType()),
                         T.StructField("passed", T.BooleanType())])


def landed_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landing folder as a stream of landed lines; no cap on files per batch.

    Deliveries are published as folders below ``landing_dir`` (moved in whole,
    so a micro-batch never sees half a delivery); files are found recursively.
    """
    return (spark.readStream.schema(LANDED_SCHEMA).option("recursiveFileLookup", "true")
            .parquet(landing_dir))


def start(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
          warehouse: StreamingWarehouse, available_now: bool = False) -> StreamingQuery:
    """Start the stream. With ``available_now`` it stops once the landed files
    are processed; otherwise it keeps polling the landing folder."""
    writer = (landed_stream(spark, landing_dir).writeStream
              .foreachBatch(warehouse.apply)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def process_available(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                      warehouse: StreamingWarehouse) -> None:
    """Process every landed file not yet in the checkpoint, then stop."""
    query = start(spark, landing_dir, checkpoint_dir, warehouse, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
