"""A warehouse whose nights cost as much as their batch, not as much as its history.

* The dimension is partitioned by customer. A night rewrites only the partitions
  of customers it has documents for.
* Facts are partitioned by ranges of order ids. New orders have new ids, so the
  merge looks for known lines in few ranges.
* Totals are kept as changes: a night adds, for each day and each customer its new
  lines touch, what they add. An order counts once a day, on the night that first
  brings it a line for that day, which the facts of its own range tell. The sums
  are exact, as they are decimals and whole numbers.
* Checks are counted while rows are written, or over the partitions rewritten.

The results equal a recomputation from all facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum import schemas, storage
from vellum.functions.time import ts_literal
from vellum.operators import marts, merge, quality, scd2
from vellum.plans.nightly import WarehouseState, run_name
from vellum.sources.partitioned import PartitionedTable

BUCKET_CHECKS = schemas.table_schema("bucket bigint, repeated_customers bigint")
IMPORTED = "0"  # sorts before every batch time


class IncrementalWarehouse:
    """The tables below ``root``, advanced by ``run``.

    ``customer_parts`` and ``orders_per_part`` fix the partitions for good: choose
    them so that a partition of the grown tables fills a few files.
    """

    def __init__(self, spark: SparkSession, root: str, customer_parts: int = 256, orders_per_part: int = 1_000_000):
        self.spark = spark
        bucket = F.pmod(F.hash("customer_id"), F.lit(customer_parts))
        orders = F.coalesce(F.floor(F.col("order_id") / orders_per_part), F.lit(-1))
        self.bucket = bucket

        def table(name: str, schema, part) -> PartitionedTable:
            return PartitionedTable(spark, f"{root}/{name}", schema, part)

        self.dimension = table("dimension", schemas.CUSTOMER_VERSIONS, bucket)
        self.facts = table("facts", schemas.ORDER_FACTS, orders)
        self.day_changes = table("day_changes", schemas.DAY_CHANGES, F.lit(0))
        self.customer_changes = table("customer_changes", schemas.CUSTOMER_CHANGES, bucket)
        self.bucket_checks = table("bucket_checks", BUCKET_CHECKS, F.col("bucket"))

    def start_from(self, state: WarehouseState) -> None:
        """Take over the dimension and facts of an existing warehouse."""
        self._write_dimension(state.dimension, IMPORTED, [])
        self._write_facts(state.facts, schemas.empty(self.spark, schemas.ORDER_FACTS), IMPORTED)

    def run(self, customers: DataFrame, orders: DataFrame, batch_ts: str) -> None:
        """Apply a night's typed customer documents and order lines.

        Both are read several times, so write or checkpoint them first. A run that
        stopped can be repeated with the same batch; finished steps are not done again.
        """
        version, ts = run_name(batch_ts), ts_literal(batch_ts)
        parts = self.dimension.parts_of(customers)
        touched = self.dimension.read(parts, before=version)
        self._write_dimension(scd2.apply_literal(touched, customers, ts), version, parts)
        known = self.facts.read(self.facts.parts_of(orders.where("order_id is not null")), before=version)
        added = merge.new_order_lines(orders, known).withColumn("loaded_at", ts)
        self._write_facts(added, known, version)

    def _write_dimension(self, rows: DataFrame, version: str, parts: list[int]) -> None:
        self.dimension.write(rows, version, parts, without_id=F.count_if(F.col("customer_id").isNull()))
        repeated = (scd2.current_customers(self.dimension.written(version)).groupBy("customer_id").count()
                    .where("count > 1").groupBy(self.bucket.cast("bigint").alias("bucket"))
                    .agg(F.count("*").alias("repeated_customers")))
        self.bucket_checks.write(repeated, version, parts)

    def _write_facts(self, added: DataFrame, known: DataFrame, version: str) -> None:
        """Add lines to the facts, and what they change to the totals; ``known`` holds the older lines of their orders."""
        self.facts.write(added, version, negative=F.count_if(F.col("total_item_cost") < 0))
        lines = self.facts.written(version)
        self.day_changes.write(marts.day_changes(lines, known), version)
        self.customer_changes.write(marts.customer_totals(lines), version)

    def daily_sales(self) -> DataFrame:
        """Orders and revenue of every day, from the kept changes."""
        return marts.sales_of_changes(self.day_changes.read())

    def customer_summary(self) -> DataFrame:
        """Lifetime totals per customer and current name, from the kept changes."""
        return marts.summary_of_totals(marts.merged_totals(self.customer_changes.read()), self.dimension.read())

    def check_report(self) -> DataFrame:
        """The three checks, from counts taken by the writes."""
        nowhere = self.dimension.parts_of(self.spark.createDataFrame([(None,)], "customer_id bigint"))
        without_id = 0
        for version, counts in self.dimension.counts().items():
            # All rows without an id share a partition, which a write rewrites whole or not at all.
            if storage.exists(self.spark, f"{self.dimension.path}/data/{version}/part={nowhere[0]}"):
                without_id = counts["without_id"]
        repeated = self.bucket_checks.read().agg(F.sum("repeated_customers")).first()[0] or 0
        negative = sum(counts["negative"] for counts in self.facts.counts().values())
        found = {quality.NO_NULL_CUSTOMER_IDS: without_id, quality.NO_DUPLICATE_ACTIVE: repeated,
                 quality.NO_NEGATIVE_REVENUE: negative}
        return self.spark.createDataFrame([(name, count, count == 0) for name, count in found.items()],
                                          "check_name string, violations bigint, passed boolean")
