"""Replaying the stage delivery by delivery, as set operations.

The stage's files arrive in daily deliveries (the day of their modification
time; files older than the first delivery day belong to it), each applied at
06:00 of its day. Replaying deliveries one after another has closed forms
that Spark computes in one pass over all deliveries:

* insert-only fact merge: a line is inserted when no base fact and no
  earlier delivery has its (order_id, item_name); NULL keys always insert;
  repeats inside one delivery all insert;
* daily sales after each delivery: running totals per day over the inserted
  lines, compared with the state before;
* clean type 2 rebuild: see ``vellum.operators.scd2.rebuild_from_batches``.

No step loops over deliveries on the driver, and every window is over at most
one row per key and delivery.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions.money import exact_sum
from vellum.operators.merge import existing_keys_for
from vellum.operators.parse import parse_customers, parse_order_lines
from vellum.sources.stage import (CUSTOMERS, ORDERS, assign_deliveries, entity_documents,
                                  object_documents, route_files)

BATCH_HOUR = 6


def batch_time(delivery_date):
    """06:00 of the delivery day, as TIMESTAMP_NTZ."""
    return F.col(delivery_date).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(BATCH_HOUR))


def delivery_dates(stage_files: DataFrame, first_day: date) -> DataFrame:
    """Every ``delivery_date`` from ``first_day`` to the last file's, days without files included."""
    first = F.lit(first_day.isoformat()).cast("date")
    last = F.max("delivery_date")
    return assign_deliveries(stage_files, first_day).agg(
        F.sequence(first, last).alias("days")).select(F.explode("days").alias("delivery_date"))


def delivered_documents(stage_files: DataFrame, stage_lines: DataFrame, first_day: date,
                        entity: str | None = None) -> DataFrame:
    """Object documents of routed files (of one entity, if given) with ``delivery_date`` and ``batch_ts``."""
    files = assign_deliveries(route_files(stage_files), first_day)
    docs = object_documents(entity_documents(files, stage_lines, ["delivery_date"], entity))
    return docs.withColumn("batch_ts", batch_time("delivery_date"))


def delivered_customers(stage_files: DataFrame, stage_lines: DataFrame,
                        first_day: date) -> DataFrame:
    """Typed customer documents with their delivery day and batch time."""
    return parse_customers(delivered_documents(stage_files, stage_lines, first_day, CUSTOMERS),
                           ["file_id", "path", "line_no", "delivery_date", "batch_ts"])


def delivered_order_lines(stage_files: DataFrame, stage_lines: DataFrame,
                          first_day: date) -> DataFrame:
    """Typed order lines with their delivery day and batch time."""
    return parse_order_lines(delivered_documents(stage_files, stage_lines, first_day, ORDERS),
                             ["file_id", "line_no", "delivery_date", "batch_ts"])


def inserted_lines(base_facts: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines the insert-only merge adds when deliveries apply in date order.

    One pass over the lines: the first delivery of each key comes from a
    window over the key (lines with a NULL key each form their own group, so
    they never pile up in one partition), then base facts are anti-joined.
    """
    key = ["order_id", "item_name"]
    unkeyed = F.col("order_id").isNull() | F.col("item_name").isNull()
    own_group = F.when(unkeyed, F.struct("file_id", "line_no", "item_index"))
    first = F.min("delivery_date").over(Window.partitionBy(*key, own_group))
    winners = lines.withColumn("_first", first).where(
        unkeyed | (F.col("delivery_date") == F.col("_first"))).drop("_first")
    return winners.join(existing_keys_for(lines, base_facts), key, "left_anti")


def facts_after_deliveries(base_facts: DataFrame, lines: DataFrame) -> DataFrame:
    """The fact table after every delivery's insert-only merge."""
    columns = ["order_id", "customer_id", "item_name", "price", "qty", "total_item_cost",
               "order_date"]
    added = inserted_lines(base_facts, lines).select(*columns,
                                                     F.col("batch_ts").alias("loaded_at"))
    return base_facts.select(*columns, "loaded_at").unionByName(added)


def daily_sales_changes(base_facts: DataFrame, inserted: DataFrame) -> DataFrame:
    """Per delivery and sales day it changed: the day's totals afterwards.

    ``inserted`` are the lines each delivery adds (``inserted_lines``). A day
    changes when a delivery adds an order it did not count yet, changes its
    revenue, or creates it; NULL days are days too.
    """
    base = base_facts.select(F.to_date("order_date").alias("sales_date"), "order_id",
                             "total_item_cost", F.lit(None).cast("date").alias("as_of"))
    added = inserted.select(F.to_date("order_date").alias("sales_date"), "order_id",
                            "total_item_cost", F.col("delivery_date").alias("as_of"))
    events = base.unionByName(added)
    # First delivery that brings each (day, order); base orders come first (NULL).
    first_seen = (events.where(F.col("order_id").isNotNull())
                  .groupBy("sales_date", "order_id")
                  .agg(F.when(F.count_if(F.col("as_of").isNull()) == 0, F.min("as_of"))
                       .alias("as_of"))
                  .groupBy("sales_date", "as_of").agg(F.count(F.lit(1)).alias("new_orders")))
    step = events.groupBy("sales_date", "as_of").agg(
        exact_sum(F.col("total_item_cost")).alias("revenue"),
        F.count("total_item_cost").alias("costed"))
    seen = first_seen.select(F.col("sales_date").alias("_d"), F.col("as_of").alias("_a"),
                             "new_orders")
    same_step = (step.sales_date.eqNullSafe(seen._d)) & (step.as_of.eqNullSafe(seen._a))
    steps = step.join(seen, same_step, "left").drop("_d", "_a").fillna(0, ["new_orders"])
    order = Window.partitionBy("sales_date").orderBy(F.asc_nulls_first("as_of"))
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    running = steps.select(
        "sales_date", "as_of",
        F.sum("new_orders").over(upto).alias("orders_after"),
        F.sum("revenue").over(upto).alias("revenue_after"),
        F.sum("costed").over(upto).alias("costed_after"),
        F.lag("as_of").over(order).isNotNull().alias("_later_step"),
        F.row_number().over(order).alias("_step"),
    )
    previous = Window.partitionBy("sales_date").orderBy(F.asc_nulls_first("as_of"))
    compared = running.select(
        "*",
        F.lag("orders_after").over(previous).alias("orders_before"),
        F.lag("revenue_after").over(previous).alias("revenue_before"),
        F.lag("costed_after").over(previous).alias("costed_before"),
    )
    revenue_after = F.when(F.col("costed_after") > 0, F.col("revenue_after"))
    revenue_before = F.when(F.col("costed_before") > 0, F.col("revenue_before"))
    existed = F.col("_step") > 1
    changed = (~existed | (F.col("orders_after") != F.col("orders_before"))
               | ~revenue_after.eqNullSafe(revenue_before))
    return compared.where(F.col("as_of").isNotNull() & changed).select(
        "as_of", "sales_date", F.col("orders_after").cast("bigint").alias("total_orders"),
        revenue_after.cast("double").alias("total_revenue"))
