"""Audits of the load log, the stage and the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.operators.scd2 import current_customers
from vellum.sources.stage import FILE_KEY, route_files

CUSTOMER_KNOWN_FIELDS = ("customer_id", "name", "email", "location", "updated_at")
ORDER_KNOWN_FIELDS = ("order_id", "customer_id", "items", "order_date")


def repeated_loads(load_history: DataFrame) -> DataFrame:
    """File versions (path, size, time) the load log shows loaded more than once."""
    return load_history.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    ).where(F.col("loads") > 1)


def rewritten_files(stage_files: DataFrame, load_history: DataFrame) -> DataFrame:
    """Staged files whose path was loaded, but never in this size and time."""
    by_path = load_history.groupBy("path").agg(F.count(F.lit(1)).alias("loads"),
                                               F.max("loaded_at").alias("last_loaded_at"))
    versions = load_history.select(*FILE_KEY).distinct()
    return (stage_files.join(by_path, "path")
            .join(versions, FILE_KEY, "left_anti")
            .select("file_id", "path", "loads", "last_loaded_at"))


def repeated_documents(docs: DataFrame) -> DataFrame:
    """Document texts that occur on several lines of one entity."""
    return docs.groupBy("entity", "raw_data").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("file_id").alias("files"),
    ).where(F.col("copies") > 1)


def unknown_fields(object_docs: DataFrame) -> DataFrame:
    """Top-level keys outside each entity's known fields, with document counts."""
    known = (F.when(F.col("entity") == "customers", F.array(*map(F.lit, CUSTOMER_KNOWN_FIELDS)))
             .otherwise(F.array(*map(F.lit, ORDER_KNOWN_FIELDS))))
    keys = object_docs.select("entity", F.explode(F.json_object_keys("raw_data")).alias("field"),
                              known.alias("_known"))
    return (keys.where(~F.array_contains("_known", F.col("field")))
            .groupBy("entity", "field").agg(F.count(F.lit(1)).alias("documents")))


def late_order_arrivals(order_lines_headers: DataFrame) -> DataFrame:
    """Per delivery day: documents, undated, late (> 1 day), future and max delay.

    Input: one row per order document with ``modified_at`` of its file and its
    converted ``order_date``.
    """
    delay = F.datediff(F.to_date("modified_at"), F.to_date("order_date"))
    rows = order_lines_headers.select(F.to_date("modified_at").alias("delivery_date"),
                                      delay.alias("delay"), "order_date")
    return rows.groupBy("delivery_date").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("order_date").isNull()).alias("undated"),
        F.count_if(F.col("delay") > 1).alias("late"),
        F.count_if(F.col("delay") < 0).alias("future"),
        F.max("delay").cast("bigint").alias("max_delay"),
    )


def duplicate_current_customers(dimension: DataFrame) -> DataFrame:
    """Customer ids (NULL as one) with several current rows, and their distinct names."""
    return current_customers(dimension).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("current_rows"),
        F.count_distinct("name").alias("names"),
    ).where(F.col("current_rows") > 1)


def repeated_fact_keys(facts: DataFrame) -> DataFrame:
    """(order_id, item_name) pairs on several fact lines, with units and exact repeats.

    Two-level aggregation: identical rows are counted first (map-side), so a
    key with very many lines never reaches one task as raw rows.
    """
    columns = ["order_id", "customer_id", "item_name", "price", "qty", "total_item_cost",
               "order_date", "loaded_at"]
    keyed = facts.where(F.col("order_id").isNotNull() & F.col("item_name").isNotNull())
    distinct_rows = keyed.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.groupBy("order_id", "item_name").agg(
        F.sum("_copies").alias("lines"),
        F.sum(F.col("qty") * F.col("_copies")).alias("units"),
        F.count(F.lit(1)).alias("_distinct_rows"),
    )
    return per_key.where(F.col("lines") > 1).select(
        "order_id", "item_name", "lines", "units",
        (F.col("lines") - F.col("_distinct_rows")).alias("exact_repeats"))


def routing_report(stage_files: DataFrame) -> DataFrame:
    """Every staged file with the loads its path routes it to."""
    return route_files(stage_files).select("file_id", "path", "to_customers", "to_orders")
