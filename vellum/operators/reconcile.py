"""Comparing stored summary tables with totals recomputed from the facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.money import exact_sum
from vellum.operators.merge import ORDER_KEY, existing_keys_for
from vellum.sources.stage import FILE_KEY

# Money amounts further apart than this are different.
MONEY_TOLERANCE = 0.005


def money_differs(a: Column, b: Column) -> Column:
    """More than half a cent apart, or exactly one of them NULL."""
    return F.coalesce(F.abs(a - b) > MONEY_TOLERANCE, a.isNull() != b.isNull())


def daily_revenue(stored: DataFrame, source: DataFrame) -> DataFrame:
    """Days where the stored daily sales disagree with the recomputed ones."""
    s = stored.where(F.col("sales_date").isNotNull()).select(
        F.col("sales_date").alias("st_date"), F.col("total_orders").alias("stored_orders"),
        F.col("total_revenue").alias("stored_revenue"), F.lit(True).alias("_stored"))
    f = source.where(F.col("sales_date").isNotNull()).select(
        F.col("sales_date").alias("f_date"), F.col("total_orders").alias("fact_orders"),
        F.col("total_revenue").alias("fact_revenue"), F.lit(True).alias("_fact"))
    joined = s.join(f, s.st_date == f.f_date, "full_outer")
    in_s = F.col("_stored").isNotNull()
    in_f = F.col("_fact").isNotNull()
    differs = (~F.col("stored_orders").eqNullSafe(F.col("fact_orders"))
               | money_differs(F.col("stored_revenue"), F.col("fact_revenue")))
    status = (F.when(in_s & in_f & differs, "differs").when(in_f & ~in_s, "missing_in_gold")
              .when(in_s & ~in_f, "extra_in_gold"))
    return joined.select(F.coalesce("st_date", "f_date").alias("sales_date"),
                         status.alias("status"), "stored_orders", "stored_revenue",
                         "fact_orders", "fact_revenue").where(F.col("status").isNotNull())


def customer_summary(stored: DataFrame, source: DataFrame) -> DataFrame:
    """Customers whose stored summary disagrees with the recomputed one.

    Rows match on equal customer_id and name.
    """
    s = stored.select(F.col("customer_id").alias("st_id"), F.col("name").alias("st_name"),
                      F.col("total_spent").alias("stored_spent"),
                      F.col("total_items_bought").alias("stored_items"),
                      F.col("first_order_date").alias("st_first"),
                      F.col("last_order_date").alias("st_last"), F.lit(True).alias("_stored"))
    f = source.select(F.col("customer_id").alias("f_id"), F.col("name").alias("f_name"),
                      F.col("total_spent").alias("source_spent"),
                      F.col("total_items_bought").alias("source_items"),
                      F.col("first_order_date").alias("f_first"),
                      F.col("last_order_date").alias("f_last"), F.lit(True).alias("_source"))
    joined = s.join(f, (s.st_id == f.f_id) & (s.st_name == f.f_name), "full_outer")
    in_s = F.col("_stored").isNotNull()
    in_f = F.col("_source").isNotNull()
    differs = (~F.col("stored_items").eqNullSafe(F.col("source_items"))
               | ~F.col("st_first").eqNullSafe(F.col("f_first"))
               | ~F.col("st_last").eqNullSafe(F.col("f_last"))
               | money_differs(F.col("stored_spent"), F.col("source_spent")))
    status = (F.when(in_s & in_f & differs, "differs").when(in_f & ~in_s, "missing_in_summary")
              .when(in_s & ~in_f, "extra_in_summary"))
    return joined.select(
        F.when(in_s, F.col("st_id")).otherwise(F.col("f_id")).alias("customer_id"),
        F.when(in_s, F.col("st_name")).otherwise(F.col("f_name")).alias("name"),
        status.alias("status"), "stored_spent", "source_spent", "stored_items",
        "source_items").where(F.col("status").isNotNull())


def delivered_lines(order_files: DataFrame, load_history: DataFrame, lines: DataFrame,
                    facts: DataFrame) -> DataFrame:
    """Per order file: how many of its lines the facts have, lack or cannot tell.

    A line arrived when some fact has its order id and item name, whatever its
    price; without either it is untraceable. ``lines`` should be materialised.
    They are counted per file and key before they meet the facts.
    """
    loaded = load_history.select(*FILE_KEY).distinct().withColumn("loaded", F.lit(True))
    known = existing_keys_for(lines, facts).distinct().withColumn("_known", F.lit(True))
    keyed = lines.groupBy("file_id", *ORDER_KEY).agg(
        F.count(F.lit(1)).alias("n"), exact_sum(F.col("total_item_cost")).alias("cost"))
    untraceable = F.col("order_id").isNull() | F.col("item_name").isNull()
    fate = (F.when(untraceable, "untraceable").when(F.col("_known"), "arrived").otherwise("missing"))

    def total(label: str, value: str):
        return F.sum(F.when(F.col("fate") == label, F.col(value)))

    counts = (keyed.join(known, ORDER_KEY, "left").withColumn("fate", fate).groupBy("file_id").agg(
        F.sum("n").alias("order_lines"), total("arrived", "n").alias("arrived"),
        total("missing", "n").alias("missing"), total("untraceable", "n").alias("untraceable"),
        total("missing", "cost").cast("double").alias("missing_cost")))
    return (order_files.join(loaded, FILE_KEY, "left").join(counts, "file_id", "left")
            .fillna(False, ["loaded"])
            .fillna(0, ["order_lines", "arrived", "missing", "untraceable", "missing_cost"])
            .select("file_id", "path", "loaded", "order_lines", "arrived", "missing", "untraceable",
                    "missing_cost"))
