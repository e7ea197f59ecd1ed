"""Approximate distinct counts per day with a bounded error.

Theta sketches (Apache DataSketches, built into Spark) merge across
partitions like any partial aggregate, so a day is never gathered in one
task. With 2^14 nominal entries a sketch is exact until it holds that many
distinct values and afterwards has a relative standard error below 0.8%, so
estimates stay well inside 5% and are exact for small days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.money import money_sum

LG_NOMINAL_ENTRIES = 14


def approx_distinct(column: Column) -> Column:
    """Estimated distinct count of ``column`` from a theta sketch."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(column, LG_NOMINAL_ENTRIES))


def approx_daily_distinct_orders(facts: DataFrame) -> DataFrame:
    """Per day (NULL date one row): estimated distinct orders, exact revenue."""
    return facts.groupBy(F.to_date("order_date").alias("sales_date")).agg(
        approx_distinct(F.col("order_id")).alias("approx_orders"),
        money_sum(F.col("total_item_cost")).alias("total_revenue"),
    )


def approx_daily_active_customers(facts: DataFrame) -> DataFrame:
    """Per non-NULL day: estimated distinct customers and the exact line count."""
    return facts.where(F.col("order_date").isNotNull()).groupBy(
        F.to_date("order_date").alias("sales_date")).agg(
        approx_distinct(F.col("customer_id")).alias("approx_customers"),
        F.count(F.lit(1)).alias("lines"),
    )
