"""Summaries over the order-line facts and the customer dimension.

Plans are built to stay cheap when one customer owns a large share of all
facts: per-customer totals are aggregated before they meet the dimension
(partial aggregation collapses a hot customer map-side), and the remaining
fact-to-dimension joins are left to adaptive execution, which broadcasts a
small measured side and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions.money import exact_sum, money_sum
from vellum.functions.time import epoch_micros
from vellum.operators.merge import FACT_COLUMNS
from vellum.operators.scd2 import current_customers

DAILY_SALES_COLUMNS = ["sales_date", "total_orders", "total_revenue"]
SUMMARY_COLUMNS = ["customer_id", "name", "total_spent", "total_items_bought",
                   "first_order_date", "last_order_date"]


def daily_sales(facts: DataFrame) -> DataFrame:
    """Distinct orders and revenue per calendar day of ``order_date``.

    NULL dates form one row of their own; an order with several lines counts
    once; every line, repeats included, adds its cost.
    """
    return facts.groupBy(F.to_date("order_date").alias("sales_date")).agg(
        F.count_distinct("order_id").alias("total_orders"),
        money_sum(F.col("total_item_cost")).alias("total_revenue"),
    )


def facts_with_current_customer(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Each fact line paired with every current dimension row of its customer."""
    current = current_customers(dimension).select("customer_id", "name", "email", "city",
                                                  "country")
    return facts.join(current, "customer_id").select(
        "order_id", "customer_id", "item_name", "price", "qty", "total_item_cost",
        "order_date", "name", "email", "city", "country")


def customer_totals(facts: DataFrame) -> DataFrame:
    """Exact spend, units and first and last order of every customer with an id."""
    return facts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        exact_sum(F.col("total_item_cost")).alias("spent"),
        F.sum("qty").alias("items"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def merged_totals(totals: DataFrame) -> DataFrame:
    """One row per customer from ``customer_totals`` of separate sets of facts."""
    return totals.groupBy("customer_id").agg(
        F.sum("spent").alias("spent"), F.sum("items").alias("items"), F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"))


def day_totals(facts: DataFrame) -> DataFrame:
    """``daily_sales`` in the form of ``day_changes``, for more changes to be added."""
    return facts.groupBy(F.to_date("order_date").alias("sales_date")).agg(
        F.count_distinct("order_id").alias("new_orders"), exact_sum(F.col("total_item_cost")).alias("revenue"))


def day_changes(added: DataFrame, known: DataFrame) -> DataFrame:
    """What new fact lines add to each day: ``new_orders`` and exact ``revenue`` (several rows a day).

    ``known`` holds the older lines of their orders. An order counts once a day,
    when a line first brings it to that day.
    """
    lines = added.withColumn("sales_date", F.to_date("order_date"))
    pairs = lines.where("order_id is not null").select("sales_date", "order_id").distinct()
    seen = known.select(F.to_date("order_date").alias("day"), F.col("order_id").alias("known_order"))
    first = pairs.join(seen, (F.col("order_id") == F.col("known_order")) & F.col("sales_date").eqNullSafe(F.col("day")),
                       "left_anti")
    return (lines.groupBy("sales_date").agg(exact_sum(F.col("total_item_cost")).alias("revenue"), F.lit(0).alias("new_orders"))
            .unionByName(first.groupBy("sales_date").agg(F.count("*").alias("new_orders")), allowMissingColumns=True))


def sales_of_changes(changes: DataFrame) -> DataFrame:
    """``daily_sales`` of all facts whose ``day_changes`` these are."""
    return changes.groupBy("sales_date").agg(
        F.sum("new_orders").alias("total_orders"), F.sum("revenue").cast("double").alias("total_revenue"))


def customer_summary(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Lifetime spend, units and first/last order per (customer, current name).

    Same result as joining every fact to every current row and grouping by
    (customer_id, name), but facts are first reduced to one row per customer,
    so the join is customer-sized whatever the skew of the facts.
    """
    return summary_of_totals(customer_totals(facts), dimension)


def summary_of_totals(totals: DataFrame, dimension: DataFrame) -> DataFrame:
    """``customer_totals`` per (customer, current name); each current row of a name adds them once."""
    current = current_customers(dimension).select("customer_id", "name")
    paired = totals.join(current, "customer_id")
    return paired.groupBy("customer_id", "name").agg(
        F.sum("spent").cast("double").alias("total_spent"),
        F.sum("items").alias("total_items_bought"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    )


def daily_sales_by_city(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Orders and revenue per day and current city of the customer."""
    current = current_customers(dimension).select("customer_id", "city")
    lines = facts.select("customer_id", "order_id", "total_item_cost",
                         F.to_date("order_date").alias("sales_date"))
    # Dealt out by order before orders are told apart: in the join's tasks, that would take memory for all orders of a
    # large customer on top of the join's own.
    paired = lines.join(current, "customer_id").select("sales_date", "city", "order_id", "total_item_cost")
    return paired.repartition("sales_date", "city", "order_id").groupBy("sales_date", "city").agg(
        F.count_distinct("order_id").alias("total_orders"),
        money_sum(F.col("total_item_cost")).alias("total_revenue"),
    )


def item_daily_sales(facts: DataFrame) -> DataFrame:
    """Lines, orders, units and revenue per (day, exact item name)."""
    return facts.groupBy(F.to_date("order_date").alias("sales_date"), "item_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("qty").alias("units"),
        money_sum(F.col("total_item_cost")).alias("revenue"),
    )


def sales_by_city_as_of_order(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Revenue per city of the customer version valid when each order was placed.

    A version is valid at ``t`` when ``start_date <= t < end_date`` (open end
    when NULL). Of several valid versions the latest start wins, then the
    smallest city. Facts are first reduced to one row per (customer, order
    time, order); the version choice depends only on (customer, order time).
    """
    orders = (facts.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .groupBy("customer_id", "order_date", "order_id")
              .agg(exact_sum(F.col("total_item_cost")).alias("spent")))
    versions = dimension.select(F.col("customer_id").alias("v_customer_id"), "start_date",
                                "end_date", "city")
    valid = ((orders.customer_id == versions.v_customer_id)
             & (versions.start_date <= orders.order_date)
             & (versions.end_date.isNull() | (orders.order_date < versions.end_date)))
    preference = F.struct(-epoch_micros(F.col("start_date")), F.col("city").isNull(),
                          F.col("city"))
    # Dealt out by order: left on the join's partitioning, one customer's orders would stay in one task.
    chosen = (orders.join(versions, valid, "left")
              .repartition("customer_id", "order_date", "order_id")
              .groupBy("customer_id", "order_date", "order_id", "spent")
              .agg(F.min_by("city", preference).alias("city")))
    return chosen.groupBy("city").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("spent").cast("double").alias("total_revenue"),
    )


def orders_of_unknown_customers(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per customer id without a current row (NULL included): lines, orders, revenue."""
    known = current_customers(dimension).select("customer_id").where(
        F.col("customer_id").isNotNull()).distinct()
    return facts.join(known, "customer_id", "left_anti").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        money_sum(F.col("total_item_cost")).alias("revenue"),
    )


def customers_without_orders(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Current dimension rows (non-NULL id) whose customer has no fact line."""
    ordering = facts.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    current = current_customers(dimension).where(F.col("customer_id").isNotNull())
    return current.join(ordering, "customer_id", "left_anti").select(
        "customer_id", "name", "email", "city")


def customer_retention(facts: DataFrame) -> DataFrame:
    """Customers active and revenue per month of first order and months since.

    Facts are first reduced to one row per customer and month, so the window
    that finds a customer's first month sees a row per month at most.
    """
    month = F.trunc("order_date", "month")
    monthly = (facts.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
               .groupBy("customer_id", month.alias("month"))
               .agg(exact_sum(F.col("total_item_cost")).alias("spent")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    dated = monthly.withColumn("cohort_month", first)
    months_since = ((F.year("month") - F.year("cohort_month")) * 12
                    + F.month("month") - F.month("cohort_month")).cast("bigint")
    cohorts = dated.groupBy("cohort_month", months_since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("spent").cast("double").alias("revenue"))
    started = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "months_since", started.alias("cohort_size"),
                          "active_customers", "revenue")


def items_bought_together(facts: DataFrame) -> DataFrame:
    """Pairs of items found in one order, with their lift over chance.

    ``lift`` is how many times more orders hold both items than would if the
    items were bought independently. Baskets meet themselves on the order id
    and pairs are counted before they are shuffled.
    """
    baskets = (facts.where(F.col("order_id").isNotNull() & F.col("item_name").isNotNull())
               .select("order_id", "item_name").distinct())
    left = baskets.select("order_id", F.col("item_name").alias("item_a"))
    right = baskets.select("order_id", F.col("item_name").alias("item_b"))
    pairs = (left.join(right, "order_id").where(F.col("item_a") < F.col("item_b"))
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders_together")))
    items = baskets.groupBy("item_name").agg(F.count(F.lit(1)).alias("orders"))
    orders = baskets.agg(F.count_distinct("order_id").cast("double")).scalar()
    return (pairs.join(items.select(F.col("item_name").alias("item_a"), F.col("orders").alias("orders_a")),
                       "item_a")
            .join(items.select(F.col("item_name").alias("item_b"), F.col("orders").alias("orders_b")), "item_b")
            .select("item_a", "item_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together") * orders
                     / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))
