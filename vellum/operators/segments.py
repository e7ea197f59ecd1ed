"""Customers scored by how recently, how often and for how much they bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum import storage
from vellum.functions.money import exact_sum
from vellum.operators.positions import values_at

SCORES = 5


def _score(value: str, limits: list, kind: str) -> Column:
    """One point, and one more for each limit that ``value`` exceeds; NULL is below everything."""
    above = [F.col(value).isNotNull() if limit is None else F.coalesce(F.col(value) > F.lit(str(limit)).cast(kind), F.lit(False))
             for limit in limits]
    return sum((passed.cast("bigint") for passed in above), F.lit(1).cast("bigint"))


def customer_segments(facts: DataFrame) -> DataFrame:
    """Latest order, orders and spend of every customer, each scored from 1 to 5.

    A score is 1 plus the whole number of fifths of all customers that have a lower
    value, so equal values score alike. The fifths are found as four limits per value.
    """
    totals = storage.checkpoint(facts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), F.count_distinct("order_id").alias("orders"),
        F.round(exact_sum(F.col("total_item_cost")), 2).alias("total_spent")))
    count = totals.count()
    # A value has k fifths below it if it exceeds the last row of the first k fifths.
    places = [-(-count * fifth // SCORES) - 1 for fifth in range(1, SCORES)] if count else []
    kinds = dict(totals.dtypes)
    scores = [_score(value, values_at(totals, value, "customer_id", places) if places else [], kinds[value]).alias(score)
              for value, score in (("last_order_date", "recency"), ("orders", "frequency"), ("total_spent", "monetary"))]
    return totals.select("*", *scores).withColumn("total_spent", F.col("total_spent").cast("double"))
