"""Nested JSON documents assembled from the warehouse tables.

The reverse of the load: facts become one order document per order and the
dimension one customer document per customer, in the shape the landing stage
receives. Useful to replay a warehouse into another one and to test the load
end to end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.functions.time import epoch_micros, format_ts
from vellum.operators.scd2 import current_customers

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def order_documents(facts: DataFrame) -> DataFrame:
    """One ``{order_id, customer_id, order_date, items}`` document per order id.

    Items hold every line, repeats included, sorted by name, price, quantity
    (NULLs first). The customer is the smallest non-NULL id of the lines, the
    date the earliest.
    """
    item = F.struct("item_name", "price", "qty")
    orders = facts.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_date").alias("order_date"),
        F.sort_array(F.collect_list(item)).alias("items"),
    )
    doc = F.to_json(F.struct("order_id", "customer_id",
                             format_ts(F.col("order_date")).alias("order_date"), "items"),
                    _JSON_OPTIONS)
    return orders.select("order_id", doc.alias("doc"))


def customer_documents(dimension: DataFrame) -> DataFrame:
    """One ``{customer_id, name, email, location, updated_at}`` document per customer.

    The current row with the latest start wins, then the smallest name,
    email and city (NULLs first); ``updated_at`` is its start.
    """
    row = F.struct("name", "email", "city", "country", "start_date")
    # Latest start, then smallest name, email, city (NULLs first); country and
    # end date only make the choice total, so a retried task picks the same row.
    preference = F.struct(-epoch_micros(F.col("start_date")), "name", "email", "city",
                          "country", "end_date")
    chosen = (current_customers(dimension).where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.min_by(row, preference).alias("r")))
    doc = F.to_json(F.struct(
        "customer_id", F.col("r.name").alias("name"), F.col("r.email").alias("email"),
        F.struct(F.col("r.city").alias("city"), F.col("r.country").alias("country"))
        .alias("location"),
        format_ts(F.col("r.start_date")).alias("updated_at")), _JSON_OPTIONS)
    return chosen.select("customer_id", doc.alias("doc"))


def write_json_lines(documents: DataFrame, path: str) -> None:
    """Write the ``doc`` column as JSON Lines text files."""
    documents.select("doc").write.mode("overwrite").text(path)
