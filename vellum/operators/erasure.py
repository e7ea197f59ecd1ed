"""Forgetting customers in every table of the warehouse.

What describes a customer is deleted: raw customer documents, dimension versions
and summary rows. Sales stay, without saying whose they were: fact lines and raw
order documents lose the customer's id, and order documents also every field that
the warehouse does not read, since it may hold anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.convert import Field, to_bigint, with_fields
from vellum.operators.joins import broadcast_if_small
from vellum.operators.parse import ORDER_FIELDS

CUSTOMERS_RAW, ORDERS_RAW, DIMENSION, FACTS, SUMMARY = TABLES = (
    "customers_raw", "orders_raw", "dim_customers", "fact_orders", "customer_summary")


def raw_customer_ids(raw: DataFrame) -> DataFrame:
    """Raw rows with the ``customer_id`` of their document; NULL if it has none."""
    document = F.when(F.col("raw_data").startswith("{"), F.try_parse_json("raw_data"))
    fields = with_fields(raw, document, {"_customer": "$.customer_id"})
    return fields.withColumn("customer_id", to_bigint(Field.named("_customer"))).select(*raw.columns, "customer_id")


def anonymous_order(document: Column) -> Column:
    """An order document with the fields that the warehouse reads, and nobody as its customer."""
    parsed = F.parse_json(document)
    return F.to_json(F.struct(*[
        (F.parse_json(F.lit("null")) if name == "customer_id" else F.try_variant_get(parsed, f"$.{name}", "variant")).alias(name)
        for name in ORDER_FIELDS]))


def _marked(rows: DataFrame, requests: DataFrame) -> DataFrame:
    return rows.join(requests.withColumn("_asked", F.lit(True)), "customer_id", "left")


def erase(tables: dict[str, DataFrame], requests: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The tables (by the names in ``TABLES``) without the customers in ``requests``, and where they were found.

    ``requests`` has the column ``customer_id``. The second result has a row per
    customer and table with the number of rows deleted or changed there.
    """
    requests = broadcast_if_small(requests.select("customer_id").where("customer_id is not null").distinct())
    with_ids = {name: raw_customer_ids(rows) if name in (CUSTOMERS_RAW, ORDERS_RAW) else rows for name, rows in tables.items()}
    cleaned, found = {}, None
    for name, rows in with_ids.items():
        counts = rows.join(requests, "customer_id").groupBy("customer_id").agg(
            F.lit(name).alias("table_name"), F.count("*").alias("affected_rows"))
        found = counts if found is None else found.unionByName(counts)
        marked, asked = _marked(rows, requests), F.col("_asked").isNotNull()
        if name == FACTS:
            marked = marked.withColumn("customer_id", F.when(~asked, F.col("customer_id")))
        elif name == ORDERS_RAW:
            marked = marked.withColumn("raw_data", F.when(asked, anonymous_order(F.col("raw_data"))).otherwise(F.col("raw_data")))
        else:
            marked = marked.where(~asked)
        cleaned[name] = marked.select(tables[name].columns)
    return cleaned, found
