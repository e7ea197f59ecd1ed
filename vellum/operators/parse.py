"""Typed projections of staged customer and order documents.

Customer documents look like ``{"customer_id", "name", "email", "location":
{"city", "country"}, "updated_at"}``; order documents like ``{"order_id",
"customer_id", "items": [{"item_name", "price", "qty"}], "order_date"}``.
Projection is by explicit path and conversion, never by schema inference, so
unknown fields stay in the raw table and odd values become NULL (and can be
quarantined) instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions import convert as cv
from vellum.functions.convert import Field

CUSTOMER_FIELDS = ("customer_id", "name", "email", "location", "updated_at")
ORDER_FIELDS = ("order_id", "customer_id", "items", "order_date")

CUSTOMER_PATHS = {"customer_id": "$.customer_id", "name": "$.name", "email": "$.email",
                  "city": "$.location.city", "country": "$.location.country",
                  "updated_at": "$.updated_at"}
ORDER_PATHS = {"order_id": "$.order_id", "customer_id": "$.customer_id",
               "order_date": "$.order_date"}
ITEM_PATHS = {"item_name": "$.item_name", "price": "$.price", "qty": "$.qty"}


def parse_customers(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus typed customer columns of the ``doc`` variant, parsed from ``raw_data``.

    Ids: JSON integers or integer strings. Name, email, city, country: JSON
    strings unchanged, numbers and booleans as written. ``updated_at``: a
    timestamp string read as written.
    """
    fields = cv.with_fields(docs.select(*keep, "doc", F.col("raw_data").alias("_written")), F.col("doc"), CUSTOMER_PATHS)

    def text(name: str) -> Column:
        return cv.to_text(Field.named(name), F.col("_written"), CUSTOMER_PATHS[name]).alias(name)

    return fields.select(
        *keep,
        cv.to_bigint(Field.named("customer_id")).alias("customer_id"),
        text("name"),
        text("email"),
        text("city"),
        text("country"),
        cv.to_timestamp(Field.named("updated_at")).alias("updated_at"),
    )


def _item_elements(doc) -> "F.Column":
    """Array items as they are; object items as one NULL element per field."""
    items = F.try_variant_get(doc, "$.items", "variant")
    as_array = F.try_variant_get(items, "$", "array<variant>")
    as_object = F.try_variant_get(items, "$", "map<string,variant>")
    nulls_per_field = F.transform(F.map_keys(as_object), lambda _: F.lit(None).cast("variant"))
    return F.when(as_array.isNotNull(), as_array).otherwise(nulls_per_field)


def order_headers(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` plus typed order id, customer and date, and the item elements."""
    fields = cv.with_fields(docs.select(*keep, "doc"), F.col("doc"), ORDER_PATHS)
    return fields.select(
        *keep,
        cv.to_bigint(Field.named("order_id")).alias("order_id"),
        cv.to_bigint(Field.named("customer_id")).alias("customer_id"),
        cv.to_timestamp(Field.named("order_date")).alias("order_date"),
        _item_elements(F.col("doc")).alias("elements"),
    )


def parse_order_lines(docs: DataFrame, keep: list[str]) -> DataFrame:
    """One typed row per item of each order document (no row for empty items).

    Price is rounded half away from zero to cents, quantity to a whole number,
    and the line cost is their exact product. Money is returned as double.
    """
    headers = order_headers(docs, keep)
    lines = headers.select(*keep, "order_id", "customer_id", "order_date",
                           F.posexplode("elements").alias("item_index", "element"))
    fields = cv.with_fields(lines, F.col("element"), ITEM_PATHS)
    typed = fields.select(
        *keep, "item_index", "order_id", "customer_id", "order_date",
        cv.to_string_only(Field.named("item_name")).alias("item_name"),
        cv.to_money(Field.named("price")).alias("price_dec"),
        cv.to_quantity(Field.named("qty")).alias("qty"),
    )
    return typed.select(
        *keep,
        F.col("item_index").cast("bigint").alias("item_index"),
        "order_id", "customer_id", "item_name",
        F.col("price_dec").cast("double").alias("price"),
        "qty",
        cv.line_cost(F.col("price_dec"), F.col("qty")).cast("double").alias("total_item_cost"),
        "order_date",
    )


def _any_item_unconvertible(doc, name: str, convert):
    elements = F.try_variant_get(doc, "$.items", "array<variant>")
    found = F.exists(elements, lambda e: cv.unconvertible(
        Field.of(F.try_variant_get(e, f"$.{name}", "variant")),
        convert(Field.of(F.try_variant_get(e, f"$.{name}", "variant")))))
    return F.coalesce(found, F.lit(False))


def quarantine(docs: DataFrame) -> DataFrame:
    """One row per (entity, document, field) holding a value that does not convert.

    ``docs`` are entity documents whose value is an object (see
    ``vellum.sources.stage.entity_documents``). Customers are checked on
    ``customer_id`` and ``updated_at``; orders on ``order_id``,
    ``customer_id``, ``order_date`` and, once per document, on item
    ``price`` and ``qty`` (``items.price``, ``items.qty``). Missing fields
    and JSON nulls are not reported.
    """
    keep = ["entity", "file_id", "line_no", "raw_data"]
    paths = {"customer_id": "$.customer_id", "updated_at": "$.updated_at",
             "order_id": "$.order_id", "order_date": "$.order_date"}
    fields = cv.with_fields(docs.select(*keep, "doc"), F.col("doc"), paths)

    def flagged(name: str, convert, label: str):
        f = Field.named(name)
        return F.when(cv.unconvertible(f, convert(f)), F.lit(label))

    customer = F.array(flagged("customer_id", cv.to_bigint, "customer_id"),
                       flagged("updated_at", cv.to_timestamp, "updated_at"))
    doc = F.col("doc")
    order = F.array(flagged("order_id", cv.to_bigint, "order_id"),
                    flagged("customer_id", cv.to_bigint, "customer_id"),
                    flagged("order_date", cv.to_timestamp, "order_date"),
                    F.when(_any_item_unconvertible(doc, "price", cv.to_money),
                           F.lit("items.price")),
                    F.when(_any_item_unconvertible(doc, "qty", cv.to_quantity),
                           F.lit("items.qty")))
    failing = F.array_compact(F.when(F.col("entity") == "customers", customer).otherwise(order))
    return fields.select(*keep, F.explode(failing).alias("field"))
