"""Typed table definitions and column defaults.

Each warehouse table has a fixed schema; every column is nullable. A table
that does not exist yet reads as empty with its schema, so a first run needs
only the stage. ``conform`` shapes any DataFrame to a table: columns in the
table's order and types, missing ones filled with the table's defaults (for
example a new dimension version is current and open-ended).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


_TYPES = {"bigint": T.LongType(), "string": T.StringType(), "double": T.DoubleType(),
          "boolean": T.BooleanType(), "date": T.DateType(),
          "timestamp_ntz": T.TimestampNTZType(), "money": T.DecimalType(38, 6)}


def table_schema(spec: str) -> T.StructType:
    """A schema from 'name type, name type, ...' (all columns nullable)."""
    fields = [part.split() for part in spec.split(",")]
    return T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in fields])


STAGE_FILES = table_schema("file_id bigint, path string, size_bytes bigint, "
                      "modified_at timestamp_ntz")
STAGE_LINES = table_schema("file_id bigint, line_no bigint, body string")
LOAD_HISTORY = table_schema("path string, size_bytes bigint, modified_at timestamp_ntz, "
                       "loaded_at timestamp_ntz")
CUSTOMER_VERSIONS = table_schema("customer_id bigint, name string, email string, city string, "
                            "country string, is_current boolean, start_date timestamp_ntz, "
                            "end_date timestamp_ntz")
ORDER_FACTS = table_schema("order_id bigint, customer_id bigint, item_name string, price double, "
                      "qty bigint, total_item_cost double, order_date timestamp_ntz, "
                      "loaded_at timestamp_ntz")
DAILY_SALES = table_schema("sales_date date, total_orders bigint, total_revenue double")
CUSTOMER_SUMMARY = table_schema("customer_id bigint, name string, total_spent double, "
                           "total_items_bought bigint, first_order_date timestamp_ntz, "
                           "last_order_date timestamp_ntz")
BRONZE = table_schema("entity string, file_id bigint, file_name string, line_no bigint, "
                 "raw_data string, loaded_at timestamp_ntz")
# What a batch of fact lines adds to the totals of days and customers.
DAY_CHANGES = table_schema("sales_date date, new_orders bigint, revenue money")
CUSTOMER_CHANGES = table_schema("customer_id bigint, spent money, items bigint, first_order_date timestamp_ntz, "
                                "last_order_date timestamp_ntz")

TABLES = {
    "stage_files": STAGE_FILES, "stage_lines": STAGE_LINES, "load_history": LOAD_HISTORY,
    "customer_versions": CUSTOMER_VERSIONS, "order_facts": ORDER_FACTS,
    "daily_sales_prior": DAILY_SALES, "customer_summary_prior": CUSTOMER_SUMMARY,
}

# Defaults of columns an insert may leave out (the others default to NULL).
DIMENSION_DEFAULTS = {"is_current": True, "end_date": None}


def conform(df: DataFrame, schema: T.StructType, defaults: dict | None = None) -> DataFrame:
    """``df`` with exactly ``schema``'s columns, in order and cast; columns it
    lacks take ``defaults`` (or NULL)."""
    defaults = defaults or {}
    present = set(df.columns)
    columns = []
    for f in schema.fields:
        default = defaults.get(f.name)
        value = F.col(f.name) if f.name in present else (
            default if isinstance(default, Column) else F.lit(default))
        columns.append(value.cast(f.dataType).alias(f.name))
    return df.select(*columns)


def empty(spark, schema: T.StructType) -> DataFrame:
    """An empty DataFrame with ``schema``."""
    return spark.createDataFrame([], schema)
