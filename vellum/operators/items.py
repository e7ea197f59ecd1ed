"""One entry per item, however its name was typed, and a forecast of its sales."""

from __future__ import annotations

import re
import unicodedata
from datetime import date, timedelta

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions.time import date_literal
from vellum.operators.joins import broadcast_if_small
from vellum.storage import checkpoint


def same_item(name: str) -> str:
    """What all spellings of an item's name have in common.

    Unicode in one form, lower case, no white space around and single spaces within.
    """
    folded = unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).lower())
    return re.sub("[ \t\r\n]+", " ", folded).strip(" ")


def item_names(facts: DataFrame) -> DataFrame:
    """``item_name`` as typed, its item's most frequent spelling ``item``, and how many ``spellings`` that item has.

    Of equally frequent spellings the first by code point counts.
    """
    typed = facts.where(F.col("item_name").isNotNull()).groupBy("item_name").agg(F.count("*").alias("lines"))

    def with_keys(batches):
        # Spark has no function for Unicode normal forms; only distinct names come here.
        for batch in batches:
            yield pd.DataFrame({"item_name": batch["item_name"], "lines": batch["lines"],
                                "key": [same_item(name) for name in batch["item_name"]]})

    keyed = checkpoint(typed.mapInPandas(with_keys, "item_name string, lines long, key string"))
    items = keyed.groupBy("key").agg(F.min_by("item_name", F.struct(-F.col("lines"), "item_name")).alias("item"),
                                     F.count("*").alias("spellings"))
    return keyed.join(items, "key").select("item_name", "item", "spellings")


def with_item_names(facts: DataFrame, names: DataFrame) -> DataFrame:
    """The facts with every name replaced by its item's; lines without a name stay as they are."""
    typed = broadcast_if_small(names.select("item_name", "item"))
    return facts.join(typed, "item_name", "left").withColumn("item_name", F.col("item")).select(facts.columns)


def item_dimension(named_facts: DataFrame, names: DataFrame) -> DataFrame:
    """Per item its spellings, lines, orders, units and first and last sale."""
    sold = named_facts.where(F.col("item_name").isNotNull()).groupBy("item_name").agg(
        F.count("*").alias("lines"), F.count_distinct("order_id").alias("orders"), F.sum("qty").alias("units"),
        F.min("order_date").alias("first_sold"), F.max("order_date").alias("last_sold"))
    spellings = names.select(F.col("item").alias("item_name"), "spellings").distinct()
    return sold.join(spellings, "item_name").select("item_name", "spellings", "lines", "orders", "units", "first_sold", "last_sold")


def demand_forecast(facts: DataFrame, start: date, days: int, weeks: int = 12, own_weeks: float = 4.0) -> DataFrame:
    """``units_forecast`` and ``units_sold`` of every item sold before ``start``, for each of ``days`` days from then on.

    The forecast is what the item sold a day over the last ``weeks`` weeks, times how
    much the weekday sells compared to the average day. An item's own weekdays
    count as ``weeks`` observations against ``own_weeks`` of all items together.
    """
    sold = (facts.where(F.col("item_name").isNotNull() & F.col("order_date").isNotNull() & F.col("qty").isNotNull())
            .groupBy("item_name", F.to_date("order_date").alias("sales_date")).agg(F.sum("qty").alias("units")))
    sold = checkpoint(sold)
    first = date_literal(start - timedelta(weeks=weeks))
    past = sold.where(F.col("sales_date") < date_literal(start))
    recent = past.where(F.col("sales_date") >= first).withColumn("weekday", F.weekday("sales_date"))
    total = recent.groupBy("weekday").agg(F.sum("units").alias("all_units"))
    shape = total.select("weekday", (F.col("all_units") / F.sum("all_units").over(Window.partitionBy(F.lit(0)))).alias("share"))
    items = past.select("item_name").distinct()
    rates = recent.groupBy("item_name").agg((F.sum("units") / weeks).alias("weekly"))
    own = recent.groupBy("item_name", "weekday").agg((F.sum("units") / weeks).alias("own"))
    calendar = F.explode(F.sequence(date_literal(start), date_literal(start + timedelta(days=days - 1)))).alias("sales_date")
    wanted = items.select("item_name", calendar).withColumn("weekday", F.weekday("sales_date"))
    usual = F.coalesce("weekly", F.lit(0.0)) * F.coalesce("share", F.lit(0.0))
    forecast = (F.coalesce("own", F.lit(0.0)) * weeks + usual * own_weeks) / (weeks + own_weeks)
    return (wanted.join(rates, "item_name", "left").join(F.broadcast(shape), "weekday", "left")
            .join(own, ["item_name", "weekday"], "left").join(sold, ["item_name", "sales_date"], "left")
            .select("item_name", "sales_date", F.greatest(forecast, F.lit(0.0)).alias("units_forecast"),
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("units_sold")))
