"""The row before each row of a history, however long one history is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.storage import checkpoint


def with_previous(rows: DataFrame, key: str, order: list[Column], values: list[str]) -> DataFrame:
    """``rows`` with ``previous``: a struct of the ``values`` of the row before it with the same ``key``.

    It is NULL for a key's first row only. Rows are sorted in ranges, which may
    cut a key with very many rows anywhere. Such a key's last row of each range is
    carried on to its next range; there are fewer of these than ranges, so they
    are broadcast.
    """
    line = F.monotonically_increasing_id()
    placed = checkpoint(rows.repartitionByRange(F.col(key), *order).sortWithinPartitions(F.col(key), *order)
                        .select("*", line.alias("_line")).withColumn("_range", F.shiftright("_line", 33)))
    value = F.struct(*values)
    ends = placed.groupBy(key, "_range").agg(F.max_by(value, "_line").alias("_last"))
    ends_of_key = Window.partitionBy(key).orderBy("_range")
    carried = (ends.withColumn("_carried", F.lag("_last").over(ends_of_key)).where(F.col("_carried").isNotNull())
               .select(F.col(key).alias("_key"), F.col("_range").alias("_in"), "_carried"))
    within = Window.partitionBy("_range", key).orderBy("_line")
    same = (F.col("_range") == F.col("_in")) & F.col(key).eqNullSafe(F.col("_key"))
    return (placed.withColumn("_before", F.lag(value).over(within)).join(F.broadcast(carried), same, "left")
            .withColumn("previous", F.coalesce("_before", "_carried"))
            .drop("_before", "_carried", "_key", "_in", "_line", "_range"))
