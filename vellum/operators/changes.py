"""What changed between two versions of a table, as rows to replay.

Tables may hold equal rows, so versions are compared as multisets: each distinct
row is counted in both, and the difference is inserted or deleted that many times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERT, DELETE = "INSERT", "DELETE"
ROWS_AT_ONCE = 1 << 16


def repeated(df: DataFrame, times: Column) -> DataFrame:
    """Every row ``times`` times; none for zero. Copies are made in runs, so that no array gets long."""
    runs = df.withColumn("_left", times).where("_left > 0").withColumn(
        "_run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_left") - 1) / ROWS_AT_ONCE))))
    size = F.least(F.col("_left") - F.col("_run") * ROWS_AT_ONCE, F.lit(ROWS_AT_ONCE)).cast("int")
    return runs.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), size))).drop("_left", "_run", "_copy")


def _net_rows(parts: list[tuple[DataFrame, Column]], columns: list[str]) -> DataFrame:
    """Distinct rows of all parts with the sum of their weights as ``_net``."""
    weighted = [df.select(*columns, weight.cast("long").alias("_weight")) for df, weight in parts]
    stacked = weighted[0]
    for df in weighted[1:]:
        stacked = stacked.unionByName(df)
    return stacked.groupBy(*columns).agg(F.sum("_weight").alias("_net"))


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``action`` ('INSERT' or 'DELETE') and the row, for all that turns ``old`` into ``new``.

    Rows are equal if all columns are, NULL to NULL. A changed row is a delete of
    its old state and an insert of its new one; no row comes under both actions.
    """
    columns = old.columns
    net = _net_rows([(old, F.lit(-1)), (new, F.lit(1))], columns).where("_net <> 0")
    action = F.when(F.col("_net") > 0, INSERT).otherwise(DELETE)
    return repeated(net.select(action.alias("action"), *columns, F.abs("_net").alias("_times")),
                    F.col("_times")).drop("_times")


def inserted_rows(changes: DataFrame) -> DataFrame:
    """The rows that a change feed inserts, without its action column."""
    return changes.where(F.col("action") == INSERT).drop("action")


def replay(table: DataFrame, changes: DataFrame) -> DataFrame:
    """``table`` after its inserts and deletes.

    Raises an error while running if a row is deleted more often than it is there.
    """
    columns = table.columns
    step = F.when(F.col("action") == INSERT, 1).when(F.col("action") == DELETE, -1)
    net = _net_rows([(table, F.lit(1)), (changes, step)], columns)
    times = F.when(F.col("_net") < 0, F.raise_error(F.lit("the change feed deletes a row that the table does not have"))
                   .cast("long")).otherwise(F.col("_net"))
    return repeated(net, times).drop("_net")
