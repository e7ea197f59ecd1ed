"""Consumers of the raw tables, each with its own pace and progress.

A raw table is a folder that deliveries are moved into. A consumer reads it as a
stream with a checkpoint of its own, in two steps:

1. The stream takes the new raw rows, types them and writes them to the
   consumer's inbox, one folder per micro-batch.
2. All inbox folders that no table version includes yet are merged as one batch.
   The version is named after the last of them, so writing it and moving on are
   one step.

If either step fails, the tables stay as they are and the next run takes what was
missed together with what is new. Other consumers of the same raw table are not
affected, and a new one starts at its first row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from vellum import schemas, storage
from vellum.functions.time import ts_literal
from vellum.operators import bronze, merge, parse, scd2

RAW_SCHEMA = schemas.table_schema("file_id bigint, path string, line_no bigint, raw_data string, loaded_at timestamp_ntz")


@dataclass(frozen=True)
class FeedConsumer:
    """Keeps one table up to date from one raw table.

    ``typed`` turns raw rows into the rows of a batch. ``merged`` takes the table,
    the batch and its time and returns what to write: the whole new table or, if
    ``appends``, only the rows to add. ``base`` is the table before the first run.
    """

    spark: SparkSession
    feed_dir: str
    state_dir: str
    base: DataFrame
    typed: Callable[[DataFrame], DataFrame]
    merged: Callable[[DataFrame, DataFrame, Column], DataFrame]
    appends: bool = False

    def _finished(self, step: str) -> list[int]:
        names = storage.list_children(self.spark, f"{self.state_dir}/{step}")
        return sorted(int(name) for name in names
                      if name.isdigit() and storage.is_complete(self.spark, f"{self.state_dir}/{step}/{name}"))

    def _read(self, step: str, numbers: list[int], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*[f"{self.state_dir}/{step}/{number}" for number in numbers])

    def table(self) -> DataFrame:
        """The table after the last successful run."""
        versions = self._finished("table")
        if not versions:
            return self.base
        if self.appends:
            return self.base.unionByName(self._read("table", versions, self.base.schema))
        return self._read("table", versions[-1:], self.base.schema)

    def take(self) -> None:
        """Move all raw rows not taken yet into the inbox."""
        feed = self.spark.readStream.schema(RAW_SCHEMA).option("recursiveFileLookup", "true").parquet(self.feed_dir)
        query = (feed.writeStream.trigger(availableNow=True)
                 .option("checkpointLocation", f"{self.state_dir}/checkpoint")
                 .foreachBatch(lambda rows, number: storage.write(self.typed(rows), f"{self.state_dir}/inbox/{number}") and None)
                 .start())
        query.awaitTermination()

    def advance(self, batch_ts: str) -> bool:
        """Merge everything not used yet as one batch of this time; False if there is nothing.

        An error leaves the table as it was and uses no row.
        """
        self.take()
        used = max(self._finished("table"), default=-1)
        waiting = [number for number in self._finished("inbox") if number > used]
        if not waiting:
            return False
        typed = self.typed(schemas.empty(self.spark, RAW_SCHEMA)).schema
        batch = self._read("inbox", waiting, typed)
        storage.write(self.merged(self.table(), batch, ts_literal(batch_ts)), f"{self.state_dir}/table/{waiting[-1]}")
        return True


def customer_consumer(spark: SparkSession, feed_dir: str, state_dir: str, dimension: DataFrame) -> FeedConsumer:
    """Applies raw customer rows to the dimension: close changed rows, then insert every document."""
    return FeedConsumer(spark, feed_dir, state_dir, dimension.select(*scd2.DIMENSION_COLUMNS),
                        lambda rows: parse.parse_customers(bronze.documents_of(rows), ["file_id", "path", "line_no"]),
                        scd2.apply_literal)


def order_consumer(spark: SparkSession, feed_dir: str, state_dir: str, facts: DataFrame) -> FeedConsumer:
    """Adds the lines of raw order rows that the facts do not have yet."""
    def added(table: DataFrame, batch: DataFrame, batch_ts: Column) -> DataFrame:
        return merge.new_order_lines(batch, table).withColumn("loaded_at", batch_ts).select(*merge.FACT_COLUMNS)

    return FeedConsumer(spark, feed_dir, state_dir, facts.select(*merge.FACT_COLUMNS),
                        lambda rows: parse.parse_order_lines(bronze.documents_of(rows), ["file_id", "line_no"]),
                        added, appends=True)
