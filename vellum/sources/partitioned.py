"""Tables in partitions, of which a write changes only those that it has to.

Every write goes to a folder of its own and then lists, in a small index, all the
folders that make up the table from now on. The index is what makes a write
count: one that stopped before it left no trace for readers and can be repeated.
Partitions that a write does not touch keep their files, and earlier versions stay
readable, since nothing is deleted.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vellum import schemas, storage


class PartitionedTable:
    """A table below ``path`` whose rows are partitioned by the whole number ``part``.

    Versions are named by strings that sort in the order of the writes, such as
    batch times. ``before`` names the version up to which writes count, itself
    excluded, so a repeated write starts from what it started from at first.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, part: Column):
        self.spark, self.path, self.schema, self.part = spark, path.rstrip("/"), schema, part.cast("bigint")

    def versions(self, before: str | None = None) -> list[str]:
        """Names of the finished writes, oldest first."""
        names = storage.list_children(self.spark, f"{self.path}/index")
        return [name for name in names if (before is None or name < before)
                and storage.is_complete(self.spark, f"{self.path}/index/{name}")]

    def _index(self, before: str | None = None) -> dict:
        """``folders`` of each partition, and the ``counts`` taken by each write."""
        versions = self.versions(before)
        if not versions:
            return {"folders": {}, "counts": {}}
        return json.loads(self.spark.read.text(f"{self.path}/index/{versions[-1]}").first().value)

    def parts_of(self, rows: DataFrame) -> list[int]:
        """The partitions that ``rows`` belong to; there are never more than the table is cut into."""
        return sorted(row[0] for row in rows.select(self.part).distinct().collect())

    def read(self, parts: Iterable[int] | None = None, before: str | None = None) -> DataFrame:
        """All rows, or those of some partitions; files of other partitions are not opened."""
        folders = self._index(before)["folders"]
        wanted = folders if parts is None else [str(part) for part in parts if str(part) in folders]
        return self._rows([f"{self.path}/data/{version}/part={part}" for part in wanted for version in folders[part]])

    def written(self, version: str) -> DataFrame:
        """The rows that one write brought."""
        return self._rows([f"{self.path}/data/{version}/{name}" for name in self._parts_in(version)])

    def counts(self, before: str | None = None) -> dict[str, dict[str, int]]:
        """What each write counted, by version."""
        return self._index(before)["counts"]

    def _rows(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else schemas.empty(self.spark, self.schema)

    def _parts_in(self, version: str) -> list[str]:
        return [name for name in storage.list_children(self.spark, f"{self.path}/data/{version}") if name.startswith("part=")]

    def write(self, rows: DataFrame, version: str, replaced: Iterable[int] = (), **counts: Column) -> None:
        """Add ``rows``; the partitions ``replaced`` hold nothing else afterwards.

        ``counts`` are aggregates taken while the rows are written, so they need no
        second look. A finished version is left as it is.
        """
        if version in self.versions():
            return
        taken, data = Observation(), f"{self.path}/data/{version}"
        observed = rows.select(*self.schema.names).observe(taken, F.count("*").alias("rows"), *[
            value.alias(name) for name, value in counts.items()])
        observed.withColumn("part", self.part).write.mode("overwrite").partitionBy("part").parquet(data)
        index = self._index(version)
        for part in replaced:
            index["folders"].pop(str(part), None)
        for name in self._parts_in(version):
            index["folders"].setdefault(name.removeprefix("part="), []).append(version)
        index["counts"][version] = taken.get
        self.spark.createDataFrame([(json.dumps(index),)], "value string").coalesce(1).write.mode("overwrite").text(
            f"{self.path}/index/{version}")
