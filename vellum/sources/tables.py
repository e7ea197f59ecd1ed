"""Reading the warehouse's tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table: the landing stage
(``stage_files``, ``stage_lines``), the load log (``load_history``) and the
state earlier runs left (``customer_versions``, ``order_facts``,
``daily_sales_prior``, ``customer_summary_prior``). A table not there yet
reads as empty, so a first run needs only the stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vellum import schemas, storage

STAGE_FILES = "stage_files"
STAGE_LINES = "stage_lines"
LOAD_HISTORY = "load_history"
CUSTOMER_VERSIONS = "customer_versions"
ORDER_FACTS = "order_facts"
DAILY_SALES_PRIOR = "daily_sales_prior"
CUSTOMER_SUMMARY_PRIOR = "customer_summary_prior"

ALL_TABLES = (STAGE_FILES, STAGE_LINES, LOAD_HISTORY, CUSTOMER_VERSIONS, ORDER_FACTS,
              DAILY_SALES_PRIOR, CUSTOMER_SUMMARY_PRIOR)


def spread(df: DataFrame) -> DataFrame:
    """Deal a table of at most one scan partition's size out over the session's cores.

    Such a table is often stored as one Parquet row group, which one task would
    read and parse alone. Larger tables have more splits and are never moved.
    """
    spark = df.sparkSession
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    limit = int(spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes())
    return df.repartition(spark.sparkContext.defaultParallelism) if size <= limit else df


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).order_facts``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def read(self, name: str) -> DataFrame:
        """The table, or an empty one with its schema when it does not exist yet."""
        path = f"{self.folder}/{name}.parquet"
        if name in schemas.TABLES and not storage.exists(self.spark, path):
            return schemas.empty(self.spark, schemas.TABLES[name])
        return self.spark.read.parquet(path)

    @property
    def stage_files(self) -> DataFrame:
        return self.read(STAGE_FILES)

    @property
    def stage_lines(self) -> DataFrame:
        """Staged lines, spread over the cores (parsing them is CPU-bound)."""
        return spread(self.read(STAGE_LINES))

    @property
    def load_history(self) -> DataFrame:
        return self.read(LOAD_HISTORY)

    @property
    def customer_versions(self) -> DataFrame:
        return self.read(CUSTOMER_VERSIONS)

    @property
    def order_facts(self) -> DataFrame:
        return self.read(ORDER_FACTS)

    @property
    def daily_sales_prior(self) -> DataFrame:
        return self.read(DAILY_SALES_PRIOR)

    @property
    def customer_summary_prior(self) -> DataFrame:
        return self.read(CUSTOMER_SUMMARY_PRIOR)
