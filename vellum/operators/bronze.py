"""Loading staged documents into the raw (bronze) tables.

A raw row is one good document line of a file the load reads, stamped with
the file's path and the load time; malformed and blank lines are counted and
skipped without failing the load. Every file read gets one load-log row, so
the next load skips it unless it is rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.json_text import line_text
from vellum.sources.stage import CUSTOMERS, ORDERS, entity_documents, scan_lines

BRONZE_COLUMNS = ["entity", "file_id", "file_name", "line_no", "raw_data", "loaded_at"]
LOAD_LOG_COLUMNS = ["path", "size_bytes", "modified_at", "loaded_at"]


def bronze_rows(files: DataFrame, stage_lines: DataFrame, batch_ts: Column) -> DataFrame:
    """Raw rows for the given files (with routing flags), once per entity routed to."""
    docs = entity_documents(files, stage_lines)
    return docs.select("entity", "file_id", F.col("path").alias("file_name"), "line_no",
                       "raw_data", batch_ts.alias("loaded_at"))


def entity_rows(bronze: DataFrame, entity: str) -> DataFrame:
    """The raw rows of one entity, without the entity column."""
    return bronze.where(F.col("entity") == entity).drop("entity")


def customer_rows(bronze: DataFrame) -> DataFrame:
    return entity_rows(bronze, CUSTOMERS)


def order_rows(bronze: DataFrame) -> DataFrame:
    return entity_rows(bronze, ORDERS)


def load_log_rows(files: DataFrame, batch_ts: Column) -> DataFrame:
    """One load-log row per file read."""
    return files.select("path", "size_bytes", "modified_at", batch_ts.alias("loaded_at"))


def skipped_lines(files: DataFrame, stage_lines: DataFrame) -> DataFrame:
    """Malformed and blank line counts per file read (the load's reject report).

    A file without lines has zeros.
    """
    names = files.select("file_id", "path")
    counts = scan_lines(stage_lines.join(names, "file_id", "left_semi")).groupBy("file_id").agg(
        F.count_if(F.col("status") == "bad").alias("malformed_lines"),
        F.count_if(F.col("status") == "blank").alias("blank_lines"),
    )
    return names.join(counts, "file_id", "left").fillna(0, ["malformed_lines", "blank_lines"])


def skipped_lines_after_load(files: DataFrame, stage_lines: DataFrame,
                             bronze: DataFrame) -> DataFrame:
    """``skipped_lines`` without parsing again, once the load's raw rows exist.

    Blank lines need no parse (empty after trimming), good lines are the raw
    rows already written (counted once even when a file feeds both tables),
    and every other line was malformed.
    """
    names = files.select("file_id", "path")
    lines = stage_lines.join(names, "file_id", "left_semi")
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(line_text(F.col("body")) == "").alias("blank_lines"))
    good = bronze.groupBy("file_id").agg(F.count_distinct("line_no").alias("_good"))
    return names.join(per_file, "file_id", "left").join(good, "file_id", "left").fillna(
        0, ["_lines", "blank_lines"]).select(
        "file_id", "path",
        (F.col("_lines") - F.col("blank_lines") - F.coalesce("_good", F.lit(0)))
        .alias("malformed_lines"),
        "blank_lines")


def documents_of(bronze_entity_rows: DataFrame) -> DataFrame:
    """Raw rows with their parsed ``doc`` variant, objects only."""
    objects = bronze_entity_rows.where(F.col("raw_data").startswith("{"))
    return objects.withColumn("doc", F.try_parse_json("raw_data"))
