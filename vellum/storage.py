"""Parquet folders as tables.

A table version is a folder written in one Spark job. Spark marks a finished
write with a ``_SUCCESS`` file, so a folder without it is an interrupted write
and is rewritten on the next attempt. Writing a new folder instead of
replacing the one being read keeps every step repeatable: a rerun overwrites
its own folder with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system it names."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` in full, with its file system, as Spark names files below it."""
    fs, hpath = _fs_path(spark, path.rstrip("/"))
    return str(fs.makeQualified(hpath).toString())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a written folder with a fixed schema (an empty write reads as empty)."""
    return spark.read.schema(schema).parquet(path)


def write(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing an unfinished attempt) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return read(df.sparkSession, path, df.schema)


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write unless a finished write is already there; return the stored rows.

    This is what makes a restarted run resume: steps whose output is complete
    are read back instead of being computed and written again.
    """
    spark = df.sparkSession
    if is_complete(spark, path):
        return read(spark, path, df.schema)
    return write(df, path)


def checkpoint(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the checkpoint folder, lineage cut.

    For a DataFrame that several branches of a job read (each would otherwise
    recompute it). The checkpoint folder is ``spark.checkpoint.dir``.
    """
    from vellum.session import scratch_root
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it is missing)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))
