"""Shared ways to read text: words as bytes, and Arrow batches of documents.

A word is a longest run of characters other than space and U+0009 to U+000D.
On UTF-8 bytes that is exactly what ``bytes.split()`` returns.
"""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import vellum

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 8 << 20


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, unchanged; none for a null text."""
    return text.split() if text else []


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def word_count(text: Column) -> Column:
    """Number of words of a text column as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once, so that they need no installation."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        root = os.path.dirname(os.path.dirname(os.path.abspath(vellum.__file__)))
        archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(), "vellum"), "zip", root, "vellum")
        context.addPyFile(archive)
        _shipped.add(context.applicationId)


def slices(batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``slice_bytes`` of text each."""
    if "text" not in batch.schema.names:
        yield batch
        return
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).cumsum()
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + slice_bytes, "right")))
        yield batch.slice(start, end - start)
        start = end


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str,
                slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Apply ``function`` to the rows in slices; it returns the output columns by name.

    A slice holds about ``slice_bytes`` of the column ``text``, or one longer text.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, slice_bytes) if batch.num_rows else ():
                yield pa.RecordBatch.from_pydict(function(part), arrow)

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def add_columns(df: DataFrame, function: Callable[[list[bytes | None]], dict], schema: str) -> DataFrame:
    """All rows and columns of ``df``, and columns worked out from ``text``.

    ``function`` takes the texts of a slice as UTF-8 and returns one value per
    text for each column of ``schema``. Columns of the same name are replaced.
    """
    added = StructType.fromDDL(schema)
    kept = df.drop(*added.names)
    arrow = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch) if batch.num_rows else ():
                new = function(part["text"].cast(pa.binary()).to_pylist())
                columns = [pa.array(new[field.name], field.type) for field in arrow]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *arrow.names])

    ship_package(df.sparkSession)
    return kept.mapInArrow(run, StructType([*kept.schema.fields, *added.fields]))
