"""Values at given places of a sorted table, without sorting it in one task."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.storage import checkpoint


def values_at(rows: DataFrame, value: str, tie: str, places: list[int]) -> list:
    """``value`` at each of the ``places`` (from 0) in its order, NULLs first.

    Rows are sorted in ranges; equal values are dealt out by ``tie``, so a very
    common value does not end up in one range. Only the ranges' sizes and the
    asked values reach the driver.
    """
    line = F.monotonically_increasing_id()
    order = [F.asc_nulls_first(value), F.asc_nulls_first(tie)]
    placed = checkpoint(rows.select(value, tie).repartitionByRange(*order).sortWithinPartitions(*order)
                        .select(value, line.alias("_line")))
    ranges = placed.groupBy(F.shiftright("_line", 33).alias("range")).agg(
        F.count("*").alias("rows"), F.min("_line").alias("first")).orderBy("range").collect()
    ends = list(accumulate(row.rows for row in ranges))
    lines = []
    for place in places:
        at = bisect_right(ends, place)
        lines.append(ranges[at].first + place - (ends[at - 1] if at else 0))
    found = {row["_line"]: row[value] for row in placed.where(F.col("_line").isin(lines)).collect()}
    return [found[line] for line in lines]
