"""Join helpers with a checked size bound for broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side broadcast to every executor: five million rows of a key or two
# (well under a hundred megabytes).
BROADCAST_ROW_LIMIT = 5_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` hinted for broadcast when counting proves it has at most ``limit``
    rows; otherwise unchanged, so the planner shuffles both sides instead.

    Counting runs ``df``: pass a materialised DataFrame (written, checkpointed
    or a persisted micro-batch) when it is costly to compute.
    """
    return F.broadcast(df) if df.count() <= limit else df
