"""Exact money sums.

Costs are stored as doubles. Summing doubles gives results that depend on
the order rows meet, which differs between runs and partitionings. Sums here
run over exact decimals with six places and room for 32 digits before them; a
total beyond that raises an error instead of losing revenue.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact(amount: Column) -> Column:
    """A money amount as an exact decimal (NULL stays NULL)."""
    return amount.cast("decimal(38,6)")


def exact_sum(amount: Column) -> Column:
    """Sum of the non-NULL amounts as a decimal (for further summing)."""
    return F.sum(exact(amount))


def money_sum(amount: Column) -> Column:
    """Sum of the non-NULL amounts as a double; NULL when there are none."""
    return exact_sum(amount).cast("double")
