"""Data-quality checks and the gate that fails a run.

Each check is a one-row aggregate (one row even on an empty table) with the
number of violations and whether it passed. The gate evaluates all of them
before failing, so one report names every failed check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.operators.scd2 import current_customers

NO_NULL_CUSTOMER_IDS = "no_null_customer_ids"
NO_DUPLICATE_ACTIVE = "no_duplicate_active"
NO_NEGATIVE_REVENUE = "no_negative_revenue"


class QualityGateError(RuntimeError):
    """Raised after all checks ran when at least one did not pass."""


def _verdict(violations: DataFrame) -> DataFrame:
    return violations.select(F.col("violations").cast("bigint").alias("violations"),
                             (F.col("violations") == 0).alias("passed"))


def no_null_customer_ids(dimension: DataFrame) -> DataFrame:
    """Completeness: no dimension version has a NULL customer id."""
    return _verdict(dimension.agg(F.count_if(F.col("customer_id").isNull()).alias("violations")))


def no_duplicate_active(dimension: DataFrame) -> DataFrame:
    """Uniqueness: at most one current row per customer (NULL ids form one group)."""
    duplicated = current_customers(dimension).groupBy("customer_id").count() \
        .where(F.col("count") > 1)
    return _verdict(duplicated.agg(F.count(F.lit(1)).alias("violations")))


def no_negative_revenue(facts: DataFrame) -> DataFrame:
    """Validity: no fact line costs less than zero (zero and NULL pass)."""
    return _verdict(facts.agg(F.count_if(F.col("total_item_cost") < 0).alias("violations")))


def check_report(dimension: DataFrame, facts: DataFrame) -> DataFrame:
    """The three checks as rows of (check_name, violations, passed)."""
    checks = [(NO_NULL_CUSTOMER_IDS, no_null_customer_ids(dimension)),
              (NO_DUPLICATE_ACTIVE, no_duplicate_active(dimension)),
              (NO_NEGATIVE_REVENUE, no_negative_revenue(facts))]
    named = [df.select(F.lit(name).alias("check_name"), "violations", "passed")
             for name, df in checks]
    return reduce(DataFrame.unionByName, named)


def failed_checks(report: DataFrame) -> list[str]:
    """Names of the checks that did not pass (three rows at most reach the driver)."""
    rows = report.collect()
    return sorted(r["check_name"] for r in rows if r["passed"] is not True)


def enforce(report: DataFrame) -> None:
    """Raise ``QualityGateError`` naming every failed check."""
    failed = failed_checks(report)
    if failed:
        raise QualityGateError("data-quality checks failed: " + ", ".join(failed))
