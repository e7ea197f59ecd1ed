"""Every job with reference SQL returns what DuckDB computes from the same tables."""

import os

import pytest

from tests.compare import duckdb_rows, rows_match
from vellum import jobs, sql

# Leading columns whose order is part of the result.
ORDERED = {"daily_sales_report": 1, "customer_history": 4}


@pytest.mark.parametrize("name", sql.names())
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, name)(spark, tables)
    columns, expected = duckdb_rows(tables, sql.load(name))
    assert df.columns == columns
    problem = rows_match([tuple(r) for r in df.collect()], expected, ORDERED.get(name, 0))
    assert problem is None, problem
