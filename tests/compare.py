"""Comparing a Spark result with rows from DuckDB, tolerant of float rounding."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = ("stage_files", "stage_lines", "load_history", "customer_versions", "order_facts",
          "daily_sales_prior", "customer_summary_prior")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and (math.isnan(v)):
        return "nan"
    return v


def _key(row):
    out = []
    for v in row:
        v = _norm(v)
        if isinstance(v, float):
            out.append((1, round(v, 2)))
        elif v is None:
            out.append((0, ""))
        elif isinstance(v, (datetime, date)):
            out.append((2, v.isoformat()))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def rows_match(actual: list[tuple], expected: list[tuple], ordered_by: int = 0) -> str | None:
    """None when equal as multisets (and, if ``ordered_by`` > 0, when the first
    ``ordered_by`` columns come in the same order); else a description."""
    if len(actual) != len(expected):
        return f"row counts differ: {len(actual)} vs {len(expected)}"
    if ordered_by:
        a_keys = [_key(r[:ordered_by]) for r in actual]
        e_keys = [_key(r[:ordered_by]) for r in expected]
        if a_keys != e_keys:
            first = next(i for i, (x, y) in enumerate(zip(a_keys, e_keys)) if x != y)
            return f"order differs at row {first}: {actual[first]} vs {expected[first]}"
    a_sorted = sorted(actual, key=_key)
    e_sorted = sorted(expected, key=_key)
    for x, y in zip(a_sorted, e_sorted):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return f"rows differ: {x} vs {y}"
    return None
