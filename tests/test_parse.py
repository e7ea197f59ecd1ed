"""Typed projections of documents, checked against plain-Python conversion rules."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.compare import rows_match
from vellum import jobs
from vellum.operators.parse import parse_customers, parse_order_lines

# Made-up order documents with the odd values producers send.
ORDER_DOCS = [
    '{"order_id": 10, "customer_id": 1, "items": [{"item_name": "pen", "price": 2.50, "qty": 2},'
    ' {"item_name": "pen", "price": 2.5, "qty": 1}, {"item_name": "ink", "price": 1.005, "qty": 1}],'
    ' "order_date": "2024-01-01 10:00:00"}',
    '{"order_id": "11", "customer_id": "+3", "items": [{"item_name": "pad", "price": "4", "qty": "2"}],'
    ' "order_date": "2024-01-01T23:59:59Z"}',
    '{"order_id": 12, "customer_id": 2, "items": [], "order_date": "2024-01-01 12:00:00"}',
    '{"order_id": 13, "customer_id": null, "items": {"item_name": "x", "price": 1},'
    ' "order_date": "2025-13-40 25:61:00"}',
    '{"order_id": 14.5, "customer_id": true, "items": [{"item_name": 7, "price": "n/a", "qty": 2.5},'
    ' {"item_name": "cap", "price": -1.234, "qty": null}, 5], "order_date": 20240101}',
    '{"order_id": 99999999999999999999, "items": null}',
    '{"order_id": 15, "customer_id": 7, "items": [{"item_name": "Caf\\u00e9 ", "price": 2.675,'
    ' "qty": "3"}], "order_date": "2024-02-30 09:00:00"}',
]

# Made-up customer documents.
CUSTOMER_DOCS = [
    '{"customer_id": 1, "name": "Ann", "email": "a@x", "location": {"city": "Oslo",'
    ' "country": "NO"}, "updated_at": "2024-01-01 08:00:00"}',
    '{"customer_id": "2", "name": "  Bo ", "email": null, "location": "Rome",'
    ' "updated_at": "2024-01-01T08:00:00"}',
    '{"customer_id": "x7", "name": 5, "email": true, "updated_at": "yesterday"}',
    '{"name": "Cy", "location": {"city": null, "country": "PE"}}',
]


def _docs(spark, texts):
    rows = [(1, i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "file_id bigint, line_no bigint, raw_data string")
    return df.withColumn("doc", F.parse_json("raw_data"))


def test_order_conversions(spark):
    got = [tuple(r) for r in parse_order_lines(_docs(spark, ORDER_DOCS),
                                                   ["line_no"]).collect()]
    expected = [(i, *row) for i, text in enumerate(ORDER_DOCS)
                for row in brute.order_rows(brute.parse(text))]
    assert rows_match(got, expected) is None
    ink = [r for r in got if r[4] == "ink"][0]
    assert ink[5] == 1.01 and ink[7] == 1.01  # 1.005 rounds half away from zero


def test_customer_conversions(spark):
    got = [tuple(r) for r in parse_customers(_docs(spark, CUSTOMER_DOCS),
                                                 ["line_no"]).collect()]
    expected = [(i, *brute.customer_row(brute.parse(t))) for i, t in enumerate(CUSTOMER_DOCS)]
    assert rows_match(got, expected) is None


def _routed_docs(tables, entity_flag):
    files = {fid: path for fid, path in duckdb.sql(
        f"select file_id, path from '{tables}/stage_files.parquet'").fetchall()}
    lines = duckdb.sql(f"select file_id, line_no, body from '{tables}/stage_lines.parquet'")
    for file_id, line_no, body in lines.fetchall():
        path = files.get(file_id)
        if path is None or not brute.routes(path)[entity_flag]:
            continue
        status, text = brute.classify(body)
        if status == "good":
            value = brute.parse(text)
            if isinstance(value, dict):
                yield file_id, line_no, value


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_lines_match_python(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    expected = [(f, n, *row) for f, n, doc in _routed_docs(tables, 1)
                for row in brute.order_rows(doc)]
    actual = [tuple(r) for r in jobs.parse_order_lines(spark, tables).collect()]
    assert rows_match(actual, expected) is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customers_match_python(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    expected = [(f, n, *brute.customer_row(doc)) for f, n, doc in _routed_docs(tables, 0)]
    actual = [tuple(r) for r in jobs.parse_customer_documents(spark, tables).collect()]
    assert rows_match(actual, expected) is None


def test_quarantine_lists_unconvertible_fields(spark):
    from vellum.operators.parse import quarantine
    docs = _docs(spark, ORDER_DOCS).withColumn("entity", F.lit("orders"))
    got = {(r.line_no, r.field) for r in quarantine(docs).collect()}
    assert (3, "order_date") in got and (4, "order_id") in got and (4, "customer_id") in got
    assert (4, "items.price") in got and (4, "items.qty") not in got
    assert (3, "customer_id") not in got  # JSON null is not reported
    assert (6, "order_date") in got
