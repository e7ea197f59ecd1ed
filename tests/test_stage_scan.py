"""The JVM-side line scan agrees with Python's strict JSON parser."""

import os

import duckdb
import pytest

from tests import brute
from tests.compare import rows_match
from vellum import jobs
from vellum.sources import stage

# Made-up lines covering the ways a staged line can be malformed.
EDGE_LINES = [
    '{"a": 1}', '﻿{"a": 1}', '{"a": 1}\r', '  {"a": 1}  ', '', '   ', '\r', 'NULL', 'null',
    '{"a": 1} {"b": 2}', '{"a": 1},{"b": 2}', '{"a": 1}}', '[1]]', '{"a": 1, "a": 2}',
    '{"a": {"b": 1, "b": 2}}', 'NaN', '[NaN]', '01', "{'a': 1}", '{"a": "x\ty"}', '1 2', '"s"',
    'true', '{"a": 1', '}{', '<html><body>502 Bad Gateway</body></html>', '[]', '{}',
    '{"a": "\\u007b"}}', '{"a": "\\u007b"}', '{"a": "]"}', '{"a": "}"} x', '\xa0{"a": 1}',
    '{"a": 1}﻿', '1.5e3', '-0', '{"k": "caf\\u00e9"}', '{"a": [1, {"b": "]["}]}',
]


def test_edge_lines(spark):
    rows = [(1, i, body) for i, body in enumerate(EDGE_LINES)]
    lines = spark.createDataFrame(rows, "file_id bigint, line_no bigint, body string")
    got = {(r.line_no): r.status for r in stage.scan_lines(lines).collect()}
    for i, body in enumerate(EDGE_LINES):
        assert got[i] == brute.classify(body)[0], (body, got[i])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scan_matches_python(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    lines = duckdb.sql(f"select file_id, line_no, body from '{tables}/stage_lines.parquet'")
    expected = []
    for file_id, line_no, body in lines.fetchall():
        status, doc = brute.classify(body)
        if status != "blank":
            expected.append((file_id, line_no, status == "good", doc))
    actual = [tuple(r) for r in jobs.json_document_scan(spark, tables).collect()]
    assert rows_match(actual, expected) is None


def test_malformed_report_counts_sum_to_lines(spark, medium):
    report = jobs.malformed_line_report(spark, medium)
    per_file = dict(duckdb.sql(
        f"select file_id, count(*) from '{medium}/stage_lines.parquet' group by 1").fetchall())
    for r in report.collect():
        assert r.good_lines + r.bad_lines + r.blank_lines == per_file.get(r.file_id, 0)


def test_routing_matches_python(spark, medium):
    for r in jobs.file_pattern_routing(spark, medium).collect():
        assert (r.to_customers, r.to_orders) == brute.routes(r.path)


def test_load_reject_report_matches_python(spark, medium):
    to_load = {r.file_id for r in jobs.files_to_load(spark, medium).collect()}
    lines = duckdb.sql(f"select file_id, body from '{medium}/stage_lines.parquet'").fetchall()
    expected: dict[int, list[int]] = {}
    for file_id, body in lines:
        if file_id in to_load:
            status = brute.classify(body)[0]
            counts = expected.setdefault(file_id, [0, 0])
            counts[0] += status == "bad"
            counts[1] += status == "blank"
    got = {r.file_id: [r.malformed_lines, r.blank_lines]
           for r in jobs.load_reject_report(spark, medium).collect()}
    assert got == expected


def test_unknown_fields_match_python(spark, medium):
    from tests.test_parse import _routed_docs
    known = {0: {"customer_id", "name", "email", "location", "updated_at"},
             1: {"order_id", "customer_id", "items", "order_date"}}
    expected: dict[tuple, int] = {}
    for flag, entity in [(0, "customers"), (1, "orders")]:
        for _, _, doc in _routed_docs(medium, flag):
            for key in doc:
                if key not in known[flag]:
                    expected[(entity, key)] = expected.get((entity, key), 0) + 1
    got = {(r.entity, r.field): r.documents
           for r in jobs.unknown_document_fields(spark, medium).collect()}
    assert got == expected
