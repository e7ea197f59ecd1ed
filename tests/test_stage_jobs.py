"""Stage-level jobs against one plain-Python pass over the stage tables."""

from datetime import date, datetime

import duckdb
import pytest

from tests import brute
from tests.compare import rows_match
from vellum import jobs

BATCH_TS = datetime(2026, 1, 1, 6)
OFFSET = datetime(2025, 12, 20)


@pytest.fixture(scope="module")
def stage(medium):
    files = duckdb.sql(f"select file_id, path, size_bytes, modified_at "
                       f"from '{medium}/stage_files.parquet'").fetchall()
    loaded = set(duckdb.sql(f"select path, size_bytes, modified_at "
                            f"from '{medium}/load_history.parquet'").fetchall())
    info = {f[0]: {"path": f[1], "modified_at": f[3], "routes": brute.routes(f[1]),
                   "new": (f[1], f[2], f[3]) not in loaded} for f in files}
    docs = []
    for file_id, line_no, body in duckdb.sql(
            f"select file_id, line_no, body from '{medium}/stage_lines.parquet'").fetchall():
        if file_id not in info:
            continue
        status, text = brute.classify(body)
        if status != "good":
            continue
        for flag, entity in enumerate(["customers", "orders"]):
            if info[file_id]["routes"][flag]:
                docs.append((entity, file_id, line_no, text, brute.parse(text)))
    return info, docs


def test_bronze_and_ingest(spark, medium, stage):
    info, docs = stage
    expected = [(e, f, info[f]["path"], n, text, BATCH_TS) for e, f, n, text, _ in docs
                if info[f]["new"]]
    got = [tuple(r) for r in jobs.ingest_stage_to_bronze(spark, medium).collect()]
    assert rows_match(got, expected) is None
    customers = [tuple(r) for r in jobs.bronze_load_customers(spark, medium).collect()]
    assert rows_match(customers, [r[1:] for r in expected if r[0] == "customers"]) is None


def test_feed_flags_and_pending_rows(spark, medium, stage):
    info, docs = stage
    flags = jobs.feed_has_data(spark, medium).collect()[0]
    assert flags.customers_ready == any(e == "customers" and info[f]["new"]
                                        for e, f, *_ in docs)
    assert flags.orders_ready == any(e == "orders" and info[f]["new"] for e, f, *_ in docs)
    expected = [(e, f, n, text) for e, f, n, text, _ in docs if info[f]["modified_at"] > OFFSET]
    got = [tuple(r) for r in jobs.pending_feed_rows(spark, medium).collect()]
    assert rows_match(got, expected) is None


def test_repeated_documents(spark, medium, stage):
    _, docs = stage
    groups: dict[tuple, list] = {}
    for e, f, _, text, _ in docs:
        groups.setdefault((e, text), []).append(f)
    expected = [(e, text, len(fs), len(set(fs))) for (e, text), fs in groups.items()
                if len(fs) > 1]
    got = [tuple(r) for r in jobs.repeated_bronze_documents(spark, medium).collect()]
    assert rows_match(got, expected) is None


def test_late_order_arrivals(spark, medium, stage):
    info, docs = stage
    per_day: dict[date, list] = {}
    for e, f, _, _, value in docs:
        if e != "orders" or not isinstance(value, dict):
            continue
        day = info[f]["modified_at"].date()
        ordered = brute.to_timestamp(value.get("order_date"))
        per_day.setdefault(day, []).append(None if ordered is None
                                           else (day - ordered.date()).days)
    expected = []
    for day, delays in per_day.items():
        dated = [d for d in delays if d is not None]
        expected.append((day, len(delays), len(delays) - len(dated),
                         sum(d > 1 for d in dated), sum(d < 0 for d in dated),
                         max(dated) if dated else None))
    got = [tuple(r) for r in jobs.late_order_arrivals(spark, medium).collect()]
    assert rows_match(got, expected) is None


def test_skipped_lines_after_load_equal_a_fresh_scan(spark, medium):
    from vellum.functions.time import ts_literal
    from vellum.operators import bronze as br
    from vellum.sources import stage as st
    from vellum.sources.tables import Tables
    t = Tables(spark, medium)
    files = st.files_to_load(t.stage_files, t.load_history)
    raw = br.bronze_rows(files, t.stage_lines, ts_literal("2026-01-01 06:00:00"))
    after = [tuple(r) for r in br.skipped_lines_after_load(files, t.stage_lines, raw).collect()]
    fresh = [tuple(r) for r in br.skipped_lines(files, t.stage_lines).collect()]
    assert rows_match(after, fresh) is None
