"""Histories with NULL starts, one very long history, and times that a zone's clock skips. All rows are made up."""

import json
import random
from datetime import datetime, timedelta

import pytest

from vellum.functions.time import epoch_micros, format_ts
from vellum.operators import export, scd2
from vellum.operators.parse import parse_customers

SCHEMA = ("customer_id bigint, name string, email string, city string, country string, is_current boolean,"
          " start_date timestamp_ntz, end_date timestamp_ntz")
START = datetime(2024, 1, 1)


def history():
    """One customer with a third of all rows, NULL starts, repeats, overlaps and gaps."""
    draw, rows = random.Random(4), []
    for i in range(1500):
        start = START + timedelta(hours=draw.randint(0, 900)) if i % 40 else None
        end = None if i % 5 == 0 or start is None else start + timedelta(hours=draw.randint(1, 3))
        rows.append((1 if i % 3 == 0 else draw.randint(2, 60), draw.choice("ab"), draw.choice(["x", None]),
                     draw.choice(["Oslo", "Rome", None]), "NO", draw.choice([True, False, None]), start, end))
    return rows + [(None, "a", "x", None, None, True, START, None)] * 3


def low(value):
    return (value is not None, value)


def high(value):
    return (value is None, value)


def ordered(rows, key):
    for customer in sorted({row[0] for row in rows if row[0] is not None}):
        yield customer, sorted((row for row in rows if row[0] == customer), key=key)


@pytest.fixture(scope="module")
def rows():
    return history()


@pytest.fixture(params=["8", "3"])
def table(spark, rows, request):
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark.createDataFrame(rows, SCHEMA).repartition(5)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_interval_audit_compares_every_consecutive_pair(table, rows):
    expected = set()
    for customer, versions in ordered(rows, lambda r: (low(r[6]), high(r[7]))):
        pairs = list(zip(versions, versions[1:]))
        overlaps = sum(a[7] is None or (b[6] is not None and b[6] < a[7]) for a, b in pairs)
        gaps = sum(a[7] is not None and b[6] is not None and b[6] > a[7] for a, b in pairs)
        current = sum(r[5] is True for r in versions)
        odd = sum((r[5] is True) == (r[7] is not None) for r in versions)
        if current != 1 or overlaps or gaps or odd:
            expected.add((customer, len(versions), current, overlaps, gaps, odd))
    assert {tuple(row) for row in scd2.interval_audit(table).collect()} == expected


def test_attribute_changes_compare_every_consecutive_pair(table, rows):
    expected = []
    for customer, versions in ordered(rows, lambda r: (low(r[6]), *map(low, r[1:5]))):
        for a, b in zip(versions, versions[1:]):
            if a[1:5] != b[1:5]:
                expected.append((customer, b[6], *(x != y for x, y in zip(a[1:5], b[1:5]))))
    assert sorted(map(str, map(tuple, scd2.attribute_changes(table).collect()))) == sorted(map(str, expected))


def test_repair_keeps_what_a_version_without_a_start_says(spark):
    known = [(1, "Ann", "a@x", "Oslo", "NO", False, None, None), (1, "Bo", "b@x", "Rome", "IT", True, START, None),
             (2, "Cy", "c@x", None, None, True, None, None)]
    assert sorted(map(tuple, scd2.repaired(spark.createDataFrame(known, SCHEMA)).collect()), key=str) == sorted([
        (1, "Ann", "a@x", "Oslo", "NO", False, None, START), (1, "Bo", "b@x", "Rome", "IT", True, START, None),
        (2, "Cy", "c@x", None, None, True, None, None)], key=str)


def test_times_that_the_session_zone_skips_stay_as_they_are(spark):
    before, after = datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 3, 30, 0, 7)
    versions = [(1, "old", "a", "x", "y", True, before, None), (1, "new", "a", "x", "y", True, after, None),
                (2, "only", "a", "x", "y", True, before, None)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        table = spark.createDataFrame(versions, SCHEMA)
        times = {row[0]: row[1:] for row in table.select(
            "name", epoch_micros(table.start_date), format_ts(table.start_date)).collect()}
        docs = {row.customer_id: json.loads(row.doc) for row in export.customer_documents(table).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    epoch = datetime(1970, 1, 1)
    assert times["old"] == ((before - epoch) // timedelta(microseconds=1), "2025-03-09 02:30:00")
    assert times["new"] == ((after - epoch) // timedelta(microseconds=1), "2025-03-09 03:30:00")
    assert docs[1]["name"] == "new" and docs[2]["updated_at"] == "2025-03-09 02:30:00"


@pytest.mark.parametrize("literal", ["12.50", "1e2", "1.0", "-0.10", "5", "-0", "1E+3", "12345678901234567890123456789012345678901234.5"])
def test_numbers_in_text_fields_keep_their_spelling(spark, literal):
    text = ('{"name": %s, "note": "say \\"7.0\\", -1 \\\\", "customer_id": 1, "location": {"city": [1], "country": %s},'
            ' "email": "9.10"}' % (literal, literal))
    docs = spark.createDataFrame([(text,)], "raw_data string").selectExpr("raw_data", "parse_json(raw_data) as doc")
    row = parse_customers(docs, []).first()
    assert (row.name, row.country, row.city, row.email, row.customer_id) == (literal, literal, None, "9.10", 1)


def test_long_documents_are_requoted_without_overflow(spark):
    text = '{"name": 1.50, "tags": [' + ", ".join('"a\\"b", 2, -3.0, null' for _ in range(60_000)) + '], "email": 2.50}'
    docs = spark.createDataFrame([(text,)], "raw_data string").selectExpr("raw_data", "parse_json(raw_data) as doc")
    row = parse_customers(docs, []).first()
    assert (row.name, row.email) == ("1.50", "2.50")
