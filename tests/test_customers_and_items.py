"""Customer scores, item names, the demand forecast and erasure, on made-up sales."""

import json
import random
import unicodedata
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from vellum import jobs, schemas
from vellum.operators import erasure, items, segments
from vellum.sources.tables import Tables
from vellum.streaming.raw_feeds import RAW_SCHEMA

NOON = datetime(2025, 11, 2, 12)


def facts(spark, rows):
    """Lines of (order, customer, item, quantity, cost, date)."""
    return spark.createDataFrame([(order, customer, item, 1.0, qty, cost, when, None)
                                  for order, customer, item, qty, cost, when in rows], schemas.ORDER_FACTS)


@pytest.mark.parametrize("customers", [0, 1, 3, 7, 200])
def test_scores_are_fifths_of_all_customers(spark, customers):
    draw, rows = random.Random(customers), []
    for customer in range(customers):
        for _ in range(1 if customer % 3 else draw.randint(1, 6)):  # most customers tie at one order
            rows.append((draw.choice([None, *range(500)]), customer, "x", 1, draw.choice([None, -2.0, 0.1, 7.25]),
                         draw.choice([None, NOON, NOON + timedelta(days=draw.randint(0, 9))])))
    totals = defaultdict(list)
    for row in rows:
        totals[row[1]].append(row)
    values = {customer: (max((r[5] for r in lines if r[5]), default=None), len({r[0] for r in lines} - {None}),
                         round(sum(r[4] for r in lines if r[4] is not None), 2) if any(r[4] is not None for r in lines) else None)
              for customer, lines in totals.items()}
    low = lambda value: (value is not None, value)
    expected = {customer: (*own, *(1 + 5 * sum(low(other[i]) < low(own[i]) for other in values.values()) // len(values)
                                   for i in range(3))) for customer, own in values.items()}
    table = facts(spark, rows + [(1, None, "x", 1, 5.0, NOON)] * 20).repartition(3)
    assert {row.customer_id: tuple(row)[1:] for row in segments.customer_segments(table).collect()} == expected


def test_items_gather_all_spellings_of_their_name(spark):
    typed = (["Café  Set"] * 3 + ["café set ", unicodedata.normalize("NFD", "CAFÉ SET")] * 2 + ["Cafe set", "Pen!", "pen", "PEN"]
             + ["\tİnk\n", unicodedata.normalize("NFC", "i̇nk"), None, "a b", "a b"])
    rows = [(i // 2 if i % 5 else None, 1, name, None if i % 4 == 0 else i, 1.0, NOON + timedelta(i)) for i, name in enumerate(typed)]
    table = facts(spark, rows)
    names = items.item_names(table)
    named = items.with_item_names(table, names)
    found = {row.item_name: row for row in items.item_dimension(named, names).collect()}
    assert set(found) == {"Café  Set", "Cafe set", "Pen!", "PEN", "\tİnk\n", "a b", "a b"}
    mine = [row for row in rows if row[2] and items.same_item(row[2]) == "café set"]
    got = found["Café  Set"]
    assert (got.spellings, got.lines, got.orders) == (3, 7, len({row[0] for row in mine} - {None}))
    assert (got.units, got.first_sold, got.last_sold) == (sum(r[3] or 0 for r in mine), mine[0][5], mine[-1][5])
    assert named.count() == len(rows) and named.where("item_name is null").count() == 1
    again = items.item_dimension(named, items.item_names(named)).drop("spellings")
    assert again.exceptAll(items.item_dimension(named, names).drop("spellings")).count() == 0


def test_forecast_beats_last_week_and_ignores_later_sales(spark, medium):
    start, sales = jobs.FORECAST_START, Tables(spark, medium).order_facts
    found = {(row.item_name, row.sales_date): row for row in jobs.forecast_item_demand(spark, medium).collect()}
    sold = Counter()
    for row in sales.where("item_name is not null and order_date is not null and qty is not null").collect():
        sold[row.item_name, row.order_date.date()] += row.qty
    known = {name for name, day in sold if day < start}
    assert set(found) == {(name, start + timedelta(days=day)) for name in known for day in range(28)}
    error = plain = 0
    for (name, day), row in found.items():
        assert row.units_sold == sold[name, day] and row.units_forecast >= 0
        error += abs(row.units_forecast - row.units_sold)
        plain += abs(sold[name, start - timedelta(days=7) + timedelta(days=(day - start).days % 7)] - row.units_sold)
    assert error <= 0.9 * plain
    earlier = items.demand_forecast(sales.where(sales.order_date < str(start)), start, 28)
    assert {(row.item_name, row.sales_date): row.units_forecast for row in earlier.collect()} == pytest.approx(
        {key: row.units_forecast for key, row in found.items()})


def test_forecast_of_refunds_and_old_items_is_not_negative(spark):
    rows = [(1, 1, "old", 5, 1.0, datetime(2020, 1, 1)), (2, 1, "back", -3, 1.0, NOON), (3, 1, "new", 2, 1.0, NOON + timedelta(2))]
    found = items.demand_forecast(facts(spark, rows), date(2025, 11, 3), 2).collect()
    assert sorted((row.item_name, row.units_forecast) for row in found) == [("back", 0.0)] * 2 + [("old", 0.0)] * 2
    assert items.demand_forecast(facts(spark, []), date(2025, 11, 3), 2).count() == 0


def test_erased_customers_leave_only_anonymous_sales(spark):
    order = '{"order_id": 5, "customer_id": "77", "items": [{"item_name": "é", "price": 2.50, "qty": 1}], "phone": "555"}'
    raw = lambda *texts: spark.createDataFrame([(1, "f", line, text, None) for line, text in enumerate(texts)], RAW_SCHEMA)
    person = lambda number: (number, "Ann", "a@x", "Oslo", "NO", True, NOON, None)
    tables = dict(zip(erasure.TABLES, (
        raw('{"customer_id": 77, "name": "Ann"}', '{"customer_id": 8, "name": "Bo"}', "[77]"), raw(order, '{"customer_id": 8, "tip": 1}'),
        spark.createDataFrame([person(77), person(77), person(8), person(None)], schemas.CUSTOMER_VERSIONS),
        facts(spark, [(5, 77, "é", 1, 2.5, NOON), (6, 8, "é", 1, 2.5, NOON), (7, None, "é", 1, 2.5, NOON)]),
        spark.createDataFrame([(77, "Ann", 2.5, 1, NOON, NOON)], schemas.CUSTOMER_SUMMARY))))
    requests = spark.createDataFrame([(77,), (99,), (None,)], "customer_id long")
    cleaned, found = erasure.erase(tables, requests)
    assert sorted(map(tuple, found.collect())) == [(77, "customer_summary", 1), (77, "customers_raw", 1), (77, "dim_customers", 2),
                                                  (77, "fact_orders", 1), (77, "orders_raw", 1)]
    assert [row.raw_data for row in cleaned["customers_raw"].collect()] == ['{"customer_id": 8, "name": "Bo"}', "[77]"]
    orders = {row.line_no: row.raw_data for row in cleaned["orders_raw"].collect()}
    assert orders[1] == '{"customer_id": 8, "tip": 1}'
    assert json.loads(orders[0]) == {"order_id": 5, "customer_id": None, "items": [{"item_name": "é", "price": 2.5, "qty": 1}]}
    assert sorted(str(row.customer_id) for row in cleaned["dim_customers"].collect()) == ["8", "None"]
    assert Counter(row.customer_id for row in cleaned["fact_orders"].collect()) == {None: 2, 8: 1}
    assert erasure.erase(cleaned, requests)[1].count() == 0
