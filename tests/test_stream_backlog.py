"""Deliveries that piled up in one micro-batch count as if each had come alone."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_match
from vellum import schemas
from vellum.operators import marts, quality
from vellum.plans.nightly import WarehouseState
from vellum.session import new_run_dir
from vellum.streaming.warehouse import LANDED_SCHEMA, StreamingWarehouse


def rows(df):
    return [tuple(r) for r in df.collect()]


def warehouse(spark, base=None):
    empty = lambda schema: schemas.empty(spark, schema)
    return StreamingWarehouse(spark, new_run_dir(spark, "test-backlog"), WarehouseState(
        empty(schemas.LOAD_HISTORY), empty(schemas.CUSTOMER_VERSIONS), empty(schemas.ORDER_FACTS),
        empty(schemas.DAILY_SALES), base if base is not None else empty(schemas.CUSTOMER_SUMMARY)))


def landed(spark, day, bodies):
    return spark.createDataFrame(
        [(day * 10 + i, f"landing/{name}.json", 1, None, date(2025, 12, day), 1, body)
         for i, (name, body) in enumerate(bodies)], LANDED_SCHEMA)


def test_two_deliveries_at_once_equal_two_batches(spark):
    # Made-up deliveries; the customer moves and the order is sent again.
    order = ('{"order_id": 1, "customer_id": 5, "order_date": "2025-12-01 08:00:00",'
             ' "items": [{"item_name": "pen", "price": %s, "qty": 1}]}')
    customer = '{"customer_id": 5, "name": "Ann", "email": "a@example.com", "location": {"city": "%s"}}'
    first = landed(spark, 1, [("customers_1", customer % "Rome"), ("orders_1", order % 2), ("orders_2", "{broken")])
    second = landed(spark, 2, [("customers_2", customer % "Oslo"), ("orders_3", order % 9), ("orders_4", "")])
    apart, together = warehouse(spark), warehouse(spark)
    apart.apply(first, 0)
    apart.apply(second, 1)
    for _ in range(2):  # applied again, as after a failure
        together.apply(second.unionByName(first), 0)
    for table in ("dimension", "facts", "daily_sales", "customer_summary", "checks", "bronze"):
        assert rows_match(rows(getattr(together, table)()), rows(getattr(apart, table)())) is None, table
    assert together.dimension().where("is_current").count() == 1
    reports = [tuple(r)[1:4] for r in together.batch_reports().orderBy("batch_ts").collect()]
    assert reports == [tuple(r)[1:4] for r in apart.batch_reports().orderBy("batch_ts").collect()]


def test_lines_without_delivery_date_are_refused(spark):
    batch = landed(spark, 1, [("orders_1", "{}")]).withColumn("delivery_date", F.lit(None).cast("date"))
    with pytest.raises(ValueError, match="delivery date"):
        warehouse(spark).apply(batch, 0)


def test_every_unmerged_customer_is_recorded(spark):
    # Made-up customers, each current under two names.
    base = spark.createDataFrame([(i, "Ann", 1.0, 1, None, None) for i in range(15)], schemas.CUSTOMER_SUMMARY)
    bodies = [(f"customers_{i}_{name}", f'{{"customer_id": {i}, "name": "{name}"}}') for i in range(15) for name in ("A", "B")]
    bodies += [(f"orders_{i}", f'{{"order_id": {i}, "customer_id": {i}, "order_date": "2025-12-01 08:00:00",'
                               ' "items": [{"item_name": "pen", "price": 1, "qty": 1}]}') for i in range(15)]
    kept = warehouse(spark, base)
    kept.apply(landed(spark, 1, bodies), 0)
    assert sorted(r[0] for r in kept.unmerged_customers().collect()) == list(range(15))


def test_totals_kept_as_changes_equal_a_recount(spark):
    # Made-up deliveries: orders come back with more lines, on another day, without a date or a customer.
    order = '{"order_id": %s, "customer_id": %s, "order_date": %s, "items": [{"item_name": "%s", "price": %s, "qty": 1}]}'
    first, second = '"2025-12-01 08:00:00"', '"2025-12-02 08:00:00"'
    days = [[order % (1, 5, first, "pen", 2), order % (2, "null", first, "pen", 1), order % ("null", 6, "null", "cup", 3)],
            [order % (1, 5, first, "cap", 4), order % (1, 5, second, "pad", 5), order % (3, 6, "null", "pen", 0.1)],
            [order % (4, 6, second, "pen", 7)],
            [order % (4, 6, second, "cup", 0.2), order % (1, 5, second, "pen", 9), order % (3, 6, "null", "cap", 1)]]
    kept = warehouse(spark)
    everything = kept.outputs
    for number, orders in enumerate(days):
        people = [(f"customers_{i}", f'{{"customer_id": {i}, "name": "N{i}"}}') for i in (5, 6) if number == 0]
        kept.outputs = everything - {"daily_sales", "customer_summary"} if number == 2 else everything
        kept.apply(landed(spark, number + 1, people + [(f"orders_{i}", text) for i, text in enumerate(orders)]), number)
        if number != 2:
            sales = kept.daily_sales().where("sales_date is not null")
            assert rows_match(rows(sales), rows(marts.daily_sales(kept.facts()).where("sales_date is not null"))) is None
            undated = marts.daily_sales(kept.facts()).where("sales_date is null")
            assert undated.exceptAll(kept.daily_sales()).count() == 0
            assert rows_match(rows(kept.customer_summary()), rows(marts.customer_summary(kept.facts(), kept.dimension()))) is None
    for table in ("day_changes", "customer_changes"):  # all facts are counted at first and after a gap only
        assert kept._batches(f"{table}_start") == [0, 30000] and kept._batches(table) == [10000]


def test_a_delivery_in_one_file_is_parsed_by_several_tasks(spark):
    # Made-up customers, all in one partition, as a single landed file is read.
    people = landed(spark, 1, [(f"customers_{i}", f'{{"customer_id": {i}}}') for i in range(3000)]).coalesce(1)
    kept = warehouse(spark)
    kept.apply(people, 0)
    assert kept.bronze().count() == 3000 and len(kept.bronze().inputFiles()) > 1


def test_checks_kept_by_batch_equal_a_recount(spark):
    # Made-up customers: sent twice, mended by a move, without an id, and one that no later batch mentions.
    person = lambda i, city: f'{{"customer_id": {i}, "location": {{"city": "{city}"}}}}'
    order = ('{"order_id": %s, "customer_id": 1, "order_date": "2025-12-01 08:00:00",'
             ' "items": [{"item_name": "pen", "price": -1, "qty": 1}]}')
    days = [[person(1, "Rome"), person(1, "Rome"), person(2, "Rome"), person(2, "Rome"), person("null", "Rome")],
            [person(1, "Oslo"), person("null", "Oslo"), person(3, "Oslo")],
            [person(3, "Oslo"), person("null", "Oslo")],
            [person(3, "Rome"), person(4, "Rome")],
            [person(4, "Rome")]]
    kept = warehouse(spark)
    everything = kept.outputs
    for number, people in enumerate(days):
        kept.outputs = everything - {"checks"} if number == 3 else everything
        kept.apply(landed(spark, number + 1, [(f"customers_{i}", text) for i, text in enumerate(people)]
                          + [("orders_1", order % number)]), number)
        if number != 3:
            assert rows_match(rows(kept.checks()), rows(quality.check_report(kept.dimension(), kept.facts()))) is None
