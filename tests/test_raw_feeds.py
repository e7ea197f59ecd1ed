"""Two consumers of made-up raw rows: separate progress, failures that lose nothing, late starts."""

from dataclasses import replace

import pytest

from vellum import schemas
from vellum.streaming.raw_feeds import RAW_SCHEMA, customer_consumer, order_consumer


def deliver(spark, folder, number, *documents):
    rows = [(number, f"{number}.json", line, text, None) for line, text in enumerate(documents)]
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(f"{folder}/delivery={number}")


def customer(city):
    return '{"customer_id": 1, "name": "Ann", "email": "a@x", "location": {"city": "%s"}}' % city


def cities(consumer):
    return sorted((row.city, row.is_current, str(row.start_date)[:10]) for row in consumer.table().collect())


def test_a_failed_run_uses_no_row_and_the_next_takes_all(spark, tmp_path):
    feed = f"{tmp_path}/customers_raw"
    people = customer_consumer(spark, feed, f"{tmp_path}/dimension", schemas.empty(spark, schemas.CUSTOMER_VERSIONS))
    deliver(spark, feed, 1, customer("Oslo"), "[1]")
    assert people.advance("2026-01-01 06:00:00") and not people.advance("2026-01-02 06:00:00")
    first = [("Oslo", True, "2026-01-01")]
    assert cities(people) == first

    down = replace(people, merged=lambda *_: 1 / 0)
    for day, city in ((3, "Rome"), (4, "Pisa")):
        deliver(spark, feed, day, customer(city))
        with pytest.raises(ZeroDivisionError):
            down.advance(f"2026-01-0{day} 06:00:00")
        assert cities(people) == first
    assert people.advance("2026-01-05 06:00:00")
    assert cities(people) == [("Oslo", False, "2026-01-01"), ("Pisa", True, "2026-01-05"), ("Rome", True, "2026-01-05")]

    newcomer = customer_consumer(spark, feed, f"{tmp_path}/other", schemas.empty(spark, schemas.CUSTOMER_VERSIONS))
    assert newcomer.advance("2026-01-06 06:00:00")
    assert cities(newcomer) == [(city, True, "2026-01-06") for city in ("Oslo", "Pisa", "Rome")]


def test_orders_are_added_once(spark, tmp_path):
    feed, order = f"{tmp_path}/orders_raw", '{"order_id": %d, "items": [{"item_name": "pen", "price": 2, "qty": %d}]}'
    orders = order_consumer(spark, feed, f"{tmp_path}/facts", schemas.empty(spark, schemas.ORDER_FACTS))
    for day, documents in ((1, [order % (1, 1)]), (2, [order % (1, 9), order % (2, 3)])):
        deliver(spark, feed, day, *documents)
        assert orders.advance(f"2026-01-0{day} 06:00:00")
    assert sorted((row.order_id, row.qty, row.loaded_at.day) for row in orders.table().collect()) == [(1, 1, 1), (2, 3, 2)]
