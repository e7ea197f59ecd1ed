"""Nights that touch only some partitions against recomputing everything. All documents are made up."""

import random
from datetime import datetime, timedelta

import pytest

from vellum import schemas
from vellum.functions.time import ts_literal
from vellum.operators import marts, merge, quality, scd2
from vellum.plans.incremental import IncrementalWarehouse
from vellum.plans.nightly import WarehouseState
from vellum.sources.partitioned import PartitionedTable

CUSTOMERS = "customer_id bigint, name string, email string, city string, country string"
ORDERS = ("order_id bigint, customer_id bigint, item_name string, price double, qty bigint, total_item_cost double,"
          " order_date timestamp_ntz")
NIGHTS = [f"2026-01-0{day} 06:00:00" for day in (1, 2, 3)]


def night(spark, number, orders):
    """A batch with repeats, NULL ids and dates, late lines of old orders and refunds."""
    draw = random.Random(number)
    people = [(draw.choice([None, *range(30)]), draw.choice("AB"), "e", draw.choice(["Oslo", "Rome"]), None) for _ in range(12)]
    lines = []
    for _ in range(150):
        order = draw.choice([None, draw.randint(*orders), draw.randint(*orders), draw.randint(0, 60)])
        cost = draw.choice([None, 0.1, 0.2, 12.34, -3.3])
        date = draw.choice([None, datetime(2025, 12, 1) + timedelta(hours=draw.randint(0, 200))])
        lines.append((order, draw.choice([None, *range(40)]), draw.choice(["pen", "ink", None]), 1.0, draw.choice([None, 2]), cost, date))
    return spark.createDataFrame(people, CUSTOMERS), spark.createDataFrame(lines, ORDERS)


def recomputed(spark, dimension, facts, people, lines, batch_ts):
    """Both tables after a night that rewrites them whole."""
    new = scd2.apply_literal(dimension, people, ts_literal(batch_ts)), merge.insert_only(facts, lines, ts_literal(batch_ts))
    return [spark.createDataFrame(table.collect(), table.schema) for table in new]


def same(a, b):
    b = b.select(a.columns)
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_nights_equal_a_full_recompute(spark, tmp_path):
    warehouse = IncrementalWarehouse(spark, str(tmp_path), customer_parts=8, orders_per_part=100)
    dimension, facts = schemas.empty(spark, schemas.CUSTOMER_VERSIONS), schemas.empty(spark, schemas.ORDER_FACTS)
    people, lines = night(spark, 0, (0, 500))
    dimension, facts = recomputed(spark, dimension, facts, people, lines, "2025-12-31 06:00:00")
    warehouse.start_from(WarehouseState(None, dimension, facts, None, None))
    for number, batch_ts in enumerate(NIGHTS, 1):
        people, lines = night(spark, number, (500 * number, 500 * number + 200))
        dimension, facts = recomputed(spark, dimension, facts, people, lines, batch_ts)
        warehouse.run(people, lines, batch_ts)
        if number == 2:
            warehouse.run(people, lines, batch_ts)  # a repeated night changes nothing
        assert same(warehouse.dimension.read(), dimension) and same(warehouse.facts.read(), facts)
        assert same(warehouse.daily_sales(), marts.daily_sales(facts))
        assert same(warehouse.customer_summary(), marts.customer_summary(facts, dimension))
        assert same(warehouse.check_report(), quality.check_report(dimension, facts))


def test_a_night_reads_and_writes_only_what_its_batch_touches(spark, tmp_path):
    warehouse = IncrementalWarehouse(spark, str(tmp_path), customer_parts=8, orders_per_part=100)
    people, lines = night(spark, 0, (0, 900))
    warehouse.run(people, lines, NIGHTS[0])
    before = {path for path in warehouse.dimension.read().inputFiles()}
    one = spark.createDataFrame([(3, "New", "e", "Bern", "CH")], CUSTOMERS)
    order = spark.createDataFrame([(250, 3, "cap", 1.0, 1, 1.0, None)], ORDERS)
    warehouse.run(one, order, NIGHTS[1])
    after = {path for path in warehouse.dimension.read().inputFiles()}
    assert len({path.split("part=")[1].split("/")[0] for path in before ^ after}) == 1 and before & after
    opened = warehouse.facts.read(warehouse.facts.parts_of(order)).inputFiles()
    assert opened and all("/part=2/" in path for path in opened)


def test_a_stopped_write_leaves_the_old_version_and_can_be_repeated(spark, tmp_path, monkeypatch):
    table = PartitionedTable(spark, str(tmp_path), schemas.table_schema("a bigint"), marts.F.col("a") % 2)
    rows = lambda *values: spark.createDataFrame([(value,) for value in values], "a bigint")
    read = lambda **options: sorted(row.a for row in table.read(**options).collect())
    table.write(rows(1, 2, 3), "1", largest=marts.F.max("a"))
    with monkeypatch.context() as patch:
        patch.setattr(table, "_index", lambda before: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.write(rows(5), "2", replaced=[1])
    assert read() == [1, 2, 3]
    table.write(rows(7), "2", replaced=[1])
    table.write(rows(), "3", replaced=[0], largest=marts.F.max("a"))
    assert read() == [7] and read(before="2") == [1, 2, 3] and read(parts=[0], before="2") == [2]
    assert table.counts()["1"] == {"rows": 3, "largest": 3} and table.counts()["3"]["rows"] == 0
