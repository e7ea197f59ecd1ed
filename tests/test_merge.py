"""Insert-only fact merge, upserts and the daily rollup on a small scenario."""

import pytest
from pyspark.sql import functions as F

from vellum.functions.time import ts_literal
from vellum.operators import marts, merge
from vellum.operators.parse import parse_order_lines

# Made-up order documents of two batches.
BATCH_1 = [
    '{"order_id": 10, "customer_id": 1, "order_date": "2024-01-01 10:00:00", "items": ['
    '{"item_name": "pen", "price": 2.50, "qty": 2}, {"item_name": "pen", "price": 2.50, "qty": 1},'
    ' {"item_name": "ink", "price": 1.005, "qty": 1}]}',
    '{"order_id": 11, "customer_id": 3, "order_date": "2024-01-01 23:59:59", "items": ['
    '{"item_name": "pad", "price": 4, "qty": 1}]}',
    '{"order_id": 12, "customer_id": 2, "order_date": "2024-01-01 12:00:00", "items": []}',
]
BATCH_2 = [
    '{"order_id": 10, "customer_id": 1, "order_date": "2024-01-01 10:00:00", "items": ['
    '{"item_name": "pen", "price": 9.99, "qty": 5}, {"item_name": "cap", "price": 3, "qty": 1}]}',
    '{"order_id": 14, "customer_id": 99, "order_date": "2024-01-02 00:00:00", "items": ['
    '{"item_name": "pad", "price": 4, "qty": 2}]}',
    '{"order_id": 15, "customer_id": 7, "order_date": "2024-01-02 09:00:00", "items": ['
    '{"item_name": "refund", "price": -1, "qty": 1}]}',
]
FACTS_SCHEMA = ("order_id bigint, customer_id bigint, item_name string, price double, qty bigint,"
                " total_item_cost double, order_date timestamp_ntz, loaded_at timestamp_ntz")


def lines(spark, docs):
    df = spark.createDataFrame([(1, i, d) for i, d in enumerate(docs)],
                               "file_id bigint, line_no bigint, raw_data string")
    return parse_order_lines(df.withColumn("doc", F.parse_json("raw_data")),
                             ["file_id", "line_no"])


def test_insert_only_keeps_first_arrival_and_batch_repeats(spark):
    facts = spark.createDataFrame([], FACTS_SCHEMA)
    facts = merge.insert_only(facts, lines(spark, BATCH_1), ts_literal("2024-01-01 06:00:00"))
    assert facts.count() == 4
    daily = {r.sales_date.isoformat(): (r.total_orders, r.total_revenue)
             for r in marts.daily_sales(facts).collect()}
    assert daily == {"2024-01-01": (2, 12.51)}
    facts = merge.insert_only(facts, lines(spark, BATCH_2), ts_literal("2024-01-02 06:00:00"))
    assert facts.count() == 7
    assert facts.where("item_name = 'pen'").count() == 2  # the correction is ignored
    daily = {r.sales_date.isoformat(): (r.total_orders, r.total_revenue)
             for r in marts.daily_sales(facts).collect()}
    assert daily == {"2024-01-01": (2, 15.51), "2024-01-02": (2, 7.0)}
    again = merge.insert_only(facts, lines(spark, BATCH_2), ts_literal("2024-01-03 06:00:00"))
    assert again.count() == 7  # a replay adds nothing


def test_null_keys_always_insert(spark):
    facts = spark.createDataFrame([(None, 1, "x", 1.0, 1, 1.0, None, None)], FACTS_SCHEMA)
    batch = spark.createDataFrame([(None, 1, "x", 1.0, 1, 1.0, None)],
                                  "order_id bigint, customer_id bigint, item_name string,"
                                  " price double, qty bigint, total_item_cost double,"
                                  " order_date timestamp_ntz")
    assert merge.new_order_lines(batch, facts).count() == 1


def test_upsert_overwrites_with_null_and_keeps_unmatched(spark):
    target = spark.createDataFrame([(1, 10.0), (1, 11.0), (2, 20.0), (None, 5.0)],
                                   "k bigint, v double")
    source = spark.createDataFrame([(1, None), (3, 30.0), (None, 7.0)], "k bigint, v double")
    got = sorted(map(tuple, merge.upsert(target, source, ["k"]).collect()), key=str)
    assert got == sorted([(1, None), (1, None), (2, 20.0), (None, 5.0), (3, 30.0),
                          (None, 7.0)], key=str)


def test_checked_upsert_refuses_ambiguous_source(spark):
    target = spark.createDataFrame([(1, "a")], "customer_id bigint, name string")
    source = spark.createDataFrame([(1, "a"), (1, "b")], "customer_id bigint, name string")
    with pytest.raises(merge.MergeConflictError, match="1"):
        merge.checked_upsert(target, source, "customer_id")


def test_customer_summary_counts_duplicate_current_rows(spark):
    facts = spark.createDataFrame([(1, 5, "a", 2.0, 1, 2.0, None, None),
                                   (2, 5, "b", 3.0, 2, 6.0, None, None),
                                   (3, 9, "c", 1.0, 1, 1.0, None, None)], FACTS_SCHEMA)
    dim = spark.createDataFrame(
        [(5, "Ann", True), (5, "Ann", True), (9, "Bo", True), (9, "Bob", True), (9, "Old", False)],
        "customer_id bigint, name string, is_current boolean")
    got = {(r.customer_id, r.name): (r.total_spent, r.total_items_bought)
           for r in marts.customer_summary(facts, dim).collect()}
    assert got == {(5, "Ann"): (16.0, 6), (9, "Bo"): (1.0, 1), (9, "Bob"): (1.0, 1)}


def test_upsert_skipping_conflicts_merges_the_rest(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "customer_id bigint, name string")
    source = spark.createDataFrame([(1, "x"), (1, "y"), (2, "c"), (3, "d")],
                                   "customer_id bigint, name string")
    merged, conflicts = merge.upsert_skipping_conflicts(target, source, "customer_id")
    assert sorted(map(tuple, merged.collect())) == [(1, "a"), (2, "c"), (3, "d")]
    assert [r[0] for r in conflicts.collect()] == [1]


def test_ignored_corrections(spark):
    facts = spark.createDataFrame(
        [(10, 1, "pen", 2.5, 2, 5.0, None, None), (10, 1, "pen", 2.5, 1, 2.5, None, None),
         (11, None, "pad", 4.0, 1, 4.0, None, None)], FACTS_SCHEMA)
    batch = spark.createDataFrame(
        [(1, 0, 0, 10, 1, "pen", 2.5, 1, 2.5, None),      # equals the second fact line
         (1, 0, 1, 10, 1, "pen", 9.99, 5, 49.95, None),   # a correction
         (1, 1, 0, 11, None, "pad", 4.004, 1, 4.0, None),  # equal at two decimals
         (1, 2, 0, 12, 1, "cap", 3.0, 1, 3.0, None)],     # new, not a correction
        "file_id bigint, line_no bigint, item_index bigint, order_id bigint,"
        " customer_id bigint, item_name string, price double, qty bigint,"
        " total_item_cost double, order_date timestamp_ntz")
    got = [(r.line_no, r.item_index, r.fact_lines)
           for r in merge.ignored_corrections(batch, facts).collect()]
    assert got == [(0, 1, 2)]


def test_null_safe_upsert_updates_the_null_key(spark):
    target = spark.createDataFrame([(None, 5.0), (1, 10.0)], "k bigint, v double")
    source = spark.createDataFrame([(None, 7.0)], "k bigint, v double")
    got = sorted(map(tuple, merge.upsert(target, source, ["k"], null_safe=True).collect()),
                 key=str)
    assert got == sorted([(None, 7.0), (1, 10.0)], key=str)
