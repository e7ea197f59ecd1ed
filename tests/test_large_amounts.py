"""Prices and totals beyond 64-bit limits, and strings that only look like values."""

from pyspark.sql import functions as F

from tests.test_merge import FACTS_SCHEMA, lines
from vellum.functions import convert as cv
from vellum.operators import marts


def test_large_prices_keep_their_value(spark):
    # Made-up orders with extreme prices.
    got = lines(spark, ['{"order_id": 1, "items": [{"item_name": "a", "price": 12345678901234567, "qty": 2},'
                        ' {"item_name": "b", "price": "2e22", "qty": 1}, {"item_name": "c", "price": -1.005, "qty": 1}]}'])
    assert [(r.price, r.total_item_cost) for r in got.orderBy("item_index").collect()] == [
        (12345678901234567.0, 24691357802469134.0), (2e22, 2e22), (-1.01, -1.01)]


def test_totals_pass_the_64_bit_limit(spark):
    facts = spark.createDataFrame([(i, 1, "x", 5e12, 1, 5e12, None, None) for i in range(4)], FACTS_SCHEMA).withColumn(
        "order_date", F.lit("2024-05-01 10:00:00").cast("timestamp_ntz"))
    dimension = spark.createDataFrame([(1, "Ann", "a@x", "Rome", "IT", True)], "customer_id bigint, name string,"
                                      " email string, city string, country string, is_current boolean").withColumns(
        {"start_date": F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"), "end_date": F.lit(None).cast("timestamp_ntz")})
    assert marts.daily_sales(facts).first().total_revenue == 2e13
    assert marts.customer_summary(facts, dimension).first().total_spent == 2e13
    assert marts.daily_sales_by_city(facts, dimension).first().total_revenue == 2e13
    assert marts.sales_by_city_as_of_order(facts, dimension).first().total_revenue == 2e13


def test_trailing_line_breaks_do_not_convert(spark):
    # Made-up document whose strings end in a line break.
    doc = spark.createDataFrame([(r'{"id": "123\n", "at": "2024-01-01 10:00:00\n", "price": "5\n"}',)], "doc string").select(
        F.parse_json("doc").alias("doc"))
    row = cv.with_fields(doc, F.col("doc"), {"id": "$.id", "at": "$.at", "price": "$.price"}).select(
        cv.to_bigint(cv.Field.named("id")), cv.to_timestamp(cv.Field.named("at")), cv.to_money(cv.Field.named("price")))
    assert tuple(row.first()) == (None, None, None)


def test_one_customer_with_most_orders_is_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key, None) for key in settings}
    facts = spark.range(40_000).select(
        F.col("id").alias("order_id"), F.when(F.col("id") % 10 < 8, 77).otherwise(F.col("id") % 500).alias("customer_id"),
        F.lit(1.0).alias("total_item_cost"),
        F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id")).cast("timestamp_ntz").alias("order_date")).repartition(8)
    dimension = spark.range(500).select(
        F.col("id").alias("customer_id"), F.concat(F.lit("city"), F.col("id") % 7).alias("city"),
        F.lit("2020-01-01 00:00:00").cast("timestamp_ntz").alias("start_date"),
        F.lit(None).cast("timestamp_ntz").alias("end_date"))
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        result = marts.sales_by_city_as_of_order(facts, dimension)
        got = {r.city: (r.total_orders, r.total_revenue) for r in result.collect()}
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in plan, plan
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    expected = {}
    for i in range(40_000):
        city = f"city{(77 if i % 10 < 8 else i % 500) % 7}"
        expected[city] = expected.get(city, 0) + 1
    assert got == {city: (n, float(n)) for city, n in expected.items()}
