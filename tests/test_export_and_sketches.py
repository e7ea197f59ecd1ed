"""Document export round-trips through the parser; sketches stay within bounds."""

import json

import duckdb
from pyspark.sql import functions as F

from vellum import jobs
from vellum.operators import export, sketches
from vellum.operators.parse import parse_order_lines
from vellum.sources.tables import Tables


def test_order_documents_round_trip(spark, small):
    facts = Tables(spark, small).order_facts
    docs = export.order_documents(facts).withColumn("doc", F.parse_json("doc")) \
        .withColumn("file_id", F.lit(0)).withColumn("line_no", F.col("order_id"))
    lines = parse_order_lines(docs, ["line_no"]).select("order_id", "item_name", "price", "qty")
    original = facts.where("order_id is not null").select("order_id", "item_name", "price",
                                                          "qty")
    assert sorted(map(tuple, lines.collect()), key=str) == \
        sorted(map(tuple, original.collect()), key=str)


def test_customer_documents_take_latest_current_row(spark, small):
    docs = {r.customer_id: json.loads(r.doc) for r in jobs.export_customer_documents(
        spark, small).collect()}
    current = duckdb.sql(f"""select customer_id, count(*) from '{small}/customer_versions.parquet'
        where is_current and customer_id is not null group by 1""").fetchall()
    assert set(docs) == {c for c, _ in current}
    for doc in docs.values():
        assert set(doc) == {"customer_id", "name", "email", "location", "updated_at"}
        assert set(doc["location"]) == {"city", "country"}


def test_sketch_estimates_within_bounds(spark, medium):
    facts = Tables(spark, medium).order_facts
    exact = {r[0]: r[1] for r in facts.groupBy(F.to_date("order_date")).agg(
        F.count_distinct("order_id")).collect()}
    for r in sketches.approx_daily_distinct_orders(facts).collect():
        truth = exact[r.sales_date]
        if truth < 100:
            assert r.approx_orders == truth
        else:
            assert abs(r.approx_orders - truth) <= 0.05 * truth


def _fmt(ts):
    return None if ts is None else ts.strftime("%Y-%m-%d %H:%M:%S")


def _nulls_first(value):
    return (value is not None, value if value is not None else 0)


def test_order_documents_match_python(spark, medium):
    lines = duckdb.sql(f"""select order_id, customer_id, order_date, item_name, price, qty
                          from '{medium}/order_facts.parquet'
                          where order_id is not null""").fetchall()
    expected: dict[int, dict] = {}
    for order_id, customer_id, order_date, name, price, qty in lines:
        doc = expected.setdefault(order_id, {"order_id": order_id, "customer_id": None,
                                             "order_date": None, "items": []})
        if customer_id is not None and (doc["customer_id"] is None
                                        or customer_id < doc["customer_id"]):
            doc["customer_id"] = customer_id
        if order_date is not None and (doc["order_date"] is None
                                       or _fmt(order_date) < doc["order_date"]):
            doc["order_date"] = _fmt(order_date)
        doc["items"].append({"item_name": name, "price": price, "qty": qty})
    for doc in expected.values():
        doc["items"].sort(key=lambda i: (_nulls_first(i["item_name"]),
                                         _nulls_first(i["price"]), _nulls_first(i["qty"])))
    got = {r.order_id: json.loads(r.doc) for r in jobs.export_order_documents(
        spark, medium).collect()}
    assert got == expected


def test_customer_documents_match_python(spark, medium):
    rows = duckdb.sql(f"""select customer_id, name, email, city, country, start_date, end_date
                         from '{medium}/customer_versions.parquet'
                         where is_current and customer_id is not null""").fetchall()
    best: dict[int, tuple] = {}
    for row in rows:
        cid, name, email, city, country, start, _ = row
        key = (-start.timestamp(), _nulls_first(name), _nulls_first(email), _nulls_first(city))
        if cid not in best or key < best[cid][0]:
            best[cid] = (key, row)
    expected = {cid: {"customer_id": cid, "name": r[1], "email": r[2],
                      "location": {"city": r[3], "country": r[4]}, "updated_at": _fmt(r[5])}
                for cid, (_, r) in best.items()}
    got = {r.customer_id: json.loads(r.doc) for r in jobs.export_customer_documents(
        spark, medium).collect()}
    assert got == expected
