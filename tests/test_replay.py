"""Replaying deliveries in one pass equals applying them one at a time."""

import duckdb

from tests.compare import rows_match
from vellum import jobs
from vellum.operators import scd2
from vellum.plans import deliveries
from vellum.sources.tables import Tables


def test_fact_and_daily_replay_matches_loop(spark, small):
    t = Tables(spark, small)
    lines = deliveries.delivered_order_lines(t.stage_files, t.stage_lines, jobs.FIRST_DELIVERY)
    con = duckdb.connect()
    con.register("lines", lines.toPandas())
    con.execute(f"create table facts as select * from '{small}/order_facts.parquet'")

    def daily():
        return {r[0]: (r[1], r[2]) for r in con.sql(
            "select cast(order_date as date), count(distinct order_id), sum(total_item_cost)"
            " from facts group by 1").fetchall()}

    before, expected = daily(), []
    for (day,) in con.sql("select distinct delivery_date from lines order by 1").fetchall():
        con.execute(f"""insert into facts
            select order_id, customer_id, item_name, price, qty, total_item_cost, order_date,
                   batch_ts
            from lines l where delivery_date = DATE '{day}' and not exists (
                select 1 from facts f where f.order_id = l.order_id
                                        and f.item_name = l.item_name)""")
        after = daily()
        for key, (orders, revenue) in after.items():
            old = before.get(key)
            if (old is None or old[0] != orders or (old[1] is None) != (revenue is None)
                    or (revenue is not None and abs(old[1] - revenue) > 1e-6)):
                expected.append((day, key, orders, revenue))
        before = after
    changes = [tuple(r) for r in jobs.daily_sales_changes_by_delivery(spark, small).collect()]
    assert rows_match(changes, expected) is None
    facts = deliveries.facts_after_deliveries(t.order_facts, lines)
    assert rows_match([tuple(r) for r in facts.collect()],
                      con.sql("select * from facts").fetchall()) is None


def test_rebuild_has_one_current_row_per_customer_and_no_gaps(spark, small):
    dim = jobs.rebuild_dimension_from_deliveries(spark, small).where("customer_id is not null")
    current = dim.where("is_current").groupBy("customer_id").count()
    assert current.where("count != 1").count() == 0
    assert current.count() == dim.select("customer_id").distinct().count()
    assert scd2.interval_audit(dim).count() == 0
