"""Corrected orders, delivery tracing, dimension growth and the two-night start, against DuckDB."""

import os

import duckdb
import pytest

from tests.compare import rows_match
from vellum import jobs
from vellum.functions.time import ts_literal
from vellum.operators import merge
from vellum.plans import deliveries
from vellum.plans.rollback import roll_back
from vellum.session import new_run_dir
from vellum.sources.tables import Tables


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def database(spark, tables):
    """The tables, with the stage's parsed order lines and customer documents."""
    t, con = Tables(spark, tables), duckdb.connect()
    for name in ("stage_files", "load_history", "order_facts", "customer_versions"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    con.register("lines", jobs.parse_order_lines(spark, tables).toPandas().convert_dtypes())
    con.register("documents", deliveries.delivered_customers(
        t.stage_files, t.stage_lines, jobs.FIRST_DELIVERY).toPandas().convert_dtypes())
    return con


def test_latest_document_replaces_its_order(spark, tables, database):
    expected = database.sql("""
        WITH dated AS (SELECT l.*, f.modified_at FROM lines l JOIN stage_files f USING (file_id)),
        stated AS (SELECT * FROM dated QUALIFY order_id IS NULL OR rank() OVER (
            PARTITION BY order_id ORDER BY modified_at DESC, file_id DESC, line_no DESC) = 1)
        SELECT order_id, customer_id, item_name, price, qty, total_item_cost, order_date, loaded_at
        FROM order_facts f WHERE NOT EXISTS (SELECT 1 FROM lines l WHERE l.order_id = f.order_id)
        UNION ALL
        SELECT order_id, customer_id, item_name, price, qty, total_item_cost, order_date,
               TIMESTAMP '2026-01-01 06:00:00' FROM stated""").fetchall()
    assert rows_match(rows(jobs.upsert_corrected_orders(spark, tables)), expected) is None


def test_replacing_orders_again_changes_only_lines_without_order(spark, small):
    t = Tables(spark, small)
    lines, moment = jobs._all_order_lines(t), ts_literal(jobs.NIGHTLY_BATCH_TS)
    once = merge.replace_orders(t.order_facts, lines, moment)
    twice = merge.replace_orders(once, lines, moment)
    known = "order_id IS NOT NULL"
    assert rows_match(rows(twice.where(known)), rows(once.where(known))) is None


def test_every_delivered_line_is_traced(spark, tables, database):
    expected = database.sql("""
        WITH traced AS (
            SELECT *, CASE WHEN order_id IS NULL OR item_name IS NULL THEN 'untraceable'
                           WHEN EXISTS (SELECT 1 FROM order_facts f WHERE f.order_id = l.order_id
                                        AND f.item_name = l.item_name) THEN 'arrived'
                           ELSE 'missing' END AS fate FROM lines l)
        SELECT s.file_id, s.path,
               EXISTS (SELECT 1 FROM load_history h WHERE h.path = s.path AND h.size_bytes = s.size_bytes
                       AND h.modified_at = s.modified_at) AS loaded,
               count(fate), count(*) FILTER (fate = 'arrived'), count(*) FILTER (fate = 'missing'),
               count(*) FILTER (fate = 'untraceable'),
               coalesce(sum(total_item_cost) FILTER (fate = 'missing'), 0)
        FROM stage_files s LEFT JOIN traced USING (file_id)
        WHERE regexp_full_match(s.path, '.*orders.*\\.json.*') GROUP BY ALL""").fetchall()
    assert rows_match(rows(jobs.delivery_completeness(spark, tables)), expected) is None


def test_growth_equals_applying_deliveries_one_by_one(spark, tables, database):
    con = database
    con.execute("CREATE OR REPLACE TEMP TABLE dim AS"
                " SELECT customer_id, email, city, is_current FROM customer_versions")
    expected = []
    for (day,) in con.sql("SELECT CAST(range AS DATE) FROM range(DATE '2025-12-01', DATE '2026-01-01',"
                          " INTERVAL 1 DAY)").fetchall():
        batch = f"(SELECT * FROM documents WHERE CAST(delivery_date AS DATE) = DATE '{day}')"
        closed = con.execute(f"""UPDATE dim SET is_current = false WHERE is_current AND EXISTS (
            SELECT 1 FROM {batch} d WHERE d.customer_id = dim.customer_id
            AND (d.city <> dim.city OR d.email <> dim.email))""").fetchone()[0]
        opened = con.execute(f"INSERT INTO dim SELECT customer_id, email, city, true FROM {batch}").fetchone()[0]
        expected.append((day, opened, closed, *con.sql(
            "SELECT count(*), count(*) FILTER (is_current) FROM dim").fetchall()[0]))
    assert rows_match(rows(jobs.dimension_growth_by_delivery(spark, tables)), expected) is None


def test_second_night_continues_from_the_first(spark, tables, database):
    expected = database.sql("""
        WITH versions AS (
            SELECT d.*, CASE WHEN f.modified_at < TIMESTAMP '2025-12-16 06:00:00'
                             THEN TIMESTAMP '2025-12-16 06:00:00' ELSE TIMESTAMP '2026-01-01 06:00:00' END AS started
            FROM documents d JOIN stage_files f USING (file_id)),
        flagged AS (
            SELECT *, started < TIMESTAMP '2026-01-01' AND EXISTS (
                SELECT 1 FROM versions n WHERE n.started > v.started AND n.customer_id = v.customer_id
                AND (n.city <> v.city OR n.email <> v.email)) AS closed FROM versions v)
        SELECT customer_id, name, email, city, country, NOT closed, started,
               CASE WHEN closed THEN TIMESTAMP '2026-01-01 06:00:00' END FROM flagged""").fetchall()
    assert rows_match(rows(jobs.initial_then_incremental_load(spark, tables)), expected) is None


def test_rolled_back_tables_forget_the_runs_and_stay_so(spark, small):
    moment = ts_literal(jobs.ROLL_BACK_TO)
    once = roll_back(jobs.initial_state(Tables(spark, small)), moment, new_run_dir(spark, "test-back"))
    twice = roll_back(once, moment, new_run_dir(spark, "test-back-again"))
    for table in ("load_history", "dimension", "facts", "daily_sales", "customer_summary"):
        assert rows_match(rows(getattr(twice, table)), rows(getattr(once, table))) is None, table
    assert 0 < once.facts.count() < Tables(spark, small).order_facts.count()
    assert once.load_history.where(f"loaded_at >= '{jobs.ROLL_BACK_TO}'").count() == 0
