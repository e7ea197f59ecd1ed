"""Type 2 jobs on the real tables, against SQL over a Python-parsed batch."""

import os

import duckdb
import pandas as pd
import pytest

from tests import brute
from tests.compare import rows_match
from vellum import jobs

BATCH_TS = "TIMESTAMP '2026-01-01 06:00:00'"


def batch_connection(tables: str):
    """DuckDB with the dimension and the batch of new customer documents."""
    con = duckdb.connect()
    con.execute(f"create view dim as select * from '{tables}/customer_versions.parquet'")
    files = con.sql(f"""
        select file_id, path from '{tables}/stage_files.parquet' f
        where not exists (select 1 from '{tables}/load_history.parquet' h
                          where h.path = f.path and h.size_bytes = f.size_bytes
                            and h.modified_at = f.modified_at)""").fetchall()
    paths = {fid: path for fid, path in files if brute.routes(path)[0]}
    docs = []
    for file_id, line_no, body in con.sql(
            f"select file_id, line_no, body from '{tables}/stage_lines.parquet'").fetchall():
        if file_id not in paths:
            continue
        status, text = brute.classify(body)
        if status == "good":
            value = brute.parse(text)
            if isinstance(value, dict):
                docs.append((file_id, paths[file_id], line_no, *brute.customer_row(value)))
    frame = pd.DataFrame(docs, columns=["file_id", "path", "line_no", "customer_id", "name",
                                        "email", "city", "country", "updated_at"])
    frame["customer_id"] = frame["customer_id"].astype("Int64")
    con.register("batch", frame)
    return con


CHANGED = """
    select * from dim d where d.is_current and exists (
        select 1 from batch b where b.customer_id = d.customer_id
          and (d.city <> b.city or d.email <> b.email))"""
CLOSED = f"""
    select customer_id, name, email, city, country,
           case when changed then false else is_current end as is_current, start_date,
           case when changed then {BATCH_TS} else end_date end as end_date
    from (select d.*, (d.is_current is true and exists (
                 select 1 from batch b where b.customer_id = d.customer_id
                   and (d.city <> b.city or d.email <> b.email))) as changed
          from dim d)"""
INSERTED = f"""
    select customer_id, name, email, city, country, true, {BATCH_TS},
           cast(null as timestamp)
    from batch"""
CLEAN = f"""
    with chosen as (
        select * from (select *, row_number() over (
            partition by customer_id
            order by updated_at desc nulls last, path desc, line_no desc, file_id desc) as rn
            from batch where customer_id is not null) where rn = 1),
    cur as (select customer_id, count(*) as n, any_value(city) as city,
                   any_value(email) as email
            from dim where is_current and customer_id is not null group by 1),
    decided as (
        select c.*, coalesce(k.n = 1 and k.city is not distinct from c.city
                             and k.email is not distinct from c.email, false) as same
        from chosen c left join cur k using (customer_id))
    select d.customer_id,
           case when d.is_current and x.same then x.name else d.name end,
           d.email, d.city,
           case when d.is_current and x.same then x.country else d.country end,
           case when d.is_current and not x.same then false else d.is_current end,
           d.start_date,
           case when d.is_current and not x.same then {BATCH_TS} else d.end_date end
    from dim d left join decided x using (customer_id)
    union all
    select customer_id, name, email, city, country, true, {BATCH_TS}, null
    from decided where not same
    union all
    select customer_id, name, email, city, country, true, {BATCH_TS}, null
    from batch where customer_id is null"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_type2_jobs_match_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    con = batch_connection(tables)
    cases = {
        "changed_current_customers": CHANGED,
        "scd2_close_changed": CLOSED,
        "scd2_insert_versions": "select * from dim union all " + INSERTED,
        "silver_customers_scd2": f"select * from ({CLOSED}) union all " + INSERTED,
        "scd2_apply_clean": CLEAN,
    }
    for name, query in cases.items():
        actual = [tuple(r) for r in getattr(jobs, name)(spark, tables).collect()]
        problem = rows_match(actual, con.sql(query).fetchall())
        assert problem is None, (name, problem)
