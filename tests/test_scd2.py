"""Type 2 maintenance in both modes on a small scenario with every corner case."""

from datetime import datetime

from pyspark.sql import functions as F

from vellum.functions.time import ts_literal
from vellum.operators import scd2

BATCH_SCHEMA = ("customer_id bigint, name string, email string, city string, country string, "
                "updated_at timestamp_ntz, path string, line_no bigint, file_id bigint")
T1, T2 = "2024-01-01 06:00:00", "2024-01-02 06:00:00"
U = datetime(2024, 1, 1, 8)

# Made-up customers: (id, name, email, city) per batch.
BATCH_1 = [(1, "Ann", "a@x", "Oslo"), (2, "Bo", "b@x", "Rome"), (3, "Cy", "c@x", "Lima"),
           (4, "Di", "d@x", "Kyiv"), (5, "Ed", "e@x", None), (6, "Flo", "f@x", "Bern")]
BATCH_2 = [(1, "Ann", "a@x", "Pisa"), (2, "Bo", "b2@x", "Rome"), (3, "Cy", "c@x", "Lima"),
           (4, "Dee", "d@x", "Kyiv"), (5, "Ed", "e@x", "Baku"), (6, "Flo", "f@x", "Graz"),
           (6, "Flo", "f@x", "Linz"), (7, "Gus", "g@x", "Doha"), (None, "Hal", "h@x", "Riga")]


def batch(spark, rows, day):
    data = [(cid, name, email, city, "NO", U.replace(day=day, minute=i), "d/customers.json", i, 1)
            for i, (cid, name, email, city) in enumerate(rows)]
    return spark.createDataFrame(data, BATCH_SCHEMA)


def empty_dimension(spark):
    return spark.createDataFrame([], "customer_id bigint, name string, email string, city string,"
                                     " country string, is_current boolean,"
                                     " start_date timestamp_ntz, end_date timestamp_ntz")


def run(spark, apply):
    first = apply(empty_dimension(spark), batch(spark, BATCH_1, 1), ts_literal(T1))
    return apply(first, batch(spark, BATCH_2, 2), ts_literal(T2)).collect()


def by_id(rows, cid):
    return [r for r in rows if r.customer_id == cid]


def test_literal_mode(spark):
    rows = run(spark, scd2.apply_literal)
    assert len(rows) == 15

    def current(cid):
        return sum(1 for r in by_id(rows, cid) if r.is_current)

    def closed(cid):
        return sum(1 for r in by_id(rows, cid) if r.is_current is False)

    assert (current(1), closed(1)) == (1, 1) and (current(2), closed(2)) == (1, 1)
    assert current(3) == 2 and current(4) == 2 and current(5) == 2
    assert (current(6), closed(6)) == (2, 1) and current(7) == 1 and current(None) == 1
    for r in rows:
        if r.is_current is False:
            assert r.end_date == datetime(2024, 1, 2, 6)


def test_clean_mode(spark):
    rows = run(spark, scd2.apply_clean)
    assert len(rows) == 12
    for cid in [1, 2, 3, 4, 5, 6, 7]:
        assert sum(1 for r in by_id(rows, cid) if r.is_current) == 1
    assert [r.name for r in by_id(rows, 4)] == ["Dee"]
    assert sorted(r.city or "" for r in by_id(rows, 5)) == ["", "Baku"]
    assert [r.city for r in by_id(rows, 6) if r.is_current] == ["Linz"]
    for cid in [1, 2, 5, 6]:
        versions = sorted(by_id(rows, cid), key=lambda r: r.start_date)
        assert versions[0].end_date == versions[1].start_date  # gap-free


def test_clean_replay_changes_only_null_keys(spark):
    once = scd2.apply_clean(empty_dimension(spark), batch(spark, BATCH_2, 2), ts_literal(T2))
    twice = scd2.apply_clean(once, batch(spark, BATCH_2, 2), ts_literal(T2))

    def keyed(df):
        return sorted(map(tuple, df.where("customer_id is not null").collect()))

    assert keyed(once) == keyed(twice)
    assert twice.where("customer_id is null").count() == 2


def test_changed_current_uses_sql_comparison(spark):
    first = scd2.apply_literal(empty_dimension(spark), batch(spark, BATCH_1, 1), ts_literal(T1))
    changed = {r.customer_id for r in scd2.changed_current(first, batch(spark, BATCH_2, 2))
               .collect()}
    assert changed == {1, 2, 6}  # 5 moves from NULL, which SQL does not see as a change


def test_rebuild_equals_batch_after_batch(spark):
    batches = [BATCH_1, BATCH_2, [(1, "Ann", "a@x", "Pisa"), (4, "Di", "d@x", "Kyiv"),
                                  (6, "Flo", "f@x", "Bern"), (None, "Ida", None, None)]]
    dim = empty_dimension(spark)
    stamped = []
    for day, rows in enumerate(batches, start=1):
        ts = f"2024-01-0{day} 06:00:00"
        docs = batch(spark, rows, day)
        dim = spark.createDataFrame(scd2.apply_clean(dim, docs, ts_literal(ts)).collect(),
                                    dim.schema)
        stamped.append(docs.withColumn("batch_ts", ts_literal(ts)))
    all_docs = stamped[0].unionByName(stamped[1]).unionByName(stamped[2])
    rebuilt = scd2.rebuild_from_batches(all_docs)
    assert sorted(map(tuple, rebuilt.select(*scd2.DIMENSION_COLUMNS).collect()),
                  key=str) == sorted(map(tuple, dim.collect()), key=str)


def test_as_of_and_audit(spark):
    rows = scd2.apply_literal(
        scd2.apply_literal(empty_dimension(spark), batch(spark, BATCH_1, 1), ts_literal(T1)),
        batch(spark, BATCH_2, 2), ts_literal(T2))
    at = scd2.as_of(rows, ts_literal("2024-01-01 12:00:00"))
    assert at.count() == 6
    audit = {r.customer_id: r for r in scd2.interval_audit(rows).collect()}
    assert set(audit) == {3, 4, 5, 6}
    assert audit[6].current_rows == 2 and audit[6].overlaps == 1
    changes = scd2.attribute_changes(rows).where(F.col("customer_id") == 4).collect()
    assert [(c.name_changed, c.city_changed) for c in changes] == [(True, False)]
