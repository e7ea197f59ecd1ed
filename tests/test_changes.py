"""Change feeds between table versions, replayed and counted. All rows are made up."""

from collections import Counter

import pytest

from vellum.operators import changes

SCHEMA = "id bigint, city string, size double, since timestamp_ntz"
OLD = [(1, "Oslo", 1.5, None)] * 3 + [(None, None, None, None)] * 2 + [(2, "Rome", None, None), (3, "Pisa", 2.0, None)]
NEW = [(1, "Oslo", 1.5, None)] + [(None, None, None, None)] * 5 + [(2, "rome", None, None), (3, "Pisa", 2.0, None)]


def counted(df):
    return Counter(tuple(row) for row in df.collect())


def test_changes_name_every_row_as_often_as_it_changed(spark):
    old, new = (spark.createDataFrame(rows, SCHEMA) for rows in (OLD, NEW))
    feed = changes.row_changes(old, new)
    assert counted(feed) == {("DELETE", 1, "Oslo", 1.5, None): 2, ("INSERT", None, None, None, None): 3,
                             ("DELETE", 2, "Rome", None, None): 1, ("INSERT", 2, "rome", None, None): 1}
    assert counted(changes.replay(old, feed)) == Counter(NEW)
    assert counted(changes.inserted_rows(feed)) == {(None, None, None, None): 3, (2, "rome", None, None): 1}
    assert changes.row_changes(new, new).count() == 0


def test_many_copies_are_made_in_runs(spark, monkeypatch):
    monkeypatch.setattr(changes, "ROWS_AT_ONCE", 4)
    table = spark.createDataFrame([(n,) for n in (0, 1, 4, 5, 8, 9)], "n bigint")
    assert counted(changes.repeated(table, changes.F.col("n"))) == {(n,): n for n in (1, 4, 5, 8, 9)}


def test_a_feed_that_does_not_fit_the_table_fails(spark):
    old, new = (spark.createDataFrame(rows, SCHEMA) for rows in (OLD, NEW))
    feed = changes.row_changes(old, new)
    with pytest.raises(Exception, match="does not have"):
        changes.replay(new.limit(0), feed).collect()
