"""Groups of nearly equal vectors against comparing every pair."""

import math

import numpy as np
import pytest

from vellum.llm import vector_groups

SCHEMA = "vec_id long, embedding array<float>, label int, cell string, node int, n_links int"


def every_pair(rows, limit=0.98):
    """(number of links, smallest reachable id) by id."""
    usable = {i: np.array(v, np.float32).astype(float) for i, v, label in rows
              if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    labels = {i: label for i, _, label in rows}
    near = {i: set() for i, _, _ in rows}
    ids = list(usable)
    for a, i in enumerate(ids):
        for j in ids[a + 1:]:
            x, y = usable[i], usable[j]
            if labels[i] == labels[j] and len(x) == len(y) and x @ y / math.sqrt((x @ x) * (y @ y)) >= limit:
                near[i].add(j)
                near[j].add(i)
    found, seen = {}, set()
    for i in sorted(near):
        waiting = [] if i in seen else [i]
        while waiting:
            node = waiting.pop()
            if node not in seen:
                seen.add(node)
                found[node] = (len(near[node]), i)
                waiting += near[node]
    return found


def group(spark, rows, **options):
    table = spark.createDataFrame([(*row, "x", 1, 2) for row in rows], SCHEMA).repartition(4)
    return vector_groups.near_groups(table, **options).collect()


@pytest.mark.parametrize("dims, tile_rows", [(64, 20_000), (64, 60), (10, 20_000), (3, 20_000), (1, 20_000)])
def test_links_and_groups_equal_comparing_every_pair(spark, monkeypatch, dims, tile_rows):
    monkeypatch.setattr(vector_groups, "TILE_ROWS", tile_rows)
    random = np.random.default_rng(dims)
    points = [random.normal(size=dims) for _ in range(150)]
    points += [points[i % 9] * random.uniform(0.1, 9) + random.normal(size=dims) * random.choice([0.05, 0.1, 0.15])
               * np.linalg.norm(points[i % 9]) / dims ** 0.5 for i in range(350)]
    points += [points[0]] * 60  # one very common vector
    rows = [(i * 3 % 1999, [float(x) for x in point], int(i % 4 == 0)) for i, point in enumerate(points)]
    odd = [None, [], [0.0] * dims, [math.nan] * dims, [math.inf] * dims, [None] * dims, [1.0] * (dims + 1)]
    rows += [(3000 + i, vector, 1) for i, vector in enumerate(odd)] + [(4000 + i, rows[0][1], None) for i in range(3)]
    expected = every_pair(rows)
    assert max(links for links, _ in expected.values()) > 50
    got = group(spark, rows)
    assert len(got) == len(rows)
    assert {row.vec_id: (row.n_links, row.component_id) for row in got} == expected
    assert all(row.kept == (row.vec_id == row.component_id) for row in got)


def test_repeated_and_null_ids_and_no_rows(spark):
    near, far = [1.0, 2.0, 3.0], [-3.0, 1.0, 0.0]
    got = group(spark, [(7, near, 1), (7, near, 1), (None, near, 1), (None, far, 1), (9, near, 2)])
    assert sorted((str(row.vec_id), row.n_links, str(row.component_id), row.kept) for row in got) == [
        ("7", 2, "7", True), ("7", 2, "7", True), ("9", 0, "9", True), ("None", 0, "None", False), ("None", 2, "7", False)]
    assert group(spark, []) == []
