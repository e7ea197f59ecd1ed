"""The manifest's trees and proofs against a plain recursive version."""

import hashlib
import random

import pytest

from vellum.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, proof int, size int, tree string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row[:5]))


def climb(nodes):
    """The root over ``nodes``, and each node's siblings as (left, right) from the leaf up."""
    paths, places, level = [[] for _ in nodes], list(range(len(nodes))), list(nodes)
    while len(level) > 1:
        runs = [level[i:i + 3] for i in range(0, len(level), 3)]
        for path, place in zip(paths, places):
            run, at = runs[place // 3], place % 3
            path.append(("".join(run[:at]), "".join(run[at + 1:])))
        places, level = [place // 3 for place in places], [digest(*run) for run in runs]
    return level[0], paths


def plain(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0] is not None, row[0], leaf(row)))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [(members, *climb([m[2] for m in members])) for members in (sorted(sources[s]) for s in order)]
    root, upper = climb([tree[1] for tree in trees])
    return sorted((str(m[1]), m[2], subroot, root, str(path + above))
                  for (members, subroot, paths), above in zip(trees, upper) for m, path in zip(members, paths))


def made_up(counts, seed=1):
    draw, rows = random.Random(seed), []
    for source, count in counts.items():
        for _ in range(count):
            text = draw.choice([None, "", "a\nb", "é:1-" * draw.randint(1, 9)])
            rows.append((len(rows) * 7 % 5003, source, draw.choice(["en", None]), draw.choice([3, None]), text, 1, 2, "x"))
    return rows


@pytest.mark.parametrize("counts", [
    {"a": 1}, {"a": 1, None: 1, "": 1}, {"a": 4, "b:1": 3, "é": 2, "-": 10, None: 28},
    {"a": 243, "b": 244, "c": 730, "d": 1}, {f"s{i}": 1 + i % 2 for i in range(250)}])
def test_trees_and_proofs_equal_the_plain_version(spark, counts):
    rows = made_up(counts)
    found = manifest.build(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, str([(s.left, s.right) for s in r.proof]))
                  for r in found) == plain(rows)


def test_null_and_repeated_ids_and_rows_are_leaves_of_their_own(spark):
    rows = [(None, "a", None, None, None, 1, 2, "x")] * 2 + [(5, "a", "en", 1, "x", 1, 2, "x")] * 3 + [
        (5, "a", "en", 1, "y", 1, 2, "x"), (None, None, None, None, "z", 1, 2, "x")]
    found = manifest.build(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 7 and len({r.root for r in found}) == 1
    assert sorted(r.leaf for r in found) == sorted(leaf(row) for row in rows)


def test_a_changed_document_no_longer_leads_to_the_root(spark):
    table = spark.createDataFrame(made_up({"a": 300, "b": 5}), SCHEMA)
    table = table.withColumn("now", manifest.leaf_digest(*[
        manifest.F.expr("replace(text, '\n', '')") if name == "text" else manifest.F.col(name)
        for name in manifest.LEAF_COLUMNS]))
    proofs = manifest.build(table, keep=("now",))
    folded = manifest.folded_root(manifest.F.col("now"), manifest.F.col("proof"))
    for row in proofs.withColumn("folded", folded).collect():
        assert (row.folded == row.root) == (row.now == row.leaf)


def test_an_empty_table_has_no_proofs(spark):
    assert manifest.build(spark.createDataFrame([], SCHEMA)).collect() == []
