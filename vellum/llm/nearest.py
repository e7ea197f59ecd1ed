"""Nearest neighbours by largest inner product, scanning dimensions adaptively.

Vectors are put into lists around centroids, and a query scans the lists
nearest to it. Within a list, vectors are rotated at random, so that any block
of columns is a fair sample of the whole distance. Column by column block, a
test on the partial distance decides whether a candidate can still be among the
results; if not, it is abandoned. The distance to beat comes from a sample.

Inner products become distances by one more dimension that brings every vector
to the length of the longest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.text import map_batches, ship_package
from vellum.storage import checkpoint

SAMPLE_ROWS = 20_000
MOST_LISTS = 256
BLOCK_ROWS = 2000
BLOCK_QUERIES = 1000
COLUMNS = 16


def k_means(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """``count`` centroids of the sample, fewer if it has fewer different rows."""
    sample = np.unique(sample, axis=0)
    random = np.random.default_rng(7)
    centers = sample[random.permutation(len(sample))[:count]]
    for _ in range(rounds if len(sample) else 0):
        nearest = (sample @ centers.T - (centers ** 2).sum(1) / 2).argmax(1)
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, sample)
        sizes = np.bincount(nearest, minlength=len(centers))
        centers = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centers)
    return centers


def lengthen(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more dimension that brings every vector to length ``longest``."""
    rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0))
    return np.concatenate([vectors, rest[:, None]], 1)


def distance_to_beat(queries: np.ndarray, sample: np.ndarray, longest: float, k: int) -> np.ndarray:
    """Squared distance of each query's ``k``-th nearest row of the sample, which its results can only improve."""
    if len(sample) < k:
        return np.full(len(queries), np.inf)
    found = [np.partition(-(rows @ sample.T), k - 1, axis=1)[:, k - 1]
             for rows in np.array_split(queries, len(queries) // 256 + 1)]
    return (queries ** 2).sum(1) + longest ** 2 + 2 * np.concatenate(found)


def scan(query: np.ndarray, rotated: np.ndarray, limit: float, doubt: float) -> np.ndarray:
    """Positions of the rows within squared distance ``limit`` of ``query``.

    A row is abandoned once its partial distance, scaled up to all columns,
    exceeds the limit by a factor of ``(1 + doubt / sqrt(columns seen)) ** 2``.
    """
    left, partial, size = np.arange(len(rotated)), np.zeros(len(rotated)), len(query)
    for start in range(0, size, COLUMNS):
        end = min(start + COLUMNS, size)
        partial = partial + ((rotated[left, start:end] - query[start:end]) ** 2).sum(1)
        margin = (1 + doubt / np.sqrt(end)) ** 2 if end < size else 1 + 1e-9
        passed = partial * size / end <= limit * margin + 1e-9
        left, partial = left[passed], partial[passed]
    return left


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = 0.65, doubt: float = 2.1,
           id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest found for each query.

    Both tables have an id and a vector. A query is never its own neighbour,
    nor are rows with its id; ties go to the smaller id. Null and zero vectors,
    vectors with null or non-finite components and vectors of another than the
    most common number of components take no part, nor do rows without an id.
    A query scans the nearest ``share`` of all lists, and more until they hold
    enough vectors, so it finds ``k`` whenever there are as many. The default
    suits vectors without clear clusters; clustered ones need far less. Centroids are fitted
    to at most ``SAMPLE_ROWS`` vectors chosen by a hash; every vector is in a
    list. Lists and their queries are split into blocks, so no task grows with
    a crowded list. Scores are exact, in double precision.
    """
    parts = []
    for table in (vectors, queries):
        clean = table.select(F.col(id_column).cast("long").alias("vec_id"),
                             F.col(vector_column).cast("array<double>").alias("vector"))
        parts.append(clean.where(
            "vec_id is not null and size(vector) > 0 and exists(vector, x -> x <> 0) and"
            " forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"))
    usable, asked = parts
    common = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    dims = common.size if common else 1
    usable, asked = (part.where(F.size("vector") == dims) for part in parts)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    stats = usable.agg(F.count("*").alias("rows"), F.max(norm).alias("longest")).first()
    longest = stats.longest or 1.0
    sample = [row.vector for row in usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()]
    lists = max(1, min(MOST_LISTS, int(stats.rows ** 0.5 / 2)))
    sample = np.array(sample, float).reshape(-1, dims)
    centers = k_means(lengthen(sample, longest), lists)
    rotation = np.linalg.qr(np.random.default_rng(11).normal(size=(dims + 1, dims + 1)))[0]

    def matrix(column) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)

    def nearness(rows: np.ndarray) -> np.ndarray:
        return rows @ centers.T - (centers ** 2).sum(1) / 2

    def assign(batch):
        nearest = nearness(lengthen(matrix(batch["vector"]), longest)).argmax(1)
        return {"list": nearest, "vec_id": batch["vec_id"], "vector": batch["vector"]}

    listed = checkpoint(map_batches(usable, assign, "list int, vec_id long, vector array<double>"))
    sizes = np.zeros(max(len(centers), 1), np.int64)
    for row in listed.groupBy("list").count().collect():
        sizes[row[0]] = row[1]

    def choose(batch):
        rows = matrix(batch["vector"])
        order = np.argsort(-nearness(np.concatenate([rows, np.zeros((len(rows), 1))], 1)), axis=1)
        before = np.cumsum(sizes[order], axis=1) - sizes[order]
        wanted = (np.arange(order.shape[1]) < share * order.shape[1]) | (before <= k)
        row, place = np.nonzero(wanted & (sizes[order] > 0))
        limit = distance_to_beat(rows, sample, longest, 2 * k + 1)[row]
        limit[before[row, place] <= k] = np.inf  # the nearest lists alone give k results
        return {"list": order[row, place], "vec_id": batch["vec_id"].take(row), "vector": batch["vector"].take(row),
                "limit": limit}

    asked = asked.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    probing = checkpoint(map_batches(asked, choose, "list int, vec_id long, vector array<double>, limit double"))
    blocks = listed.groupBy("list").agg((F.floor(F.count("*") / BLOCK_ROWS) + 1).alias("row_blocks")).join(
        probing.groupBy("list").agg((F.floor(F.count("*") / BLOCK_QUERIES) + 1).alias("query_blocks")), "list")
    blocks = F.broadcast(checkpoint(blocks))  # at most MOST_LISTS rows
    part_of = lambda count: F.pmod(F.monotonically_increasing_id(), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    rows = (listed.join(blocks, "list").withColumn("row_block", part_of("row_blocks"))
            .withColumn("query_block", every("query_blocks")).drop("row_blocks", "query_blocks"))
    wanted = (probing.join(blocks, "list").withColumn("query_block", part_of("query_blocks"))
              .withColumn("row_block", every("row_blocks")).drop("row_blocks", "query_blocks"))

    def scan_block(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(rows) and len(wanted):
            ids, originals = rows["vec_id"].to_numpy(), np.stack(rows["vector"])
            rotated = lengthen(originals, longest) @ rotation
            turned = np.stack(wanted["vector"]) @ rotation[:dims]
            for query_id, query, row, limit in zip(wanted["vec_id"], wanted["vector"], turned, wanted["limit"]):
                near = scan(row, rotated, limit, doubt)
                near = near[ids[near] != query_id]
                scores = (originals[near] * query).sum(1)
                best = np.lexsort((ids[near], -scores))[:k]
                found.append((np.full(len(best), query_id), ids[near][best], scores[best]))
        columns = map(np.concatenate, zip(*found))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))

    ship_package(vectors.sparkSession)
    group = ["list", "row_block", "query_block"]
    found = rows.groupBy(*group).cogroup(wanted.groupBy(*group)).applyInPandas(
        scan_block, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
