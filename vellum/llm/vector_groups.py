"""Groups of nearly equal vectors by a pigeonhole join over subspaces.

Two unit vectors whose cosine reaches the limit are at most a certain squared
distance apart. Vectors are rotated at random and cut into blocks of columns. If
each block gets its share of the allowed squared distance, at least one block of
a close pair keeps within it. So every block has its own range join: its first
coordinates place a vector in a grid cell and, where the range crosses the
border, also in neighbouring cells. Pairs within a block's range are compared
exactly, in the first block that finds them, so each is counted once.

Cells with many vectors are cut into tiles that are compared by matrix products.
A tile returns counts and a spanning set of links, never all of its pairs.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.components import connected_components
from vellum.llm.text import map_batches, ship_package
from vellum.storage import checkpoint

BLOCKS = 4
GRID = 2  # coordinates of a block that make its cells
CELL_RANGES = 3.0  # a cell's width in ranges of a block
TILE_ROWS = 20_000
AT_ONCE = 2_000
SLACK = 1e-9  # keeps rounding from losing a pair at the very limit of its block's range
USABLE = ("size(vector) > 0 and exists(vector, x -> x <> 0) and"
          " forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors at length one, in double precision; scaled first so that no square overflows or vanishes."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.sqrt((scaled ** 2).sum(1, keepdims=True))


def columns_of(dims: int) -> list[np.ndarray]:
    """The columns of each block; blocks differ by at most one column."""
    return np.array_split(np.arange(dims), min(BLOCKS, dims))


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ** 2).sum(1)[:, None] + (right ** 2).sum(1) - 2 * left @ right.T


def spanning_links(linked: np.ndarray) -> tuple[list[int], list[int]]:
    """Links (row, column) of a matrix that connect whatever all of its links connect."""
    a, b, rows, columns = [], [], linked.any(1), linked.any(0)
    while rows.any():
        waiting = [int(rows.argmax())]
        rows[waiting[0]] = False
        while waiting:
            row = waiting.pop()
            found = np.nonzero(linked[row] & columns)[0]
            columns[found] = False
            for column in found:
                a.append(row)
                b.append(int(column))
                more = np.nonzero(linked[:, column] & rows)[0]
                rows[more] = False
                a += more.tolist()
                b += [int(column)] * len(more)
                waiting += more.tolist()
    return a, b


def _tiles(placed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of every cell's comparison, cut into tiles of about ``TILE_ROWS`` rows a side.

    A cell's own vectors are compared with all vectors in it, each pair once.
    """
    cell = ["label", "cell"]
    sizes = checkpoint(placed.groupBy(*cell).agg(
        F.ceil(F.count_if("own") / TILE_ROWS).alias("_own"), F.ceil(F.count("*") / TILE_ROWS).alias("_all"),
        F.count("*").alias("_rows")).where("_own > 0 and _rows > 1").drop("_rows"))
    sized = placed.join(sizes, cell)
    tile = lambda count: F.pmod(F.xxhash64("node"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    keep = [*cell, "node", "copies", "vector", "own"]
    return (sized.where("own").select(*keep, tile("_own").alias("left_tile"), every("_all").alias("right_tile")),
            sized.select(*[F.col(name).alias(name) for name in keep], every("_own").alias("left_tile"),
                         tile("_all").alias("right_tile")))


def near_groups(vectors: DataFrame, limit: float = 0.98, id_column: str = "vec_id", vector_column: str = "embedding",
                label_column: str = "label") -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Rows with the same label link if the cosine of their vectors, in double
    precision, is at least ``limit`` (above 0.5, up to 1). ``n_links`` counts the other
    rows that a row links with, ``component_id`` is the smallest id that links lead
    to, itself included, and ``kept`` marks the rows that have it. Equal vectors are
    compared once and counted by number. Null and zero vectors, vectors with null or
    non-finite components and rows without a label link with nothing; nor do vectors
    of different lengths. A row without an id takes part, and its component's
    smallest id is another's, or null. Other columns are not read.
    """
    if not 0.5 < limit <= 1:
        raise ValueError("limit must be above 0.5 and at most 1")
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(label_column).alias("label"),
                          F.col(vector_column).alias("vector"))
    rows = rows.withColumn("key", F.when(F.col("label").isNotNull() & F.expr(USABLE), F.struct(
        "label", F.size("vector").alias("size"), F.xxhash64("vector").alias("a"), F.hash("vector").alias("b"))))
    different = checkpoint(
        rows.where("key is not null").groupBy("key").agg(
            F.count("*").alias("copies"), F.min("vec_id").alias("lowest"), F.any_value("vector").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id()))
    budget = 2 - 2 * limit

    def rotation(dims: int) -> np.ndarray:
        return np.linalg.qr(np.random.default_rng(dims).normal(size=(dims, dims)))[0]

    def place(batch):
        """Every vector once per block in its own cell, and in later cells that its range reaches."""
        found = {name: [] for name in ("row", "cell", "own")}
        lists = batch["vector"]
        sizes = np.diff(lists.offsets.to_numpy())
        flat, starts = lists.flatten().to_numpy(zero_copy_only=False).astype(float), np.cumsum(sizes) - sizes
        for dims in np.unique(sizes):
            members = np.nonzero(sizes == dims)[0]
            turned = unit(flat[starts[members][:, None] + np.arange(dims)]) @ rotation(dims)
            for block, columns in enumerate(columns_of(dims)):
                reach = np.sqrt(budget * len(columns) / dims) + SLACK
                width = CELL_RANGES * reach
                near = turned[:, columns[:GRID]]
                home = np.floor(near / width).astype(np.int64)
                for step in product((-1, 0, 1), repeat=near.shape[1]):
                    if step < (0,) * len(step):
                        continue
                    inside = near - home * width
                    gaps = np.where(np.array(step) > 0, width - inside, np.where(np.array(step) < 0, inside, 0))
                    reached = np.nonzero((gaps ** 2).sum(1) <= reach ** 2)[0]
                    cells = home[reached] + step
                    found["row"].append(members[reached])
                    found["cell"] += [f"{dims}:{block}:" + ":".join(map(str, cell)) for cell in cells.tolist()]
                    found["own"].append(np.full(len(reached), not any(step)))
        placed_rows = np.concatenate(found["row"])
        return {name: batch[name].take(placed_rows) for name in ("label", "node", "copies", "vector")} | {
            "cell": found["cell"], "own": np.concatenate(found["own"])}

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        """Per node of a tile its number of links, and links as rows with a second node."""
        counts, links = {}, []
        if len(left) and len(right):
            dims, block = map(int, left["cell"].iloc[0].split(":")[:2])
            columns = columns_of(dims)
            share = [budget * len(part) / dims + SLACK for part in columns]
            sides = []
            for side in (left, right):
                original = unit(np.stack(side["vector"]).astype(float))
                sides.append((side["node"].to_numpy(), side["copies"].to_numpy(), side["own"].to_numpy(bool), original,
                              original @ rotation(dims)))
            for a in range(0, len(left), AT_ONCE):
                for b in range(0, len(right), AT_ONCE):
                    x, y = (tuple(part[at:at + AT_ONCE] for part in side) for side, at in zip(sides, (a, b)))
                    near = squared_distances(x[4][:, columns[block]], y[4][:, columns[block]]) <= share[block]
                    near &= ~y[2] | (x[0][:, None] < y[0])
                    r, c = np.nonzero(near.any(1))[0], np.nonzero(near.any(0))[0]
                    if not len(r):
                        continue
                    linked = near[np.ix_(r, c)] & (x[3][r] @ y[3][c].T >= limit)
                    for earlier in range(block):
                        linked &= squared_distances(x[4][r][:, columns[earlier]], y[4][c][:, columns[earlier]]) > share[earlier]
                    for nodes, sums in ((x[0][r], linked @ y[1][c]), (y[0][c], x[1][r] @ linked)):
                        for node, count in zip(nodes[sums > 0].tolist(), sums[sums > 0].tolist()):
                            counts[node] = counts.get(node, 0) + count
                    i, j = spanning_links(linked)
                    links.append((x[0][r][i], y[0][c][j]))
        a, b = (np.concatenate(part) for part in zip(*links)) if links else (np.zeros(0, np.int64),) * 2
        return pd.DataFrame({"a": np.concatenate([np.fromiter(counts, np.int64), a]),
                             "b": pd.array([None] * len(counts) + b.tolist(), "Int64"),
                             "links": np.concatenate([np.fromiter(counts.values(), np.int64), np.zeros(len(a), np.int64)])})

    item = different.schema["vector"].dataType.simpleString()
    label = rows.schema["label"].dataType.simpleString()
    placed = checkpoint(map_batches(different.select("key.label", "node", "copies", "vector"), place,
                                    f"label {label}, node long, copies long, vector {item}, cell string, own boolean"))
    left, right = _tiles(placed)
    ship_package(vectors.sparkSession)
    tile = ["label", "cell", "left_tile", "right_tile"]
    found = checkpoint(left.groupBy(*tile).cogroup(right.groupBy(*tile)).applyInPandas(compare, "a long, b long, links long"))
    counts = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    roots = connected_components(found.where("b is not null").select("a", "b"))
    nodes = (different.select("key", "node", "copies", "lowest").join(counts, "node", "left").join(roots, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    lowest = nodes.groupBy("component").agg(F.min("lowest").alias("component_id"))
    nodes = nodes.join(lowest, "component").select(
        "key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked = rows.where("key is not null").select("vec_id", "key").join(nodes, "key")
    alone = rows.where("key is null").select("vec_id", F.col("vec_id").alias("component_id"), F.lit(0).cast("long").alias("n_links"))
    return linked.select("vec_id", "component_id", "n_links").unionByName(alone).select(
        "vec_id", "n_links", "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"))
