"""A Merkle manifest of documents, grouped by source.

Leaves are digests of whole documents. Within a source they are ordered by id
and ranked; every three neighbours are hashed together until one digest is left,
and the sources' digests are combined the same way into the root. A document's
proof holds its neighbours' digests on the way up, so anyone can show with the
root alone that the document is unchanged.

Trees are built in blocks of 243 leaves. The base-3 digits of a leaf's rank are
columns that are grouped away one after the other, each grouping nesting the
nodes below it in one struct. A block's root is a leaf of the next round. On the
way back a transform of the nested structs hands every node its path, and an
explode returns the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.storage import checkpoint

FAN = 3
DIGITS = 5  # a block holds 3 ** 5 leaves, whatever the size of the source
BLOCK = FAN ** DIGITS
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<left:string,right:string>>"


def encoded(value: Column) -> Column:
    """A value as its length in UTF-8 bytes, a colon and its text; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: Column) -> Column:
    """The digest of a document with these column values."""
    return F.sha2(F.concat(*map(encoded, values)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to along a proof."""
    return F.aggregate(proof, leaf, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in one string, from the leaf's neighbours up, left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``rank`` (from 0) in their ``tree`` and the tree's ``size``.

    Rows are sorted in ranges, so a tree with most of all rows spreads over many
    tasks; only counts per range and tree are summed up.
    """
    line = F.monotonically_increasing_id()
    by = [F.asc_nulls_first(column) for column in ["tree", *order]]
    placed = checkpoint(nodes.repartitionByRange(*by).sortWithinPartitions(*by).select("*", line.alias("_line"))
                        .withColumn("_range", F.shiftright("_line", 33)))
    runs = placed.groupBy("tree", "_range").agg(F.count("*").alias("_rows"), F.min("_line").alias("_first"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("tree", "_range", F.sum("_rows").over(tree).alias("size"),
                       (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return (placed.join(runs, ["tree", "_range"]).withColumn("rank", F.col("_line") + F.col("_shift"))
            .drop("_line", "_range", "_shift"))


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """Blocks of ``nodes`` (tree, size, rank, digest, item) as one nested ``node`` each."""
    digits = [f"_digit{level}" for level in range(DIGITS)]
    block = F.floor(F.col("rank") / BLOCK).alias("block")
    blocks = nodes.select("tree", "size", block, F.struct("digest", "item").alias("node"), *[
        F.floor(F.col("rank") / FAN ** level % FAN).cast("tinyint").alias(digit) for level, digit in enumerate(digits)])
    blocks = blocks.repartition("tree", "block")
    for level, digit in enumerate(digits):
        nested = F.sort_array(F.collect_list(F.struct(digit, "node"))).alias("nested")
        blocks = blocks.groupBy("tree", "size", "block", *digits[level + 1:]).agg(nested)
        below = F.array_join(F.transform("nested", lambda child: child["node"]["digest"]), "")
        digest = F.when(F.col("size") > FAN ** level, F.sha2(below, 256)).otherwise(below)
        blocks = blocks.withColumn("node", F.struct(digest.alias("digest"), F.col("nested.node").alias("nodes"))).drop("nested")
    return checkpoint(blocks)


def _with_paths(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """``item``, ``digest``, ``proof``, ``subroot`` and ``root`` of every leaf of nested blocks.

    ``above`` holds the same for each block's root by ``tree`` and ``block``.
    The two sides are stacked and grouped, one row of each per block.
    """
    paths = "proof", "subroot", "root"
    node_type = blocks.schema["node"].dataType
    stacked = blocks.select("tree", "block", "size", "node", *[
        F.lit(None).cast(above.schema[name].dataType).alias(name) for name in paths]).unionByName(
        above.select("tree", "block", F.lit(None).cast("long").alias("size"), F.lit(None).cast(node_type).alias("node"),
                     *paths))
    whole = stacked.groupBy("tree", "block").agg(*[
        F.first(name, ignorenulls=True).alias(name) for name in ("size", "node", *paths)])

    def opened(level: int):
        def run(parent: Column) -> Column:
            digests = parent["node"]["nodes"]["digest"]
            joined = lambda start, length: F.array_join(F.slice(digests, start, length), "")
            step = lambda i: F.array(F.struct(joined(F.lit(1), i).alias("left"), joined(i + 2, F.lit(FAN)).alias("right")))
            path = lambda i: F.when(F.col("size") > FAN ** level, F.concat(step(i), parent["proof"])).otherwise(parent["proof"])
            return F.transform(parent["node"]["nodes"],
                               lambda node, i: F.struct(node.alias("node"), path(i).alias("proof")))
        return run

    nodes = F.array(F.struct("node", "proof"))
    for level in reversed(range(DIGITS)):
        nodes = F.flatten(F.transform(nodes, opened(level)))
    return whole.select("subroot", "root", F.explode(nodes).alias("leaf")).select(
        "leaf.node.item", "leaf.node.digest", "leaf.proof", "subroot", "root")


def _rounds(nodes: DataFrame) -> list[DataFrame]:
    """Nested blocks of every round, until each tree is one block."""
    size = nodes.agg(F.max("size")).first()[0] or 0
    rounds = [_rolled_up(nodes)]
    while size > BLOCK:
        size = -(-size // BLOCK)
        rounds.append(_rolled_up(rounds[-1].select(
            "tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("rank"), "node.digest",
            F.struct("tree", "block").alias("item"))))
    return rounds


def build(documents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` of every document.

    ``proof`` lists, from the leaf up, the digests left and right of the node on
    the way; a node alone in its run has empty ones. ``subroot`` is the digest of
    the document's source. Nulls, repeated rows and repeated ids are allowed: each
    row is a leaf, null ids come first and equal ids are ordered by digest. Null is
    a source of its own. Columns named in ``keep`` are handed through; others but
    the five hashed ones are not read. An empty table gives no rows.
    """
    leaves = documents.select(
        encoded(F.col("source")).alias("tree"), "doc_id", leaf_digest(*map(F.col, LEAF_COLUMNS)).alias("digest"),
        F.struct(*[F.col(name).alias(f"_{name}") for name in keep], F.lit(0).alias("_")).alias("kept"))
    nodes = ranked(leaves, ["doc_id", "digest"]).withColumn("item", F.struct("doc_id", "kept"))
    rounds = _rounds(nodes)
    sources = ranked(rounds[-1].select(F.lit("").alias("tree"), _source_of(F.col("tree")).alias("source"), "node.digest",
                                       F.struct("tree", "block").alias("item")), ["source"])
    upper = _rounds(sources)
    top = upper[-1].select("tree", "block", F.array().cast(PROOF).alias("proof"), F.lit("").alias("subroot"),
                           F.col("node.digest").alias("root"))
    for blocks in reversed(upper[1:]):
        top = _with_paths(blocks, top).select("item.*", "proof", "subroot", "root")
    above = _with_paths(upper[0], top).select("item.*", "proof", F.col("digest").alias("subroot"), "root")
    for blocks in reversed(rounds[1:]):
        above = _with_paths(blocks, above).select("item.*", "proof", "subroot", "root")
    return _with_paths(rounds[0], above).select(
        "item.doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof",
        *[F.col(f"item.kept._{name}").alias(name) for name in keep])


def _source_of(tree: Column) -> Column:
    """The source that ``encoded`` turned into the name of its tree."""
    return F.when(tree != "-", F.substr(tree, F.instr(tree, ":") + 1))
