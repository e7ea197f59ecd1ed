"""Mix sources to target weights by entropy balancing.

Every source has a target number of words. Among all ways to weight the
documents that reach the targets, entropy balancing takes the one closest to
the corpus as it is: a document's rate is the exponential of its source's
multiplier. The multipliers solve a convex dual problem by Newton's method. A
document counts towards one target only, so the problem's second derivatives form a
diagonal and each source's steps run where its row lies. Rates are then rounded
into whole copies.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.llm.manifest import ranked
from vellum.llm.text import ship_package
from vellum.storage import checkpoint

BUCKETS = 128
BROADCAST_ROWS = 200_000


def with_targets(sources: DataFrame, max_repeats: float) -> DataFrame:
    """``sources`` (source_size, weight) with ``target``: all words shared by weight.

    No target is above ``max_repeats`` times the source's size; what a capped source
    cannot take is shared again among the others. Each round caps at least
    one source or is the last, and brings one row of sums to the driver.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    share = 0.0  # words for each unit of weight
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    capped = -1
    while True:
        full = cap < F.lit(share) * F.col("weight")
        row = sources.agg(F.count_if(full).alias("capped"), F.sum(F.when(full, cap)).alias("taken"),
                          F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if row.capped == capped or not row.weight:
            return sources.withColumn("target", F.when(full, cap).otherwise(F.lit(share) * F.col("weight")))
        capped, share = row.capped, (total - (row.taken or 0.0)) / row.weight


def multiplier(size: Column, target: Column, tolerance: float = 1e-9, max_steps: int = 100) -> Column:
    """Newton's method for the multiplier at which ``size`` tilted words are ``target``.

    Steps are cut to length 1, which keeps the exponential in range. Not getting
    within ``tolerance`` of the target is an error.
    """
    mass = lambda x: size * F.exp(x)
    missed = lambda x: F.abs(mass(x) - target) > tolerance * target
    step = lambda x, _: F.when(missed(x), x - F.greatest(F.lit(-1.0), F.least(F.lit(1.0), 1 - target / mass(x)))).otherwise(x)
    return F.aggregate(F.sequence(F.lit(1), F.lit(max_steps)), F.lit(0.0), step, lambda x: F.when(
        missed(x), F.raise_error(F.lit("no multiplier found for a source's target")).cast("double")).otherwise(x))


def round_rates(groups: DataFrame) -> DataFrame:
    """Decide for each bucket of documents whether it gets one copy more.

    A source's buckets are gone through from its longest documents to its
    shortest, carrying the rounding error along, so that the error left is at
    most about half of the last, smallest bucket. ``groups`` has at most
    ``BUCKETS`` rows for each source and doubling of document size.
    """

    def diffuse(frames):
        source, owed, rows = None, 0.0, []
        for frame in frames:
            for row in frame.itertuples(index=False):
                if row.source_no != source:
                    source, owed = row.source_no, 0.0
                owed += (row.rate - int(row.rate)) * row.size
                extra = int(owed >= row.size / 2)
                owed -= extra * row.size
                rows.append((row.source_no, row.size_class, row.bucket, int(row.rate) + extra))
            yield pd.DataFrame(rows, columns=["source_no", "size_class", "bucket", "copies"])
            rows = []

    ship_package(groups.sparkSession)
    return (groups.repartition("source_no").sortWithinPartitions("source_no", F.desc("size_class"), "bucket")
            .mapInPandas(diffuse, "source_no long, size_class int, bucket int, copies int"))


def mix(documents: DataFrame, weights: list[float] | None = None, max_repeats: int = 3,
        id_column: str = "doc_id", source_column: str = "source", size_column: str = "size") -> DataFrame:
    """``documents`` with ``source_size``, ``target`` and ``copies``.

    Sources are numbered by code point, null last; source number i weighs
    ``weights[i % len(weights)]`` (default 1, 2, 3) and the targets add up to
    all words. A null size counts as 0; documents of size 0 get one copy. Rows
    with equal ids are separate documents and share their number of copies if
    their source and size agree. Added columns replace input columns of the
    same name. There may be any number of sources: their table stays in Spark and
    is broadcast only if it is counted to be small.
    """
    weights = weights or [1, 2, 3]
    size = F.coalesce(F.col(size_column), F.lit(0)).cast("long")
    size_class = F.floor(F.log2(F.greatest(size, F.lit(1)))).cast("int")
    bucket = F.pmod(F.xxhash64(F.col(id_column)), F.lit(BUCKETS)).cast("int")
    groups = checkpoint(
        documents.select(F.col(source_column).alias("source"), size.alias("size"), size_class.alias("size_class"),
                         bucket.alias("bucket"))
        .groupBy("source", "size_class", "bucket").agg(F.sum("size").alias("size")))
    sources = groups.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = ranked(sources.select(F.lit(0).alias("tree"), F.col("source").isNull().alias("last"), "source",
                                     "source_size"), ["last", "source"])
    weight = F.get(F.array(*[F.lit(float(x)) for x in weights]), (F.col("rank") % len(weights)).cast("int"))
    sources = with_targets(checkpoint(numbered.select("source", "source_size", F.col("rank").alias("source_no"),
                                                      weight.alias("weight"))), max_repeats)
    rate = F.when(F.col("target") > 0, F.least(F.exp(multiplier(F.col("source_size"), F.col("target"))),
                                               F.lit(float(max_repeats)))).otherwise(0.0)
    sources = sources.withColumn("rate", rate).withColumnRenamed("source", "_source")
    rated = checkpoint(groups.join(sources, groups["source"].eqNullSafe(sources["_source"])).drop("_source"))
    copies = round_rates(rated.where("size > 0").select("source_no", "size_class", "bucket", "size", "rate"))
    decided = checkpoint(rated.join(copies, ["source_no", "size_class", "bucket"], "left").select(
        F.col("source").alias("_source"), F.col("size_class").alias("_class"), F.col("bucket").alias("_bucket"),
        F.col("source_size").alias("_size"), F.col("target").alias("_target"),
        F.least("copies", F.lit(max_repeats)).alias("_copies")))
    if decided.count() <= BROADCAST_ROWS:
        decided = F.broadcast(decided)
    return (documents
            .join(decided, F.col(source_column).eqNullSafe(F.col("_source")) & (size_class == F.col("_class"))
                  & (bucket == F.col("_bucket")), "left")
            .withColumns({"source_size": F.col("_size"), "target": F.col("_target"),
                          "copies": F.when(size == 0, 1).otherwise(F.coalesce("_copies", F.lit(0)))})
            .drop("_source", "_class", "_bucket", "_size", "_target", "_copies"))
