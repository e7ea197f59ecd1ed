"""Merges built from joins and unions, since Parquet has no MERGE or UPDATE.

* ``new_order_lines`` / ``insert_only``: the fact merge inserts an incoming
  line only when no fact has its (order_id, item_name); NULL keys never
  match, so such lines are always inserted, and repeats inside one batch are
  all kept (dropping them would lose revenue).
* ``upsert``: matched target rows take the source values (a NULL source value
  overwrites), unmatched source rows are added, other target rows are kept.
* ``merge_classes``: the same match, labelled row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.operators.joins import broadcast_if_small

ORDER_KEY = ["order_id", "item_name"]
FACT_COLUMNS = ["order_id", "customer_id", "item_name", "price", "qty", "total_item_cost",
                "order_date", "loaded_at"]


class MergeConflictError(ValueError):
    """Raised when a target row would be matched by several source rows."""


def known_lines(batch: DataFrame, facts: DataFrame) -> DataFrame:
    """The facts' lines of orders the batch mentions.

    The batch is small next to the facts, so the facts are first semi-joined
    with the batch's distinct order ids, broadcast when counting shows they
    are few: then only the matching lines are shuffled instead of every fact.
    ``batch`` should be materialised, since it is counted.
    """
    batch_orders = broadcast_if_small(
        batch.select("order_id").where(F.col("order_id").isNotNull()).distinct())
    return facts.where(F.col("order_id").isNotNull()).join(batch_orders, "order_id", "left_semi")


def existing_keys_for(batch: DataFrame, facts: DataFrame) -> DataFrame:
    """The facts' (order_id, item_name) keys for orders the batch mentions (see ``known_lines``)."""
    return known_lines(batch, facts.select(*ORDER_KEY).where(F.col("item_name").isNotNull()))


def new_order_lines(batch: DataFrame, facts: DataFrame) -> DataFrame:
    """Batch lines whose (order_id, item_name) no fact row has."""
    return batch.join(existing_keys_for(batch, facts), ORDER_KEY, "left_anti")


def insert_only(facts: DataFrame, batch: DataFrame, batch_ts: Column) -> DataFrame:
    """The fact table after inserting the batch's new lines stamped ``batch_ts``."""
    added = new_order_lines(batch, facts).select(
        "order_id", "customer_id", "item_name", "price", "qty", "total_item_cost",
        "order_date", batch_ts.alias("loaded_at"))
    return facts.select(*FACT_COLUMNS).unionByName(added)


def _matched(target: DataFrame, source: DataFrame, keys: list[str], null_safe: bool = False):
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in target.columns],
                      F.lit(True).alias("_in_target"))
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in source.columns],
                      F.lit(True).alias("_in_source"))
    condition = None
    for key in keys:
        left, right = F.col(f"t_{key}"), F.col(f"s_{key}")
        part = left.eqNullSafe(right) if null_safe else left == right
        condition = part if condition is None else condition & part
    return t.join(s, condition, "full_outer")


def upsert(target: DataFrame, source: DataFrame, keys: list[str],
           null_safe: bool = False) -> DataFrame:
    """Matched target rows take all source columns; unmatched rows of both are kept.

    Presence is taken from a marker on each side, never from a nullable key.
    Keys match with SQL equality, so a NULL key never matches and its source
    row is added again on every upsert; ``null_safe`` matches NULL with NULL.
    """
    joined = _matched(target, source, keys, null_safe)
    from_source = F.col("_in_source").isNotNull()
    return joined.select(*[
        F.when(from_source, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c)
        for c in target.columns])


def conflicting_keys(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Target key values that two or more source rows match."""
    repeated = source.groupBy(key).count().where(F.col("count") > 1).select(key)
    return repeated.join(target.select(key).distinct(), key, "left_semi")


def checked_upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """``upsert`` that refuses a target row matched by several source rows.

    Raises ``MergeConflictError`` before anything is written, with the number
    of such keys and up to ten of them.
    """
    conflicts = conflicting_keys(target, source, key)
    examples = [row[0] for row in conflicts.limit(10).collect()]
    if examples:
        raise MergeConflictError(f"several source rows match one target row for {conflicts.count()}"
                                 f" values of {key}, such as {examples}")
    return upsert(target, source, [key])


def upsert_skipping_conflicts(target: DataFrame, source: DataFrame, key: str):
    """``upsert`` for every key but those where a target row meets several
    source rows; those target rows stay as they are.

    Returns the merged rows and the skipped keys, for a refresh that must not
    stop (a stream) yet has to report what it could not merge.
    """
    conflicts = conflicting_keys(target, source, key)
    merged = upsert(target, source.join(conflicts, key, "left_anti"), [key])
    return merged, conflicts


def merge_classes(target: DataFrame, source: DataFrame, key: str,
                  values: list[str]) -> DataFrame:
    """Each row of the upsert labelled 'matched', 'source_only' or 'target_only'."""
    joined = _matched(target, source, [key])
    in_t = F.col("_in_target").isNotNull()
    in_s = F.col("_in_source").isNotNull()
    label = (F.when(in_t & in_s, "matched").when(in_s, "source_only")
             .otherwise("target_only"))
    return joined.select(
        F.coalesce(F.col(f"t_{key}"), F.col(f"s_{key}")).alias(key),
        label.alias("merge_class"),
        *[F.col(f"t_{v}").alias(f"target_{v}") for v in values],
        *[F.col(f"s_{v}").alias(f"source_{v}") for v in values])


def ignored_corrections(batch: DataFrame, facts: DataFrame) -> DataFrame:
    """Re-sent lines that differ from every fact with their key but are not inserted.

    Compared NULL-safely on customer, price, quantity, cost and order time,
    money at two decimals. ``fact_lines`` counts the facts with the key.
    """
    compared = ["customer_id", "price", "qty", "total_item_cost", "order_date"]

    def normalised(df: DataFrame) -> DataFrame:
        return df.withColumn("price", F.round("price", 2)).withColumn(
            "total_item_cost", F.round("total_item_cost", 2))

    batch_orders = broadcast_if_small(
        batch.select("order_id").where(F.col("order_id").isNotNull()).distinct())
    keyed_facts = facts.where(F.col("order_id").isNotNull() & F.col("item_name").isNotNull()) \
        .join(batch_orders, "order_id", "left_semi")
    counts = keyed_facts.groupBy(*ORDER_KEY).agg(F.count(F.lit(1)).alias("fact_lines"))
    versions = normalised(keyed_facts.select(*ORDER_KEY, *compared)).distinct()
    lines = normalised(batch).join(counts, ORDER_KEY)
    same = None
    for c in ORDER_KEY + compared:
        part = lines[c].eqNullSafe(versions[c])
        same = part if same is None else same & part
    differing = lines.join(versions, same, "left_anti")
    return differing.select("file_id", "line_no", "item_index", "order_id", "item_name",
                            "fact_lines")


def replace_orders(facts: DataFrame, lines: DataFrame, batch_ts: Column) -> DataFrame:
    """The facts with every delivered order as its latest document states it.

    ``lines`` are order lines with their document's ``modified_at, file_id,
    line_no``, materialised, since they are read several times. The latest
    document's lines replace all facts of its order. Lines without an order id
    belong to no order and are added; facts of other orders stay as they are.
    """
    document = F.struct("modified_at", "file_id", "line_no")
    keyed = lines.where(F.col("order_id").isNotNull())
    latest = keyed.groupBy("order_id").agg(F.max(document).alias("_latest"))
    stated = keyed.join(latest, "order_id").where(document == F.col("_latest")).drop("_latest")
    added = stated.unionByName(lines.where(F.col("order_id").isNull())).withColumn("loaded_at", batch_ts)
    delivered = broadcast_if_small(keyed.select("order_id").distinct())
    return facts.join(delivered, "order_id", "left_anti").select(*FACT_COLUMNS).unionByName(
        added.select(*FACT_COLUMNS))
