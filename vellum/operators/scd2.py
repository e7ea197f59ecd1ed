"""Type 2 history for the customer dimension.

Dimension rows: ``customer_id, name, email, city, country, is_current,
start_date, end_date``. A change to a tracked column (city or email) closes
the current version and opens a new one; validity is ``[start_date,
end_date)`` with one batch timestamp used both to close and to open.

Two maintenance modes are offered:

* ``apply_literal``: close current rows that some incoming document changes
  (plain SQL comparison, so NULL never differs), then insert every document
  as a new current version: an UPDATE followed by an INSERT, both reading
  the same batch. Re-sent unchanged customers end with two current rows,
  which the uniqueness check then reports.
* ``apply_clean``: one document per customer and batch, a new version only
  for new or changed customers, untracked columns updated in place, exactly
  one current row per customer afterwards.

The change test never joins documents row by row: incoming documents are
reduced to one row per customer (smallest and largest city and email), which
decides "some document differs" with a plain equi-join whatever the number of
documents per customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum import schemas
from vellum.operators.neighbours import with_previous

DIMENSION_COLUMNS = ["customer_id", "name", "email", "city", "country", "is_current",
                     "start_date", "end_date"]
TRACKED = ("city", "email")


def current_customers(dimension: DataFrame) -> DataFrame:
    """Rows whose ``is_current`` is true (false and NULL are left out)."""
    return dimension.where(F.col("is_current") == F.lit(True))


def _differs_from_some(row_value: Column, low: Column, high: Column) -> Column:
    """SQL ``row <> doc`` for at least one document, given the documents' range."""
    return (row_value.isNotNull() & low.isNotNull()
            & ((low != row_value) | (high != row_value)))


def _tracked_ranges(batch: DataFrame, *keys: str) -> DataFrame:
    return batch.where(F.col("customer_id").isNotNull()).groupBy("customer_id", *keys).agg(
        F.min("city").alias("_city_lo"), F.max("city").alias("_city_hi"),
        F.min("email").alias("_email_lo"), F.max("email").alias("_email_hi"),
        F.lit(True).alias("_in_batch"))


def _changed_by_ranges() -> Column:
    """Whether a row's city or email differs from some document of the joined ranges."""
    return (_differs_from_some(F.col("city"), F.col("_city_lo"), F.col("_city_hi"))
            | _differs_from_some(F.col("email"), F.col("_email_lo"), F.col("_email_hi")))


def _with_changed_flag(dimension: DataFrame, batch: DataFrame) -> DataFrame:
    ranges = _tracked_ranges(batch)
    joined = dimension.join(ranges, "customer_id", "left")
    changed = ((F.col("is_current") == F.lit(True)) & F.col("_in_batch").isNotNull()
               & _changed_by_ranges())
    return joined.withColumn("_changed", F.coalesce(changed, F.lit(False)))


def changed_current(dimension: DataFrame, batch: DataFrame) -> DataFrame:
    """Current rows that some batch document changes in city or email."""
    return _with_changed_flag(dimension, batch).where("_changed").select(*DIMENSION_COLUMNS)


def close_changed(dimension: DataFrame, batch: DataFrame, batch_ts: Column) -> DataFrame:
    """Every row once; changed current rows get ``is_current`` false and ``end_date``."""
    flagged = _with_changed_flag(dimension, batch)
    changed = F.col("_changed")
    return flagged.select(
        "customer_id", "name", "email", "city", "country",
        F.when(changed, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        "start_date",
        F.when(changed, batch_ts).otherwise(F.col("end_date")).alias("end_date"),
    )


def new_versions(batch: DataFrame, batch_ts: Column) -> DataFrame:
    """Each batch document as an open, current version starting at ``batch_ts``."""
    started = batch.select("customer_id", "name", "email", "city", "country", batch_ts.alias("start_date"))
    return schemas.conform(started, schemas.CUSTOMER_VERSIONS, schemas.DIMENSION_DEFAULTS)


def insert_versions(dimension: DataFrame, batch: DataFrame, batch_ts: Column) -> DataFrame:
    """All rows unchanged plus every batch document as a new current version."""
    return dimension.select(*DIMENSION_COLUMNS).unionByName(new_versions(batch, batch_ts))


def apply_literal(dimension: DataFrame, batch: DataFrame, batch_ts: Column) -> DataFrame:
    """Close changed current rows, then insert every document (same batch for both)."""
    return insert_versions(close_changed(dimension, batch, batch_ts), batch, batch_ts)


def _one_document_per_key(batch: DataFrame, keys: list[str]) -> DataFrame:
    """Per non-NULL customer (and ``keys``): the latest document (``updated_at``,
    NULL oldest, then greatest path, line number, file). Documents with a NULL
    customer id each stay a row of their own. One aggregation serves both, so
    the batch is read once."""
    document = F.struct("name", "email", "city", "country")
    recency = F.struct("updated_at", "path", "line_no", "file_id")
    own_row = F.when(F.col("customer_id").isNull(), F.struct("file_id", "path", "line_no"))
    return (batch.groupBy("customer_id", *keys, own_row.alias("_own"))
            .agg(F.max_by(document, recency).alias("d"))
            .select("customer_id", *keys, "d.*"))


def latest_per_customer(batch: DataFrame) -> DataFrame:
    """One document per non-NULL customer: latest ``updated_at`` (NULL oldest),
    then greatest path, then greatest line number."""
    return _one_document_per_key(batch, []).where(F.col("customer_id").isNotNull())


def apply_clean(dimension: DataFrame, batch: DataFrame, batch_ts: Column) -> DataFrame:
    """Type 2 maintenance with one current row per customer.

    ``batch`` needs ``customer_id, name, email, city, country, updated_at,
    path, line_no, file_id``. A customer whose single current row already has
    the document's city and email (NULL equals NULL) keeps that row, which
    takes the document's name and country; otherwise its current rows are
    closed and the document opens a new version. NULL-key documents are added
    as they are.
    """
    per_key = _one_document_per_key(batch, [])
    chosen = per_key.where(F.col("customer_id").isNotNull())
    current = current_customers(dimension).where(F.col("customer_id").isNotNull()) \
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"),
                                    F.any_value("city").alias("_cur_city"),
                                    F.any_value("email").alias("_cur_email"))
    decided = chosen.join(current, "customer_id", "left").withColumn(
        "_same",
        F.coalesce((F.col("_n") == 1) & F.col("_cur_city").eqNullSafe(F.col("city"))
                   & F.col("_cur_email").eqNullSafe(F.col("email")), F.lit(False)))
    decisions = decided.select("customer_id", "_same", F.col("name").alias("_doc_name"),
                               F.col("country").alias("_doc_country"))
    flagged = dimension.join(decisions, "customer_id", "left")
    is_cur = F.coalesce(F.col("is_current") == F.lit(True), F.lit(False))
    keep = is_cur & F.col("_same")
    close = is_cur & (~F.col("_same"))
    kept = flagged.select(
        "customer_id",
        F.when(keep, F.col("_doc_name")).otherwise(F.col("name")).alias("name"),
        "email", "city",
        F.when(keep, F.col("_doc_country")).otherwise(F.col("country")).alias("country"),
        F.when(close, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        "start_date",
        F.when(close, batch_ts).otherwise(F.col("end_date")).alias("end_date"),
    )
    opened = new_versions(decided.where(~F.col("_same")), batch_ts)
    anonymous = new_versions(per_key.where(F.col("customer_id").isNull()), batch_ts)
    return kept.unionByName(opened).unionByName(anonymous)


def _versions_of_states(states: DataFrame) -> DataFrame:
    """Versions from what was known of each customer at each ``start_date``.

    Neighbouring states with equal city and email (NULL equals NULL) form one
    version, which takes name and country from the last of them: the state before
    the next version's first, or the customer's last.
    """
    known = ["city", "email", "name", "country"]
    linked = with_previous(states, "customer_id", [F.asc_nulls_first("start_date")], known)
    opens = (F.col("previous").isNull() | ~F.col("previous.city").eqNullSafe(F.col("city"))
             | ~F.col("previous.email").eqNullSafe(F.col("email")))
    first = linked.where(opens).select("customer_id", "start_date", "city", "email", F.col("previous").alias("before"))
    versions = with_previous(first, "customer_id", [F.desc_nulls_last("start_date")], ["start_date", "before"]) \
        .withColumnRenamed("previous", "next")
    latest = states.groupBy("customer_id").agg(F.max(F.struct("start_date", "name", "country")).alias("latest"))
    is_last = F.col("next").isNull()
    said = lambda name: F.when(is_last, F.col(f"latest.{name}")).otherwise(F.col(f"next.before.{name}")).alias(name)
    return versions.join(latest, "customer_id").select(
        "customer_id", said("name"), "email", "city", said("country"), is_last.alias("is_current"), "start_date",
        F.col("next.start_date").alias("end_date"))


def rebuild_from_batches(batches: DataFrame) -> DataFrame:
    """The dimension that applying ``apply_clean`` batch after batch to an empty
    dimension gives, computed in one pass.

    ``batches`` holds customer documents with ``batch_ts`` (batches apply in
    its order) and the ``apply_clean`` batch columns. Starting empty, every
    customer has one current row after its first batch, and a batch opens a
    version exactly when its document's city or email differs (NULL-safely)
    from the previous batch's document. Versions are therefore runs of equal
    (city, email) in batch order: gaps and islands over at most one document
    per customer and batch.
    """
    grouped = _one_document_per_key(batches, ["batch_ts"]).withColumnRenamed("batch_ts", "start_date")
    keyed = _versions_of_states(grouped.where(F.col("customer_id").isNotNull()))
    anonymous = new_versions(grouped.where(F.col("customer_id").isNull()), F.col("start_date"))
    return keyed.unionByName(anonymous)


def repaired(dimension: DataFrame) -> DataFrame:
    """The history with gap-free validity and one current row per customer.

    Of rows that start together the greatest by email, city, name and country
    counts (NULL lowest). Stored flags and end dates are worked out anew: a
    version ends where the next starts, and the latest is open, since
    customers are never deleted. Rows without a customer id are left out.
    """
    state = F.max(F.struct("email", "city", "name", "country"))
    states = (dimension.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id", "start_date").agg(state.alias("s"))
              .select("customer_id", "start_date", "s.*"))
    return _versions_of_states(states)


def growth_by_batch(dimension: DataFrame, batches: DataFrame, dates: DataFrame) -> DataFrame:
    """Versions that ``apply_literal`` opens and closes, batch after batch.

    ``batches`` holds customer documents with the ``delivery_date`` of their
    batch, ``dates`` every delivery date once. A version is closed by the first
    later batch with a document that differs from it, so each distinct version
    meets its customer's batches once instead of the dimension being rewritten
    per batch.
    """
    current = current_customers(dimension)
    versions = (current.select("customer_id", "city", "email", F.lit(None).cast("date").alias("opened_on"))
                .unionByName(batches.select("customer_id", "city", "email",
                                            F.col("delivery_date").alias("opened_on")))
                .where(F.col("customer_id").isNotNull())
                .groupBy("customer_id", "city", "email", "opened_on").agg(F.count(F.lit(1)).alias("rows")))
    ranges = _tracked_ranges(batches, "delivery_date")
    later = F.col("opened_on").isNull() | (F.col("delivery_date") > F.col("opened_on"))
    closed = (versions.join(ranges, "customer_id").where(later & _changed_by_ranges())
              .groupBy("customer_id", "city", "email", "opened_on", "rows")
              .agg(F.min("delivery_date").alias("delivery_date"))
              .groupBy("delivery_date").agg(F.sum("rows").alias("closed")))
    opened = batches.groupBy("delivery_date").agg(F.count(F.lit(1)).alias("opened"))
    steps = (dates.join(opened, "delivery_date", "left").join(closed, "delivery_date", "left")
             .fillna(0, ["opened", "closed"]))
    # One row per delivery: the running totals need no partitions.
    upto = Window.orderBy("delivery_date").rowsBetween(Window.unboundedPreceding, 0)
    before = dimension.agg(F.count(F.lit(1))).scalar()
    current_before = current.agg(F.count(F.lit(1))).scalar()
    return steps.select(
        "delivery_date", "opened", "closed",
        F.sum("opened").over(upto).alias("_opened"),
        F.sum(F.col("opened") - F.col("closed")).over(upto).alias("_added")).select(
        "delivery_date", "opened", "closed",
        (before + F.col("_opened")).alias("total_versions"),
        (current_before + F.col("_added")).alias("current_versions"))


def as_of(dimension: DataFrame, moment: Column) -> DataFrame:
    """Rows valid at ``moment`` whatever their current flag (NULL keys included)."""
    valid = (F.col("start_date") <= moment) & (F.col("end_date").isNull()
                                               | (moment < F.col("end_date")))
    return dimension.where(valid).select("customer_id", "name", "email", "city", "country",
                                         "start_date", "end_date")


def interval_audit(dimension: DataFrame) -> DataFrame:
    """Customers whose history has a wrong number of current rows, overlapping or
    gapped validity, or current flags that contradict end dates."""
    keyed = dimension.where(F.col("customer_id").isNotNull()).select("customer_id", "is_current", "start_date", "end_date")
    ordered = with_previous(keyed, "customer_id", [F.asc_nulls_first("start_date"), F.asc_nulls_last("end_date")],
                            ["end_date"])
    previous_end = F.col("previous.end_date")
    has_previous = F.col("previous").isNotNull()
    rows = ordered.select(
        "customer_id",
        (F.col("is_current") == F.lit(True)).alias("_current"),
        (has_previous & (previous_end.isNull() | (F.col("start_date") < previous_end)))
        .alias("_overlap"),
        (has_previous & previous_end.isNotNull() & (F.col("start_date") > previous_end))
        .alias("_gap"),
        (F.coalesce(F.col("is_current") == F.lit(True), F.lit(False))
         & F.col("end_date").isNotNull()
         | ~F.coalesce(F.col("is_current") == F.lit(True), F.lit(False))
         & F.col("end_date").isNull()).alias("_inconsistent"),
    )
    audit = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if("_current").alias("current_rows"),
        F.count_if("_overlap").alias("overlaps"),
        F.count_if("_gap").alias("gaps"),
        F.count_if("_inconsistent").alias("inconsistent"),
    )
    return audit.where((F.col("current_rows") != 1) | (F.col("overlaps") > 0)
                       | (F.col("gaps") > 0) | (F.col("inconsistent") > 0))


def attribute_changes(dimension: DataFrame) -> DataFrame:
    """A change log: which attributes differ between consecutive versions."""
    attributes = ["name", "email", "city", "country"]
    keyed = dimension.where(F.col("customer_id").isNotNull()).select("customer_id", "start_date", *attributes)
    ordered = with_previous(keyed, "customer_id", [F.asc_nulls_first(c) for c in ("start_date", *attributes)], attributes)
    flags = [(~F.col(f"previous.{a}").eqNullSafe(F.col(a))).alias(f"{a}_changed") for a in attributes]
    pairs = ordered.select("customer_id", F.col("start_date").alias("changed_at"),
                           F.col("previous").isNotNull().alias("_has_previous"), *flags)
    any_change = F.col("name_changed") | F.col("email_changed") | F.col("city_changed") \
        | F.col("country_changed")
    return pairs.where(F.col("_has_previous") & any_change).drop("_has_previous")
