"""The landing stage: routing files to loads, finding new files, scanning lines.

The stage is described by two tables: ``stage_files`` (one row per file:
``file_id, path, size_bytes, modified_at``) and ``stage_lines`` (one row per
physical line: ``file_id, line_no, body``). Files are routed to the customer
or order load by a pattern on their relative path alone; a file is new when
its path, size and modification time match no load-log row, so a rewritten
file is loaded again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.json_text import first_value, is_single_value, line_text, parse_marked

# Path patterns of the two loads. They must match the whole relative path and
# are case-sensitive, so 'ORDERS.JSON' and '.txt' files are not loaded.
CUSTOMER_PATTERN = r".*customers.*\.json.*"
ORDER_PATTERN = r".*orders.*\.json.*"

CUSTOMERS = "customers"
ORDERS = "orders"

FILE_KEY = ["path", "size_bytes", "modified_at"]


def matches_whole(text: Column, pattern: str) -> Column:
    """Whether the whole of ``text`` matches ``pattern`` (not just a part)."""
    return text.rlike(r"\A(?:" + pattern + r")\z")


def route_files(stage_files: DataFrame) -> DataFrame:
    """Every staged file with ``to_customers`` and ``to_orders`` flags."""
    return stage_files.select(
        "file_id", "path", "size_bytes", "modified_at",
        matches_whole(F.col("path"), CUSTOMER_PATTERN).alias("to_customers"),
        matches_whole(F.col("path"), ORDER_PATTERN).alias("to_orders"),
    )


def files_to_load(stage_files: DataFrame, load_history: DataFrame) -> DataFrame:
    """Routed files whose (path, size, modification time) was never loaded."""
    loaded = load_history.select(*FILE_KEY).dropDuplicates()
    routed = route_files(stage_files).where(F.col("to_customers") | F.col("to_orders"))
    return routed.join(loaded, FILE_KEY, "left_anti").select(
        "file_id", "path", "size_bytes", "modified_at", "to_customers", "to_orders")


def scan_lines(stage_lines: DataFrame) -> DataFrame:
    """Classify every staged line as a good document, a malformed line or blank.

    Columns: the input's columns except ``body``, then ``text`` (the trimmed
    line), ``value`` (the parsed variant, NULL unless good) and ``status``
    ('good', 'bad' or 'blank').

    Parsing is the costly step, so it happens once per line: the parse comes
    out of a one-row generator, and filters on ``status`` or ``value`` cannot
    be pushed below a generator (pushing them through a plain projection
    would copy the parse into the filter).
    """
    keep = [c for c in stage_lines.columns if c != "body"]
    text = F.col("text")
    parsed = stage_lines.select(*keep, line_text(F.col("body")).alias("text")).select(
        *keep, F.inline(F.array(F.struct(text, parse_marked(text).alias("_parsed")))))
    single = is_single_value(F.col("text"), F.col("_parsed"))
    status = (F.when(F.col("text") == "", "blank").when(single, "good").otherwise("bad"))
    classified = parsed.select(*keep, "text", "_parsed", status.alias("status"))
    return classified.select(*keep, "text",
                             F.when(F.col("status") == "good", first_value(F.col("_parsed"))).alias("value"),
                             "status")


def json_document_scan(stage_lines: DataFrame) -> DataFrame:
    """Non-blank lines with ``ok`` and ``doc`` (the trimmed text when ok)."""
    scanned = scan_lines(stage_lines).where(F.col("status") != "blank")
    ok = F.col("status") == "good"
    return scanned.select("file_id", "line_no", ok.alias("ok"),
                          F.when(ok, F.col("text")).alias("doc"))


def malformed_line_report(stage_files: DataFrame, stage_lines: DataFrame) -> DataFrame:
    """Good, malformed and blank line counts for every staged file."""
    counts = scan_lines(stage_lines).groupBy("file_id").agg(
        F.count_if(F.col("status") == "good").alias("good_lines"),
        F.count_if(F.col("status") == "bad").alias("bad_lines"),
        F.count_if(F.col("status") == "blank").alias("blank_lines"),
    )
    zero = F.lit(0).cast("bigint")
    return stage_files.select("file_id", "path").join(counts, "file_id", "left").select(
        "file_id", "path",
        F.coalesce("good_lines", zero).alias("good_lines"),
        F.coalesce("bad_lines", zero).alias("bad_lines"),
        F.coalesce("blank_lines", zero).alias("blank_lines"),
    )


def good_documents(scanned: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Good documents of scanned lines with their file's routing flags, once per entity it routes to.

    Columns: ``entity, file_id, path, modified_at, line_no, raw_data`` (the
    trimmed text), ``doc`` (its variant) and any ``extra`` columns.
    """
    entity = F.explode(F.array_compact(F.array(
        F.when(F.col("to_customers"), F.lit(CUSTOMERS)),
        F.when(F.col("to_orders"), F.lit(ORDERS)))))
    return scanned.where(F.col("status") == "good").select(
        entity.alias("entity"), "file_id", "path", "modified_at", "line_no",
        F.col("text").alias("raw_data"), F.col("value").alias("doc"), *(extra or []))


def entity_documents(files: DataFrame, stage_lines: DataFrame, extra: list[str] | None = None,
                     entity: str | None = None) -> DataFrame:
    """Good documents of the given routed files; of one entity, if given.

    ``files`` carries routing flags (see ``route_files``). Lines of other files
    are dropped before parsing, so the cost follows the files asked for and
    not the age of the stage. A file that feeds both entities is parsed once.
    """
    flags = {CUSTOMERS: F.col("to_customers"), ORDERS: F.col("to_orders")}
    wanted = files.where(flags[entity] if entity else flags[CUSTOMERS] | flags[ORDERS]).select(
        "file_id", "path", "modified_at", "to_customers", "to_orders", *(extra or []))
    docs = good_documents(scan_lines(stage_lines.join(wanted, "file_id")), extra)
    return docs.where(F.col("entity") == entity) if entity else docs


def routed_lines(lines: DataFrame) -> DataFrame:
    """Lines that carry their file's ``path``, with routing flags (no join needed)."""
    return lines.withColumns({"to_customers": matches_whole(F.col("path"), CUSTOMER_PATTERN),
                              "to_orders": matches_whole(F.col("path"), ORDER_PATTERN)})


def routed_documents(stage_files: DataFrame, stage_lines: DataFrame, entity: str | None = None) -> DataFrame:
    """Good documents of every routed file (of one entity, if given), loaded before or not."""
    return entity_documents(route_files(stage_files), stage_lines, entity=entity)


def object_documents(docs: DataFrame) -> DataFrame:
    """Only documents whose value is a JSON object."""
    return docs.where(F.col("raw_data").startswith("{"))


def pending_feed_rows(stage_files: DataFrame, stage_lines: DataFrame, offset) -> DataFrame:
    """Good documents of routed files modified after ``offset``: a change feed.

    ``offset`` is a TIMESTAMP_NTZ column literal.
    """
    files = route_files(stage_files).where(F.col("modified_at") > offset)
    return entity_documents(files, stage_lines).select("entity", "file_id", "line_no", "raw_data")


def feed_has_data(stage_files: DataFrame, stage_lines: DataFrame,
                  load_history: DataFrame) -> DataFrame:
    """One row: whether each feed has a good document in a file not yet loaded."""
    docs = entity_documents(files_to_load(stage_files, load_history), stage_lines)
    return docs.agg(
        F.coalesce(F.max(F.col("entity") == CUSTOMERS), F.lit(False)).alias("customers_ready"),
        F.coalesce(F.max(F.col("entity") == ORDERS), F.lit(False)).alias("orders_ready"),
    )


def assign_deliveries(files: DataFrame, first_day: date) -> DataFrame:
    """Add ``delivery_date`` (the day of ``modified_at``, earlier files to the first day)."""
    first = F.lit(first_day.isoformat()).cast("date")
    return files.withColumn("delivery_date", F.greatest(F.to_date("modified_at"), first))
