"""Corpus jobs: each applies an operator to a whole table of ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm import (language_model, mixing, nearest, packing, quality, secrets, simhash, substring_dedup,
                        token_counts, url_filter, vector_groups)
from vellum.llm.text import word_count

SITE_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
              "net/es/": "block", "net/fr/": "block"}


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each, sources weighted 1, 2, 3 in turn.

    No document is taken more than three times.
    """
    sized = read(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixing.mix(sized).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"), "copies")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, all spans, and a digest of the patterns' spans."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    names = F.array(*[F.lit(kind) for kind in secrets.KINDS])
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(names, x["kind_no"]), x["start"], x["end"])), ",")
    count = lambda no: F.size(F.filter("secret_spans", lambda x: x["kind_no"] == no)).cast("long")
    return secrets.find_secrets(documents, keep_text=False).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(joined(F.filter("secret_spans", lambda x: x["kind_no"] < 3)), 256).alias("base_sha256"),
        joined("secret_spans").alias("spans"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token sequences of at most 4096: where each piece of a document lies."""
    return packing.pack(read(spark, tables_dir, "documents"))


def token_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens by encoded length, with totals for every context limit."""
    return token_counts.length_histogram(token_counts.document_lengths(read(spark, tables_dir, "documents")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    return substring_dedup.remove_repeats(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path and verdict, by site rules and else by its host's reputation.

    A page's path ends in the number of the document extracted from it, whose
    quality label tells how the page turned out.
    """
    pages = read(spark, tables_dir, "pages").select("page_id", "url")
    number = F.regexp_extract(url_filter.url_parts(F.col("url"))[1], r"/(\d{1,18})(?:\.html)?/?$", 1)
    labels = read(spark, tables_dir, "labels").where("doc_id is not null").groupBy("doc_id").agg(
        (1 - F.min("quality")).alias("outcome"))
    pages = (pages.withColumn("document", number.try_cast("long"))
             .join(labels.withColumnRenamed("doc_id", "document"), "document", "left"))
    return url_filter.judge_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest.search(vectors, vectors.where("vec_id % 20 = 0"))


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's links to others of its label with a cosine of 0.98 or more, and its group."""
    return vector_groups.near_groups(read(spark, tables_dir, "embeddings"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    return quality.apply_rules(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")).select(
        "doc_id", *quality.COUNTS, "base_failed", "kept", "quality_score")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability, learning from six sevenths of the documents."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    documents = read(spark, tables_dir, "documents").select("doc_id", "text", "lang", (part == 2).alias("held_out"))
    return language_model.score_texts(documents)
