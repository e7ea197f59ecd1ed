"""From raw documents to packed training sequences.

Each stage takes all documents that the stage before it kept. ``run`` writes
every stage's result below the session's shared folder and reads it back, so a
lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum import storage
from vellum.llm import mixing, packing, quality, secrets, simhash
from vellum.llm.queries import read
from vellum.llm.text import word_count
from vellum.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep, trained on the table ``labels``.

    Null and empty texts go, as do all with fewer than 50 words.
    """
    return quality.apply_rules(docs, read(spark, sf_dir, "labels")).where("kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id.

    A repeated row stays once. A null id counts as the largest.
    """
    return simhash.without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mask and ``n_chars`` counted anew."""
    masked = secrets.redact(secrets.find_secrets(docs))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, with sources weighted 1, 2, 3 in turn by words."""
    sized = docs.withColumn("_words", word_count(F.col("text")))
    mixed = mixing.mix(sized, size_column="_words")
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of at most 4096 tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("secret scan", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs, folder = read(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = storage.write(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
