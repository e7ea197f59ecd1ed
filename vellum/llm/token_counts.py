"""Token counts for every context limit, from one exact length histogram."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.text import map_batches
from vellum.llm.tokens import WordEncoder, read_tokenizer
from vellum.storage import checkpoint

BLOCK = 1024


def document_lengths(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``n_tokens`` of each document; 0 for a null or empty text."""
    content = read_tokenizer(tokenizer)

    def count(batch):
        encoder = WordEncoder.shared(content)
        return {"n_tokens": [len(encoder.encode(text.as_py())) // 4 for text in batch["text"]]}

    return map_batches(documents.select(F.col("text").cast("binary").alias("text")), count, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per encoded length L, with sums that answer a context limit of L.

    - ``documents``: documents of exactly L tokens;
    - ``documents_from``, ``tokens_from``: documents of L or more tokens, and their tokens;
    - ``truncated_tokens``: all tokens left when every document is cut to L;
    - ``share_below``: share of documents shorter than L, for quantiles.

    A limit between two lengths L1 < limit < L2 keeps ``truncated_tokens`` of
    L2 less (L2 - limit) for each of ``documents_from`` of L2. Sums run from
    the longest length down, first within blocks of ``BLOCK`` lengths, then
    over the blocks, so no task sees all lengths. An empty table gives no row.
    """
    bins = checkpoint(lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))
                      .withColumn("block", F.floor(F.col("n_tokens") / BLOCK)))
    tokens = F.col("documents") * F.col("n_tokens")
    down = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = (bins.groupBy("block").agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
              .select("block", F.coalesce(F.sum("d").over(down), F.lit(0)).alias("later_documents"),
                      F.coalesce(F.sum("t").over(down), F.lit(0)).alias("later_tokens"),
                      F.sum("d").over(everything).alias("all_documents"),
                      F.sum("t").over(everything).alias("all_tokens")))
    within = (Window.partitionBy("block").orderBy(F.desc("n_tokens"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (bins.join(blocks, "block")
            .withColumn("documents_from", F.sum("documents").over(within) + F.col("later_documents"))
            .withColumn("tokens_from", F.sum(tokens).over(within) + F.col("later_tokens"))
            .select("n_tokens", "documents", "documents_from", "tokens_from",
                    (F.col("all_tokens") - F.col("tokens_from") + F.col("documents_from") * F.col("n_tokens"))
                    .alias("truncated_tokens"),
                    (1 - F.col("documents_from") / F.col("all_documents")).alias("share_below")))
