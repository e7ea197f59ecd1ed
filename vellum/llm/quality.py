"""Quality rules: fixed limits, then boosted trees over document statistics.

The trees learn from labelled documents which mixtures of symbols, capitals and
repetition mark junk. Some statistics may only lower a document's score.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.boosted_trees import Forest, fit
from vellum.llm.text import add_columns, map_batches, word_hashes, words

TRAINING_ROWS = 20_000
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
SPACE = np.array([9, 10, 11, 12, 13, 32])
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Each feature with the direction in which it may move the score.
FEATURES = {"words": 0, "word_length": 0, "symbols": -1, "repeated_lines": -1, "repeated_words": -1,
            "capitals": 0, "exclamations": -1, "digits": 0, "stops": 0, "distinct_words": 0}


def statistics(text: bytes | None) -> tuple[list[int], list[float]]:
    """The counts named in ``COUNTS`` and the features of one whole text."""
    tokens = words(text)
    if not tokens:
        return [0] * len(COUNTS), [0.0] * len(FEATURES)
    n = len(tokens)
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    chars = int(seen[:0x80].sum() + seen[0xC0:].sum() - seen[SPACE].sum())
    symbols = int(seen[SYMBOLS].sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated_lines = len(lines) - len(set(lines))
    repeated = repeated_words(word_hashes(tokens))
    letters = max(int(seen[65:91].sum() + seen[97:123].sum()), 1)
    features = [np.log1p(n), chars / n, symbols / chars, repeated_lines / len(lines), repeated / n,
                seen[65:91].sum() / letters, seen[33] / n, seen[48:58].sum() / chars, seen[46] / n,
                len(set(tokens)) / n]
    return [n, chars, symbols, repeated_lines, repeated], features


def repeated_words(hashes: np.ndarray) -> int:
    """How many words lie in a window of three words that occurs twice or more."""
    if len(hashes) < 4:
        return 0
    windows = (hashes[:-2] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:-1]) * np.uint64(0xBF58476D1CE4E5B9) + hashes[2:]
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    twice = np.zeros(len(hashes), bool)
    starts = np.concatenate((order[:-1][same], order[1:][same]))
    for shift in range(3):
        twice[starts + shift] = True
    return int(twice.sum())


def train(documents: DataFrame, labels: DataFrame) -> Forest:
    """Fit the trees to at most ``TRAINING_ROWS`` labelled documents, chosen by a hash of their id.

    Of rows with equal ids one is used. ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 junk; null is left out).
    """
    chosen = (labels.where("quality is not null and doc_id is not null").groupBy("doc_id")
              .agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))

    def measure(batch):
        return {"doc_id": batch["doc_id"], "quality": batch["quality"],
                "features": [statistics(text.as_py())[1] for text in batch["text"]]}

    texts = (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
             .join(F.broadcast(chosen.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))), "doc_id"))
    measured = map_batches(texts, measure, "doc_id long, quality int, features array<double>")
    rows = sorted(measured.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.min("features").alias("features"))
                  .collect())
    return fit(np.array([row.features for row in rows], float).reshape(len(rows), len(FEATURES)),
               np.array([row.quality for row in rows], float), np.array(list(FEATURES.values())))


def apply_rules(documents: DataFrame, labels: DataFrame, least_chance: float = 0.5) -> DataFrame:
    """All rows of ``documents`` with their counts, ``base_failed``, ``quality_score`` and ``kept``.

    A document fails outright with fewer than ``LEAST_WORDS`` words or with more
    than ``MOST_REPEATED_PERCENT`` of them in repeated windows; null and empty
    texts therefore fail. Others are kept if the trees give them a chance of at
    least ``least_chance`` to be good. Without labels all others are kept.
    Added columns replace input columns of the same name.
    """
    forest = train(documents, labels)

    def judge(batch):
        measured = [statistics(text) for text in batch]
        counts = np.array([row[0] for row in measured], np.int64)
        chance = 1 / (1 + np.exp(-forest.margin(np.array([row[1] for row in measured]))))
        failed = (counts[:, 0] < LEAST_WORDS) | (100 * counts[:, 4] > MOST_REPEATED_PERCENT * counts[:, 0])
        return {**dict(zip(COUNTS, counts.T)), "base_failed": failed, "quality_score": chance,
                "kept": ~failed & (chance >= least_chance)}

    return add_columns(documents, judge, ", ".join(f"{name} long" for name in COUNTS)
                       + ", base_failed boolean, quality_score double, kept boolean")
