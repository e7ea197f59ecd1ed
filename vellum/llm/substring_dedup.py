"""Remove passages that an earlier document already has, word by word.

A passage repeats if a window of ``window`` words also occurs in a document
with a smaller id. Hashing every window of a corpus would be costly, so shorter
anchors are hashed first, only at word positions of a difference cover: modulo
31, any two positions can be moved by the same number of words, at most 30, so
that both fall on the cover. Two equal windows therefore share an aligned
anchor. Only windows that hold an anchor seen in several documents are then
extended to full length and compared.

An exact copy of an earlier text repeats every window of it and is settled by
its hash alone. No pairs of documents are made. Each slice of documents settles repeats within
itself and passes on the rows of one document per hash, so a passage shared by
a third of the corpus meets in a group of one document per slice.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.text import map_batches, word_hashes, words

PERIOD = 31
# A perfect difference set modulo 31: every difference from 1 to 30 occurs once.
COVER = np.array([1, 5, 11, 24, 25, 27])
FACTOR = 0x9E3779B97F4A7C15
LAST_ID = (1 << 63) - 1
# A place holds the document's text key, the run's start, and in its last bit whether the run is settled.
RUNS = "key long, check int, order_id long, place long"


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that sums of them behave like random numbers."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class RunHasher:
    """Hashes of runs of words, wherever in a text they start."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def _grow(self, count: int) -> None:
        if len(self.up) < count:
            size = 2 * count
            up, down = np.full(size, FACTOR, np.uint64), np.full(size, pow(FACTOR, -1, 1 << 64), np.uint64)
            up[0] = down[0] = 1
            self.up, self.down = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)

    def __call__(self, hashes: np.ndarray, length: int, starts: np.ndarray) -> np.ndarray:
        """Hash of the ``length`` words from each start."""
        self._grow(len(hashes))
        total = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * self.up[:len(hashes)], dtype=np.uint64, out=total[1:])
        return mixed((total[starts + length] - total[starts]) * self.down[starts])


def hash_runs(batch, length: int, starts_of, earliest_only: bool) -> dict:
    """One row for each run of ``length`` words of a slice of documents.

    ``starts_of(row, words)`` gives the starts. Rows settled within the slice
    get a key of their own, so that they join no group.
    With ``earliest_only`` a row is settled if a smaller id has its run; else
    if any other id has it, and one row still stands for the run.
    """
    hasher, parts = RunHasher(), []
    for row, text in enumerate(batch["text"]):
        tokens = words(text.as_py())
        starts = starts_of(row, len(tokens)) if len(tokens) >= length else ()
        if len(starts):
            hashes = mixed(word_hashes(tokens))
            # Anchors shared by mistake cost time only; windows are compared by a second hash too.
            check = (hasher(mixed(hashes + np.uint64(1)), length, starts) >> np.uint64(40) if earliest_only
                     else np.zeros(len(starts)))
            parts.append((hasher(hashes, length, starts), check, starts, np.full(len(starts), row)))
    if not parts:
        return {name.split()[0]: [] for name in RUNS.split(", ")}
    keys, checks, starts, rows = map(np.concatenate, zip(*parts))
    ids = batch["order_id"].to_numpy(zero_copy_only=False)[rows]
    order = np.lexsort((ids, keys))
    keys, checks, starts, rows, ids = keys[order], checks[order], starts[order], rows[order], ids[order]
    new = np.concatenate(([True], keys[1:] != keys[:-1]))
    first, group = np.flatnonzero(new), np.cumsum(new) - 1
    last = np.append(first[1:], len(keys)) - 1
    if earliest_only:
        settled = ids > ids[first][group]
        rival = ~settled
    else:
        settled = (ids[first] != ids[last])[group]
        rival = new | ~settled
    own = mixed(keys + np.arange(len(keys), dtype=np.uint64))
    text_keys = batch["text_key"].to_numpy(zero_copy_only=False)[rows].astype(np.int64)
    return {"key": np.where(rival, keys, own).view(np.int64), "check": checks.astype(np.int32), "order_id": ids,
            "place": text_keys << 32 | starts << 1 | settled}


def places_by_document(runs: DataFrame) -> DataFrame:
    """The starts of all ``runs`` of each document."""
    return runs.groupBy("order_id", F.shiftright("place", 32).cast("int").alias("text_key")).agg(
        F.collect_set(F.shiftright(F.col("place").bitwiseAND(0xFFFFFFFF), 1).cast("int")).alias("places"))


def anchor_starts(count: int, length: int) -> np.ndarray:
    """Positions of the difference cover at which an anchor fits into ``count`` words."""
    starts = (np.arange(0, count, PERIOD)[:, None] + COVER).ravel()
    return starts[starts <= count - length]


def covered(places: np.ndarray, before: int, after: int, count: int) -> np.ndarray:
    """Marks the positions from ``before`` ahead of a place to ``after`` (exclusive) behind it."""
    edges = np.zeros(count + 1, np.int64)
    np.add.at(edges, np.maximum(places - before, 0), 1)
    np.add.at(edges, np.minimum(places + after, count), -1)
    return np.cumsum(edges[:-1]) > 0


def order_of(documents: DataFrame) -> Column:
    """The id that decides which document comes first; null counts as the largest."""
    return F.coalesce(documents["doc_id"].cast("long"), F.lit(LAST_ID))


def remove_repeats(documents: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id``, kept ``text``, ``n_words`` and ``n_removed`` of every document.

    A word goes if it lies in a run of ``window`` words (31 or more) that also
    starts in a document with a smaller ``doc_id``; kept words are joined by one
    space. Null texts have no words. A null id counts as the largest. Rows with
    the same id do not remove each other's words. Other columns are not read.
    """
    anchor = window - PERIOD + 1
    texts = documents.select(
        "doc_id", order_of(documents).alias("order_id"),
        F.hash("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    # Texts are joined three times with all their columns, so that Spark shuffles them once.
    document = ["order_id", "text_key"]
    same_text = ["text_key", "text_hash"]
    named = documents.select(order_of(documents).alias("order_id"), F.hash("text").alias("text_key"),
                             F.xxhash64("text").alias("text_hash"))
    copies = (named.join(named.groupBy(*same_text).agg(F.min("order_id").alias("first")), same_text)
              .where("order_id > first").select(*document).distinct().withColumn("copied", F.lit(True)))

    def hash_anchors(batch):
        return hash_runs(batch, anchor, lambda row, count: anchor_starts(count, anchor), earliest_only=False)

    same = Window.partitionBy("key", "check")
    settled = F.col("place").bitwiseAND(1) == 1
    shared = places_by_document(
        map_batches(texts.join(copies, document, "left_anti"), hash_anchors, RUNS)
        .withColumns({"marks": F.bit_or("place").over(same), "first": F.min("order_id").over(same),
                      "last": F.max("order_id").over(same)})
        .where((F.col("marks").bitwiseAND(1) == 1) | (F.col("first") != F.col("last"))))

    def hash_windows(batch):
        places = batch["places"]

        def starts_of(row, count):
            near = covered(np.array(places[row].as_py()), window - anchor, 1, count)
            return np.flatnonzero(near[:count - window + 1])

        return hash_runs(batch, window, starts_of, earliest_only=True)

    repeated = places_by_document(
        map_batches(texts.join(shared, document), hash_windows, RUNS)
        .withColumn("first", F.min("order_id").over(same))
        .where(settled | (F.col("first") < F.col("order_id"))))

    def keep_rest(batch):
        kept, sizes, removed = [], [], []
        for text, places, copied in zip(batch["text"], batch["places"].to_pylist(), batch["copied"].to_pylist()):
            tokens = words(text.as_py())
            sizes.append(len(tokens))
            if copied and len(tokens) >= window:
                tokens = []
            elif places:
                gone = covered(np.array(places), 0, window, len(tokens)).tolist()
                tokens = [word for word, out in zip(tokens, gone) if not out]
            removed.append(sizes[-1] - len(tokens))
            kept.append(b" ".join(tokens).decode())
        return {"doc_id": batch["doc_id"], "text": kept, "n_words": sizes, "n_removed": removed}

    return map_batches(texts.join(repeated, document, "left").join(copies, document, "left"), keep_rest,
                       "doc_id long, text string, n_words long, n_removed long")
