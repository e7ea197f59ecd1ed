"""Near-duplicate documents by SimHash and Golay-code keys.

A document's 64-bit fingerprint takes each bit from the majority of its
shingles' hashes. To find all fingerprints within four bits of each other, they
are cut into segments of 23, 23 and 18 bits. The perfect Golay code assigns any
23-bit segment to one of 4096 codewords at most three bits away; the codewords
of a segment and of its 23 neighbours are one or six keys, and two segments at
most two bits apart always share one. Sharing out four errors over the segments
leaves one of these cases, each with keys of its own:

- the first or the second segment is equal;
- the third is equal, and the first or second has at most two errors;
- one of the first two has at most two errors and the other only one, so half
  of it is equal.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.components import connected_components
from vellum.llm.text import map_batches, words
from vellum.storage import checkpoint

SEED = 42
SEGMENT = 23
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the code
MAX_DISTANCE = 4
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash over runs of ``shingle`` words, A-Z lower-cased; 0 without words."""
    tokens = words(text.lower() if text else None)
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    edges = np.cumsum([0] + [len(word) + 1 for word in tokens]).tolist()
    count = max(len(tokens) - shingle + 1, 1)
    ones = np.zeros(64, np.int64)
    for first in range(0, count, SHINGLES_AT_ONCE):
        last = min(first + SHINGLES_AT_ONCE, count)
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(joined[a:b - 1], SEED)
             for a, b in zip(edges[first:last], edges[min(shingle, len(tokens)) + first:])), "<u8", last - first)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def remainder(segments: np.ndarray) -> np.ndarray:
    """Syndromes: remainders of segments divided by the generator polynomial."""
    left = segments.copy()
    for bit in range(SEGMENT - 1, 10, -1):
        left ^= np.where(left >> bit & 1, GENERATOR << (bit - 11), 0)
    return left


def error_patterns() -> np.ndarray:
    """The pattern of at most three errors for each of the 2048 syndromes."""
    patterns = np.array([sum(1 << bit for bit in bits) for errors in range(4)
                         for bits in combinations(range(SEGMENT), errors)])
    table = np.zeros(1 << 11, np.int64)
    table[remainder(patterns)] = patterns
    return table


def codeword_keys(segments: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and codeword indices of every segment and its 23 neighbours, each once."""
    flips = np.array([0] + [1 << bit for bit in range(SEGMENT)])
    near = segments[:, None] ^ flips
    index = np.sort((near ^ errors[remainder(near)]) >> 11, axis=1)
    new = np.ones(index.shape, bool)
    new[:, 1:] = index[:, 1:] != index[:, :-1]
    return np.nonzero(new)[0], index[new]


def search_keys(prints: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys; two fingerprints within four bits share a key."""
    prints = prints.view(np.int64)
    first, second, third = prints & 0x7FFFFF, prints >> 23 & 0x7FFFFF, prints >> 46 & 0x3FFFF
    rows, keys = [np.arange(len(prints))] * 2, [first, second | 1 << 60]
    for case, (decoded, other) in enumerate(((first, second), (second, first))):
        row, index = codeword_keys(decoded, errors)
        for part, (value, width) in enumerate(((third, 18), (other & 0x7FF, 11), (other >> 11, 12))):
            rows.append(row)
            keys.append(index << width | value[row] | (2 + 3 * case + part) << 60)
    return np.concatenate(rows), np.concatenate(keys)


def spanning_links(prints: np.ndarray, distance: int) -> tuple[list, list]:
    """Links between fingerprints of a bucket that join whatever its full set of links joins."""
    a, b, left = [], [], prints
    while len(left) > 1:
        open_, left = [left[0]], left[1:]
        while open_ and len(left):
            node = open_.pop()
            near = np.bitwise_count(left ^ node) <= distance
            found = left[near]
            if len(found):
                a += [node] * len(found)
                b += found.tolist()
                open_ += list(found)
                left = left[~near]
    return a, b


def fingerprints(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``fingerprint`` (as a signed long) of every document."""

    def compute(batch):
        prints = np.array([fingerprint(text.as_py(), shingle) for text in batch["text"]], np.uint64)
        return {"doc_id": batch["doc_id"], "text_key": batch["text_key"], "fingerprint": prints.view(np.int64)}

    return map_batches(documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"),
                                        F.col("text").cast("binary").alias("text")),
                       compute, "doc_id long, text_key long, fingerprint long")


def links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect distinct ``fingerprint`` values within ``distance`` bits (0 to 4).

    Fingerprints that share a key meet in one row and are compared exactly. A
    dense group yields one link per member, not all pairs.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be between 0 and {MAX_DISTANCE}")

    def make_keys(batch):
        values = batch["fingerprint"].to_numpy()
        rows, keys = search_keys(values, error_patterns())
        return {"key": keys, "fingerprint": values[rows]}

    def compare(batch):
        lists = batch["members"]
        sizes, flat = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy().view(np.uint64)
        starts = np.cumsum(sizes) - sizes
        pairs = starts[sizes == 2]
        pairs = pairs[np.bitwise_count(flat[pairs] ^ flat[pairs + 1]) <= distance]
        a, b = [flat[pairs]], [flat[pairs + 1]]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            x, y = spanning_links(flat[start:start + size], distance)
            a.append(np.array(x, np.uint64))
            b.append(np.array(y, np.uint64))
        return {"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)}

    keyed = map_batches(prints.select("fingerprint").distinct(), make_keys, "key long, fingerprint long")
    buckets = keyed.groupBy("key").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    return map_batches(buckets.select("members"), compare, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint``, ``component_id``, ``text_key`` and ``first`` of every document.

    Documents link if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest id that links lead to. Texts shorter than
    a shingle are hashed whole; null and empty texts have fingerprint 0 and
    link like any other. Rows with null ids get the smallest other id of their
    component, or null. Repeated rows are kept. ``first`` marks the document
    with the smallest id of each component (of equal ids the one with the
    smallest ``text_key``, and all its copies). Other columns are not read.
    """
    prints = checkpoint(fingerprints(documents, shingle))
    roots = connected_components(links(prints, distance))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    values = prints.groupBy("fingerprint").agg(F.min(order).alias("lowest"))
    rooted = (values.join(roots, values["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "lowest", F.coalesce("component", "fingerprint").alias("root")))
    named = rooted.groupBy("root").agg(F.min("lowest").alias("lowest"))
    return (prints.join(rooted.drop("lowest").join(named, "root").select("fingerprint", "lowest"), "fingerprint")
            .select("doc_id", "fingerprint", F.col("lowest.doc_id").alias("component_id"), "text_key",
                    (order == F.col("lowest")).alias("first")))


def without_near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``documents`` that are first in their component, each once."""
    first = (near_duplicates(documents, shingle, distance).where("first")
             .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct())
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    return documents.join(first, same).dropDuplicates(["_id", "_key"]).select(documents.columns)
