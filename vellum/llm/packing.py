"""Pack token sequences into fixed windows by best-fit decreasing.

A document longer than the window is first cut into full windows and a rest.
Pieces are then placed from the longest to the shortest, each into the open
window with the least room that still holds it; a segment tree over remaining
capacities finds that window.
"""

from __future__ import annotations

import zlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.text import map_batches
from vellum.llm.tokens import WordEncoder, read_tokenizer
from vellum.storage import checkpoint

PIECES_PER_GROUP = 50_000


class OpenWindows:
    """Open windows by remaining capacity, with a segment tree over the capacities."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.by_room: dict[int, list[int]] = {}

    def _mark(self, room: int, value: int) -> None:
        node = room + self.leaves
        self.filled[node] = value
        while node > 1:
            node >>= 1
            both = self.filled[2 * node] | self.filled[2 * node + 1]
            if self.filled[node] == both:
                break
            self.filled[node] = both

    def add(self, window_no: int, room: int) -> None:
        stack = self.by_room.setdefault(room, [])
        stack.append(window_no)
        if len(stack) == 1:
            self._mark(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (window, room) with the least room of at least ``length``."""
        node = length + self.leaves
        while not self.filled[node]:
            while node & 1:
                node >>= 1
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        window_no = self.by_room[room].pop()
        if not self.by_room[room]:
            self._mark(room, 0)
        return window_no, room


def best_fit_decreasing(lengths: list[int], window: int) -> tuple[list[int], list[int]]:
    """Window number and offset for each length (each between 1 and ``window``)."""
    where, offset = [0] * len(lengths), [0] * len(lengths)
    open_, count = OpenWindows(window), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = open_.take(lengths[i])
        if found is None:
            found, count = (count, window), count + 1
        where[i], offset[i] = found[0], window - found[1]
        if found[1] > lengths[i]:
            open_.add(found[0], found[1] - lengths[i])
    return where, offset


def token_pieces(documents: DataFrame, window: int, end_id: int, tokenizer: str) -> DataFrame:
    """Each document's ids with ``end_id``, cut into full windows and a rest."""

    def cut(batch):
        encoder = WordEncoder.shared(tokenizer)
        end = end_id.to_bytes(4, "little")
        out: dict[str, list] = {k: [] for k in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")}
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids = encoder.encode(text.as_py()) + end
            for start in range(0, len(ids), 4 * window):
                piece = ids[start:start + 4 * window]
                for column, value in zip(out.values(), (doc_id, start // 4, len(piece) // 4,
                                                        zlib.crc32(piece), len(ids) // 4)):
                    column.append(value)
        return out

    return map_batches(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")),
                       cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack(documents: DataFrame, window: int = 4096, end_id: int = 2, tokenizer: str | None = None,
         pieces_per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Pieces of all documents with their ``sequence_id`` and ``offset`` in it.

    Only piece lengths are moved. They are dealt into groups of about
    ``pieces_per_group``, packed separately; each group leaves few windows
    partly filled, so padding stays small while no task grows with the corpus.
    A null or empty text is a document of one token, its end. Repeated rows are
    packed as often as they occur. Other columns are not read.
    """
    pieces = checkpoint(token_pieces(documents, window, end_id, read_tokenizer(tokenizer)))
    groups = pieces.count() // pieces_per_group + 1

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["doc_id", "start", "ids_crc32"])
        where, offset = best_fit_decreasing(frame["length"].tolist(), window)
        frame["sequence_id"] = frame["group_no"] * (1 << 32) + pd.Series(where, frame.index, dtype="int64")
        frame["offset"] = pd.Series(offset, frame.index, dtype="int64")
        return frame.drop(columns="group_no")

    return (pieces.withColumn("group_no", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
            .groupBy("group_no").applyInPandas(
                place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long,"
                       " sequence_id long, offset long"))
