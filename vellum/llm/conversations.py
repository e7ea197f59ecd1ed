"""Repair of conversations whose turns are missing, repeated, cut off or misattributed.

A repaired conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant; it may also be empty. Turning the
damaged turns into such a conversation is a path through a lattice: a node is a
place between two turns together with who spoke last, and an arc keeps, reroles,
deletes or inserts a turn at a whole-number cost.

The cheapest path comes from an auction. Every node has a price, at first zero,
that never exceeds an arc's cost plus the price at its end. A path grows from a
node along arcs that meet this bound exactly; where none does, the last node's
price rises and the path shrinks. Prices settle from the last turn to the first.
Then they are the true remaining costs, so the arcs that meet the bound are those
of all cheapest repairs, and the first of them by letter is followed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vellum.llm.text import ship_package

SPACE = " \t\n\v\f\r"
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
OUTPUT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,"
          " repaired array<struct<role:string,text:string>>")

# Who spoke last, and for each the states that a system, user or assistant turn leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
SPEAKS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
ENDS = START, ASSISTANT
NAMES = {USER: "user", ASSISTANT: "assistant"}
BATCH_ROWS = 500


def answers(state: int) -> int:
    """The state after the user or assistant turn that may follow ``state``."""
    return ASSISTANT if state == USER else USER


@lru_cache(maxsize=1 << 16)
def settle(turn: tuple | None, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """Prices of the four nodes before a turn, and each one's edit and next state.

    ``turn`` is its role's initial, whether it has to go, and what keeping it
    costs; None stands for the end. ``after`` holds the settled prices behind it.
    """
    def arcs(state: int) -> Iterator[tuple[str, int, int | None, int]]:
        """Edit, cost, node of this place that it leads to (None: one behind the turn) and state."""
        if turn is None:
            if state in ENDS:
                yield "", 0, None, state
        else:
            initial, goes, extra = turn
            yield "D", DELETE, None, state
            if not goes:
                if initial in SPEAKS[state]:
                    yield "K", extra, None, SPEAKS[state][initial]
                yield "R", REROLE + extra, None, answers(state)
        yield "I", INSERT, answers(state), answers(state)

    prices, settled = [0] * 4, set()
    bound = lambda arc: arc[1] + (after[arc[3]] if arc[2] is None else prices[arc[2]])
    for origin in range(4):
        path = [origin]
        while path[-1] is not None and path[-1] not in settled:
            best = min(arcs(path[-1]), key=bound)
            if bound(best) > prices[path[-1]]:
                prices[path[-1]] = bound(best)
                if len(path) > 1:
                    path.pop()
            else:
                path.append(best[2])
        settled.update(path)
    moves = [min((edit, state) for edit, cost, node, state in arcs(start)
                 if bound((edit, cost, node, state)) == prices[start]) for start in range(4)]
    return tuple(prices), tuple(moves)


def cheapest_repair(turns: list[tuple]) -> tuple[int, list[tuple[str, int]]]:
    """The cost of the cheapest repair, and its edits with the state that each leads to."""
    prices, moves = settle(None, (0,) * 4)
    total, lattice = 0, [moves]
    for turn in reversed(turns):
        lowest = min(prices)
        total += lowest
        prices, moves = settle(turn, tuple(price - lowest for price in prices))
        lattice.append(moves)
    edits, state = [], START
    for moves in reversed(lattice):
        while True:
            edit, state = moves[state]
            if edit:
                edits.append((edit, state))
            if edit != "I":
                break
    return total + prices[START], edits


def repair_one(rows: Iterable[tuple]) -> tuple:
    """The columns of ``OUTPUT`` for one conversation's turns (number, role, text) in order."""
    numbers, seen, turns, kept = [], set(), [], []
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for number, role, text in rows:
        role, text = " " if role is None else role, " " if text is None else text
        said = text.rstrip(SPACE)
        fault = ("blank" if not said else "duplicate" if (role, text) in seen else
                 "truncated" if said[-1] not in ".!?" else None)
        if fault:
            faults[fault] += 1
        seen.add((role, text))
        turns.append((role[:1], fault in ("blank", "duplicate"), CUT_OFF if fault == "truncated" else 0))
        kept.append((role, text))
        if number is not None:
            numbers.append(number)
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, edits = cheapest_repair(turns)
    left, repaired = iter(kept), []
    for edit, state in edits:
        role, text = (None, "") if edit == "I" else next(left)
        if edit != "D":
            repaired.append({"role": role if edit == "K" else NAMES[state], "text": text})
    return gaps, *faults.values(), illegal, cost, "".join(edit for edit, _ in edits), repaired


def repair(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns`` (conv_id, turn, role, text).

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault; ``illegal`` counts neighbours
    whose roles may not follow each other. ``audit`` has one letter per edit (keep,
    rerole, delete, insert) and ``repaired`` the resulting turns. Keeping a turn is
    free, reroling costs 3, deleting 4, inserting an empty turn 3; a truncated turn
    that stays adds 3. Blank and duplicate turns have to go. Of equally cheap
    repairs the one whose audit comes first counts.

    Null roles and texts count as one space. Turns without a number come first, and
    those with the same number are ordered by role and text. Turns without a
    conversation form one of their own. Other columns are not read; an empty table
    gives no rows. Sorted turns stream through a task one conversation at a time:
    a conversation is one row of the result, so it has to fit into memory.
    """
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(OUTPUT).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        done, size = [], 0
        for conversation, members in groupby(rows, key=lambda row: row[0]):
            done.append((conversation, *repair_one(row[1:] for row in members)))
            size += len(done[-1][-2])
            if size >= BATCH_ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), arrow)], schema=arrow)
                done, size = [], 0
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), arrow)], schema=arrow)

    ship_package(turns.sparkSession)
    columns = "conv_id", "turn", "role", "text"
    return (turns.select(*columns).repartition("conv_id").sortWithinPartitions(*map(F.asc_nulls_first, columns))
            .mapInArrow(run, schema))
