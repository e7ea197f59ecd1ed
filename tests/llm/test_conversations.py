"""Conversation repair against an exhaustive search. All conversations are made up for these tests."""

import random
from functools import lru_cache

from vellum.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost int, audit string"
SPACE = " \t\n\v\f\r"


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        fault = None
        if not text.strip(SPACE):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        elif text.strip(SPACE)[-1] not in ".!?":
            fault = "truncated"
        seen.add((role, text))
        found.append(fault)
    return found


def legal(roles):
    body = roles[1:] if roles[:1] == "s" else roles
    return roles == "" or (body != "" and body == "ua" * (len(body) // 2))


def exhaustive(rows, found):
    """Cheapest and then alphabetically first edits, trying every choice with at most two inserts in a row."""
    @lru_cache(None)
    def best(place, roles, inserted):
        roles = roles if len(roles) < 4 else roles[:len(roles) - 2]  # what may follow repeats every two turns
        options = [(0, "", ())] if place == len(rows) and legal(roles) else []
        def add(edit, cost, place, after, turn, inserted=0):
            if after[:1] != "a" and not any(bad in after for bad in ("uu", "aa", "sa", "us", "as", "ss")):
                rest = best(place, after, inserted)
                if rest:
                    options.append((cost + rest[0], edit + rest[1], turn + rest[2]))
        if inserted < 2:
            for name in ("user", "assistant"):
                add("I", 3, place, roles + name[0], (f"{name}:",), inserted + 1)
        if place < len(rows):
            _, role, text = rows[place]
            add("D", 4, place + 1, roles, ())
            if found[place] not in ("blank", "duplicate"):
                extra = 3 if found[place] == "truncated" else 0
                if role[:1] in ("s", "u", "a"):
                    add("K", extra, place + 1, roles + role[0], (f"{role}:{text}",))
                for name in ("user", "assistant"):
                    add("R", 3 + extra, place + 1, roles + name[0], (f"{name}:{text}",))
        return min(options, default=None)
    return best(0, "", 0)


def made_up():
    draw, rows = random.Random(3), {}
    for conversation in range(300):
        rows[conversation] = [(turn, draw.choice(["user", "assistant", "assistant", "user", "system", "tool", " "]),
                               draw.choice(["Yes.", "No!", "Why?  \n", "cut off", "", "\t\n", "é", f"{turn}.", f"{turn}?"]))
                              for turn in sorted(draw.sample(range(12), draw.randint(1, 8)))]
    return rows


def test_repairs_are_the_cheapest_and_first(spark):
    rows = made_up()
    table = spark.createDataFrame([(c, *row, 1, "x") for c, turns in rows.items() for row in turns], SCHEMA).repartition(7)
    found = {row.conv_id: row for row in conversations.repair(table).collect()}
    assert set(found) == set(rows)
    for conversation, turns in rows.items():
        got, kinds = found[conversation], faults(turns)
        cost, audit, repaired = exhaustive(turns, tuple(kinds))
        assert (got.cost, got.audit) == (cost, audit), turns
        assert [f"{turn.role}:{turn.text}" for turn in got.repaired] == list(repaired)
        assert (got.blank, got.duplicate, got.truncated) == tuple(map(kinds.count, ("blank", "duplicate", "truncated")))
        numbers = [turn[0] for turn in turns]
        assert got.gaps == max(numbers) - min(numbers) + 1 - len(numbers)
        assert got.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_nulls_repeats_long_conversations_and_no_rows(spark):
    long = [(2, i, "user" if i % 2 == 0 else "assistant", f"turn {i}.") for i in range(5000)]
    rows = [(1, None, None, None), (1, None, "user", "Hello."), (1, 4, "assistant", "Hi."), (1, 4, "assistant", "Hi."),
            (None, 1, "user", "x" * 2_000_000)] + long
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)
    found = {row.conv_id: row for row in conversations.repair(table).collect()}
    assert (found[1].audit, found[1].cost, found[1].gaps, found[1].blank, found[1].duplicate) == ("DKKD", 8, 0, 1, 1)
    assert (found[2].audit, found[2].cost, len(found[2].repaired)) == ("K" * 5000, 0, 5000)
    assert (found[None].audit, found[None].truncated) == ("D", 1)
    assert conversations.repair(table.limit(0)).collect() == []
