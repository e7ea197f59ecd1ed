"""Telling well-formed JSON documents from malformed lines, on the JVM.

A staged line is a document when, after one leading byte order mark is
dropped and JSON white space is trimmed, it holds exactly one JSON value (RFC
8259) in which no object repeats a key. Spark's ``try_parse_json`` rejects
repeated keys, ``NaN``, leading zeros and raw control characters, but it
stops after the first value and ignores what follows. Each line is therefore parsed as the first element of an array whose second
element is a hash of the line: that hash stands second and last only if the line
was one value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space (RFC 8259): space, tab, line feed, carriage return.
JSON_SPACE = " \t\r\n"
BYTE_ORDER_MARK = "\ufeff"


def line_text(body: Column) -> Column:
    """The line without one leading byte order mark and outer JSON white space."""
    without_bom = F.regexp_replace(body, "^" + BYTE_ORDER_MARK, "")
    return F.btrim(without_bom, F.lit(JSON_SPACE))


def parse_marked(text: Column) -> Column:
    """A variant of the array [``text``, its hash]; NULL when the text starts with no JSON value."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def is_single_value(text: Column, marked: Column) -> Column:
    """Whether ``text``, of which ``marked = parse_marked(text)``, holds one JSON value and nothing after it."""
    second = F.try_variant_get(marked, "$[1]", "bigint")
    return F.coalesce(second == F.xxhash64(text), F.lit(False)) & F.try_variant_get(marked, "$[2]", "variant").isNull()


def first_value(marked: Column) -> Column:
    """The value of the text that ``marked`` was parsed from."""
    return F.try_variant_get(marked, "$[0]", "variant")
