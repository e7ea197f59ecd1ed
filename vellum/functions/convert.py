"""Typed values from JSON fields held as variants.

The warehouse reads documents whose producers are loose about types: ids come
as numbers or strings, prices as strings or with three decimals, quantities
as ``2.5``. These functions state exactly what converts and give NULL for
everything else, so a bad value never fails a load and never turns into a
plausible wrong number (Spark's own variant casts truncate ``2.5`` to ``2``,
trim strings and turn ``true`` into ``1``).

Fields are first extracted into plain columns (the value, its variant type
name and its text) by ``with_fields``; conversions then read those columns.
Keeping the extraction in its own projection computes each of them once per
row and keeps generated code small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
# What precedes the next number of a JSON text, whole strings included, and the number.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# 'yyyy-MM-dd HH:mm:ss', or 'yyyy-MM-ddTHH:mm:ss' with an optional trailing 'Z'.
_TIMESTAMP_SHAPE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
                    r"(?: [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?)\z")


class Field:
    """The columns describing one JSON field: its variant, type name and text.

    ``Field.named(n)`` refers to columns added by ``with_fields``;
    ``Field.of(v)`` computes them from a variant expression in place.
    """

    def __init__(self, value: Column, type_name: Column, text: Column):
        self.value = value
        self.type_name = type_name
        self.text = text

    @staticmethod
    def named(name: str) -> "Field":
        return Field(F.col(f"{name}__v"), F.col(f"{name}__t"), F.col(f"{name}__s"))

    @staticmethod
    def of(value: Column) -> "Field":
        return Field(value, F.schema_of_variant(value), F.try_variant_get(value, "$", "string"))


def with_fields(df: DataFrame, doc: Column, paths: dict[str, str]) -> DataFrame:
    """Add, per ``name -> path``, the field's variant, type name and text."""
    values = df.withColumns({f"{n}__v": F.try_variant_get(doc, p, "variant")
                             for n, p in paths.items()})
    return values.withColumns({
        **{f"{n}__t": F.schema_of_variant(F.col(f"{n}__v")) for n in paths},
        **{f"{n}__s": F.try_variant_get(F.col(f"{n}__v"), "$", "string") for n in paths},
    })


def kind_of(type_name: Column, value: Column) -> Column:
    """The JSON kind from a variant type name: object, array, string, number,
    boolean or null (NULL when the field is missing)."""
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(type_name.startswith("OBJECT"), "object")
            .when(type_name.startswith("ARRAY"), "array")
            .when(type_name == "STRING", "string")
            .when(type_name == "BOOLEAN", "boolean")
            .when(type_name == "VOID", "null")
            .otherwise("number"))


def kind(value: Column) -> Column:
    """The JSON kind of a variant column."""
    return kind_of(F.schema_of_variant(value), value)


def to_bigint(f: Field) -> Column:
    """A JSON integer, or a string of an optionally signed integer, within 64 bits."""
    return (F.when(f.type_name.isin(_INTEGER_TYPES), F.try_variant_get(f.value, "$", "bigint"))
            .when((f.type_name == "STRING") & f.text.rlike(_SIGNED_INTEGER),
                  f.text.try_cast("bigint")))


def quoted_numbers(document: Column) -> Column:
    """A JSON document whose numbers are strings, written as they stood."""
    return F.regexp_replace(document, _NEXT_NUMBER, '$1"$2"')


def to_text(f: Field, document: Column, path: str) -> Column:
    """JSON strings unchanged, numbers and booleans as written, anything else NULL.

    A variant holds a number's value and not its text, so ``12.50`` is taken
    from the ``document``, in which the field lies at ``path``.
    """
    k = kind_of(f.type_name, f.value)
    written = F.try_variant_get(F.try_parse_json(quoted_numbers(document)), path, "string")
    return F.when(k.isin("string", "boolean"), f.text).when(k == "number", written)


def to_string_only(f: Field) -> Column:
    """JSON strings unchanged; every other kind NULL."""
    return F.when(f.type_name == "STRING", f.text)


def to_timestamp(f: Field) -> Column:
    """A 'yyyy-MM-dd HH:mm:ss' string (or ISO form with 'T' and optional 'Z').

    Read as written, with no zone shift; impossible dates give NULL.
    """
    text = F.when(f.type_name == "STRING", f.text)
    return F.when(text.rlike(_TIMESTAMP_SHAPE), text.try_cast("timestamp_ntz"))


def to_decimal(f: Field, places: int) -> Column:
    """A JSON number or numeric string, its exact decimal text rounded half away from zero.

    Holds 38 digits in all. The field's text decides alone: numbers and numeric strings match the
    numeric pattern, while booleans, objects and arrays never do, so the
    variant's type is not needed (and not computed).
    """
    return F.when(f.text.rlike(_DECIMAL_NUMBER), f.text.try_cast(f"decimal(38,{places})"))


def to_money(f: Field) -> Column:
    """Rounded half away from zero to cents: 1.005 gives 1.01."""
    return to_decimal(f, 2)


def to_quantity(f: Field) -> Column:
    """Rounded half away from zero to a whole number: 2.5 gives 3."""
    return to_decimal(f, 0).try_cast("bigint")


def unconvertible(f: Field, converted: Column) -> Column:
    """Present, not JSON null, yet not convertible."""
    return f.value.isNotNull() & (f.type_name != "VOID") & converted.isNull()


def line_cost(price: Column, qty: Column) -> Column:
    """Exact price times quantity; NULL when either is NULL or it overflows."""
    return F.try_multiply(price, qty.cast("decimal(20,0)"))
