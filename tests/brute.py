"""Plain-Python statements of the line, routing and conversion rules.

Slow and single-threaded on purpose: they exist only to check the Spark jobs
on small tables.
"""

from __future__ import annotations

import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

CUSTOMER_RE = re.compile(r".*customers.*\.json.*", re.DOTALL)
ORDER_RE = re.compile(r".*orders.*\.json.*", re.DOTALL)


class _Reject(ValueError):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Reject("duplicate key")
    return dict(pairs)


def _no_constants(name):
    raise _Reject(name)


def line_text(body: str) -> str:
    if body.startswith("﻿"):
        body = body[1:]
    return body.strip(" \t\r\n")


def parse(text: str):
    """The parsed value, or raise ValueError when the text is not one JSON value."""
    return json.loads(text, object_pairs_hook=_no_duplicates, parse_constant=_no_constants,
                      parse_float=Decimal)


def classify(body: str) -> tuple[str, str | None]:
    text = line_text(body)
    if text == "":
        return "blank", None
    try:
        parse(text)
    except (ValueError, RecursionError):
        return "bad", None
    return "good", text


def routes(path: str) -> tuple[bool, bool]:
    return bool(CUSTOMER_RE.fullmatch(path)), bool(ORDER_RE.fullmatch(path))


def to_bigint(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -2**63 <= v < 2**63 else None
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        n = int(v)
        return n if -2**63 <= n < 2**63 else None
    return None


def to_text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (str, int, Decimal)):
        return str(v)
    return None


def to_timestamp(v):
    if not isinstance(v, str):
        return None
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
                        r"(?: [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?)", v):
        return None
    try:
        return datetime(int(v[0:4]), int(v[5:7]), int(v[8:10]), int(v[11:13]), int(v[14:16]),
                        int(v[17:19]))
    except ValueError:
        return None


def _decimal(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, Decimal)):
        return Decimal(v)
    if isinstance(v, str) and re.fullmatch(
            r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", v):
        try:
            return Decimal(v)
        except InvalidOperation:
            return None
    return None


def to_money(v):
    d = _decimal(v)
    return None if d is None else d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def to_quantity(v):
    d = _decimal(v)
    return None if d is None else int(d.quantize(Decimal("1"), rounding=ROUND_HALF_UP))


def customer_row(doc: dict):
    loc = doc.get("location")
    loc = loc if isinstance(loc, dict) else {}
    return (to_bigint(doc.get("customer_id")), to_text(doc.get("name")),
            to_text(doc.get("email")), to_text(loc.get("city")), to_text(loc.get("country")),
            to_timestamp(doc.get("updated_at")))


def order_rows(doc: dict):
    items = doc.get("items")
    if isinstance(items, list):
        elements = items
    elif isinstance(items, dict):
        elements = [None] * len(items)
    else:
        elements = []
    header = (to_bigint(doc.get("order_id")), to_bigint(doc.get("customer_id")))
    order_date = to_timestamp(doc.get("order_date"))
    out = []
    for i, e in enumerate(elements):
        e = e if isinstance(e, dict) else {}
        name = e.get("item_name") if isinstance(e.get("item_name"), str) else None
        price, qty = to_money(e.get("price")), to_quantity(e.get("qty"))
        cost = None if price is None or qty is None else float(price * qty)
        out.append((i, *header, name, None if price is None else float(price), qty, cost,
                    order_date))
    return out
