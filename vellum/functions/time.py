"""Timestamps without time zone, independent of the session's zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(value: datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal. Strings are 'yyyy-MM-dd HH:mm:ss'."""
    text = value.strftime("%Y-%m-%d %H:%M:%S") if isinstance(value, datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value: date | str) -> Column:
    """A DATE literal. Strings are 'yyyy-MM-dd'."""
    text = value.isoformat() if isinstance(value, date) else value
    return F.lit(text).cast("date")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ value."""
    seconds = F.unix_date(F.to_date(ts)) * F.lit(86_400).cast("long") + F.hour(ts) * 3600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def format_ts(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a TIMESTAMP_NTZ value as it stands (NULL stays NULL)."""
    return F.substring(ts.cast("string"), 1, 19)
