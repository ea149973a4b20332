"""Reusable column expressions: calendar parts, time arithmetic, safe math and text.

Each helper returns a built-in Spark expression, so it compiles into the surrounding
whole-stage code and never calls back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)
# Characters counted as white space when trimming text.
WHITE_SPACE = " \t\r\n"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc(value: str | dt.datetime) -> dt.datetime:
    """An instant from a time or its ISO text. Without a zone it is UTC, whatever the machine's own zone."""
    time = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))
    return time if time.tzinfo else time.replace(tzinfo=dt.UTC)


def or_epoch(c: str | Column) -> Column:
    """The time, or 1970-01-01 00:00:00 UTC when it is NULL."""
    return F.coalesce(col(c), F.lit(EPOCH).cast("timestamp"))


def month_key(c: str | Column) -> Column:
    """year * 100 + month, as an int."""
    return (F.year(col(c)) * 100 + F.month(col(c))).cast("int")


def iso_text(c: str | Column) -> Column:
    """UTC time as 'yyyy-MM-ddTHH:mm:ss.SSSSSSZ'."""
    return F.date_format(col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def floor_div(a: Column, b: int) -> Column:
    """Integer floor division of a long by a positive constant."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def epoch_seconds(c: str | Column) -> Column:
    """Whole seconds since the epoch, rounded down."""
    return floor_div(F.unix_micros(col(c)), 1_000_000)


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """later - earlier in seconds, microsecond precision."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(1e6)


def whole_seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Difference in seconds after truncating both times to the whole second."""
    return epoch_seconds(later) - epoch_seconds(earlier)


def bucket_start(c: str | Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding the time."""
    step = seconds * 1_000_000
    micros = F.unix_micros(col(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when b is 0 or NULL."""
    return F.when(col(b) != 0, col(a) / col(b))


def trim_space(c: str | Column) -> Column:
    """Text without leading and trailing spaces, tabs, carriage returns and line feeds."""
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def json_value(body: str | Column) -> Column:
    """The text as one JSON value (variant); NULL when it is NULL, empty, not JSON, or has anything after the value.

    The parser stops after the first value, so the text is read as the first of two array elements.
    """
    last = "end of value"
    pair = F.try_parse_json(F.concat(F.lit("["), col(body), F.lit(f', "{last}"]')))
    alone = (F.try_variant_get(pair, "$[1]", "string") == last) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(pair, "$[0]", "variant"))


def is_json_object(value: Column) -> Column:
    return F.schema_of_variant(value).startswith("OBJECT")


def json_key_or(body: str | Column, key: str, default: str) -> Column:
    """Top-level ``key`` of a JSON object as text, else ``default`` (non-JSON, non-object, absent)."""
    parsed = json_value(body)
    return F.coalesce(F.when(is_json_object(parsed), F.try_variant_get(parsed, f"$.{key}", "string")), F.lit(default))
