"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A postal code is valid when it contains five digits, a hyphen and four
# digits anywhere in the value (the match is not anchored).
POSTAL_CODE_PATTERN = "[0-9]{5}-[0-9]{4}"

# A coordinate parses only when the whole text is an optional minus sign,
# one or more digits, a dot and optional digits.
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+\.[0-9]*\z"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(col_of(c))


def standardise(c: str | Column) -> Column:
    """Outer spaces removed, then upper-cased by Unicode rules."""
    return F.upper(F.trim(col_of(c)))


def present(c: str | Column) -> Column:
    """True when the value is neither NULL nor the empty string (NULL-safe)."""
    return F.coalesce(col_of(c) != F.lit(""), F.lit(False))


def contains_pattern(c: str | Column, pattern: str) -> Column:
    """Unanchored regular-expression test; NULL for NULL input."""
    return F.regexp_like(col_of(c), F.lit(pattern))


def parse_plain_decimal(c: str | Column, pattern: str = PLAIN_DECIMAL_PATTERN) -> Column:
    """The text as a double when it wholly matches ``pattern``, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(pattern), c.try_cast("double"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding an instant."""
    micros = F.unix_micros(col_of(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def date_lit(value: str | _dt.date) -> Column:
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def timestamp_lit(value: str | _dt.datetime) -> Column:
    """A timestamp literal; naive values and strings without an offset are UTC."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def row_fingerprint(cols) -> Column:
    """NULL-safe identity of a tuple of string columns, for distinct counting.

    ``struct`` keeps NULL apart from every value, so counting distinct
    fingerprints treats NULL as equal to NULL.
    """
    return F.struct(*[col_of(c) for c in cols])


def row_digest(cols) -> Column:
    """SHA-256 of a tuple of string columns, to compare wide rows without moving them.

    Each value is written with its length, and NULL as a lone hyphen, so
    different tuples never give the same text.
    """
    parts = [F.coalesce(F.concat(F.octet_length(col_of(c)).cast("string"), F.lit(":"), col_of(c)), F.lit("-")) for c in cols]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def phone_key(c: str | Column, min_digits: int = 7) -> Column:
    """Digits of a phone number, or NULL when fewer than ``min_digits`` remain."""
    digits = F.regexp_replace(col_of(c), "[^0-9]", "")
    return F.when(F.length(digits) >= min_digits, digits)


def host_key(c: str | Column) -> Column:
    """Lower-cased host of an http(s) URL after outer spaces are removed, else NULL."""
    url = F.lower(F.trim(col_of(c)))
    return F.when(
        url.startswith("http://") | url.startswith("https://"),
        F.regexp_extract(url, r"^https?://([^/]*)", 1),
    )
