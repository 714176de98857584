"""Cleaning operators: the steps that turn raw records into the clean layer.

Each takes a DataFrame and column names and returns a lazy DataFrame. They
are plain projections and filters, so Catalyst collapses the chain into one
scan with pushed-down filters and a single whole-stage-codegen span.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerkit.functions.columns import (
    PLAIN_DECIMAL_PATTERN,
    POSTAL_CODE_PATTERN,
    contains_pattern,
    date_lit,
    parse_plain_decimal,
    present,
    trim_spaces,
)

# Text fields whose outer spaces are removed when records are cleaned.
TRIMMED_FIELDS = (
    "name",
    "brewery_type",
    "city",
    "state_province",
    "postal_code",
    "country",
    "phone",
    "website_url",
    "state",
    "street",
)
# Fields upper-cased when records are cleaned.
UPPERCASED_FIELDS = ("brewery_type", "country", "state")
# Address lines in order of preference.
ADDRESS_ORDER = ("address_1", "street", "address_2", "address_3")
REQUIRED_FIELDS = ("id", "name")
COORDINATES = {"longitude": "valid_longitude", "latitude": "valid_latitude"}
UNKNOWN = "UNKNOWN"


def since(
    df: DataFrame,
    col: str,
    start: str | _dt.date,
    end: str | _dt.date | None = None,
) -> DataFrame:
    """Rows with ``start <= col`` and, when ``end`` is given, ``col <= end``.

    Comparing the partition column with literals lets Spark prune date
    directories before reading any file.
    """
    cond = F.col(col) >= date_lit(start)
    if end is not None:
        cond = cond & (F.col(col) <= date_lit(end))
    return df.where(cond)


def require(df: DataFrame, cols: Iterable[str] = REQUIRED_FIELDS) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL or ``''`` (tested on raw values).

    A bare ``col != ''`` is NULL for NULL and so rejects it inside a filter;
    written this way the test reaches the Parquet scan as pushed filters.
    """
    cond = None
    for c in cols:
        test = F.col(c) != F.lit("")
        cond = test if cond is None else cond & test
    return df if cond is None else df.where(cond)


def missing_reason(cols: Iterable[str] = REQUIRED_FIELDS):
    """``'missing <col>'`` for the first absent required field, else NULL."""
    expr = None
    for c in reversed(tuple(cols)):
        expr = F.when(~present(c), F.lit(f"missing {c}")).otherwise(expr if expr is not None else F.lit(None))
    return expr


def trim(df: DataFrame, cols: Iterable[str] = TRIMMED_FIELDS) -> DataFrame:
    """Strip outer U+0020 spaces from ``cols``; other whitespace stays."""
    return df.withColumns({c: trim_spaces(c) for c in cols})


def upper(df: DataFrame, cols: Iterable[str] = UPPERCASED_FIELDS) -> DataFrame:
    return df.withColumns({c: F.upper(F.col(c)) for c in cols})


def flag_pattern(
    df: DataFrame,
    col: str = "postal_code",
    pattern: str = POSTAL_CODE_PATTERN,
    out: str = "fl_valid_postal_code",
) -> DataFrame:
    """``out`` is whether ``col`` contains ``pattern`` anywhere; NULL for NULL."""
    return df.withColumn(out, contains_pattern(col, pattern))


def parse_decimal(
    df: DataFrame,
    mapping: Mapping[str, str] = COORDINATES,
    pattern: str = PLAIN_DECIMAL_PATTERN,
) -> DataFrame:
    """Add ``mapping[c]`` as ``c`` parsed to double when it wholly matches ``pattern``."""
    return df.withColumns({out: parse_plain_decimal(c, pattern) for c, out in mapping.items()})


def first_present(
    df: DataFrame, cols: Iterable[str] = ADDRESS_ORDER, out: str = "valid_address"
) -> DataFrame:
    """``out`` is the first non-NULL of ``cols``; an empty string counts as present."""
    return df.withColumn(out, F.coalesce(*[F.col(c) for c in cols]))


def default_nulls(
    df: DataFrame, cols: Iterable[str] = ("country", "state"), value: str = UNKNOWN
) -> DataFrame:
    """Replace NULL in ``cols`` with ``value``; blanks are left as they are."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def blank_to_null(df: DataFrame, cols: Iterable[str] = ("country", "state")) -> DataFrame:
    """``''`` becomes NULL, which is what a partitioned write stores for a blank value."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in cols})


def standardise_records(df: DataFrame) -> DataFrame:
    """The clean-layer rules after the required-field filter, in their order:
    ten fields trimmed, postal flag, coordinates parsed from untrimmed text,
    type, country and state upper-cased, first address line, missing
    country and state set to ``UNKNOWN``."""
    for step in (trim, flag_pattern, parse_decimal, upper, first_present, default_nulls):
        df = step(df)
    return df


def clean_records(
    raw: DataFrame,
    run_date: str | _dt.date | None = None,
    end_date: str | _dt.date | None = None,
    *,
    as_stored: bool = True,
) -> DataFrame:
    """The clean-layer rules applied to raw records.

    Fresh rows only (load date on or after ``run_date``, and on or before
    ``end_date`` when given; every row when ``run_date`` is None), required id
    and name tested before trimming, then :func:`standardise_records`. With
    ``as_stored`` a blank country or state becomes NULL, as a write
    partitioned by them would store it, so callers that skip the write see the
    same rows as readers of the layer. Duplicates are kept.
    """
    df = raw if run_date is None else since(raw, "ingestion_date", run_date, end_date)
    df = standardise_records(require(df))
    if as_stored:
        df = blank_to_null(df)
    return df


def rebalance(df: DataFrame, cols: Iterable[str] = ("country", "state")) -> DataFrame:
    """Even out work per task before a write partitioned by ``cols``.

    A rebalance hint shuffles by ``cols`` so each directory gets few files,
    and adaptive execution splits partitions of hot locations and merges
    small ones. Rows are not changed.
    """
    return df.hint("rebalance", *cols)
