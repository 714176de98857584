"""Decoding captured API page bodies.

A page body should be a JSON array of record objects. Spark's JSON functions
re-render JSON numbers through ``double`` (``0.0005`` becomes ``5.0E-4`` and
``921.0`` may lose its zero), but a landed field must hold a number's literal
text. So a body is decoded by a Python UDF that keeps number literals as text;
everything downstream is plain Spark.

A decoded page takes many times the memory of its body. Spark hands a plain
Python UDF a hundred rows at a time, an Arrow-batched one up to 64 MB of bodies, so
these are plain. What asks for no records gets a page's kind and length only.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from layerkit.schemas import SOURCE_FIELDS

# Kinds of page body.
ARRAY = "array"
MISSING = "missing"
INVALID_JSON = "invalid json"
NOT_AN_ARRAY = "not an array"

ELEMENT_SCHEMA = StructType(
    [StructField("position", IntegerType(), False)]
    + [StructField(f, StringType(), True) for f in SOURCE_FIELDS]
    + [
        StructField("n_keys", IntegerType(), True),
        StructField("extra_keys", ArrayType(StringType(), False), True),
    ]
)

PAGE_SCHEMA = StructType(
    [
        StructField("kind", StringType(), False),
        StructField("n", IntegerType(), True),
        StructField("elements", ArrayType(ELEMENT_SCHEMA, False), True),
    ]
)

OUTLINE_SCHEMA = StructType(PAGE_SCHEMA.fields[:2])

_KNOWN = frozenset(SOURCE_FIELDS)


class _Literal(str):
    """A JSON number kept as the exact text it was written with."""


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _clean_text(s: str) -> str:
    # A lone surrogate escape cannot be stored as UTF-8; replace it.
    try:
        s.encode("utf-8")
        return str(s)
    except UnicodeEncodeError:
        return s.encode("utf-8", "surrogatepass").decode("utf-8", "replace")


def _as_text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, str):
        return _clean_text(value)
    if value is True:
        return "true"
    if value is False:
        return "false"
    return _clean_text(json.dumps(value, ensure_ascii=False, separators=(",", ":")))


def _parse(body) -> tuple[str, list | None]:
    """The kind of a body, and its elements if it is an array."""
    if body is None:
        return MISSING, None
    try:
        doc = json.loads(
            body,
            parse_float=_Literal,
            parse_int=_Literal,
            parse_constant=_reject_constant,
        )
    except (ValueError, RecursionError):
        return INVALID_JSON, None
    return (ARRAY, doc) if isinstance(doc, list) else (NOT_AN_ARRAY, None)


def _decode_one(body):
    kind, doc = _parse(body)
    if doc is None:
        return kind, None, None
    elements = []
    for position, item in enumerate(doc):
        if isinstance(item, dict):
            extra = [_clean_text(k) for k in item if k not in _KNOWN]
            elements.append((position, *[_as_text(item.get(f)) for f in SOURCE_FIELDS], len(item), extra))
        else:
            elements.append((position, *[None] * len(SOURCE_FIELDS), 0, []))
    return ARRAY, len(doc), elements


_decode_pages = F.udf(_decode_one, PAGE_SCHEMA, useArrow=False)


def _outline_one(body):
    kind, doc = _parse(body)
    return kind, None if doc is None else len(doc)


# Spark may copy a deterministic function into a filter and so parse each body twice.
_outline_pages = F.udf(_outline_one, OUTLINE_SCHEMA, useArrow=False).asNondeterministic()


def decode_page(body: str | Column) -> Column:
    """Struct ``(kind, n, elements)`` for a page body.

    ``kind`` is ``array``, ``missing``, ``invalid json`` or ``not an array``.
    For an array, ``n`` is its length and ``elements`` holds one struct per
    element: its 0-based ``position``, the 16 source fields as text (a JSON
    string decoded, a number as its literal text, NULL when absent or null),
    ``n_keys`` and the keys the declared schema does not know.
    """
    return _decode_pages(F.col(body) if isinstance(body, str) else body)


def page_outline(body: str | Column) -> Column:
    """Struct ``(kind, n)`` for a page body, as in :func:`decode_page`, without its elements."""
    return _outline_pages(F.col(body) if isinstance(body, str) else body)
