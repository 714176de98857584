"""Merging many rows of one entity into a single record, field by field."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerkit.functions.columns import col_of


def latest_present(values: Sequence[str | Column], time: str) -> Column:
    """Aggregate: the values of the latest row that has all of them, as a struct.

    Among equally late rows the least values win, in the order given. It is a
    minimum, so it merges before the shuffle and needs no sort of a group's rows.
    """
    values = [col_of(v) for v in values]
    there = values[0].isNotNull()
    for v in values[1:]:
        there = there & v.isNotNull()
    return F.min(F.when(there, F.struct((-F.unix_micros(time)).alias("age"), *[v.alias(f"v{i}") for i, v in enumerate(values)])))


def merge_fields(
    rows: DataFrame,
    key: str,
    fields: Sequence[str],
    together: Sequence[Sequence[str]] = (),
    time: str = "ingestion_timestamp",
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One record per ``key``, each field from the latest row where it isn't NULL.

    The fields of a group in ``together`` come from one row that has them all.
    ``extra`` adds aggregates of its own. A field that no row has is NULL.
    """
    groups = [[f] for f in fields] + [list(g) for g in together]
    chosen = rows.groupBy(key).agg(
        *[latest_present(g, time).alias(f"_g{i}") for i, g in enumerate(groups)],
        *[c.alias(name) for name, c in (extra or {}).items()],
    )
    picked = [F.col(f"_g{i}")[f"v{j}"].alias(f) for i, g in enumerate(groups) for j, f in enumerate(g)]
    return chosen.select(key, *picked, *(extra or {}))
