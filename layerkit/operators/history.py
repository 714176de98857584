"""History operators: current rows, validity intervals, change logs and diffs.

Everything is keyed by brewery id. Raw rows are first reduced to one row per
(id, load) by an aggregate that is pre-aggregated before its shuffle, so a
hot id costs one row per load, not one per landed record, in the windows
that follow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerkit.schemas import RAW_COLUMNS, SOURCE_FIELDS

KEY = "id"
TS = "ingestion_timestamp"


def load_values(raw: DataFrame, fields: Sequence[str] = SOURCE_FIELDS) -> DataFrame:
    """One row per (id, load) of non-NULL ids: the load's values as ``vals`` and
    whether the load is unambiguous (all its rows for the id agree).

    Repeated equal rows count once; NULL equals NULL.
    """
    vals = F.struct(*[F.col(c) for c in fields]).alias("vals")
    # Repeats go first, by hashing: comparing structs sorts, and few rows are left for that.
    rows = raw.where(F.col(KEY).isNotNull()).select(KEY, TS, vals).distinct()
    return rows.groupBy(KEY, TS).agg(F.min("vals").alias("vals"), (F.count(F.lit(1)) == 1).alias("unambiguous"))


def _unseen(points: DataFrame, seen: str) -> DataFrame:
    """Rows with ``seen`` (the one merged before), and those of its id that are later or have no such row."""
    since = F.max(F.when(F.col(seen).isNotNull(), F.col(TS))).over(Window.partitionBy(KEY))
    points = points.withColumn("_since", since)
    return points.where(F.col(seen).isNotNull() | F.col("_since").isNull() | (F.col(TS) > F.col("_since"))).drop("_since")


def _intervals(points: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Versions of loads (``vals``) in time order; ``_open`` is the number of a version that goes on."""
    by_time = Window.partitionBy(KEY).orderBy(TS)
    points = points.withColumn("_before", F.coalesce(F.max("_open").over(Window.partitionBy(KEY)) - 1, F.lit(0)))
    starts = points.withColumn("_last", F.lag("vals").over(by_time)).where(~F.col("vals").eqNullSafe(F.col("_last")))
    return starts.select(
        KEY,
        (F.row_number().over(by_time) + F.col("_before")).cast("int").alias("version"),
        F.col(TS).alias("valid_from"),
        F.lead(TS).over(by_time).alias("valid_to"),
        *[F.col(f"vals.{c}").alias(c) for c in fields if c != KEY],
    )


def _unambiguous(raw: DataFrame, fields: Sequence[str]) -> DataFrame:
    return load_values(raw, fields).where("unambiguous").select(KEY, TS, "vals", F.lit(None).cast("int").alias("_open"))


def versions(raw: DataFrame, fields: Sequence[str] = SOURCE_FIELDS) -> DataFrame:
    """Validity intervals: one version per run of consecutive unambiguous loads
    with equal values. ``valid_to`` is the next version's ``valid_from``."""
    return _intervals(_unambiguous(raw, fields), fields)


def merge_loads(history: DataFrame, batch: DataFrame, fields: Sequence[str] = SOURCE_FIELDS) -> DataFrame:
    """Merge new loads into a version history.

    Where an id's values differ from its open version, that version is closed
    at the load's instant and a new one opened. Ambiguous loads are ignored, as
    in :func:`versions`. Loads come in time order; merging one again changes
    nothing. Closed versions are passed on without a shuffle.
    """
    is_open = F.col("valid_to").isNull()
    open_rows = history.where(is_open).select(
        KEY, F.col("valid_from").alias(TS), F.struct(*fields).alias("vals"), F.col("version").alias("_open")
    )
    points = _unseen(open_rows.unionByName(_unambiguous(batch, fields)), "_open")
    return history.where(~is_open).unionByName(_intervals(points, fields))


def changes(raw: DataFrame, fields: Sequence[str] = SOURCE_FIELDS) -> DataFrame:
    """Change log: one row per field that differs between consecutive
    unambiguous loads of an id, stamped with the later load's instant."""
    loads = load_values(raw, fields).where("unambiguous")
    by_time = Window.partitionBy(KEY).orderBy(TS)
    pairs = loads.withColumn("_prev", F.lag("vals").over(by_time)).where(F.col("_prev").isNotNull())
    diffs = F.array(
        *[
            F.struct(
                F.lit(c).alias("field"),
                F.col(f"_prev.{c}").alias("old_value"),
                F.col(f"vals.{c}").alias("new_value"),
            )
            for c in fields
        ]
    )
    return (
        pairs.select(KEY, F.col(TS).alias("changed_at"), F.inline(diffs))
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def _row_per_load(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The greatest row of each (id, load), which counts as one load."""
    rows = raw.where(F.col(KEY).isNotNull()).select(*columns).distinct()
    # Always 1, but counted: without a count the optimizer drops the distinct and sorts all raw rows.
    one = F.least(F.count(F.lit(1)), F.lit(1)).cast("long").alias("loads")
    return rows.groupBy(KEY, TS).agg(F.max(F.struct(*columns)).alias("_row"), one)


def _newest(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    newest = rows.groupBy(KEY).agg(F.max_by("_row", TS).alias("_row"), F.sum("loads").alias("loads"))
    return newest.select(*[F.col(f"_row.{c}").alias(c) for c in columns], "loads")


def current_rows(raw: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """One row per non-NULL id from its latest load, with the number of loads.

    All columns come from one row of the latest load. All aggregates are
    partially aggregated, so a hot id never gathers in one task.
    """
    return _newest(_row_per_load(raw, columns), columns)


def upsert(current: DataFrame, batch: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Upsert a batch of loads into a table of current rows keyed by id.

    New ids are inserted; an id's row is replaced only by a newer load, so an
    older batch never overwrites a newer row. ``loads`` adds the batch's
    loads that are newer than the id's current row.
    """
    old = current.select(KEY, TS, F.struct(*columns).alias("_row"), "loads", F.lit(True).alias("_old"))
    new = _row_per_load(batch, columns).withColumn("_old", F.lit(None).cast("boolean"))
    return _newest(_unseen(old.unionByName(new), "_old"), columns)


def snapshot_diff(raw: DataFrame, date_a, date_b, fields: Sequence[str] = SOURCE_FIELDS) -> DataFrame:
    """Classify ids between two load dates as added, removed, changed or same.

    Each id's set of distinct value tuples on each date is compared with
    aggregates only: a tuple found on one date and not the other makes the
    id changed. No per-id collection is built.
    """
    vals = F.struct(*[F.col(c) for c in fields])
    day = F.col("ingestion_date")
    tuples = (
        raw.where(F.col(KEY).isNotNull() & day.isin(F.lit(date_a), F.lit(date_b)))
        .groupBy(KEY, vals.alias("vals"))
        .agg(F.max(day == F.lit(date_a)).alias("in_a"), F.max(day == F.lit(date_b)).alias("in_b"))
    )
    per_id = tuples.groupBy(KEY).agg(
        F.max("in_a").alias("any_a"),
        F.max("in_b").alias("any_b"),
        F.count_if(F.col("in_a") != F.col("in_b")).alias("_diff"),
    )
    change = (
        F.when(~F.col("any_a"), F.lit("added"))
        .when(~F.col("any_b"), F.lit("removed"))
        .when(F.col("_diff") == 0, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return per_id.select(KEY, change.alias("change"))


def consecutive_churn(raw: DataFrame, fields: Sequence[str] = SOURCE_FIELDS) -> DataFrame:
    """For every load date after the first: ids added, removed, changed and
    unchanged against the previous load date, all dates in one pass.

    Each distinct (id, date, values) row is emitted twice, once for its own
    date and once for the next load date; per (date, id) the two sides are
    compared with aggregates only, as in :func:`snapshot_diff`. The calendar
    of load dates (one row per date) is the only table windowed whole.
    """
    vals = F.struct(*[F.col(c) for c in fields])
    day = "ingestion_date"
    tuples = raw.where(F.col(KEY).isNotNull()).groupBy(KEY, day, vals.alias("vals")).agg(F.lit(1).alias("_x"))
    calendar = raw.select(day).distinct()
    calendar = calendar.withColumn("_next", F.lead(day).over(Window.orderBy(day)))
    calendar = calendar.withColumn("previous_date", F.lag(day).over(Window.orderBy(day)))
    cur = tuples.select(KEY, "vals", F.col(day).alias("_d"), F.lit(True).alias("_cur"), F.lit(False).alias("_prev"))
    prev = (
        tuples.join(F.broadcast(calendar.select(day, "_next")), day)
        .where(F.col("_next").isNotNull())
        .select(KEY, "vals", F.col("_next").alias("_d"), F.lit(False).alias("_cur"), F.lit(True).alias("_prev"))
    )
    sides = cur.unionByName(prev).groupBy("_d", KEY, "vals").agg(F.max("_cur").alias("c"), F.max("_prev").alias("p"))
    per_id = sides.groupBy("_d", KEY).agg(
        F.max("c").alias("any_c"), F.max("p").alias("any_p"), F.count_if(F.col("c") != F.col("p")).alias("_diff")
    )
    per_date = per_id.groupBy(F.col("_d").alias(day)).agg(
        F.count_if(F.col("any_c") & ~F.col("any_p")).alias("added"),
        F.count_if(~F.col("any_c") & F.col("any_p")).alias("removed"),
        F.count_if(F.col("any_c") & F.col("any_p") & (F.col("_diff") > 0)).alias("changed"),
        F.count_if(F.col("any_c") & F.col("any_p") & (F.col("_diff") == 0)).alias("same"),
    )
    return (
        calendar.where(F.col("previous_date").isNotNull())
        .select(day, "previous_date")
        .join(per_date, day, "left")
        .select(
            day,
            "previous_date",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("added", "removed", "changed", "same")],
        )
    )
