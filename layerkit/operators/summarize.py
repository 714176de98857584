"""Aggregations over the clean layer: group counts, rankings and rates.

All are hash aggregates with partial (map-side) aggregation, so a hot
location costs one pre-aggregated row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerkit.functions.columns import present
from layerkit.schemas import GROUP_KEYS


def count_by(df: DataFrame, keys: Sequence[str] = GROUP_KEYS, out: str = "breweries_qty") -> DataFrame:
    """Rows per distinct key tuple; NULL keys form groups of their own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def count_order(count_col: str, keys: Sequence[str]) -> list[Column]:
    """Largest count first, then the keys ascending with NULLs first.

    Strings compare by their UTF-8 bytes, which is Unicode code-point order.
    """
    return [F.col(count_col).desc()] + [F.col(k).asc_nulls_first() for k in keys]


def rank_rows(df: DataFrame, order: Sequence[Column], out: str = "position") -> DataFrame:
    """Number rows 1..n in ``order`` without moving them into one partition.

    The rows are range-partitioned and sorted, and each is given an id that
    holds its partition and its place in it. They are checkpointed, so ids are
    fixed once and partition sizes come from the same stored rows. Each
    partition's size gives the offset of its first row; only one row per
    partition reaches the join that adds the offsets.
    """
    placed = df.sort(*order).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_row", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # ``offsets`` has one row per partition of the sort.
    return (
        placed.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(out, F.col("_offset") + F.col("_row").bitwiseAND((1 << 33) - 1) + 1)
        .drop("_row", "_part", "_offset")
    )


def sort_by_count(
    groups: DataFrame, count_col: str = "breweries_qty", keys: Sequence[str] = GROUP_KEYS
) -> DataFrame:
    """All groups with their 1-based ``position`` in count order (see :func:`count_order`)."""
    return rank_rows(groups, count_order(count_col, keys))


def top_groups(
    groups: DataFrame,
    k: int = 5,
    count_col: str = "breweries_qty",
    keys: Sequence[str] = GROUP_KEYS,
) -> DataFrame:
    """The ``k`` largest groups with ``rank`` 1..k; planned as a bounded top-k per task."""
    order = count_order(count_col, keys)
    top = groups.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def statistics(
    df: DataFrame, distinct_col: str = "brewery_type", present_col: str = "website_url"
) -> DataFrame:
    """One row: total rows, distinct values of ``distinct_col`` with NULL counted
    as a value, and rows whose ``present_col`` is neither NULL nor ``''``."""
    return df.agg(
        F.count(F.lit(1)).alias("total_breweries"),
        F.count_distinct(F.struct(F.col(distinct_col))).alias("brewery_types"),
        F.count_if(present(present_col)).alias("with_website"),
    )


def location_rollup(
    df: DataFrame, levels: Sequence[str] = ("country", "state", "city"), out: str = "breweries_qty"
) -> DataFrame:
    """Counts at every prefix level of a hierarchy, told apart by ``level``.

    A single ``ROLLUP`` computes all levels from one scan; ``grouping_id``
    separates the rollup's NULLs from NULL values in the data.
    """
    names = ["all"] + list(levels)
    gid = F.col("_gid")
    level = None
    for depth in range(len(levels) + 1):
        mask = (1 << (len(levels) - depth)) - 1
        level = F.when(gid == mask, F.lit(names[depth])) if level is None else level.when(gid == mask, F.lit(names[depth]))
    return (
        df.rollup(*levels)
        .agg(F.count(F.lit(1)).alias(out), F.grouping_id(*levels).alias("_gid"))
        .select(level.alias("level"), *levels, out)
    )


def share_within(df: DataFrame, outer: Sequence[str], inner: Sequence[str]) -> DataFrame:
    """Rows per (outer, inner) and their share of the outer group's rows.

    The outer totals are a window over the already-aggregated groups, so the
    window sees one row per group, never the raw rows.
    """
    counts = df.groupBy(*outer, *inner).agg(F.count(F.lit(1)).alias("breweries_qty"))
    total = F.sum("breweries_qty").over(Window.partitionBy(*outer))
    return counts.withColumn("share", F.col("breweries_qty") / total)


def rate_by(df: DataFrame, keys: Sequence[str], flag: Column, count_name: str, pct_name: str) -> DataFrame:
    """Rows per key, rows where ``flag`` holds, and their percentage."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("breweries_qty"), F.count_if(flag).alias(count_name))
        .withColumn(pct_name, F.col(count_name) / F.col("breweries_qty") * 100)
    )


def in_range(lon: str = "valid_longitude", lat: str = "valid_latitude") -> Column:
    return (
        F.col(lon).isNotNull()
        & F.col(lat).isNotNull()
        & F.col(lon).between(-180, 180)
        & F.col(lat).between(-90, 90)
    )


def coordinate_validity(df: DataFrame, keys: Sequence[str] = ("country",)) -> DataFrame:
    lon, lat = F.col("valid_longitude"), F.col("valid_latitude")
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("breweries_qty"),
        F.count(lon).alias("lon_parsed"),
        F.count(lat).alias("lat_parsed"),
        F.count_if(lon.isNotNull() & lat.isNotNull()).alias("both_parsed"),
        F.count_if(in_range()).alias("in_range"),
    )


def postal_validity(df: DataFrame, keys: Sequence[str] = ("country",)) -> DataFrame:
    flag = F.col("fl_valid_postal_code")
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("breweries_qty"),
            F.count_if(flag).alias("valid"),
            F.count_if(~flag).alias("not_valid"),
            F.count_if(flag.isNull()).alias("missing"),
        )
        .withColumn("pct_valid", F.col("valid") / F.col("breweries_qty") * 100)
    )


def centroids(df: DataFrame, keys: Sequence[str] = ("country", "state", "city")) -> DataFrame:
    """Mean in-range coordinates per group, with counts of rows with and without them."""
    ok = in_range()
    return df.groupBy(*keys).agg(
        F.count_if(ok).alias("with_coords"),
        F.count_if(~ok).alias("missing_coords"),
        F.avg(F.when(ok, F.col("valid_longitude"))).alias("mean_longitude"),
        F.avg(F.when(ok, F.col("valid_latitude"))).alias("mean_latitude"),
    )
