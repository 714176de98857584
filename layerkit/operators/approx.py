"""Order statistics and bounded-memory summaries.

* :func:`kth_smallest_by_group` finds an exact order statistic per group in
  two passes over bounded histograms, so a group holding a third of all rows
  never has to be sorted or held in one task.
* :func:`heavy_hitters` uses Spark's frequent-items sketch, whose size is bounded.
* Distinct counts and percentiles use Spark's HyperLogLog++ and
  Greenwald-Khanna sketches (``approx_count_distinct``, ``percentile_approx``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; keeps the left key columns."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys])


def kth_smallest_by_group(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    rank: Column,
    bucket_width: float,
    out: str,
) -> DataFrame:
    """Per group, the value at 1-based position ``rank`` in ascending order.

    ``rank`` is an expression over the group's row count ``n``. Pass 1 counts
    values per bucket of ``bucket_width`` and finds the bucket holding the
    rank; pass 2 ranks only that bucket's distinct values. Windows see one row
    per bucket or per distinct value, never the group's rows. NULL values are
    ignored; NULL group keys form groups of their own.
    """
    group = list(group)
    vals = df.where(F.col(value).isNotNull()).select(*group, value)
    vals = vals.withColumn("_bucket", F.floor(F.col(value) / F.lit(bucket_width)))
    buckets = vals.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group).orderBy("_bucket")
    cum = buckets.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    cum = cum.withColumn("n", F.sum("_c").over(Window.partitionBy(*group)))
    cum = cum.withColumn("_k", rank.cast("long"))
    target = cum.where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k"))).select(
        *group, "_bucket", "n", (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_r")
    )
    inside = null_safe_join(vals, target, group + ["_bucket"])
    distinct = inside.groupBy(*group, value, "_r", "n").agg(F.count(F.lit(1)).alias("_c"))
    wv = Window.partitionBy(*group).orderBy(value)
    ranked = distinct.withColumn("_cum", F.sum("_c").over(wv.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return ranked.where((F.col("_cum") >= F.col("_r")) & (F.col("_cum") - F.col("_c") < F.col("_r"))).select(
        *group, "n", F.col(value).alias(out)
    )


def percentiles_by_group(df: DataFrame, group: Sequence[str], value: str, shares: Sequence[float], bucket_width: int) -> DataFrame:
    """Exact percentiles of whole numbers per group, interpolated linearly: ``n`` and ``percentiles``, an array.

    Share ``p`` of ``n`` values in order lies at position ``1 + (n - 1) * p``. As in
    :func:`kth_smallest_by_group`, only values in the buckets that hold such a
    position are put in order.
    """
    group = list(group)
    vals = df.where(F.col(value).isNotNull()).select(*group, F.col(value).alias("_v"), F.expr(f"{value} div {bucket_width}").alias("_bucket"))
    buckets = vals.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    up_to = Window.partitionBy(*group).orderBy("_bucket")
    buckets = buckets.select(*group, "_bucket", F.sum("_c").over(up_to).alias("_end"), "_c", F.sum("_c").over(Window.partitionBy(*group)).alias("n"))
    at = lambda i: (F.col("n") - 1) * F.element_at(F.array(*map(F.lit, shares)), i + 1)
    wanted = [F.struct(F.lit(i).alias("_i"), (f(at(F.lit(i))) + 1).alias("_k")) for i in range(len(shares)) for f in (F.floor, F.ceil)]
    held = buckets.select(*group, "_bucket", "n", (F.col("_end") - F.col("_c")).alias("_before"), "_end", F.inline(F.array(*wanted)))
    held = held.where((F.col("_k") > F.col("_before")) & (F.col("_k") <= F.col("_end")))
    inside = null_safe_join(vals, held.select(*group, "_bucket", "_before").distinct(), group + ["_bucket"])
    inside = inside.groupBy(*group, "_bucket", "_before", "_v").agg(F.count(F.lit(1)).alias("_c"))
    end = F.col("_before") + F.sum("_c").over(Window.partitionBy(*group, "_bucket").orderBy("_v"))
    inside = inside.select(*group, "_bucket", "_v", (end - F.col("_c")).alias("_from"), end.alias("_to"))
    found = null_safe_join(held.drop("_before", "_end"), inside, group + ["_bucket"]).where((F.col("_k") > F.col("_from")) & (F.col("_k") <= F.col("_to")))
    part = at(F.col("_i")) - F.floor(at(F.col("_i")))
    low, high = F.min("_v"), F.max("_v")
    each = found.groupBy(*group, "n", "_i").agg(low.alias("_low"), high.alias("_high"))
    each = each.withColumn("p", F.col("_low") + (F.col("_high") - F.col("_low")) * part)
    return each.groupBy(*group, "n").agg(F.sort_array(F.collect_list(F.struct("_i", "p")))["p"].alias("percentiles"))


def lower_median_by_group(df: DataFrame, group: Sequence[str], value: str, out: str, bucket_width: float = 0.01) -> DataFrame:
    """The value at position ``floor((n + 1) / 2)`` of each group."""
    return kth_smallest_by_group(df, group, value, F.floor((F.col("n") + 1) / 2), bucket_width, out)


def heavy_hitters(df: DataFrame, items: Sequence[str], k: int, counters: int = 4096) -> DataFrame:
    """The ``k`` most frequent item tuples with approximate counts ``est_rows``.

    Spark's frequent-items sketch holds at most ``counters`` items. A tuple is written
    as JSON for it, so NULL is an item value of its own.
    """
    items = list(items)
    schema = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in items)
    found = df.agg(F.expr(f"approx_top_k(to_json(struct({', '.join(f'`{c}`' for c in items)})), {k}, {counters})").alias("top"))
    rows = found.select(F.inline("top")).select(F.from_json("item", schema).alias("item"), F.col("count").alias("est_rows"))
    return rows.select("item.*", "est_rows")
