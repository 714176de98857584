"""Data-quality checks: repeated key values and NULL counts.

The report has five columns: ``metric``, ``column_or_keys``,
``invalid_count``, ``total_count`` and ``pct_invalid``. Its cost does not
grow with the number of checked columns: all NULL counts come from one
aggregate, and the uniqueness check is one more, pre-aggregated shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.schemas import REPORT_SCHEMA

DUPLICATES = "duplicates"
NULLS = "NULLs"


def pct(invalid: Column, total: Column) -> Column:
    """``invalid / total * 100`` as a double; 0.0 when ``total`` is 0."""
    return F.coalesce(F.try_divide(invalid.cast("double"), total) * F.lit(100.0), F.lit(0.0))


def _finish(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("metric").cast("string"),
        F.col("column_or_keys").cast("string"),
        F.col("invalid_count").cast("long"),
        F.col("total_count").cast("long"),
        pct(F.col("invalid_count"), F.col("total_count")).alias("pct_invalid"),
    )


def uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: the number of key tuples found in more than one row.

    NULL equals NULL within a key column, and a tuple seen three times adds 1.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return _finish(
        per_key.agg(
            F.count_if(F.col("_n") > 1).alias("invalid_count"),
            F.coalesce(F.sum("_n"), F.lit(0)).alias("total_count"),
        ).select(
            F.lit(DUPLICATES).alias("metric"),
            F.lit(",".join(keys)).alias("column_or_keys"),
            "invalid_count",
            "total_count",
        )
    )


def nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column with its NULL count; ``''`` is a value, not NULL."""
    aggs = [F.count(F.lit(1)).alias("_total")] + [
        F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)
    ]
    entries = F.array(
        *[
            F.struct(
                F.lit(NULLS).alias("metric"),
                F.lit(c).alias("column_or_keys"),
                F.col(f"_null_{i}").alias("invalid_count"),
                F.col("_total").alias("total_count"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return _finish(df.agg(*aggs).select(F.inline(entries)))


def report(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    not_null: Sequence[str] | None = None,
) -> DataFrame:
    """The uniqueness row for ``keys`` (if any), then a NULL row per column.

    An empty list skips its check; with no checks the report has no rows and
    keeps its five columns.
    """
    parts = []
    if keys:
        parts.append(uniqueness(df, list(keys)))
    if not_null:
        parts.append(nulls(df, list(not_null)))
    if not parts:
        return empty_report(df.sparkSession)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def empty_report(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], REPORT_SCHEMA)


def report_by(
    df: DataFrame,
    group: str,
    keys: Sequence[str] = (),
    not_null: Sequence[str] = (),
) -> DataFrame:
    """:func:`report` computed for every value of ``group`` in the same pass.

    NULL counts for all groups come from one aggregate; repeated keys from one
    aggregate by (group, key) that is pre-aggregated before its shuffle.
    """
    parts = []
    if keys:
        per_key = df.groupBy(group, *keys).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            per_key.groupBy(group).agg(
                F.lit(DUPLICATES).alias("metric"),
                F.lit(",".join(keys)).alias("column_or_keys"),
                F.count_if(F.col("_n") > 1).alias("invalid_count"),
                F.sum("_n").alias("total_count"),
            )
        )
    if not_null:
        aggs = [F.count(F.lit(1)).alias("_total")] + [
            F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(not_null)
        ]
        entries = F.array(
            *[
                F.struct(
                    F.lit(NULLS).alias("metric"),
                    F.lit(c).alias("column_or_keys"),
                    F.col(f"_null_{i}").alias("invalid_count"),
                    F.col("_total").alias("total_count"),
                )
                for i, c in enumerate(not_null)
            ]
        )
        parts.append(df.groupBy(group).agg(*aggs).select(group, F.inline(entries)))
    if not parts:
        raise ValueError("no checks requested")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        group,
        F.col("metric"),
        F.col("column_or_keys"),
        F.col("invalid_count").cast("long"),
        F.col("total_count").cast("long"),
        pct(F.col("invalid_count"), F.col("total_count")).alias("pct_invalid"),
    )


def fill_missing_groups(
    report_rows: DataFrame,
    groups: DataFrame,
    group: str,
    keys: Sequence[str] = (),
    not_null: Sequence[str] = (),
) -> DataFrame:
    """Give every group in ``groups`` its full set of report rows, zero when absent."""
    checks = ([(DUPLICATES, ",".join(keys))] if keys else []) + [(NULLS, c) for c in not_null]
    listed = F.array(
        *[F.struct(F.lit(m).alias("metric"), F.lit(c).alias("column_or_keys")) for m, c in checks]
    )
    wanted = groups.select(group, F.inline(listed))
    return (
        wanted.join(report_rows, [group, "metric", "column_or_keys"], "left")
        .select(
            group,
            "metric",
            "column_or_keys",
            F.coalesce("invalid_count", F.lit(0)).cast("long").alias("invalid_count"),
            F.coalesce("total_count", F.lit(0)).cast("long").alias("total_count"),
            F.coalesce("pct_invalid", F.lit(0.0)).alias("pct_invalid"),
        )
    )


def profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per text column: NULLs, blanks, padded and distinct values, lengths and the commonest value.

    Values are counted once for all columns and pre-aggregated in their tasks, so a
    value that most rows share costs a row per task. Of equally frequent
    values the least is named.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    counts = df.select(F.inline(entries)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    value, there = F.col("value"), F.col("value").isNotNull()
    blank = F.trim(value) == ""
    rows = lambda test: F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0))
    top = F.min(F.when(there, F.struct((-F.col("n")).alias("n"), "value")))
    found = counts.groupBy("column_name").agg(
        rows(~there).alias("nulls"),
        rows(blank).alias("blanks"),
        rows(~blank & (value.startswith(" ") | value.endswith(" "))).alias("padded"),
        F.count("value").alias("distinct_values"),
        F.min(F.char_length("value")).alias("min_length"),
        F.max(F.char_length("value")).alias("max_length"),
        top.alias("top"),
    )
    return found.select(
        *found.columns[:-1], F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_count")
    )


def drift(series: DataFrame, names: Sequence[str], date: str, value: str, before: int = 7, deviations: float = 3.0) -> DataFrame:
    """Each value beside the mean and standard deviation of the ``before`` dates before it, with an ``alert``.

    ``series`` has one row per series (``names``) and date, so a window over a
    series is small. Without that many earlier dates there is no baseline and no alert.
    """
    earlier = Window.partitionBy(*names).orderBy(date).rowsBetween(-before, -1)
    full = F.count(F.lit(1)).over(earlier) == before
    out = series.select(
        "*",
        F.when(full, F.avg(value).over(earlier)).alias("baseline_mean"),
        F.when(full, F.stddev_samp(value).over(earlier)).alias("baseline_std"),
    )
    far = F.abs(F.col(value) - F.col("baseline_mean")) > deviations * F.col("baseline_std") + 1e-9
    return out.withColumn("alert", F.coalesce(far, F.lit(False)))
