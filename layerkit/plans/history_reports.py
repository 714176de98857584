"""History queries over the landed records: current rows, versions, changes, diffs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.operators import history
from layerkit.plans import presets
from layerkit.schemas import RAW_COLUMNS
from layerkit.sources.tables import workspace


def _newest_load(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The loads so far, and the newest one."""
    newest = raw.agg(F.max(F.unix_micros(history.TS))).first()[0]
    is_newest = F.col(history.TS).eqNullSafe(F.timestamp_micros(F.lit(newest).cast("long")))
    return raw.where(~is_newest), raw.where(is_newest)


def _stored(df: DataFrame, name: str) -> DataFrame:
    folder = workspace(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def current_breweries_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per brewery id, newest load winning, with its load count.

    The newest load is upserted into the stored table of all loads before it.
    """
    earlier, newest = _newest_load(presets.landing(spark, tables_dir))
    return history.upsert(_stored(history.current_rows(earlier), "current_breweries"), newest)


def brewery_history_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity-interval history per brewery id.

    The newest load is merged into the stored history of all loads before it.
    """
    earlier, newest = _newest_load(presets.landing(spark, tables_dir))
    return history.merge_loads(_stored(history.versions(earlier), "brewery_history"), newest)


def attribute_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field-level change log between consecutive loads of each brewery id."""
    return history.changes(presets.landing(spark, tables_dir))


def snapshot_diff(
    spark: SparkSession,
    tables_dir: str,
    date_a=_dt.date(2025, 12, 14),
    date_b=_dt.date(2025, 12, 15),
) -> DataFrame:
    """Ids added, removed, changed or unchanged between two load dates."""
    a = _dt.date.fromisoformat(date_a) if isinstance(date_a, str) else date_a
    b = _dt.date.fromisoformat(date_b) if isinstance(date_b, str) else date_b
    return history.snapshot_diff(presets.landing(spark, tables_dir), a, b)


def daily_listing_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load date, ids added, removed, changed and unchanged since the previous load date."""
    return history.consecutive_churn(presets.landing(spark, tables_dir))


def type_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a brewery's type changed from one value to another between
    consecutive unambiguous loads, and how many ids made each change."""
    changes = history.changes(presets.landing(spark, tables_dir)).where(F.col("field") == "brewery_type")
    return changes.groupBy(F.col("old_value").alias("old_type"), F.col("new_value").alias("new_type")).agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("id").alias("ids")
    )


def duplicate_rate_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load: rows, exact repeated rows, and ids whose rows in the load conflict.

    ``repeated_rows`` is rows minus distinct rows over all 18 columns;
    ``conflicting_ids`` counts non-NULL ids with two or more different value
    tuples in the load. Both come from aggregates pre-aggregated per key.
    """
    raw = presets.landing(spark, tables_dir)
    load = ["ingestion_timestamp", "ingestion_date"]
    copies = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    per_load = copies.groupBy(*load).agg(
        F.sum("_c").alias("rows"), (F.sum("_c") - F.count(F.lit(1))).alias("repeated_rows")
    )
    ids = history.load_values(raw).where(~F.col("unambiguous")).groupBy(
        F.col("ingestion_timestamp")
    ).agg(F.count(F.lit(1)).alias("conflicting_ids"))
    return per_load.join(ids, "ingestion_timestamp", "left").select(
        *load,
        F.col("rows").cast("long").alias("rows"),
        F.col("repeated_rows").cast("long").alias("repeated_rows"),
        F.coalesce("conflicting_ids", F.lit(0)).cast("long").alias("conflicting_ids"),
    )


def stale_listings(spark: SparkSession, tables_dir: str, min_missed_dates: int = 7) -> DataFrame:
    """Ids whose latest load is followed by at least ``min_missed_dates`` later
    load dates without them: listings the API stopped returning."""
    raw = presets.landing(spark, tables_dir).where(F.col("id").isNotNull())
    # The calendar has one row per load date, so it is ranked whole.
    calendar = (
        raw.select("ingestion_date")
        .distinct()
        .withColumn("_rank", F.row_number().over(Window.orderBy("ingestion_date")))
        .withColumn("_top", F.count(F.lit(1)).over(Window.partitionBy()))
    )
    last = raw.groupBy("id").agg(F.max("ingestion_date").alias("last_load_date"))
    ranked = last.join(F.broadcast(calendar), last["last_load_date"] == calendar["ingestion_date"])
    missed = (F.col("_top") - F.col("_rank")).cast("long")
    return ranked.where(missed >= min_missed_dates).select("id", "last_load_date", missed.alias("missed_load_dates"))


def new_breweries_rolling_7d(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Per load date, distinct ids first seen within the trailing ``days``
    calendar days ending on that date (ids non-NULL and not empty).

    Each id contributes one first-seen date; the rolling sum is a range
    window over the calendar of load dates, one row per date.
    """
    raw = presets.landing(spark, tables_dir)
    firsts = (
        raw.where(F.col("id") != "")
        .groupBy("id")
        .agg(F.min("ingestion_date").alias("ingestion_date"))
        .groupBy("ingestion_date")
        .agg(F.count(F.lit(1)).alias("_new"))
    )
    calendar = raw.select("ingestion_date").distinct()
    daily = calendar.join(firsts, "ingestion_date", "left").withColumn("_day", F.unix_date("ingestion_date"))
    trailing = Window.orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "ingestion_date", F.coalesce(F.sum("_new").over(trailing), F.lit(0)).cast("long").alias("new_ids_7d")
    )
