"""Queries over captured API responses and fetch runs.

Paging decisions are window functions over one row per page; bodies join
back to their page by ``response_id`` and are decoded there.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.functions.columns import present, row_digest, timestamp_lit, utc_date
from layerkit.operators import approx, paging
from layerkit.operators.geo import store
from layerkit.plans import presets
from layerkit.schemas import SOURCE_FIELDS
from layerkit.sources.tables import workspace

# The load instant the ingest-stamp query applies when the caller gives none.
PRESET_RUN_TS = _dt.datetime(2025, 12, 15, 23, 30, tzinfo=_dt.timezone.utc)


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every element of every good page fitted to the 16 declared string fields."""
    return paging.elements(presets.responses(spark, tables_dir)).select(
        "response_id", F.col("position").cast("int"), *SOURCE_FIELDS
    )


def stamp_ingestion_time(spark: SparkSession, tables_dir: str, run_ts=PRESET_RUN_TS) -> DataFrame:
    """Conformed records stamped with one load instant and its UTC date."""
    ts = timestamp_lit(run_ts)
    return conform_schema(spark, tables_dir).select(
        "response_id", "position", ts.alias("ingestion_timestamp"), utc_date(ts).alias("ingestion_date")
    )


def paged_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of each run's walked pages in API order, with no record cap."""
    responses = presets.responses(spark, tables_dir)
    recs = paging.walked_elements(responses, paging.page_walk(responses))
    return recs.select("run_id", "page", F.col("position").cast("int"), "id", F.col("n_keys").cast("int"))


def cap_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: the record cap, records available, records kept and the last page needed."""
    progress = paging.run_progress(presets.responses(spark, tables_dir), presets.runs(spark, tables_dir))
    return progress.select("run_id", "cap", "available", "kept", F.col("last_page").cast("int"))


def resume_stopped_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that stopped before their data ended: where to restart and what is landed."""
    resp = presets.responses(spark, tables_dir)
    progress = paging.run_progress(resp, presets.runs(spark, tables_dir)).where(~F.col("complete"))
    attempts = resp.groupBy("run_id", F.col("page").alias("next_page")).agg(
        F.count(F.lit(1)).alias("failed_attempts")
    )
    return progress.join(attempts, ["run_id", "next_page"], "left").select(
        "run_id",
        F.col("next_page").cast("int").alias("resume_page"),
        F.col("kept").alias("records_landed"),
        F.coalesce("failed_attempts", F.lit(0)).cast("long").alias("failed_attempts"),
    )


def run_outcome_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose recorded status disagrees with what their pages show."""
    runs = presets.runs(spark, tables_dir)
    progress = paging.run_progress(presets.responses(spark, tables_dir), runs)
    success = F.coalesce(F.col("status") == "success", F.lit(False))
    return (
        runs.select("run_id", "status")
        .join(progress, "run_id")
        .where(success != F.col("complete"))
        .select("run_id", "status", "complete", F.col("kept").alias("records_walked"))
    )


def page_boundary_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Walked pages whose first record repeats the previous page's last record."""
    responses = presets.responses(spark, tables_dir)
    recs = paging.walked_elements(responses, paging.page_walk(responses))
    is_first, is_last = F.col("position") == 0, F.col("position") == F.col("n") - 1
    ends = recs.where(is_first | is_last).groupBy("run_id", "page").agg(
        F.max(F.when(is_first, F.col("id"))).alias("id"), F.max(F.when(is_last, F.col("id"))).alias("last_id")
    )
    # Walked pages have no gaps.
    before = F.lag("last_id").over(Window.partitionBy("run_id").orderBy("page"))
    return ends.withColumn("before", before).where(F.col("id") == F.col("before")).select("run_id", "page", "id")


def unknown_json_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of API records that the declared schema does not know."""
    records = paging.elements(presets.responses(spark, tables_dir), "requested_at")
    keys = records.select("response_id", "requested_at", F.explode("extra_keys").alias("key_name"))
    return keys.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("elements"),
        F.count_distinct("response_id").alias("responses"),
        F.min("requested_at").alias("first_seen"),
    )


def quarantined_bodies(responses: DataFrame) -> DataFrame:
    """Status-200 responses whose body is not a JSON array, with the reason."""
    annotated = paging.annotate(responses)
    return annotated.where((F.col("status_code") == 200) & ~F.col("usable")).select(
        "response_id",
        "run_id",
        "page",
        F.col("doc.kind").alias("reason"),
        F.coalesce(F.char_length("body"), F.lit(0)).cast("long").alias("body_chars"),
    )


def malformed_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine status-200 responses whose body is not a JSON array.

    They are written to a quarantine table of their own, apart from landed
    records, and read back.
    """
    path = f"{workspace(spark, 'malformed_bodies')}/quarantine"
    quarantined_bodies(presets.responses(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def failed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages with attempts but no usable answer: attempts, last status, truncation."""
    annotated = paging.annotate(presets.responses(spark, tables_dir))
    bad_200 = (F.col("status_code") == 200) & ~F.col("usable")
    return (
        annotated.groupBy("run_id", "page")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.max_by("status_code", F.struct("attempt", "response_id")).alias("last_status"),
            F.max(F.col("usable").cast("int")).alias("_usable"),
            F.coalesce(F.max(bad_200), F.lit(False)).alias("truncated"),
        )
        .where(F.col("_usable") == 0)
        .select(
            "run_id",
            "page",
            "attempts",
            F.col("last_status").cast("int"),
            "truncated",
            (F.col("attempts") >= 3).alias("gave_up"),
        )
    )


def api_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch run: attempts, failures, timeouts, usable and empty pages, mean latency."""
    annotated = paging.annotate(presets.responses(spark, tables_dir))
    chosen = paging.chosen_attempts(annotated)
    pages = chosen.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("usable_pages"),
        F.count_if(F.col("n") == 0).alias("empty_pages"),
    )
    latency = (F.unix_micros("received_at") - F.unix_micros("requested_at")) / F.lit(1000.0)
    per_run = annotated.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.coalesce(F.col("status_code") != 200, F.lit(True))).alias("failed"),
        F.count_if(F.col("status_code").isNull()).alias("timeouts"),
        F.avg(F.when(F.col("received_at").isNotNull(), latency)).alias("mean_latency_ms"),
    )
    runs = presets.runs(spark, tables_dir).select("run_id")
    return (
        runs.join(per_run, "run_id", "left")
        .join(pages, "run_id", "left")
        .select(
            "run_id",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("attempts", "failed", "timeouts", "usable_pages", "empty_pages")],
            "mean_latency_ms",
        )
    )


def page_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch run: median and 95th percentile latency of its usable attempts."""
    usable = paging.annotate(presets.responses(spark, tables_dir)).where("usable")
    usable = usable.select("run_id", (F.unix_micros("received_at") - F.unix_micros("requested_at")).alias("micros")).checkpoint()
    found = approx.percentiles_by_group(usable, ["run_id"], "micros", [0.5, 0.95], 10_000)
    return presets.runs(spark, tables_dir).select("run_id", "status").join(found, "run_id", "left").select(
        "run_id",
        "status",
        F.coalesce("n", F.lit(0)).alias("usable_attempts"),
        *[(F.get("percentiles", F.lit(i)) / 1000).alias(name) for i, name in enumerate(("p50_latency_ms", "p95_latency_ms"))],
    )


def compare_with_landed(served: DataFrame, landed: DataFrame) -> DataFrame:
    """The distinct served rows of each run, with ``known``: has their id landed that day, and
    ``same``: has a row with equal values? The values (``row``) are kept where the id is unknown.

    Values are compared by their digest, so of the landed rows only date, id and digest are
    moved, and every row is moved once, to the others of its date and id.
    """
    values = F.struct(*SOURCE_FIELDS)
    key = ["ingestion_date", "id", row_digest(SOURCE_FIELDS).alias("digest")]
    rows = served.select("run_id", *key, values.alias("row")).unionByName(landed.select(*key), allowMissingColumns=True)
    # Landed rows have no run, so they come first among equal rows.
    of_id = Window.partitionBy("ingestion_date", "id").orderBy("digest", "run_id")
    equal = Window.partitionBy("ingestion_date", "id", "digest").orderBy("run_id")
    rows = rows.select(
        "*",
        F.max(F.col("run_id").isNull()).over(of_id.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("known"),
    ).select("*", F.first("run_id").over(equal).isNull().alias("same"), F.lag("run_id").over(equal).alias("_before"))
    rows = rows.where(F.col("run_id").isNotNull() & ~F.col("_before").eqNullSafe(F.col("run_id")))
    return rows.select("run_id", "ingestion_date", "id", "known", "same", F.when(~F.col("known"), F.col("row")).alias("row"))


def reconcile_runs_with_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch run, how many of the breweries it served landed that day: as served, with other values, or not at all.

    The served rows of those that never landed are stored in a table of their own.
    """
    runs = presets.runs(spark, tables_dir)
    folder = workspace(spark, "reconcile_runs")
    served = paging.run_records(presets.responses(spark, tables_dir), runs).where(present("id"))
    landed = presets.landing(spark, tables_dir).where(present("id"))
    landed = landed.join(runs.select(utc_date("started_at").alias("ingestion_date")).distinct(), "ingestion_date", "left_semi")
    compared = store(compare_with_landed(served, landed), f"{folder}/compared")
    compared.where(~F.col("known")).select("run_id", "ingestion_date", "row.*").write.parquet(f"{folder}/lost")
    ids = compared.groupBy("run_id", "id").agg(F.max("known").alias("known"), F.max("same").alias("same"))
    counts = ids.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("served_ids"),
        F.count_if(~F.col("known")).alias("lost_ids"),
        F.count_if(F.col("known") & ~F.col("same")).alias("altered_ids"),
        F.count_if("same").alias("matched_ids"),
    )
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("served_ids", "lost_ids", "altered_ids", "matched_ids")]
    return runs.select("run_id", utc_date("started_at").alias("run_date")).join(counts, "run_id", "left").select("run_id", "run_date", *numbers)


def raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-layer rows of every fetch run, not yet written."""
    return paging.raw_records(presets.responses(spark, tables_dir), presets.runs(spark, tables_dir))
