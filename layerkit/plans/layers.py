"""Layer jobs: land, clean, aggregate and check, each writing a stored layer.

A job reads the layer before it with the declared schema, applies lazy
operators and writes once. Row counts come from ``observe`` on those writes,
so no job scans its input a second time just to count. One run instant
stamps every layer of a run.

The ``(spark, tables_dir)`` queries at the end run these jobs under a fresh
folder of the shared checkpoint directory and return what was stored, read
back with the declared schema.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from layerkit.functions.columns import date_lit, present, timestamp_lit, utc_date
from layerkit.operators import clean, paging, quality, summarize
from layerkit.operators.geo import store
from layerkit.plans import presets
from layerkit.schemas import (
    AGGREGATE_SCHEMA,
    CLEAN_SCHEMA,
    QUALITY_SCHEMA,
    RAW_COLUMNS,
    RAW_SCHEMA,
)
from layerkit.sources.paged_api import read_pages
from layerkit.sources.tables import (
    APPEND,
    PARTITIONS_IN_BATCH,
    WHOLE_TABLE,
    Layer,
    read_layer,
    workspace,
    write_layer,
)

log = logging.getLogger(__name__)

REJECTED_SCHEMA = StructType(RAW_SCHEMA.fields + [StructField("reason", StringType(), True)])


def bronze(uri: str, **options) -> Layer:
    return Layer(uri, RAW_SCHEMA, ("ingestion_date",), options)


def silver(uri: str, **options) -> Layer:
    return Layer(uri, CLEAN_SCHEMA, ("country", "state"), options)


def gold(uri: str, **options) -> Layer:
    return Layer(uri, AGGREGATE_SCHEMA, ("ingestion_date",), options)


def metrics(uri: str, **options) -> Layer:
    return Layer(uri, QUALITY_SCHEMA, ("datalake_layer", "created_at"), options)


def rejected(uri: str, **options) -> Layer:
    return Layer(uri, REJECTED_SCHEMA, ("ingestion_date",), options)


@dataclass(frozen=True)
class Layers:
    """The four layers of one pipeline."""

    bronze: Layer
    silver: Layer
    gold: Layer
    quality: Layer

    @classmethod
    def under(cls, root: str, **options) -> "Layers":
        root = root.rstrip("/")
        return cls(
            bronze(f"{root}/bronze", **options),
            silver(f"{root}/silver", **options),
            gold(f"{root}/gold", **options),
            metrics(f"{root}/quality", **options),
        )


def _count(obs: Observation, fallback) -> int:
    """The observed row count. A write of no rows may leave nothing observed;
    then the rows of the DataFrame that ``fallback()`` returns are counted (it is built only then,
    since reading a partitioned layer lists its directories)."""
    rows = obs.get.get("rows")
    return fallback().count() if rows is None else int(rows)


def _as_date(value) -> _dt.date:
    return _dt.date.fromisoformat(value) if isinstance(value, str) else value


# --- jobs ------------------------------------------------------------------------------


def land(batch: DataFrame, layer: Layer, scope: str = WHOLE_TABLE) -> int:
    """Write a batch of raw records to the raw layer; returns the rows written."""
    obs = Observation("landed")
    write_layer(batch.observe(obs, F.count(F.lit(1)).alias("rows")), layer, scope)
    return _count(obs, lambda: batch)


def clean_job(
    spark: SparkSession,
    raw: Layer,
    out: Layer,
    run_date,
    end_date=None,
) -> dict[str, int]:
    """Clean the fresh raw records into the location-partitioned clean layer.

    Replaces the whole clean layer: it has no date partition, so a partial
    overwrite would leave stale locations behind. Returns the fresh and
    clean row counts, observed on the write itself.
    """
    fresh = clean.since(read_layer(spark, raw), "ingestion_date", run_date, end_date)
    obs_fresh, obs_clean = Observation("fresh"), Observation("clean")
    fresh = fresh.observe(obs_fresh, F.count(F.lit(1)).alias("rows"))
    df = clean.standardise_records(clean.require(fresh))
    df = df.observe(obs_clean, F.count(F.lit(1)).alias("rows"))
    write_layer(df, out, WHOLE_TABLE)
    return {
        "fresh": _count(obs_fresh, lambda: fresh),
        "clean": _count(obs_clean, lambda: read_layer(spark, out)),
    }


def aggregate_job(spark: SparkSession, cleaned: Layer, out: Layer, run_date, scope: str = WHOLE_TABLE) -> int:
    """Count clean records per type and location, stamped with the run date.

    Replaces the whole aggregate layer, or with partition scope only the run
    date. Returns the number of groups.
    """
    groups = summarize.count_by(read_layer(spark, cleaned)).withColumn(
        "ingestion_date", date_lit(run_date)
    )
    obs = Observation("groups")
    groups = groups.observe(obs, F.count(F.lit(1)).alias("rows"))
    write_layer(groups, out, scope)
    return _count(obs, lambda: read_layer(spark, out).where(F.col("ingestion_date") == date_lit(run_date)))


def quality_job(
    spark: SparkSession,
    cleaned: Layer,
    out: Layer,
    run_date,
    keys=presets.QUALITY_KEYS,
    not_null=presets.QUALITY_NOT_NULL,
    layer_name: str = presets.CHECKED_LAYER,
    scope: str = WHOLE_TABLE,
) -> bool:
    """Store the quality report of the clean layer. It reports and never fails
    the run: an error is logged and ``False`` returned."""
    try:
        rep = quality.report(read_layer(spark, cleaned), keys, not_null).withColumns(
            {"datalake_layer": F.lit(layer_name), "created_at": date_lit(run_date)}
        )
        write_layer(rep, out, scope)
        return True
    except Exception:
        log.exception("quality report of %s failed", cleaned.uri)
        return False


def run_pipeline(
    spark: SparkSession,
    batch: DataFrame,
    layers: Layers,
    run_date,
    keep_history: bool = False,
) -> dict[str, int]:
    """Land a batch, then clean, aggregate and check it, in that order.

    Later layers read the stored earlier ones. With ``keep_history`` the raw
    layer keeps load dates the batch lacks, the clean step reads only the run
    date, and the aggregate and quality layers replace only that date.
    """
    scope = PARTITIONS_IN_BATCH if keep_history else WHOLE_TABLE
    landed = land(batch, layers.bronze, scope)
    counts = clean_job(spark, layers.bronze, layers.silver, run_date, run_date if keep_history else None)
    groups = aggregate_job(spark, layers.silver, layers.gold, run_date, scope)
    quality_job(spark, layers.silver, layers.quality, run_date, scope=scope)
    return {"raw": landed, **counts, "groups": groups}


# --- queries that run the jobs -------------------------------------------------------------


def landing_layer(tables_dir: str) -> Layer:
    """The landed records as a stored raw layer."""
    return Layer(f"{tables_dir.rstrip('/')}/{presets.LANDING}.parquet", RAW_SCHEMA)


def raw_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every fetch run's walked records as the raw layer and read it back."""
    layers = Layers.under(workspace(spark, "raw_layer"))
    land(paging.raw_records(presets.responses(spark, tables_dir), presets.runs(spark, tables_dir)), layers.bronze)
    return read_layer(spark, layers.bronze)


def clean_layer(spark: SparkSession, tables_dir: str, run_date=presets.PRESET_RUN_DATE) -> DataFrame:
    """Clean the fresh landed records into the stored clean layer and read it back."""
    layers = Layers.under(workspace(spark, "clean_layer"))
    clean_job(spark, landing_layer(tables_dir), layers.silver, run_date)
    return read_layer(spark, layers.silver)


def aggregate_layer(spark: SparkSession, tables_dir: str, run_date=presets.PRESET_RUN_DATE) -> DataFrame:
    """Store the clean layer, aggregate it from storage and read the counts back."""
    layers = Layers.under(workspace(spark, "aggregate_layer"))
    clean_job(spark, landing_layer(tables_dir), layers.silver, run_date)
    aggregate_job(spark, layers.silver, layers.gold, run_date)
    return read_layer(spark, layers.gold)


def quality_layer(spark: SparkSession, tables_dir: str, run_date=presets.PRESET_RUN_DATE) -> DataFrame:
    """Store the clean layer, check it from storage and read the report back."""
    layers = Layers.under(workspace(spark, "quality_layer"))
    clean_job(spark, landing_layer(tables_dir), layers.silver, run_date)
    quality_job(spark, layers.silver, layers.quality, run_date)
    return read_layer(spark, layers.quality)


def stage_row_counts(spark: SparkSession, tables_dir: str, run_date=presets.PRESET_RUN_DATE) -> DataFrame:
    """Rows at each stage of one clean-and-aggregate run, observed on its writes."""
    layers = Layers.under(workspace(spark, "stage_row_counts"))
    source = landing_layer(tables_dir)
    raw = read_layer(spark, source).count()
    counts = clean_job(spark, source, layers.silver, run_date)
    groups = aggregate_job(spark, layers.silver, layers.gold, run_date)
    rows = [("raw", raw), ("fresh", counts["fresh"]), ("clean", counts["clean"]), ("groups", groups)]
    return spark.createDataFrame(rows, "stage string, row_count bigint")


def _first_run_id(spark: SparkSession, tables_dir: str) -> int:
    return presets.runs(spark, tables_dir).agg(F.min("run_id")).first()[0]


def daily_layer_run(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Run one fetch run through all four layers and report each layer's rows.

    The run date is the UTC date of the run's start; the raw layer is that
    run's walked records. Defaults to the lowest run id.
    """
    if run_id is None:
        run_id = _first_run_id(spark, tables_dir)
    runs = presets.runs(spark, tables_dir).where(F.col("run_id") == F.lit(run_id))
    first = runs.select(utc_date("started_at")).first()
    if first is None:
        raise ValueError(f"no fetch run {run_id}")
    run_date = first[0]
    layers = Layers.under(workspace(spark, f"daily_layer_run-{run_id}"))
    run_pipeline(spark, _run_batch(spark, tables_dir, run_id), layers, run_date)
    rows = [
        (name, read_layer(spark, layer).count())
        for name, layer in (
            ("bronze", layers.bronze),
            ("silver", layers.silver),
            ("gold", layers.gold),
            ("quality", layers.quality),
        )
    ]
    return spark.createDataFrame(rows, "layer string, row_count bigint")


def rejected_rows(spark: SparkSession, tables_dir: str, run_date=presets.PRESET_RUN_DATE) -> DataFrame:
    """Quarantine fresh raw records dropped for a missing id or name, with the reason.

    They are written to their own table, apart from the clean layer.
    """
    fresh = clean.since(read_layer(spark, landing_layer(tables_dir)), "ingestion_date", run_date)
    bad = fresh.where(~(present("id") & present("name"))).withColumn("reason", clean.missing_reason())
    out = rejected(workspace(spark, "rejected_rows"))
    write_layer(bad, out, WHOLE_TABLE)
    return read_layer(spark, out)


def scan_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the landed records as a date-partitioned raw layer and scan it back."""
    layer = bronze(workspace(spark, "scan_landing"))
    write_layer(read_layer(spark, landing_layer(tables_dir)), layer)
    return read_layer(spark, layer)


def sink_raw_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw records by load date and report each partition read back."""
    layer = bronze(workspace(spark, "sink_raw_by_date"))
    write_layer(read_layer(spark, landing_layer(tables_dir)), layer)
    return read_layer(spark, layer).groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("id").alias("distinct_ids")
    )


def sink_by_location(spark: SparkSession, tables_dir: str, run_date=presets.PRESET_RUN_DATE) -> DataFrame:
    """Write the clean layer by country and state and report the partitions read back."""
    layer = silver(workspace(spark, "sink_by_location"))
    clean_job(spark, landing_layer(tables_dir), layer, run_date)
    return read_layer(spark, layer).groupBy("country", "state").agg(F.count(F.lit(1)).alias("row_count"))


def overwrite_partitions(
    spark: SparkSession,
    tables_dir: str,
    first_before=_dt.date(2025, 12, 15),
    second_from=_dt.date(2025, 12, 10),
) -> DataFrame:
    """Write the raw records in two overlapping batches, the second replacing
    only the load dates it holds, and read the table back."""
    raw = read_layer(spark, landing_layer(tables_dir))
    layer = bronze(workspace(spark, "overwrite_partitions"))
    write_layer(raw.where(F.col("ingestion_date") < date_lit(first_before)), layer, WHOLE_TABLE)
    write_layer(raw.where(F.col("ingestion_date") >= date_lit(second_from)), layer, PARTITIONS_IN_BATCH)
    return read_layer(spark, layer)


def object_store_roundtrip(
    spark: SparkSession,
    tables_dir: str,
    uri: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Write the raw layer to a store URI and read it back with the declared schema.

    For an S3-compatible store pass an ``s3a://`` URI and the options from
    :func:`layerkit.sources.tables.s3a_options`; credentials come from the
    cluster configuration. Without a URI the shared checkpoint folder is used.
    """
    layer = bronze(uri or workspace(spark, "object_store_roundtrip"), **(options or {}))
    write_layer(read_layer(spark, landing_layer(tables_dir)), layer)
    return read_layer(spark, layer)


def _loaded_on(spark: SparkSession, tables_dir: str, date) -> DataFrame:
    """Landed records of one load date, or of all if ``date`` is None."""
    raw = read_layer(spark, landing_layer(tables_dir))
    return raw if date is None else raw.where(F.col("ingestion_date") == date_lit(date))


def aggregate_history_by_date(spark: SparkSession, tables_dir: str, date=None, uri: str | None = None) -> DataFrame:
    """One aggregate snapshot per load date, over that date's clean rows only.

    Every date's snapshot is computed in the same pass and written with
    partition overwrite. Given a ``date`` and the ``uri`` of a history, only that
    date's snapshot is replaced.
    """
    snapshots = _snapshots(_clean_all_dates(_loaded_on(spark, tables_dir, date)))
    layer = gold(uri or workspace(spark, "aggregate_history_by_date"))
    write_layer(snapshots, layer, PARTITIONS_IN_BATCH)
    return read_layer(spark, layer).select(
        "ingestion_date", "brewery_type", "country", "state", "city", "breweries_qty"
    )


def _snapshots(rows: DataFrame) -> DataFrame:
    """Clean records per load date, type and location."""
    return summarize.count_by(rows, ("ingestion_date", "brewery_type", "country", "state", "city"))


def _clean_all_dates(raw: DataFrame) -> DataFrame:
    """Clean-layer rules for every load date at once (each row against its own date)."""
    return clean.clean_records(raw)


def quality_history_by_date(spark: SparkSession, tables_dir: str, date=None, uri: str | None = None) -> DataFrame:
    """The six-row quality report of every load date's clean rows.

    All dates are checked in one pass: NULL counts per date from one
    aggregate, repeated ids per date from one pre-aggregated shuffle. A date
    without clean rows still gets six rows of zeros. Given a ``date`` and the
    ``uri`` of a history, only that date's report is replaced.
    """
    raw = _loaded_on(spark, tables_dir, date)
    dates = raw.select(F.col("ingestion_date").alias("created_at")).distinct()
    layer = metrics(uri or workspace(spark, "quality_history_by_date"))
    write_layer(_reports(_clean_all_dates(raw), dates), layer, PARTITIONS_IN_BATCH)
    return read_layer(spark, layer).select(
        "created_at", "metric", "column_or_keys", "invalid_count", "total_count", "pct_invalid", "datalake_layer"
    )


def _reports(rows: DataFrame, dates: DataFrame) -> DataFrame:
    """The six-row quality report for each of ``dates`` (``created_at``) over the clean rows of that date."""
    report = quality.report_by(rows, "ingestion_date", presets.QUALITY_KEYS, presets.QUALITY_NOT_NULL)
    report = report.withColumnRenamed("ingestion_date", "created_at")
    full = quality.fill_missing_groups(report, dates, "created_at", presets.QUALITY_KEYS, presets.QUALITY_NOT_NULL)
    return full.withColumn("datalake_layer", F.lit(presets.CHECKED_LAYER))


def quality_drift_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load dates whose volume or quality breaks away from the seven load dates before.

    It reports and never fails a run; see :func:`publish_sound_loads` for acting on it.
    """
    history = quality_history_by_date(spark, tables_dir)
    volume = history.where(F.col("metric") == quality.DUPLICATES)
    series = history.select("created_at", "metric", "column_or_keys", F.col("pct_invalid").alias("value")).unionByName(
        volume.select("created_at", F.lit("rows").alias("metric"), F.lit("").alias("column_or_keys"), F.col("total_count").cast("double").alias("value"))
    )
    return quality.drift(series, ["metric", "column_or_keys"], "created_at", "value")


def publish_sound_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows of the load dates without a quality alert; those of other dates are held back in a table of their own."""
    root = workspace(spark, "publish_sound_loads")
    alerts = quality_drift_alerts(spark, tables_dir).where("alert").select(F.col("created_at").alias("ingestion_date")).distinct()
    alerts.write.parquet(f"{root}/held-dates")
    alerts = spark.read.parquet(f"{root}/held-dates")
    rows = _clean_all_dates(read_layer(spark, landing_layer(tables_dir)))
    published, held = (Layer(f"{root}/{name}", CLEAN_SCHEMA, ("ingestion_date",)) for name in ("published", "held"))
    write_layer(rows.join(alerts, "ingestion_date", "left_semi"), held)
    write_layer(rows.join(alerts, "ingestion_date", "left_anti"), published)
    return read_layer(spark, published)


def backfill_layer_history(spark: SparkSession, tables_dir: str, date=None, uri: str | None = None) -> DataFrame:
    """Raw, aggregate and quality history of all fetch runs; reports what each date holds.

    Applied one after another, runs would replace their date's rows each time they
    bring any. So a date ends up with what its last such run brought, and all dates are
    written in one pass. The clean layer holds the date of the very last run.
    Given a ``date`` and the ``uri`` of a history, only that date is written again.
    """
    runs = presets.runs(spark, tables_dir).withColumn("run_date", utc_date("started_at"))
    if date is not None:
        runs = runs.where(F.col("run_date") == date_lit(date))
    root = uri or workspace(spark, "backfill")
    batches = f"{workspace(spark, 'backfill-runs')}/batches"
    paging.run_records(presets.responses(spark, tables_dir), runs).write.parquet(batches)
    batches = spark.read.parquet(batches)
    order = F.struct("ingestion_timestamp", "run_id")

    def last(rows: DataFrame) -> DataFrame:
        """Of all raw rows, those of the last run of each date that has any in ``rows``."""
        chosen = rows.groupBy("ingestion_date").agg(F.max(order)["run_id"].alias("run_id"))
        return batches.join(chosen, ["ingestion_date", "run_id"], "left_semi").select(*RAW_COLUMNS)

    layers = Layers.under(root)
    landed = _clean_all_dates(last(batches))
    write_layer(last(batches), layers.bronze, PARTITIONS_IN_BATCH)
    # A run whose rows are all rejected brings none to the aggregate layer.
    write_layer(_snapshots(_clean_all_dates(last(clean.require(batches)))), layers.gold, PARTITIONS_IN_BATCH)
    write_layer(_reports(landed, runs.select(F.col("run_date").alias("created_at")).distinct()), layers.quality, PARTITIONS_IN_BATCH)
    newest = runs.agg(F.max(F.struct("started_at", "run_id", "run_date"))["run_date"]).first()[0]
    write_layer(landed.where(F.col("ingestion_date") == F.lit(newest).cast("date")), layers.silver, WHOLE_TABLE)
    count = F.count(F.lit(1)).alias("row_count")
    parts = [
        read_layer(spark, layers.bronze).groupBy(F.col("ingestion_date").alias("layer_date")).agg(count, F.count(F.lit(1)).alias("records")),
        read_layer(spark, layers.gold).groupBy(F.col("ingestion_date").alias("layer_date")).agg(count, F.sum("breweries_qty").alias("records")),
        read_layer(spark, layers.quality).groupBy(F.col("created_at").alias("layer_date")).agg(count, F.max("total_count").alias("records")),
    ]
    bronze_part, gold_part, quality_part = (p.select(F.lit(n).alias("layer"), "*") for n, p in zip(("bronze", "gold", "quality"), parts))
    return bronze_part.unionByName(gold_part).unionByName(quality_part)


def finish_stopped_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart every run that stopped early at its first missing page and append the records it lacks.

    Captured responses stand in for the API. What the runs had landed is stored first and
    stays as it is. Returns the newly landed records.
    """
    responses, runs = presets.responses(spark, tables_dir), presets.runs(spark, tables_dir)
    root = workspace(spark, "finish_stopped_runs")
    paging.run_records(responses, runs).write.parquet(f"{root}/landed")
    landed = spark.read.parquet(f"{root}/landed")
    raw = bronze(f"{root}/bronze")
    write_layer(landed, raw)
    last = responses.groupBy("run_id").agg(F.max("requested_at").alias("last"))
    stopped = paging.run_progress(responses, runs).where(~F.col("complete")).join(runs.select("run_id", "started_at"), "run_id")
    stopped = stopped.join(last, "run_id", "left").select(
        "run_id", "next_page", "started_at", F.coalesce("last", "started_at").alias("after"), (F.col("cap") - F.col("kept")).alias("left")
    )
    stopped = store(stopped, f"{root}/stopped")
    pages = store(paging.resumed_pages(paging.usable_attempts(responses), stopped), f"{root}/pages")
    # A response may answer many restarts; it is decoded once. Which records are new is told by their ids alone.
    answers = responses.join(pages.select("response_id").distinct(), "response_id", "left_semi")
    answers = store(paging.elements(answers), f"{root}/answers")
    records = answers.select("response_id", "position", "id").join(pages.drop("n"), "response_id")
    fresh = paging.missing_records(records, landed, stopped).join(stopped.select("run_id", "started_at"), "run_id")
    fresh = fresh.drop("id").join(answers, ["response_id", "position"])
    fresh = fresh.select(
        "run_id",
        F.col("page").cast("int"),
        F.col("position").cast("int"),
        *RAW_COLUMNS[:-2],
        F.col("started_at").alias("ingestion_timestamp"),
        utc_date("started_at").alias("ingestion_date"),
    )
    fresh.write.parquet(f"{root}/new")
    fresh = spark.read.parquet(f"{root}/new")
    write_layer(fresh, raw, APPEND)
    return fresh


def rerun_keep_history(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Merge one run's landed batch into the stored raw history, replacing only
    the load dates the batch holds. Defaults to the lowest run id."""
    if run_id is None:
        run_id = _first_run_id(spark, tables_dir)
    layer = bronze(workspace(spark, "rerun_keep_history"))
    write_layer(read_layer(spark, landing_layer(tables_dir)), layer, WHOLE_TABLE)
    write_layer(_run_batch(spark, tables_dir, run_id), layer, PARTITIONS_IN_BATCH)
    return read_layer(spark, layer)


def replay_runs_with_overwrite_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every fetch run into one raw table in start order.

    Each run is one write: a run whose recorded mode is ``dynamic`` replaces
    only the load dates its batch holds, any other run replaces the whole
    table. All responses are decoded once, into a table partitioned by run.
    """
    runs = presets.runs(spark, tables_dir)
    root = workspace(spark, "replay_runs")
    by_run = Layer(f"{root}/by-run", StructType(RAW_SCHEMA.fields + [StructField("run_id", LongType())]), ("run_id",))
    write_layer(paging.run_records(presets.responses(spark, tables_dir), runs), by_run)
    records = read_layer(spark, by_run)
    layer = bronze(f"{root}/bronze")
    write_layer(spark.createDataFrame([], RAW_SCHEMA), layer, WHOLE_TABLE)
    # One row per run, to write them in order.
    for run in runs.select("run_id", "partition_overwrite").orderBy("started_at", "run_id").collect():
        scope = PARTITIONS_IN_BATCH if run["partition_overwrite"] == PARTITIONS_IN_BATCH else WHOLE_TABLE
        write_layer(records.where(F.col("run_id") == run["run_id"]), layer, scope)
    return read_layer(spark, layer)


def _run_batch(spark: SparkSession, tables_dir: str, run_id: int) -> DataFrame:
    """Raw records of one fetch run; the run filter reaches the Parquet scans."""
    runs = presets.runs(spark, tables_dir).where(F.col("run_id") == F.lit(run_id))
    resp = presets.responses(spark, tables_dir).where(F.col("run_id") == F.lit(run_id))
    return paging.raw_records(resp, runs)


def catalog_report(
    spark: SparkSession,
    catalog: DataFrame,
    layer_rows: dict[str, DataFrame],
    run_date,
) -> DataFrame:
    """Run every enabled check of a quality catalog against the layer it names.

    The catalog is configuration (a handful of rows), read once on the driver
    to build the plans. All NULL checks on one layer share a single aggregate;
    each uniqueness check is one pre-aggregated shuffle. The report never fails
    the run: a check that names an unknown layer or column is skipped, one that
    fails is left out, and both are logged.
    """
    entries = catalog.where(F.col("enabled") & (F.size("columns") > 0)).select(
        "check_id", "layer", "metric", "columns"
    ).collect()
    found: list[tuple] = []

    def keep(layer_name: str, make: Callable[[], DataFrame], owners: dict[str, list[int]] | list[int]) -> None:
        """Add the rows of one aggregate, at most a row per check and column."""
        try:
            for r in make().collect():
                for check_id in owners[r["column_or_keys"]] if isinstance(owners, dict) else owners:
                    found.append((check_id, *[r[c] for c in measures], layer_name, _as_date(run_date)))
        except Exception:
            log.exception("checks %s of %s failed", owners, layer_name)

    measures = ("metric", "column_or_keys", "invalid_count", "total_count", "pct_invalid")
    for layer_name, rows in layer_rows.items():
        null_checks: dict[str, list[int]] = {}
        for e in [e for e in entries if e["layer"] == layer_name]:
            known = [c for c in e["columns"] if c in rows.columns]
            if len(known) < len(e["columns"]):
                log.warning("check %s: %s lacks some of the columns %s", e["check_id"], layer_name, e["columns"])
            if e["metric"] == quality.NULLS:
                for c in known:
                    null_checks.setdefault(c, []).append(e["check_id"])
            elif e["metric"] == quality.DUPLICATES and known == list(e["columns"]):
                keep(layer_name, lambda: quality.uniqueness(rows, known), [e["check_id"]])
        if null_checks:
            keep(layer_name, lambda: quality.nulls(rows, sorted(null_checks)), null_checks)
    names = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in QUALITY_SCHEMA.fields if f.name in measures)
    report = spark.createDataFrame(found, f"check_id bigint, {names}, datalake_layer string, created_at date")
    return report.select(*[f.name for f in CATALOG_REPORT_SCHEMA.fields])


CATALOG_REPORT_SCHEMA = StructType([StructField("check_id", LongType(), True)] + QUALITY_SCHEMA.fields)


def quality_report_from_catalog(spark: SparkSession, tables_dir: str, run_date=presets.PRESET_RUN_DATE) -> DataFrame:
    """Run the enabled checks of the quality catalog on the stored raw, clean and
    aggregate layers of one run and store them as one metrics table."""
    root = workspace(spark, "quality_report_from_catalog")
    source, stored = landing_layer(tables_dir), Layers.under(root)
    clean_job(spark, source, stored.silver, run_date)
    aggregate_job(spark, stored.silver, stored.gold, run_date)
    checked = {"bronze": source, "silver": stored.silver, "gold": stored.gold}
    rows = {name: read_layer(spark, layer) for name, layer in checked.items()}
    report = catalog_report(spark, presets.checks(spark, tables_dir), rows, run_date)
    layer = Layer(f"{root}/report", CATALOG_REPORT_SCHEMA, ("datalake_layer", "created_at"))
    return store_report(report, layer)


def store_report(report: DataFrame, layer: Layer) -> DataFrame:
    """The report as stored in ``layer``; if it can't be stored, that is logged and the report itself returned."""
    try:
        write_layer(report, layer, PARTITIONS_IN_BATCH)
        return read_layer(report.sparkSession, layer)
    except Exception:
        log.exception("the report could not be stored in %s", layer.uri)
        return report


def live_ingest(
    spark: SparkSession,
    url: str,
    raw: Layer,
    run_ts=None,
    max_records: int = 1000,
    scope: str = WHOLE_TABLE,
    **source_options,
) -> int:
    """Fetch a paged API live, in parallel on executors, and land it as raw rows.

    Every record is stamped with one run instant (now, unless given) and its
    UTC date. To go on with a run that stopped, give its instant, the page to
    restart from as ``first_page`` and the scope ``APPEND``. Returns the rows landed.
    """
    ts = timestamp_lit(run_ts or _dt.datetime.now(_dt.timezone.utc))
    records = read_pages(spark, url, max_records=max_records, **source_options)
    batch = records.select(*RAW_COLUMNS[:-2], ts.alias("ingestion_timestamp"), utc_date(ts).alias("ingestion_date"))
    return land(batch, raw, scope)


def full_pipeline(spark: SparkSession, tables_dir: str, run_date=presets.PRESET_RUN_DATE) -> DataFrame:
    """Land every fetch run's records, then clean, aggregate and check them in
    one application with one run date; report the rows each stage wrote."""
    layers = Layers.under(workspace(spark, "full_pipeline"))
    batch = paging.raw_records(presets.responses(spark, tables_dir), presets.runs(spark, tables_dir))
    counts = run_pipeline(spark, batch, layers, run_date)
    quality_rows = read_layer(spark, layers.quality).count()
    rows = [(k, v) for k, v in counts.items()] + [("quality", quality_rows)]
    return spark.createDataFrame(rows, "stage string, row_count bigint")
