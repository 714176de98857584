"""Streaming jobs over captured responses and landed records.

Each job reads a table as a stream, keeps its progress and state in a
checkpoint, and appends to Parquet sinks. The ``(spark, tables_dir)``
functions run a job until everything available has been processed
(``availableNow``) under a fresh folder of the shared checkpoint directory,
then return the sink's final content. Restarting a job with the same
checkpoint resumes where it stopped without losing or repeating rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from layerkit.functions.columns import standardise, utc_date, utc_hour_start
from layerkit.functions.pages import decode_page, page_outline
from layerkit.plans import presets
from layerkit.schemas import RAW_SCHEMA, SOURCE_FIELDS
from layerkit.sources.tables import workspace
from layerkit.streaming.sources import table_stream
from layerkit.streaming.state import land_stream, latest_versions, read_sink, running_totals

RESPONSE_SCHEMA = StructType(
    [
        StructField("response_id", LongType(), True),
        StructField("run_id", LongType(), True),
        StructField("page", IntegerType(), True),
        StructField("attempt", IntegerType(), True),
        StructField("requested_at", TimestampType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("status_code", IntegerType(), True),
        StructField("body", StringType(), True),
    ]
)

QUALITY_COLUMNS = ("id", "name", "country", "state", "brewery_type")


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = workspace(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- ingest ----------------------------------------------------------------------------

LANDED_SCHEMA = StructType(
    [
        StructField("run_id", LongType(), True),
        StructField("page", IntegerType(), True),
        StructField("response_id", LongType(), True),
        StructField("body", StringType(), True),
    ]
)


def first_usable_per_page(responses: DataFrame) -> DataFrame:
    """Per (run_id, page), the first usable response to arrive, once.

    Arrival order is least ``received_at``, then least ``response_id``. The
    checkpointed state remembers landed pages, so a page is landed once
    across batches and restarts; later usable answers are dropped.
    """
    usable = responses.where(F.col("status_code") == 200).withColumn("_doc", page_outline("body")).where(
        F.col("_doc.kind") == "array"
    )
    rows = usable.select("run_id", "page", "response_id", "received_at", "body")
    state_schema = StructType([StructField("landed", BooleanType(), False)])

    def first(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.exists:
            return
        pdf = pd.concat(list(batches), ignore_index=True)
        pdf = pdf.sort_values(["received_at", "response_id"], na_position="last", kind="stable")
        state.update((True,))
        yield pdf.iloc[[0]][["run_id", "page", "response_id", "body"]]

    return rows.groupBy("run_id", "page").applyInPandasWithState(
        first, LANDED_SCHEMA, state_schema, "append", GroupStateTimeout.NoTimeout
    )


INGEST_SCHEMA = StructType(
    [
        StructField("run_id", LongType(), True),
        StructField("page", IntegerType(), True),
        StructField("position", IntegerType(), True),
    ]
    + [StructField(f, StringType(), True) for f in SOURCE_FIELDS]
)


def stream_raw_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land each page's records exactly once as captured responses stream in.

    Two queries share the source: one appends the records of each page's
    first usable response to the raw table, the other quarantines status-200
    responses whose body is not a JSON array.
    """
    out, checkpoint = _paths(spark, "stream_raw_ingest")
    source = table_stream(spark, tables_dir, presets.RESPONSES, RESPONSE_SCHEMA)
    landed = first_usable_per_page(source)
    records = landed.select("run_id", "page", F.explode(decode_page("body").getField("elements")).alias("e")).select(
        "run_id", "page", F.col("e.position").alias("position"), *[F.col(f"e.{f}").alias(f) for f in SOURCE_FIELDS]
    )
    quarantine = (
        source.where(F.col("status_code") == 200)
        .withColumn("reason", page_outline("body").getField("kind"))
        .where(F.col("reason") != "array")
    )
    q1 = land_stream(records, f"{out}/records", f"{checkpoint}/records")
    q2 = land_stream(quarantine, f"{out}/quarantine", f"{checkpoint}/quarantine")
    _run(q1)
    _run(q2)
    return read_sink(spark, f"{out}/records", INGEST_SCHEMA)


# --- monitors ----------------------------------------------------------------------------

MONITOR_SCHEMA = StructType(
    [
        StructField("window_start", TimestampType(), True),
        StructField("attempts", LongType(), False),
        StructField("failed", LongType(), False),
        StructField("timeouts", LongType(), False),
        StructField("version", LongType(), False),
    ]
)


def stream_fetch_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, failures and timeouts per UTC hour of request time, kept as
    running totals that late responses update."""
    out, checkpoint = _paths(spark, "stream_fetch_monitor")
    source = table_stream(spark, tables_dir, presets.RESPONSES, RESPONSE_SCHEMA)
    totals = running_totals(
        source.withColumn("window_start", utc_hour_start("requested_at")),
        ["window_start"],
        {
            "attempts": F.lit(1),
            "failed": F.coalesce(F.col("status_code") != 200, F.lit(True)),
            "timeouts": F.col("status_code").isNull(),
        },
    )
    _run(land_stream(totals, out, checkpoint))
    latest = latest_versions(spark, out, MONITOR_SCHEMA, ["window_start"])
    return latest.withColumn("failure_rate", F.col("failed") / F.col("attempts"))


LOCATION_SCHEMA = StructType(
    [
        StructField("day", DateType(), True),
        StructField("country", StringType(), True),
        StructField("rows", LongType(), False),
        StructField("version", LongType(), False),
    ]
)
DISTINCT_ID_SCHEMA = StructType(
    [
        StructField("day", DateType(), True),
        StructField("country", StringType(), True),
        StructField("id", StringType(), True),
    ]
)


def stream_location_counts(spark: SparkSession, tables_dir: str, late_threshold: str | None = None) -> DataFrame:
    """Running rows and distinct ids per UTC load day and standardised country.

    Rows are running totals; distinct ids come from a second query that
    appends each (day, country, id) the first time it is seen, so no key
    holds a set of ids in memory. By default the seen triples stay in state
    and the counts are exact; with ``late_threshold`` a watermark on the load
    instant lets old triples leave the state, and an id seen again for a day
    after that is counted twice.
    """
    out, checkpoint = _paths(spark, "stream_location_counts")
    stream = table_stream(spark, tables_dir, presets.LANDING, RAW_SCHEMA)
    source = stream.select(
        utc_date("ingestion_timestamp").alias("day"), standardise("country").alias("country"), "id", "ingestion_timestamp"
    )
    totals = running_totals(source.drop("ingestion_timestamp"), ["day", "country"], {"rows": F.lit(1)})
    with_ids = source.where(F.col("id").isNotNull())
    if late_threshold:
        firsts = with_ids.withWatermark("ingestion_timestamp", late_threshold).dropDuplicatesWithinWatermark(
            ["day", "country", "id"]
        )
    else:
        firsts = with_ids.dropDuplicates(["day", "country", "id"])
    firsts = firsts.select("day", "country", "id")
    q1 = land_stream(totals, f"{out}/rows", f"{checkpoint}/rows")
    q2 = land_stream(firsts, f"{out}/ids", f"{checkpoint}/ids")
    _run(q1)
    _run(q2)
    rows = latest_versions(spark, f"{out}/rows", LOCATION_SCHEMA, ["day", "country"])
    ids = read_sink(spark, f"{out}/ids", DISTINCT_ID_SCHEMA).groupBy("day", "country").agg(
        F.count(F.lit(1)).alias("distinct_ids")
    )
    joined = rows.join(
        ids.withColumnRenamed("day", "_d").withColumnRenamed("country", "_c"),
        (rows["day"] == F.col("_d")) & rows["country"].eqNullSafe(F.col("_c")),
        "left",
    )
    return joined.select("day", "country", "rows", F.coalesce("distinct_ids", F.lit(0)).alias("distinct_ids"))


NULL_METRICS_SCHEMA = StructType(
    [
        StructField("ingestion_date", DateType(), True),
        StructField("column_name", StringType(), True),
        StructField("rows", LongType(), False),
        StructField("null_count", LongType(), False),
        StructField("version", LongType(), False),
    ]
)


def stream_quality_metrics(spark: SparkSession, tables_dir: str, cols=QUALITY_COLUMNS) -> DataFrame:
    """Running NULL counts per load date of the key columns."""
    out, checkpoint = _paths(spark, "stream_quality_metrics")
    source = table_stream(spark, tables_dir, presets.LANDING, RAW_SCHEMA)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().alias("is_null")) for c in cols])
    long_form = source.select("ingestion_date", F.inline(pairs))
    totals = running_totals(long_form, ["ingestion_date", "column_name"], {"rows": F.lit(1), "null_count": F.col("is_null")})
    _run(land_stream(totals, out, checkpoint))
    latest = latest_versions(spark, out, NULL_METRICS_SCHEMA, ["ingestion_date", "column_name"])
    return latest.withColumn("pct_null", F.col("null_count") / F.col("rows") * 100)


def stream_dedup_records(spark: SparkSession, tables_dir: str, late_threshold: str | None = None) -> DataFrame:
    """Drop repeats of the same id within the same load while records stream in.

    By default every (id, load) pair stays in the checkpointed state, so the
    result is exact however the stream is split or restarted. With
    ``late_threshold`` (e.g. ``"7 days"``) a watermark on the load instant lets
    state for a load be dropped once it is that far behind the newest load
    seen; rows arriving later than that are then discarded. Rows with a NULL
    id are dropped.
    """
    out, checkpoint = _paths(spark, "stream_dedup_records")
    source = table_stream(spark, tables_dir, presets.LANDING, RAW_SCHEMA).where(F.col("id").isNotNull())
    if late_threshold:
        source = source.withWatermark("ingestion_timestamp", late_threshold)
    deduped = source.dropDuplicates(["id", "ingestion_timestamp"])
    _run(land_stream(deduped, out, checkpoint))
    return read_sink(spark, out, RAW_SCHEMA)
