"""Streaming jobs: final results equal batch results, and restarts lose nothing."""

from fixture_tables import data_dir
from pyspark.sql import functions as F

from layerkit.plans import presets
from layerkit.streaming import jobs


def test_dedup_keeps_one_row_per_id_and_load(spark):
    tables = data_dir("odd")
    got = jobs.stream_dedup_records(spark, tables)
    raw = presets.landing(spark, tables)
    pairs = raw.where(F.col("id").isNotNull()).select("id", "ingestion_timestamp").distinct()
    assert got.count() == pairs.count()
    assert got.select("id", "ingestion_timestamp").distinct().count() == pairs.count()
    assert got.exceptAll(raw).count() == 0


def test_restart_with_same_checkpoint_adds_nothing(spark, tmp_path):
    """A second run over the same checkpoint finds no new files and appends nothing."""
    from layerkit.streaming.sources import table_stream
    from layerkit.streaming.state import land_stream, read_sink

    tables = data_dir("sf0.01")
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    for _ in range(2):
        source = table_stream(spark, tables, presets.RESPONSES, jobs.RESPONSE_SCHEMA)
        q = land_stream(jobs.first_usable_per_page(source), out, cp)
        q.awaitTermination()
    landed = read_sink(spark, out, jobs.LANDED_SCHEMA)
    assert landed.count() == landed.select("run_id", "page").distinct().count()


def test_running_totals_across_batches_equal_batch_counts(spark, tmp_path):
    """Split the landed rows over four files, stream one file per batch and
    check the latest versions equal a batch aggregation (late rows included)."""
    from pyspark.sql import functions as F

    from layerkit.schemas import RAW_SCHEMA
    from layerkit.streaming.state import land_stream, latest_versions, running_totals

    raw = presets.landing(spark, data_dir("sf0.01"))
    folder = tmp_path / "tables"
    parts = raw.randomSplit([1.0, 1.0, 1.0, 1.0], seed=11)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(folder / f"brewery_landing_{i}.parquet"))
    stream = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", 1).parquet(
        str(folder / "brewery_landing_*.parquet")
    )
    totals = running_totals(
        stream, ["ingestion_date"], {"rows": F.lit(1), "null_ids": F.col("id").isNull()}
    )
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    land_stream(totals, out, cp).awaitTermination()
    schema = "ingestion_date date, rows long, null_ids long, version long"
    got = {r.ingestion_date: (r.rows, r.null_ids) for r in latest_versions(spark, out, spark.createDataFrame([], schema).schema, ["ingestion_date"]).collect()}
    want = {
        r.ingestion_date: (r.rows, r.null_ids)
        for r in raw.groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("id").isNull()).alias("null_ids")).collect()
    }
    assert got == want
    versions = spark.read.parquet(out).agg(F.max("version")).first()[0]
    assert versions > 1


def test_bounded_state_option_matches_when_nothing_is_late(spark):
    tables = data_dir("odd")
    exact = sorted(map(tuple, jobs.stream_location_counts(spark, tables).collect()), key=str)
    bounded = sorted(map(tuple, jobs.stream_location_counts(spark, tables, late_threshold="400 days").collect()), key=str)
    assert exact == bounded
    assert jobs.stream_dedup_records(spark, tables, late_threshold="400 days").count() == jobs.stream_dedup_records(spark, tables).count()
