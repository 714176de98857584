"""Tables stored as folders, and layers that keep their history."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from layerkit.plans import layers
from layerkit.plans.presets import landing
from layerkit.schemas import RAW_SCHEMA
from layerkit.sources.tables import Layer, read_layer, workspace
from layerkit.streaming.sources import table_stream


@pytest.mark.parametrize("partition_by", [(), ("ingestion_date",)])
def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001, partition_by):
    root = workspace(spark, "folder-table")
    rows = landing(spark, sf0001)
    rows.repartition(3).write.partitionBy(*partition_by).parquet(f"{root}/brewery_landing.parquet")
    rows.limit(5).write.parquet(f"{root}/brewery_landing_old.parquet")
    stream = table_stream(spark, root, "brewery_landing", RAW_SCHEMA)
    query = stream.writeStream.format("parquet").option("path", f"{root}/out").option("checkpointLocation", f"{root}/state")
    query.trigger(availableNow=True).start().awaitTermination()
    assert spark.read.parquet(f"{root}/out").count() == rows.count()


def test_pipeline_keeps_history_in_dated_layers(spark, sf0001):
    stored = layers.Layers.under(workspace(spark, "history"))
    days = [dt.date(2025, 12, 14), dt.date(2025, 12, 15)]
    rows = landing(spark, sf0001)
    for day in [*days, days[0]]:
        batch = rows.limit(40).withColumn("ingestion_date", F.lit(day))
        layers.run_pipeline(spark, batch, stored, day, keep_history=True)
    for layer, column in ((stored.bronze, "ingestion_date"), (stored.gold, "ingestion_date"), (stored.quality, "created_at")):
        found = read_layer(spark, layer).groupBy(column).count().collect()
        assert {r[0] for r in found} == set(days)
        assert len({r["count"] for r in found}) == 1


def test_rerun_of_one_date_leaves_the_others(spark, sf0001):
    day = dt.date(2025, 12, 15)

    def other_files(uri):
        return {f for f in spark.read.parquet(uri).inputFiles() if str(day) not in f}

    for run in (layers.aggregate_history_by_date, layers.quality_history_by_date):
        uri = workspace(spark, run.__name__)
        before, files = sorted(map(str, run(spark, sf0001, uri=uri).collect())), other_files(uri)
        assert sorted(map(str, run(spark, sf0001, date=day, uri=uri).collect())) == before
        assert files and other_files(uri) == files


def test_failing_check_does_not_fail_the_report(spark, monkeypatch):
    rows = spark.createDataFrame([("a", None), ("a", "x")], "id string, name string")
    catalog = [(1, "bronze", "duplicates", ["id"], True), (2, "bronze", "NULLs", ["id", "name"], True), (3, "bronze", "NULLs", ["name"], True)]
    catalog = spark.createDataFrame(catalog, "check_id long, layer string, metric string, columns array<string>, enabled boolean")
    report = layers.catalog_report(spark, catalog, {"bronze": rows}, dt.date(2025, 12, 15))
    assert sorted((r.check_id, r.column_or_keys) for r in report.collect()) == [(1, "id"), (2, "id"), (2, "name"), (3, "name")]
    monkeypatch.setattr(layers.quality, "uniqueness", lambda rows, keys: rows.select(F.raise_error(F.lit("broken"))))
    report = layers.catalog_report(spark, catalog, {"bronze": rows}, dt.date(2025, 12, 15))
    assert {r.check_id for r in report.collect()} == {2, 3}


def test_layer_with_its_own_storage_options_can_be_read_first(spark):
    for k in (1, 2):
        root = workspace(spark, f"mounted-{k}")
        spark.range(k).write.parquet(f"{root}/t")
        target = root if "://" in root else f"file://{root}"
        layer = Layer("viewfs://own/data/t", spark.range(0).schema, (), {"fs.viewfs.mounttable.own.link./data": target})
        assert read_layer(spark, layer).count() == k
