"""Physical plans: pruning, pushdown, no Python in cleaning, bounded scans."""

from fixture_tables import data_dir
from pyspark.sql import functions as F

from layerkit.operators import clean, quality
from layerkit.plans import layers, presets, reports
from layerkit.sources.tables import read_layer, write_layer


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fresh_filter_prunes_date_partitions(spark, tmp_path):
    layer = layers.bronze(str(tmp_path / "bronze"))
    write_layer(presets.landing(spark, data_dir("sf0.001")), layer)
    text = plan(clean.since(read_layer(spark, layer), "ingestion_date", "2025-12-15"))
    assert "PartitionFilters: [isnotnull(ingestion_date" in text
    assert "ingestion_date#" in text and ">= 2025-12-15" in text


def test_cleaning_runs_without_python(spark):
    text = plan(reports.clean_rows(spark, data_dir("sf0.001")))
    assert "Python" not in text and "ArrowEval" not in text


def test_quality_scans_do_not_grow_with_columns(spark):
    df = presets.landing(spark, data_dir("sf0.001"))
    few = plan(quality.report(df, ["id"], ["id", "name"]))
    many = plan(quality.report(df, ["id"], list(df.columns)))
    assert few.count("FileScan") == many.count("FileScan") == 2


def test_statistics_read_only_needed_columns(spark):
    text = plan(reports.gold_statistics(spark, data_dir("sf0.001")))
    read_schema = text[text.index("ReadSchema:") :].split("\n")[0]
    assert "website_url" in read_schema and "phone" not in read_schema and "latitude" not in read_schema


def test_rank_rows_matches_python_sort(spark):
    from layerkit.operators import summarize

    rows = [(i % 7, f"k{i % 13}", None if i % 5 == 0 else f"c{i % 3}") for i in range(400)]
    df = spark.createDataFrame(rows, "n long, a string, b string").repartition(9)
    order = [F.col("n").desc(), F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()]
    got = [(r.position, r.n, r.a, r.b) for r in summarize.rank_rows(df, order).orderBy("position").collect()]
    assert [g[0] for g in got] == list(range(1, 401))
    want = sorted(rows, key=lambda r: (-r[0], r[1], (r[2] is not None, r[2] or "")))
    assert [g[1:] for g in got] == want


def test_location_write_is_rebalanced(spark, tmp_path):
    rows = reports.clean_rows(spark, data_dir("sf0.001"))
    text = clean.rebalance(rows)._jdf.queryExecution().executedPlan().toString()
    assert "REBALANCE_PARTITIONS_BY_COL" in text
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
