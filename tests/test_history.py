"""History operators against brute-force versions on small built rows."""

import datetime as dt

from fixture_tables import data_dir
from pyspark.sql import functions as F

from layerkit.operators import history
from layerkit.plans import history_reports, presets
from layerkit.schemas import RAW_COLUMNS, RAW_SCHEMA


def ts(day, hour=12):
    return dt.datetime(2025, 1, day, hour, tzinfo=dt.timezone.utc)


def row(id_, name, day, hour=12, **kw):
    values = {c: None for c in RAW_COLUMNS}
    values.update(id=id_, name=name, ingestion_timestamp=ts(day, hour), ingestion_date=dt.date(2025, 1, day), **kw)
    return tuple(values[c] for c in RAW_COLUMNS)


def test_current_rows_and_incremental_upsert(spark):
    rows = [
        row("a", "old", 1),
        row("a", "new", 2),
        row("a", "new", 2),
        row("b", "only", 1),
        row(None, "no id", 3),
        row("", "blank id", 3),
        row("A", "other case", 2),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    one_pass = {r.id: (r.name, r.loads) for r in history.current_rows(raw).collect()}
    assert one_pass == {"a": ("new", 2), "b": ("only", 1), "": ("blank id", 1), "A": ("other case", 1)}
    current = spark.createDataFrame([], RAW_SCHEMA).withColumn("loads", F.lit(0).cast("long"))
    for day in (1, 2, 3):
        batch = raw.where(F.col("ingestion_date") == F.lit(dt.date(2025, 1, day)))
        current = history.upsert(current, batch)
    assert {r.id: (r.name, r.loads) for r in current.collect()} == one_pass
    # an older batch never overwrites a newer row
    again = history.upsert(current, raw.where(F.col("ingestion_date") == F.lit(dt.date(2025, 1, 1))))
    assert {r.id: (r.name, r.loads) for r in again.collect()} == one_pass


def test_current_rows_come_from_latest_load(spark):
    tables = data_dir("odd")
    got = history_reports.current_breweries_upsert(spark, tables)
    raw = presets.landing(spark, tables)
    latest = raw.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max("ingestion_timestamp").alias("ingestion_timestamp"), F.count_distinct("ingestion_timestamp").alias("loads")
    )
    assert got.count() == latest.count()
    # every output row is one of the id's rows at its latest instant
    assert got.drop("loads").exceptAll(raw).count() == 0
    assert got.select("id", "ingestion_timestamp", "loads").exceptAll(latest.select("id", "ingestion_timestamp", "loads")).count() == 0


def test_versions_skip_ambiguous_loads_and_close_intervals(spark):
    rows = [
        row("a", "x", 1),
        row("a", "x", 2),
        row("a", "y", 3),
        row("a", "y", 4),
        row("a", "z", 4),  # the load of day 4 is ambiguous and skipped
        row("a", "x", 5),
    ]
    got = [
        (r.version, r.valid_from, r.valid_to, r.name)
        for r in history.versions(spark.createDataFrame(rows, RAW_SCHEMA)).orderBy("version").collect()
    ]
    want = [(1, ts(1), ts(3), "x"), (2, ts(3), ts(5), "y"), (3, ts(5), None, "x")]
    norm = [(v, f.replace(tzinfo=None), t and t.replace(tzinfo=None), n) for v, f, t, n in got]
    assert norm == [(v, f.replace(tzinfo=None), t and t.replace(tzinfo=None), n) for v, f, t, n in want]


def test_merged_loads_match_a_full_rebuild(spark):
    rows = [row("a", "x", 1), row("a", "y", 2), row("b", "p", 2), row("a", "y", 3), row("b", "q", 3)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    full = history.versions(raw)
    built = history.versions(raw.where(F.col("ingestion_date") == F.lit(dt.date(2025, 1, 1))))
    for day in (2, 3, 1, 2, 3):  # merging a load again changes nothing
        built = history.merge_loads(built, raw.where(F.col("ingestion_date") == F.lit(dt.date(2025, 1, day))))
    assert sorted(map(tuple, built.select(*full.columns).collect())) == sorted(map(tuple, full.collect()))


def test_no_raw_row_is_sorted_before_the_first_shuffle(spark, sf0001):
    for make in (history.load_values, history.current_rows):
        plan = make(presets.landing(spark, sf0001))._jdf.queryExecution().sparkPlan().toString()
        nearest_scan = [line for line in plan.splitlines() if "Aggregate" in line][-1]
        assert "HashAggregate" in nearest_scan
