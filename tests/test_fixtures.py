"""Edge cases of the layers through real writes and reads.

The brewery records below are made up for the test; they cover untrimmed
text, case variants, coordinate forms, blank and missing locations, JSON
numbers and rows that must be dropped.
"""

import datetime as dt
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from layerkit.operators import paging, quality, summarize
from layerkit.plans import layers
from layerkit.schemas import SOURCE_FIELDS
from layerkit.sources.tables import PARTITIONS_IN_BATCH, WHOLE_TABLE, Layer, read_layer, write_layer

RECORDS = [
    '{"id":"a1","name":" Alder ","brewery_type":" micro ","city":" Bend ","state":"oregon","country":" united states ","postal_code":" 97701-1234 ","longitude":"-121.25","latitude":"44.5","address_1":"1 Elm","street":"9 Oak","website_url":"http://example.com/a"}',
    '{"id":"a1","name":"Birch","brewery_type":"MICRO","city":"Bend","state":"Oregon","country":"United States","postal_code":"97701","longitude":"12","latitude":"12.","street":" 9 Oak ","address_2":"Unit 2","website_url":" "}',
    '{"id":"a1","name":"Cedar","brewery_type":"micro","city":"bend","state":"Oregon","country":"United States","postal_code":"X97701-12345","longitude":" 1.5","latitude":"999.5","address_1":"","street":"9 Oak","website_url":"not a url"}',
    '{"id":"a4","name":"  ","city":"Cork","longitude":".5","latitude":"1e-05","address_2":" Unit 4 ","address_3":"Rear"}',
    '{"id":" ","name":"Elder","brewery_type":"nano","city":"Cork","state":"","country":" ","postal_code":"","longitude":"+1.5","latitude":"n/a","address_3":"Rear"}',
    '{"id":"a6","name":"Fir","brewery_type":"","city":"Graz","state":"A/B","country":"österreich","longitude":0.0005,"latitude":47,"extra":"dropped"}',
    '{"name":"no id"}',
    '{"id":"","name":"empty id"}',
    '{"id":"a9"}',
    '{"id":"a10","name":""}',
    '{"id":"a11","name":"stale"}',
]
RUN_DATE = dt.date(2024, 1, 15)


@pytest.fixture(scope="module")
def raw(spark):
    body = "[" + ",".join(RECORDS) + "]"
    resp = spark.createDataFrame([(1, 1, 1, 1, 200, body)], "response_id long, run_id long, page int, attempt int, status_code int, body string")
    recs = paging.elements(paging.annotate(resp))
    noon = dt.datetime(2024, 1, 15, 12, tzinfo=dt.timezone.utc)
    return recs.select(
        *SOURCE_FIELDS,
        F.when(F.col("position") < 10, F.lit(noon)).otherwise(F.lit(noon - dt.timedelta(days=1))).alias("ingestion_timestamp"),
        F.when(F.col("position") < 10, F.lit(RUN_DATE)).otherwise(F.lit(dt.date(2024, 1, 14))).alias("ingestion_date"),
    )


def test_conformed_numbers_keep_their_text(raw):
    a6 = raw.where("id = 'a6'").first()
    assert (a6.longitude, a6.latitude) == ("0.0005", "47")


def test_clean_layer_after_write_and_read(spark, raw, tmp_path):
    lk = layers.Layers.under(str(tmp_path))
    layers.land(raw, lk.bronze)
    counts = layers.clean_job(spark, lk.bronze, lk.silver, RUN_DATE)
    assert counts == {"fresh": 10, "clean": 6}
    got = sorted(
        (r.id, r.name, r.brewery_type, r.country, r.state, r.city, r.fl_valid_postal_code, r.valid_longitude, r.valid_latitude, r.valid_address)
        for r in read_layer(spark, lk.silver).collect()
    )
    want = sorted(
        [
            ("a1", "Alder", "MICRO", "UNITED STATES", "OREGON", "Bend", True, -121.25, 44.5, "1 Elm"),
            ("a1", "Birch", "MICRO", "UNITED STATES", "OREGON", "Bend", False, None, 12.0, "9 Oak"),
            ("a1", "Cedar", "MICRO", "UNITED STATES", "OREGON", "bend", True, None, 999.5, ""),
            ("a4", "", None, "UNKNOWN", "UNKNOWN", "Cork", None, None, None, " Unit 4 "),
            (" ", "Elder", "NANO", None, None, "Cork", False, None, None, "Rear"),
            ("a6", "Fir", "", "ÖSTERREICH", "A/B", "Graz", None, 0.0005, None, None),
        ],
        key=str,
    )
    assert sorted(got, key=str) == want
    groups = layers.aggregate_job(spark, lk.silver, lk.gold, RUN_DATE)
    assert groups == 5
    gold = {(r.brewery_type, r.country, r.state, r.city): r.breweries_qty for r in read_layer(spark, lk.gold).collect()}
    assert gold[("MICRO", "UNITED STATES", "OREGON", "Bend")] == 2
    assert sum(gold.values()) == 6
    stats = summarize.statistics(read_layer(spark, lk.silver)).first()
    assert (stats.total_breweries, stats.brewery_types, stats.with_website) == (6, 4, 2)
    assert layers.quality_job(spark, lk.silver, lk.quality, RUN_DATE)
    rep = {(r.metric, r.column_or_keys): (r.invalid_count, r.total_count, r.pct_invalid) for r in read_layer(spark, lk.quality).collect()}
    assert rep[("duplicates", "id")] == (1, 6, 1 / 6 * 100)
    assert rep[("NULLs", "id")][0] == 0 and rep[("NULLs", "name")][0] == 0
    for c in ("country", "state", "brewery_type"):
        assert rep[("NULLs", c)] == (1, 6, 1 / 6 * 100)


def test_rerun_gives_same_tables(spark, raw, tmp_path):
    lk = layers.Layers.under(str(tmp_path))
    first = layers.run_pipeline(spark, raw, lk, RUN_DATE)
    snapshot = sorted(map(tuple, read_layer(spark, lk.gold).collect()), key=str)
    again = layers.run_pipeline(spark, raw, lk, RUN_DATE)
    assert first == again
    assert sorted(map(tuple, read_layer(spark, lk.gold).collect()), key=str) == snapshot


SINK = Layer("", StructType([StructField("i", IntegerType()), StructField("k", StringType())]), ("k",))


def _write_read(spark, path, batches):
    layer = SINK.at(str(path))
    for rows, scope in batches:
        write_layer(spark.createDataFrame(rows, SINK.schema), layer, scope)
    return sorted(map(tuple, read_layer(spark, layer).collect()), key=str)


def test_sink_overwrite_scopes(spark, tmp_path):
    assert _write_read(spark, tmp_path / "w", [([(1, "a"), (2, "b")], WHOLE_TABLE), ([(3, "b")], WHOLE_TABLE)]) == [(3, "b")]
    assert _write_read(spark, tmp_path / "p", [([(1, "a"), (2, "b")], WHOLE_TABLE), ([(3, "b")], PARTITIONS_IN_BATCH)]) == [(1, "a"), (3, "b")]


def test_sink_special_keys(spark, tmp_path):
    assert _write_read(spark, tmp_path / "b", [([(1, ""), (2, None)], WHOLE_TABLE)]) == [(1, None), (2, None)]
    assert _write_read(spark, tmp_path / "e", [([(3, "A/B")], WHOLE_TABLE)]) == [(3, "A/B")]
    assert (tmp_path / "e" / "k=A%2FB").is_dir()
    assert _write_read(spark, tmp_path / "n", [([(1, "01"), (2, "7")], WHOLE_TABLE)]) == [(1, "01"), (2, "7")]
    assert _write_read(spark, tmp_path / "z", [([], WHOLE_TABLE)]) == []
    assert read_layer(spark, SINK.at(str(tmp_path / "never"))).count() == 0


def test_quality_report_edge_cases(spark, sf001):
    from fixture_tables import data_dir

    tables = data_dir("sf0.01")
    line = spark.read.parquet(f"{tables}/lineitem.parquet")
    r = quality.uniqueness(line, ["l_orderkey", "l_linenumber"]).first()
    assert (r.invalid_count, r.total_count) == (11785, 60000)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert quality.uniqueness(docs, ["text"]).first().invalid_count == 62
    cust = spark.read.parquet(f"{tables}/customer.parquet")
    assert quality.uniqueness(cust, ["c_custkey"]).first().invalid_count == 0
    keys = spark.createDataFrame([(None,), (None,), ("x",)], "k string")
    assert quality.uniqueness(keys, ["k"]).first().invalid_count == 1
    vals = spark.createDataFrame([(None,), ("",), ("x",)], "v string")
    assert quality.nulls(vals, ["v"]).first().invalid_count == 1
    empty = spark.createDataFrame([], "k string")
    for row in quality.report(empty, ["k"], ["k"]).collect():
        assert (row.invalid_count, row.total_count, row.pct_invalid) == (0, 0, 0.0)
    none = quality.report(empty)
    assert none.count() == 0 and none.columns == ["metric", "column_or_keys", "invalid_count", "total_count", "pct_invalid"]


def test_keep_history_replaces_only_batch_dates(spark, raw, tmp_path):
    lk = layers.Layers.under(str(tmp_path))
    older = raw.where(F.col("ingestion_date") == F.lit(dt.date(2024, 1, 14)))
    newer = raw.where(F.col("ingestion_date") == F.lit(RUN_DATE))
    layers.run_pipeline(spark, older, lk, dt.date(2024, 1, 14), keep_history=True)
    counts = layers.run_pipeline(spark, newer, lk, RUN_DATE, keep_history=True)
    stored = read_layer(spark, lk.bronze)
    assert stored.count() == raw.count()
    assert counts["fresh"] == 10 and counts["clean"] == 6
    # rerunning the older date later replaces only that date and cleans only it
    again = layers.run_pipeline(spark, older, lk, dt.date(2024, 1, 14), keep_history=True)
    assert read_layer(spark, lk.bronze).count() == raw.count()
    assert again["fresh"] == 1 and again["clean"] == 1
