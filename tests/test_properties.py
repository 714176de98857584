"""Laws of the cleaning and quality operators on generated rows.

Rows are generated from a small alphabet with spaces, tabs, no-break spaces,
digits, signs and dots, so blanks, padding and near-number text are common.
"""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from layerkit.functions.columns import parse_plain_decimal, trim_spaces
from layerkit.operators import clean, quality, summarize
from layerkit.schemas import RAW_COLUMNS, RAW_SCHEMA

TEXT = st.one_of(st.none(), st.text(alphabet=" \t aAbB-.05917/", max_size=8))
TS = dt.datetime(2025, 1, 2, 3, tzinfo=dt.timezone.utc)


def raw_rows():
    row = st.tuples(*[TEXT for _ in range(16)], st.sampled_from([dt.date(2025, 1, 1), dt.date(2025, 1, 2)]))
    return st.lists(row, max_size=25).map(lambda rows: [r[:16] + (TS, r[16]) for r in rows])


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=raw_rows())
def test_clean_and_aggregate_laws(spark, rows):
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    cleaned = clean.clean_records(raw, dt.date(2025, 1, 2))
    one = sorted(map(repr, cleaned.collect()))
    assert one == sorted(map(repr, clean.clean_records(raw.repartition(3), dt.date(2025, 1, 2)).collect()))
    groups = summarize.count_by(cleaned).collect()
    assert sum(g.breweries_qty for g in groups) == len(one)
    assert all(g.breweries_qty >= 1 for g in groups)
    for r in quality.report(cleaned, ["id"], ["id", "name", "country", "state", "brewery_type"]).collect():
        assert 0 <= r.invalid_count <= r.total_count == len(one)
        if r.metric == "duplicates":
            assert r.invalid_count <= r.total_count / 2


@SETTINGS
@given(rows=raw_rows())
def test_trim_is_idempotent_and_space_only(spark, rows):
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    once = clean.trim(raw)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, clean.trim(once).collect()))
    for r_in, r_out in zip(raw.select("name").collect(), raw.select(trim_spaces("name")).collect()):
        assert r_out[0] == (None if r_in[0] is None else r_in[0].strip(" "))


@SETTINGS
@given(values=st.lists(TEXT, max_size=30))
def test_plain_decimal_parse_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_plain_decimal("v")).collect()]
    want = [float(v) if v is not None and re.fullmatch(r"-?[0-9]+\.[0-9]*", v) else None for v in values]
    assert got == want


def test_required_fields_reject_null_and_empty_only(spark):
    rows = [(i, n) for i in (None, "", " ", "a") for n in (None, "", "\t", "b")]
    df = spark.createDataFrame(rows, "id string, name string")
    kept = {(r.id, r.name) for r in clean.require(df).collect()}
    assert kept == {(i, n) for i, n in rows if i not in (None, "") and n not in (None, "")}
    reasons = {(r.id, r.name): r.reason for r in df.withColumn("reason", clean.missing_reason()).collect()}
    assert reasons[(None, "b")] == "missing id" and reasons[("a", "")] == "missing name" and reasons[("a", "b")] is None


def test_columns_of_raw_schema():
    assert [f.name for f in RAW_SCHEMA.fields] == list(RAW_COLUMNS)
