"""Approximate queries stay within their stated error of the exact answers."""

import math

import duckdb
import pytest
from fixture_tables import data_dir

from layerkit.plans import oracle, reports


def exact(tables, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW brewery_landing AS SELECT * FROM read_parquet('{tables}/brewery_landing.parquet')")
    return con.execute(sql).fetchall()


def clean_sql():
    return oracle.sql_for("clean_layer")


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_distinct_ids_within_error(spark, scale):
    tables = data_dir(scale)
    truth = {
        (c, s): (rows, ids)
        for c, s, rows, ids in exact(
            tables, f"SELECT country, state, count(*), count(DISTINCT id) FROM ({clean_sql()}) c GROUP BY ALL"
        )
    }
    got = reports.approx_breweries_by_state(spark, tables).collect()
    assert len(got) == len(truth)
    for r in got:
        rows, ids = truth[(r.country, r.state)]
        assert r.rows == rows
        assert r.estimated_ids <= rows
        allowed = 3 if ids < 20 else 0.15 * ids
        assert abs(r.estimated_ids - ids) <= allowed


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_coordinate_bounds_rank_error(spark, scale):
    tables = data_dir(scale)
    base = f"SELECT * FROM ({clean_sql()}) c WHERE valid_longitude BETWEEN -180 AND 180 AND valid_latitude BETWEEN -90 AND 90"
    values = {}
    for country, lon, lat in exact(tables, f"SELECT country, valid_longitude, valid_latitude FROM ({base}) b"):
        values.setdefault(country, ([], []))
        values[country][0].append(lon)
        values[country][1].append(lat)
    for r in reports.approx_coordinate_bounds(spark, tables).collect():
        lons, lats = (sorted(v) for v in values[r.country])
        n = len(lons)
        assert r.n == n
        for vals, est, q in ((lons, r.lon_p01, 0.01), (lons, r.lon_p99, 0.99), (lats, r.lat_p01, 0.01), (lats, r.lat_p99, 0.99)):
            assert est in vals
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_sampled_null_rates(spark):
    tables = data_dir("sf0.1")
    cols = [r[0] for r in exact(tables, "SELECT column_name FROM (DESCRIBE brewery_landing)")]
    total = exact(tables, "SELECT count(*) FROM brewery_landing")[0][0]
    got = reports.approx_null_rates_sampled(spark, tables, seed=7).collect()
    assert sorted(r.column_name for r in got) == sorted(cols)
    m = got[0].sampled_rows
    assert abs(m - 0.01 * total) <= 4 * math.sqrt(total * 0.01)
    for r in got:
        assert r.sampled_rows == m
        nulls = exact(tables, f"SELECT count(*) FROM brewery_landing WHERE {r.column_name} IS NULL")[0][0]
        p = nulls / total
        allowed = 100 * (4 * math.sqrt(p * (1 - p) / m) + 1 / m)
        assert abs(r.est_pct_null - 100 * p) <= allowed


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_top_cities_bounds(spark, scale):
    tables = data_dir(scale)
    counts = {
        (c, s, city): n
        for c, s, city, n in exact(tables, f"SELECT country, state, city, count(*) FROM ({clean_sql()}) c GROUP BY ALL")
    }
    n = sum(counts.values())
    tenth = sorted(counts.values(), reverse=True)[min(9, len(counts) - 1)]
    got = reports.approx_top_cities(spark, tables).collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    listed = {(r.country, r.state, r.city) for r in got}
    for item, c in counts.items():
        if c > n / 10:
            assert item in listed
    for r in got:
        true = counts[(r.country, r.state, r.city)]
        assert abs(r.est_rows - true) <= 0.001 * n
        assert true >= tenth - 0.002 * n


def test_heavy_hitters_small_summary(spark):
    """With fewer counters than items the frequent ones are still found."""
    from layerkit.operators.approx import heavy_hitters

    rows = [("a",)] * 50 + [("b",)] * 30 + [(None,)] * 15 + [(f"x{i}",) for i in range(40)]
    df = spark.createDataFrame(rows, "item string").repartition(3)
    got = {r.item: r.est_rows for r in heavy_hitters(df, ["item"], k=5, counters=32).collect()}
    n = len(rows)
    truth = {"a": 50, "b": 30, None: 15}
    for item, c in truth.items():
        assert item in got
        assert abs(got[item] - c) <= n / 20
