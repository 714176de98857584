"""Neighbours on the sphere and merged records against plain versions. All rows are made up for the tests."""

import math
import random

import pytest

from compare import duckdb_rows
from layerkit.operators import geo
from layerkit.plans import directory_reports, oracle


def km(a, b):
    (lon_a, lat_a), (lon_b, lat_b) = [[math.radians(x) for x in p] for p in (a, b)]
    h = math.sin((lat_a - lat_b) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def test_nearest_across_meridian_and_poles_and_in_one_place(spark):
    draw = random.Random(6)
    points = {f"town{i:03}": (20 + draw.random() / 50, 40 + draw.random() / 50) for i in range(200)}
    points |= {f"far{i:03}": (draw.uniform(-180, 180), math.degrees(math.asin(draw.uniform(-1, 1)))) for i in range(60)}
    points |= {"east": (179.999, -17.0), "west": (-179.999, -17.0), "east2": (180.0, 5.0), "west2": (-180.0, 5.0)}
    points |= {"pole1": (10.0, 89.99), "pole2": (-170.0, 89.995), "pole3": (0.0, 90.0), "pole4": (77.0, 90.0), "alone": (-140.0, -50.0)}
    points |= {f"same{i}": (3.5, 3.5) for i in range(5)} | {"left": (99.9, 0.0), "mid": (100.0, 0.0), "right": (100.1, 0.0)}
    df = spark.createDataFrame([(k, *p) for k, p in points.items()], "id string, lon double, lat double")
    got = {r.id: (r.nearest_id, r.distance_km) for r in geo.nearest(df).collect()}
    assert set(got) == set(points)
    for k, p in points.items():
        d, other = min((round(km(p, q), 9), other) for other, q in points.items() if other != k)
        assert got[k][0] == other and got[k][1] == pytest.approx(d, abs=1e-6), k


def test_nearest_of_one_and_of_none(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0)], "id string, lon double, lat double")
    assert [tuple(r) for r in geo.nearest(df).collect()] == [("a", None, None)]
    assert geo.nearest(df.where("false")).count() == 0
    assert {(r.zoom, r.x, r.y, r.n) for r in geo.tile_counts(df, 1).collect()} == {(0, 0, 0, 1), (1, 1, 0, 1)}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_merged_directory(spark, request, tables):
    tables = request.getfixturevalue(tables)
    columns, rows = duckdb_rows(tables, oracle.sql_for("golden_breweries"))
    golden = {r[0]: dict(zip(columns, r)) for r in rows}
    group = {k: k for k in golden}

    def top(k):
        while group[k] != k:
            k = group[k]
        return k

    seen = {}
    for k, g in golden.items():
        if g["country"] and g["state"] and g["city"]:
            place = (g["country"], g["state"], g["city"].lower())
            digits = "".join(c for c in g["phone"] or "" if c in "0123456789")
            url = (g["website_url"] or "").strip(" ").lower()
            host = url.split("://", 1)[1].split("/", 1)[0] if url.startswith(("http://", "https://")) else None
            for key in ([("phone", digits)] if len(digits) >= 7 else []) + ([("host", host)] if host is not None else []):
                a, b = top(k), top(seen.setdefault((place, key), k))
                group[max(a, b)] = min(a, b)
    businesses = {}
    for k in golden:
        businesses.setdefault(top(k), []).append(golden[k])
    got = {r.business_id: r for r in directory_reports.merged_directory(spark, tables).collect()}
    assert {k: r.listings for k, r in got.items()} == {k: len(v) for k, v in businesses.items()}
    for k, listings in businesses.items():
        newest = max(g["last_loaded"] for g in listings)
        assert got[k].last_loaded.timestamp() == pytest.approx(newest.timestamp())
        for field in directory_reports.TEXT_FIELDS:
            there = [g for g in listings if g[field] is not None]
            latest = max((g["last_loaded"] for g in there), default=None)
            assert got[k][field] == min((g[field] for g in there if g["last_loaded"] == latest), default=None)
