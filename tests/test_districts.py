"""Districts against a comparison of all pairs. All points are made up for the tests."""

import random

import pytest

from compare import duckdb_rows
from layerkit.operators.districts import _around, districts
from layerkit.operators.geo import cell
from layerkit.plans import directory_reports, oracle
from test_directory import km


def plain(points, radius, least):
    close = {k: {q: km(p, points[q]) for q in points if km(p, points[q]) <= radius} for k, p in points.items()}
    central = {k for k in points if len(close[k]) >= least}
    district = {}
    for k in sorted(central):
        todo = [k] if k not in district else []
        while todo:
            at = todo.pop()
            if at not in district:
                district[at] = k
                todo += [q for q in close[at] if q in central]
    for k in points.keys() - central:
        near = [(round(d, 9), q) for q, d in close[k].items() if q in central]
        district[k] = district[min(near)[1]] if near else None
    sizes = {}
    for d in district.values():
        sizes[d] = sizes.get(d, 0) + 1
    return {k: (d, sizes[d] if d else None) for k, d in district.items()}


def test_districts_of_crowds_chains_and_far_points(spark):
    draw = random.Random(8)
    points = {f"t{i:03}": (20 + draw.random() / 2, 40 + draw.random() / 2) for i in range(250)}
    points |= {f"c{i:03}": (50 + i * 0.04, 0.0) for i in range(30)}
    # Two crowds about as far from each other as points may be to be close.
    points |= {f"a{i:03}": (80 - draw.random() / 40, draw.random() / 40) for i in range(60)}
    points |= {f"b{i:03}": (80.0897 + draw.random() / 40, draw.random() / 40) for i in range(60)}
    points |= {f"d{i}": (180 - i / 100, 5.0) for i in range(4)} | {f"e{i}": (-180 + i / 100, 5.0) for i in range(4)}
    points |= {f"p{i}": (i * 60.0, 89.97) for i in range(6)} | {"alone": (-100.0, -50.0)} | {f"s{i}": (3.0, 3.0) for i in range(7)}
    df = spark.createDataFrame([(k, *p) for k, p in points.items()], "id string, lon double, lat double")
    got = {r.id: (r.district_id, r.district_size) for r in districts(df, 10.0, 5).collect()}
    assert got == plain(points, 10.0, 5)
    assert districts(df.where("false"), 10.0, 5).count() == 0


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_brewery_districts(spark, request, tables):
    tables = request.getfixturevalue(tables)
    columns, rows = duckdb_rows(tables, oracle.sql_for("golden_breweries"))
    golden = [dict(zip(columns, r)) for r in rows]
    points = {g["id"]: (g["valid_longitude"], g["valid_latitude"]) for g in golden if g["valid_longitude"] is not None}
    got = {r.id: (r.district_id, r.district_size) for r in directory_reports.brewery_districts(spark, tables).collect()}
    assert got == plain(points, 10.0, 5)


def test_a_point_looks_into_few_cells(spark):
    """Of the 125 cells around, only those with a place on the sphere close enough are searched."""
    width = 1e-3
    df = spark.createDataFrame([(i, i * 36.0 - 180, i * 17.0 - 80) for i in range(10)], "id int, lon double, lat double")
    asked = _around(df.select("id", "lon", "lat", *cell("lon", "lat", width)), width, "lon", "lat").groupBy("id").count().collect()
    assert len(asked) == 10 and all(r["count"] < 50 for r in asked)
