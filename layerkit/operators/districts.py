"""Groups of points that stand close together on a sphere.

A point is central if enough points are close to it. Central points that are close
share a district, and other points join the nearest central one close to them.

Points are held in cubic cells so small that all points of a cell are close to each other.
Those of a well-filled cell are central without a look at pairs, and only the few of each
other cell are compared with the cells around. Whether two cells touch is settled by
one point of each. Where that is not enough, their eight parts are compared, and so on, so
two crowded cells never meet point by point.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerkit.operators.geo import RADIUS_KM, SAME_KM_DIGITS, cell, distance_km, place, store
from layerkit.operators.graph import link_components
from layerkit.sources.tables import workspace

AXES = ("x", "y", "z")


def _around(rows: DataFrame, width: float, lon: str = "", lat: str = "") -> DataFrame:
    """Each row once for every cell that may hold a point close to one of its own cell.

    Cells that the sphere doesn't pass through are left out. Given the columns of the
    row's own point, so are those with no place close enough to it.
    """
    steps = range(-2, 3)
    offsets = F.array(*[F.array(F.lit(i), F.lit(j), F.lit(k)) for i in steps for j in steps for k in steps])
    middle = [(F.col(a) + 0.5) * width for a in AXES]
    length = lambda parts: F.sqrt(sum((F.pow(p, F.lit(2)) for p in parts), F.lit(0.0)))
    # The small addends are for rounding.
    half = width * math.sqrt(3) / 2 * (1 + 1e-6) + 1e-12
    there = F.abs(length(middle) - 1) <= half
    at = [f"_at_{a}" for a in AXES]
    if lon:
        rows = rows.withColumns(dict(zip(at, place(lon, lat))))
        there = there & (length(F.greatest(F.abs(m - F.col(p)) - width / 2, F.lit(0.0)) for m, p in zip(middle, at)) <= 2 * half)
    rows = rows.withColumn("_step", F.explode(offsets))
    return rows.withColumns({a: F.col(a) + F.col("_step")[i] for i, a in enumerate(AXES)}).where(there).drop("_step", *at)


def _apart(a: str, b: str) -> Column:
    return distance_km(f"{a}.lon", f"{a}.lat", f"{b}.lon", f"{b}.lat")


def _touching(central: DataFrame, width: float, radius_km: float, folder: str) -> DataFrame:
    """Pairs of ``root``, one for each two cells that hold central points close to each other."""

    def parts(level: int) -> DataFrame:
        rows = central.select("root", F.struct("lon", "lat").alias("place"), *cell("lon", "lat", width / 2**level))
        return rows.groupBy("root", *AXES).agg(F.min("place").alias("low"), F.max("place").alias("high"))

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*[F.col(c).alias(f"{name}_{c}") for c in ("root", *AXES, "low", "high")])

    cells = parts(0)
    asked = _around(cells.select("root", "low", "high", *AXES, F.struct(*AXES).alias("own")), width)
    other = cells.select("root", "low", "high", *AXES).withColumnsRenamed({"root": "b_root", "low": "b_low", "high": "b_high"})
    pairs = asked.join(other, list(AXES)).where(F.col("root") < F.col("b_root"))
    pairs = pairs.select(
        *[F.col(c).alias(f"a_{c}") for c in ("root", "low", "high")],
        "b_root",
        "b_low",
        "b_high",
        *[F.col(f"own.{a}").alias(f"a_{a}") for a in AXES],
        *[F.col(a).alias(f"b_{a}") for a in AXES],
    )
    found, level = None, 0
    while True:
        # No point of a part is further than this from any other of it.
        across = 2 * RADIUS_KM * math.asin(width * math.sqrt(3) / 2 ** (level + 1)) * (1 + 1e-9)
        pairs = store(pairs.withColumn("km", _apart("a_low", "b_low")), f"{folder}/pairs-{level}")
        links = pairs.where(F.col("km") <= radius_km).select("a_root", "b_root").distinct()
        found = links if found is None else found.unionByName(links)
        single = (F.col("a_low") == F.col("a_high")) & (F.col("b_low") == F.col("b_high"))
        unsure = pairs.where((F.col("km") > radius_km) & (F.col("km") <= radius_km + 2 * across) & ~single)
        unsure = unsure.join(links, ["a_root", "b_root"], "left_anti").select("a_root", "b_root", *[f"{s}_{a}" for s in "ab" for a in AXES])
        if unsure.isEmpty():
            return found
        level += 1
        finer = store(parts(level), f"{folder}/parts-{level}")
        pairs = unsure
        for s in "ab":
            # Halving the width is exact, so a part's cell is half its number, rounded down.
            halves = side(finer, s).withColumns({f"_{a}": F.shiftright(f"{s}_{a}", 1) for a in AXES})
            pairs = pairs.withColumnsRenamed({f"{s}_{a}": f"_{a}" for a in AXES}).join(halves, [f"{s}_root", *[f"_{a}" for a in AXES]])
            pairs = pairs.drop(*[f"_{a}" for a in AXES])


def districts(points: DataFrame, radius_km: float, least: int) -> DataFrame:
    """``id``, ``district_id`` and ``district_size`` of every point.

    ``points`` has distinct ``id``, and ``lon`` and ``lat`` in degrees. A
    point is central if at least ``least`` points, itself included, lie within ``radius_km``. A district is
    named by the least id of its central points. Points that belong to none have NULLs.
    """
    folder = workspace(points.sparkSession, "districts")
    width = 2 * math.sin(radius_km / (2 * RADIUS_KM)) / math.sqrt(3) * (1 - 1e-9)
    points = store(points.select("id", "lon", "lat", *cell("lon", "lat", width)), f"{folder}/points")
    filled = points.groupBy(*AXES).agg((F.count(F.lit(1)) >= least).alias("filled"))
    points = store(points.join(filled, list(AXES)), f"{folder}/marked")
    asked = _around(points.where(~F.col("filled")).select("id", F.struct("lon", "lat").alias("own"), *AXES), width, "own.lon", "own.lat")
    km = distance_km("own.lon", "own.lat", "lon", "lat")
    near = asked.join(points.select("lon", "lat", *AXES), list(AXES)).where(km <= radius_km)
    more = near.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).select("id")
    central = points.where("filled").unionByName(points.join(more, "id", "left_semi"))
    roots = central.groupBy(*AXES).agg(F.min("id").alias("root"))
    central = store(central.join(roots, list(AXES)).select("id", "lon", "lat", "root", *AXES), f"{folder}/central")

    labels = link_components(_touching(central, width, radius_km, folder)).select(F.col("id").alias("root"), "label")
    target = central.select(F.col("id").alias("to"), "lon", "lat", "root", *AXES)
    edge = asked.join(central.select("id"), "id", "left_anti").join(target, list(AXES)).where(km <= radius_km)
    edge = edge.groupBy("id").agg(F.min(F.struct(F.round(km, SAME_KM_DIGITS).alias("km"), "to", "root")).alias("best"))
    members = central.select("id", "root").unionByName(edge.select("id", F.col("best.root").alias("root")))
    members = members.join(labels, "root", "left").select("id", F.coalesce("label", "root").alias("district_id"))
    members = store(members, f"{folder}/members")
    sizes = members.groupBy("district_id").agg(F.count(F.lit(1)).alias("district_size"))
    return points.select("id").join(members.join(sizes, "district_id"), "id", "left").select("id", "district_id", "district_size")
