"""Distances on a sphere, nearest neighbours and map tiles.

Neighbours are searched in cubic cells of the space around the unit sphere, so
the poles and the 180th meridian need no rules of their own. Everything
within one cell width of a point lies in its own cell or the 26 around it. Points
whose nearest neighbour is farther are searched again with wider cells.

The points still searched for at some width are far from each other, as near
ones have found one another before. So few of them fall into any cell,
however many points it holds, and the pairs compared grow with the points only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerkit.functions.columns import col_of
from layerkit.sources.tables import workspace

RADIUS_KM = 6371.0
#: Width of the first cells on the unit sphere (about 600 m), and how much wider the next ones are.
FIRST_WIDTH, WIDER = 1e-4, 5.0
#: Distances (km) that differ less are equal: about the rounding error of the formula.
SAME_KM_DIGITS = 9


def distance_km(lon_a: str | Column, lat_a: str | Column, lon_b: str | Column, lat_b: str | Column) -> Column:
    """Great-circle distance of two points given in degrees."""
    lon_a, lat_a, lon_b, lat_b = (F.radians(col_of(c)) for c in (lon_a, lat_a, lon_b, lat_b))
    half = lambda a, b: F.pow(F.sin((a - b) / 2), F.lit(2))
    h = half(lat_a, lat_b) + F.cos(lat_a) * F.cos(lat_b) * half(lon_a, lon_b)
    return F.lit(2 * RADIUS_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def place(lon: str, lat: str) -> tuple[Column, Column, Column]:
    """The point on the unit sphere."""
    lon, lat = F.radians(lon), F.radians(lat)
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)


def cell(lon: str, lat: str, width: float) -> list[Column]:
    return [F.floor(c / width).alias(name) for c, name in zip(place(lon, lat), "xyz")]


def store(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def nearest(points: DataFrame) -> DataFrame:
    """``id``, ``nearest_id`` and ``distance_km`` of the nearest other point.

    ``points`` has distinct ``id``, and ``lon`` and ``lat`` in degrees. Of
    equally near points the one with the least id is named. A point that is alone
    has NULLs.
    """
    spark = points.sparkSession
    folder = workspace(spark, "nearest")
    points = store(points.select("id", "lon", "lat"), f"{folder}/points")
    # Points at one place are one entry of the search, under their least id.
    places = points.groupBy("lon", "lat").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    places = store(places, f"{folder}/places")
    shared = places.where("n > 1").select("first", F.col("lon").alias("_lon"), F.col("lat").alias("_lat"))
    others = points.join(shared, (F.col("lon") == F.col("_lon")) & (F.col("lat") == F.col("_lat"))).where("id != first")
    second = others.groupBy("first").agg(F.min("id").alias("nearest_id"))
    at_place = others.select("id", F.col("first").alias("nearest_id")).unionByName(second.withColumnRenamed("first", "id"))
    # A point exactly opposite or at a pole may share its place under other coordinates, so distance 0 is searched for, too.
    found = at_place.select("id", "nearest_id", F.lit(0.0).alias("distance_km"))
    open_ = places.where("n = 1").select(F.col("first").alias("id"), F.col("lon").alias("own_lon"), F.col("lat").alias("own_lat"))
    around = F.array(*[F.struct(*[F.lit(d).alias(f"d{a}") for a, d in zip("xyz", (i, j, k))]) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])
    width, level = FIRST_WIDTH, 0
    while True:
        last = width > 2
        cells = places.select("first", "lon", "lat", *cell("lon", "lat", width))
        asked = open_.select("*", *cell("own_lon", "own_lat", width), F.explode(around).alias("d"))
        asked = asked.select("id", "own_lon", "own_lat", *[(F.col(a) + F.col(f"d.d{a}")).alias(a) for a in "xyz"])
        km = distance_km("own_lon", "own_lat", "lon", "lat")
        pairs = asked.join(cells, ["x", "y", "z"]).where("id != first").withColumn("km", km)
        best = pairs.groupBy(F.col("id").alias("_id")).agg(F.min(F.struct(F.round("km", SAME_KM_DIGITS).alias("r"), "first", "km")).alias("best"))
        result = open_.join(best, F.col("id") == F.col("_id"), "left").select("id", "own_lon", "own_lat", "best")
        result = store(result, f"{folder}/level-{level}")
        # A little less than the cells reach, for rounding.
        reach = math.inf if last else 2 * RADIUS_KM * math.asin(width / 2) * (1 - 1e-9)
        done = F.coalesce(F.col("best.km") < reach, F.lit(False)) if not last else F.lit(True)
        found = found.unionByName(result.where(done).select("id", F.col("best.first").alias("nearest_id"), F.col("best.km").alias("distance_km")))
        open_ = result.where(~done).select("id", "own_lon", "own_lat")
        if last or open_.isEmpty():
            return found
        width, level = width * WIDER, level + 1


#: Web maps end at this latitude.
MAP_EDGE = 85.0511


def tile(lon: str | Column, lat: str | Column, zoom: int) -> tuple[Column, Column]:
    """Column and row of the web-map tile that holds a point."""
    n = 1 << zoom
    lon, lat = col_of(lon), col_of(lat)
    a = F.radians(lat)
    x = F.floor(n * (lon + 180) / 360)
    y = F.floor(n * (1 - F.log(F.tan(a) + 1 / F.cos(a)) / math.pi) / 2)
    y = F.when(lat > MAP_EDGE, 0).when(lat < -MAP_EDGE, n - 1).otherwise(y)
    inside = lambda c: F.greatest(F.lit(0), F.least(F.lit(n - 1), c)).cast("int")
    return inside(x), inside(y)


def tile_counts(points: DataFrame, most: int = 12) -> DataFrame:
    """Points and their mean position for each tile at zoom 0 to ``most``.

    ``points`` has ``lon`` and ``lat``. A tile's four parts at the next zoom hold
    the same points, so wider tiles are summed up from the narrowest ones. Sums are
    decimals, which come out the same in any order.
    """
    x, y = tile("lon", "lat", most)
    parts = points.groupBy(x.alias("x"), y.alias("y")).agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col(c).cast("decimal(15,12)")).alias(c) for c in ("lon", "lat")])
    zooms = parts.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(most))))
    shift = lambda c: F.expr(f"shiftright({c}, {most} - zoom)").alias(c)
    sums = zooms.groupBy("zoom", shift("x"), shift("y")).agg(*[F.sum(c).alias(c) for c in ("n", "lon", "lat")])
    mean = lambda c: (F.col(c).cast("double") / F.col("n")).alias(f"mean_{c}")
    return sums.select("zoom", "x", "y", "n", mean("lon"), mean("lat"))
