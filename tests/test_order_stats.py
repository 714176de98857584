"""Exact order statistics by bucketed selection equal sorting, hot groups included."""

import random

from pyspark.sql import functions as F

from layerkit.operators.approx import kth_smallest_by_group, lower_median_by_group


def test_lower_median_matches_sorting_with_a_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot", round(rng.uniform(-180, 180), 4)) for _ in range(3000)]
    rows += [(g, round(rng.uniform(-90, 90), 2)) for g in ("a", "b", None) for _ in range(rng.randint(1, 40))]
    rows += [("ties", 5.0)] * 7 + [("ties", 5.01)] * 2
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: r.m for r in lower_median_by_group(df, ["g"], "v", "m").collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    for g, vals in groups.items():
        vals.sort()
        assert got[g] == vals[(len(vals) + 1) // 2 - 1]


def test_any_rank_and_bucket_width(spark):
    vals = [float(x) for x in range(100)] * 2
    df = spark.createDataFrame([("k", v) for v in vals], "g string, v double")
    for k in (1, 50, 137, 200):
        out = kth_smallest_by_group(df, ["g"], "v", F.lit(k), 7.0, "x").first()
        assert out.x == sorted(vals)[k - 1]
