"""Near-duplicate listings: every reported pair is truly similar, and clear
duplicates are found. Listings are made up for the test."""

import itertools

from pyspark.sql import functions as F

from fixture_tables import data_dir

from layerkit.operators import matching
from layerkit.plans import reports


def jaccard(a, b):
    def grams(t):
        t = " " + " ".join(t.lower().strip().split()) + " "
        return {t[i : i + 3] for i in range(max(len(t) - 2, 1))}

    ga, gb = grams(a), grams(b)
    return len(ga & gb) / len(ga | gb)


def test_pairs_are_verified_and_duplicates_found(spark):
    rows = [
        ("a1", "Bend", "Alder Creek Brewing | 1 Elm St"),
        ("a2", "Bend", "Alder Creek Brewing Co | 1 Elm St"),
        ("a3", "Bend", "alder  creek brewing | 1 elm st"),
        ("b1", "Bend", "Totally Different Taproom | 9 Oak Ave"),
        ("c1", "Cork", "Alder Creek Brewing | 1 Elm St"),
        ("c2", "Cork", "Birch Hollow Ales | 22 Pine Rd"),
    ]
    df = spark.createDataFrame(rows, "id string, city string, listing string")
    got = {(r.key_a, r.key_b): r.similarity for r in matching.near_duplicates(df, "id", ["city"], "listing", threshold=0.7).collect()}
    truth = {}
    for (ia, ca, ta), (ib, cb, tb) in itertools.combinations(rows, 2):
        if ca == cb and jaccard(ta, tb) >= 0.7:
            truth[tuple(sorted((ia, ib)))] = jaccard(ta, tb)
    for pair, sim in got.items():
        assert abs(sim - truth[pair]) < 1e-9
    # each true pair is reported or joined through the same representative
    assert ("a1", "a3") in got and ("a1", "a2") in got
    assert not any("c1" in p for p in got)


def test_members_that_match_only_each_other(spark):
    """Two listings match each other but not the least id; copies and a missing city count too."""
    rows = [("a", None, "Alder Creek Brewing"), ("b", None, "Alder Creek Taproom House"), ("c", None, "Alder Creek Taproom Houses")]
    rows += [(f"d{i}", None, "Birch Hollow Ales") for i in range(4)]
    df = spark.createDataFrame(rows, "id string, city string, listing string")
    got = {(r.key_a, r.key_b) for r in matching.near_duplicates(df, "id", ["city"], "listing").collect()}
    assert got == {("b", "c"), ("d0", "d1"), ("d0", "d2"), ("d0", "d3")}
    assert matching.near_duplicates(df.limit(0), "id", ["city"], "listing").count() == 0


def test_query_pairs_stay_in_block(spark):
    got = reports.fuzzy_listing_matches(spark, data_dir("sf0.01")).collect()
    assert all(r.id_a < r.id_b and r.similarity >= 0.7 for r in got)


def test_query_recall_against_all_pairs(spark):
    """Every within-block pair at Jaccard >= 0.7 is connected through the
    reported pairs, and every reported pair is at least that similar."""
    import re

    import duckdb

    tables = data_dir("sf0.01")
    rows = duckdb.sql(
        f"SELECT id, country, state, city, name, address_1, street, address_2, address_3 "
        f"FROM '{tables}/brewery_landing.parquet' WHERE id IS NOT NULL AND id <> '' AND name IS NOT NULL"
    ).fetchall()
    ws = re.compile(r"[ \t\n\x0b\f\r]+")

    def std(v):
        return None if v is None else v.strip(" ").upper()

    def grams(text):
        t = " " + ws.sub(" ", text.strip(" ").lower()) + " "
        return frozenset(t[i : i + 3] for i in range(max(len(t) - 2, 1)))

    listings = {}
    for id_, country, state, city, name, a1, street, a2, a3 in rows:
        address = next((x for x in (a1, None if street is None else street.strip(" "), a2, a3) if x is not None), "")
        text = name.strip(" ") + " | " + address
        listings.setdefault((std(country), std(state), std(city)), set()).add((id_, grams(text)))
    truth = set()
    for items in listings.values():
        items = sorted(items, key=lambda x: x[0])
        for i in range(len(items)):
            for j in range(i + 1, len(items)):
                (ia, ga), (ib, gb) = items[i], items[j]
                if ia != ib and len(ga & gb) / len(ga | gb) >= 0.7:
                    truth.add(tuple(sorted((ia, ib))))
    got = reports.fuzzy_listing_matches(spark, tables).collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in got:
        parent[find(r.id_a)] = find(r.id_b)
    assert truth, "the data should contain near-duplicate listings"
    connected = sum(1 for a, b in truth if find(a) == find(b))
    assert connected == len(truth)
    reported = {(r.id_a, r.id_b) for r in got}
    assert reported <= truth
    assert all(r.similarity >= 0.7 for r in got)


def test_common_trigrams_bring_few_comparisons(spark):
    """Listings of one city that share most words are told apart by what is rare in it, without losing a match."""
    rows = [(i, "Bend", f"Alder Creek Brewing Company | {i * 7919 % 90000 + 10000} Old Mill Road") for i in range(400)]
    rows += [(1000 + i, f"City {i}", f"{i * 7919 % 90000 + 10000}") for i in range(400)]
    df = spark.createDataFrame(rows, "id long, city string, listing string")
    got = {(r.key_a, r.key_b) for r in matching.near_duplicates(df, "id", ["city"], "listing", threshold=0.9).collect()}
    assert got == {(a[0], b[0]) for a, b in itertools.combinations(rows, 2) if a[1] == b[1] and jaccard(a[2], b[2]) >= 0.9}
    docs = df.where("city = 'Bend'").select(F.lit(1).alias("_place"), F.col("id").alias("_doc"), matching.normalise("listing").alias("n")).localCheckpoint()
    rare = matching.rare_grams(docs.select("_place", "_doc", matching.trigrams("n").alias("grams")), 0.9)
    pairs = rare.groupBy("gram").count().agg(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0]
    assert pairs < 400 * 399 / 2 / 10
