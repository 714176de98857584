"""Listing clusters equal a brute-force union-find over the same links."""

import re

import duckdb
import pytest
from fixture_tables import data_dir

from layerkit.operators import graph
from layerkit.plans import reports


def union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for id_, phone, url in rows:
        if id_ is None or id_ == "":
            continue
        parent.setdefault(id_, id_)
        if phone is not None:
            digits = re.sub(r"[^0-9]", "", phone)
            if len(digits) >= 7:
                by_key.setdefault("p" + digits, []).append(id_)
        if url is not None:
            u = url.strip(" ").lower()
            if u.startswith("http://") or u.startswith("https://"):
                host = u.split("://", 1)[1].split("/", 1)[0]
                by_key.setdefault("h" + host, []).append(id_)
    for ids in by_key.values():
        for other in ids[1:]:
            union(ids[0], other)
    comps = {}
    for x in parent:
        comps.setdefault(find(x), []).append(x)
    out = {}
    for members in comps.values():
        least = min(members)
        for m in members:
            out[m] = (least, len(members))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clusters_match_union_find(spark, scale):
    tables = data_dir(scale)
    rows = duckdb.sql(f"SELECT id, phone, website_url FROM '{tables}/brewery_landing.parquet'").fetchall()
    want = union_find_clusters(rows)
    got = {r.id: (r.cluster_id, r.cluster_size) for r in reports.listing_clusters(spark, tables).collect()}
    assert got == want


def test_long_chain_converges(spark):
    n = 40
    nodes = spark.createDataFrame([(f"n{i:03d}",) for i in range(n)], "id string")
    links = [(f"n{i:03d}", f"k{i}") for i in range(n - 1)] + [(f"n{i + 1:03d}", f"k{i}") for i in range(n - 1)]
    memb = spark.createDataFrame(links, "id string, key string")
    got = graph.with_sizes(graph.components(nodes, memb)).collect()
    assert {r.cluster_id for r in got} == {"n000"}
    assert {r.cluster_size for r in got} == {n}


def test_chain_in_descending_order_needs_few_rounds(spark):
    order = [0, *range(299, 0, -1)]
    links = spark.createDataFrame(list(zip(order, order[1:])), "a int, b int")
    got = graph.link_components(links, max_rounds=15).collect()
    assert len(got) == 300
    assert {r.label for r in got} == {0}


def test_links_with_nulls_and_selves_are_ignored(spark):
    links = spark.createDataFrame([(1, None), (2, 2), (4, 3), (3, 4)], "a int, b int")
    assert {(r.id, r.label) for r in graph.link_components(links).collect()} == {(3, 3), (4, 3)}
