"""Ranked search against scoring every document. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from layerkit.llm import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
DRAW = random.Random(2)
# Few frequent terms and many rare ones.
TERMS = ["".join(DRAW.choices("abcdéß9", k=DRAW.randint(1, 5))) for _ in range(500)]


def prose(n):
    return "".join(DRAW.choice(TERMS[: DRAW.choice([5, 50, 500])]) + DRAW.choice([" ", ", ", "-", "_"]) for _ in range(n))


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, best=20):
    found = {i: Counter(terms(t)) for i, t in docs}
    n = {i: sum(c.values()) for i, c in found.items()}
    documents, length = sum(v > 0 for v in n.values()), sum(n.values())
    held = Counter(t for c in found.values() for t in c)
    out = set()
    for item, text in items:
        scores = []
        for i, c in found.items():
            m = 75 + 25 * n[i] * documents // length
            weight = lambda t: math.floor(1000 * math.log((2 * documents + 2) / (2 * held[t] + 1)))
            s = sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            scores += [(-s, i)] if s > 0 else []
        out |= {(item, k, i, -s) for k, (s, i) in enumerate(sorted(scores)[:best], 1)}
    return out


@pytest.mark.parametrize("query_bytes", [200_000, 500])
def test_matches_equal_scoring_all_documents(spark, monkeypatch, query_bytes):
    for name, value in {"SEGMENT": 300, "BLOCK": 16, "QUERY_BYTES": query_bytes}.items():
        monkeypatch.setattr(search, name, value)
    copy = prose(50)
    docs = [prose(DRAW.randint(1, 120)) for _ in range(900)] + [copy] * 60 + [None, "", " ,.", "Σ İ ÀB", prose(30_000)]
    docs = list(enumerate(docs))
    items = [prose(DRAW.randint(3, 40)) for _ in range(25)] + [copy, copy.upper(), None, "", "...", "unheard of", "x " * 300 + TERMS[0]]
    items = list(enumerate(items)) + [(0, None)]
    df = spark.createDataFrame(docs, "doc_id bigint, text string").withColumns({"score": F.lit("x"), "n": F.lit(1)}).repartition(3)
    got = search.search(df, spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {tuple(r) for r in got} == plain(docs, items) and len(got) == len({(r.item_id, r.rank) for r in got})


def test_blocks_are_skipped(spark):
    read = []
    vocabulary, queries = search.read_queries(["a b c"])
    docs = spark.createDataFrame([(i, "a b c" if i % 50 == 0 else "a" if i % 2 else "b") for i in range(2000)], "doc_id bigint, text string")
    rows = search.forward(docs.coalesce(1), vocabulary)
    weights = 4_000_000 // search.document_counts(rows, 3)
    segment = search.Segment(search.build(rows, weights, 2000, 2080).first().asDict())
    exact = segment.scores
    segment.scores = lambda docs, w: read.append(len(docs)) or exact(docs, w)
    found, _ = segment.search(queries[0].terms, weights, 1, 20)
    assert {segment.ids[i] for i in found} == set(range(0, 2000, 50)) and sum(read) < 100


def test_no_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "b")], "doc_id bigint, text string")
    items = spark.createDataFrame([(None, "a"), (2, "b"), (2, "b")], "item_id bigint, text string")
    assert {tuple(r) for r in search.search(docs, items).select("item_id", "rank", "doc_id").collect()} == {(None, 1, None), (2, 1, 1)}
    assert search.search(docs, items.where("false")).count() == 0
    assert search.search(docs.where("false"), items).count() == 0
