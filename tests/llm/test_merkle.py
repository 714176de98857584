"""Merkle proofs against a plain tree. All texts are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from layerkit.llm import merkle


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes, at, proof):
    """The last node above ``nodes``; ``proof`` gets the siblings on the way from place ``at``."""
    while len(nodes) > 1:
        run = nodes[at // 8 * 8 : at // 8 * 8 + 8]
        proof += run[: at % 8] + run[at % 8 + 1 :]
        nodes = [h(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        at //= 8
    return nodes[0]


def plain(rows):
    """``doc_id`` to leaf, subroot, root and digest of its proof."""
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = {g: sorted((r for r in rows if r[2] == g), key=lambda r: r[0]) for g in langs}
    leaves = {g: [leaf(r) for r in rs] for g, rs in groups.items()}
    subroots = [climb(leaves[g], 0, []) for g in langs]
    out = {}
    for k, g in enumerate(langs):
        for i, r in enumerate(groups[g]):
            proof = []
            climb(leaves[g], i, proof)
            out[r[0]] = (leaves[g][i], subroots[k], climb(subroots, k, proof), h(*proof))
    return out


def frame(spark, rows):
    df = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars int, text string")
    return df.withColumns({c: F.lit("x") for c in ("leaf", "tree", "members")})


@pytest.mark.parametrize("groups", [1, 3, 11])
def test_proofs_equal_those_of_a_plain_tree(spark, monkeypatch, groups):
    monkeypatch.setattr(merkle, "SPREAD", 16)
    names = [None, "", "é", "b", "B", *"cdefgh"][:groups]
    sizes = [150, 1, 9, 8, 2, 65, 1, 1, 3, 7, 64]
    rows = [(n * 1000 + 3 * i, None if i % 5 else "s", g, i or None, [None, "", "Ab É", "ab" * 40][i % 4]) for n, g in enumerate(names) for i in range(sizes[n])]
    changed = F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))
    got = merkle.audit(frame(spark, rows).repartition(5), changed).collect()
    want = plain(rows)
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == want and len(got) == len(rows)
    texts = {r[0]: r[4] for r in rows}
    assert all(r.verified == (r.doc_id % 2 == 1 or texts[r.doc_id] != "Ab É") for r in got)
    assert all(r.verified == (r.folded_root == r.root) for r in got)


def test_a_changed_leaf_folds_to_its_own_root(spark):
    rows = [(i, "s", "en", 1, "A") for i in range(20)]
    got = {r.doc_id: r for r in merkle.audit(frame(spark, rows), F.when(F.col("doc_id") == 9, F.lit("a")).otherwise(F.col("text"))).collect()}
    forged = plain([r if r[0] != 9 else (*r[:4], "a") for r in rows])
    assert got[9].folded_root == forged[9][2] != got[9].root and not got[9].verified


def test_odd_rows(spark):
    same = [(None, None, None, None, None)] * 3 + [(4, "s", "en", 1, "x" * 100_000)] * 2
    got = merkle.audit(frame(spark, same), F.col("text")).collect()
    assert len(got) == 5 and all(r.verified for r in got) and len({r.root for r in got}) == 1
    assert merkle.audit(frame(spark, []), F.col("text")).count() == 0
