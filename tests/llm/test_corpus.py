"""Corpus operators against plain versions on small rows. All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from layerkit.llm import decontaminate, language, lines, packing, scoring, sharding, simhash, substrings, suffixes, tokens, vectors

TOKENIZER = tokens.tokenizer_path("word_bpe_49k.json")
SCHEMA = "doc_id bigint, text string, lang string, source string, size int, hashes string"
DRAW = random.Random(5)
VOCABULARY = ["".join(DRAW.choices("abcdeéßñ", k=DRAW.randint(1, 7))) for _ in range(400)]


def prose(n):
    return " ".join(DRAW.choices(VOCABULARY, k=n))


PASSAGE, COPY = prose(60), prose(200)
TEXTS = [None, "", " \n\t", "a", "Aa aA b", "x" * 700, "to " * 300, COPY, COPY, COPY + " end", prose(4000)]
TEXTS += [f"{prose(30)}\n{PASSAGE}\n{prose(9)}" for _ in range(6)] + [prose(DRAW.randint(1, 90)) for _ in range(40)]


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls in every column but the id, and columns named like the operators' own."""
    rows = [(i, t, None if i % 7 == 0 else "xy", None if i % 5 == 0 else f"s{i % 9}", None, "h") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def by_id(df):
    return {r[0]: r for r in df.collect()}


def test_repeated_bytes(docs, none):
    data = [(t or "").encode() for t in TEXTS]
    seen = Counter(t[i : i + 200] for t in data for i in range(len(t) - 199))
    got = by_id(suffixes.remove_repeats(docs))
    for k, t in enumerate(data):
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - 199):
            gone[i : i + 200] |= seen[t[i : i + 200]] > 1
        kept = bytes(b for b, g in zip(t, gone) if not g)
        assert (bytes(got[k].kept), got[k].n_removed, got[k].n_bytes) == (kept, gone.sum(), len(t))
        assert got[k].kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert got[k].n_spans == (np.diff(np.r_[False, gone].astype(int)) == 1).sum()
    assert suffixes.remove_repeats(none).count() == 0


def test_repeated_windows(docs, none):
    got, seen = by_id(substrings.remove_repeats(docs)), set()
    for k, t in enumerate(TEXTS):
        words = (t or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        assert got[k].text.encode() == b" ".join(w for w, g in zip(words, gone) if not g)
        assert got[k].n_removed == sum(gone)
    assert substrings.remove_repeats(none).count() == 0


def test_packing_round_trip(docs, none):
    whole = Tokenizer.from_file(TOKENIZER)
    pieces = packing.pack(docs, TOKENIZER, length=64, with_ids=True).orderBy("sequence_id", "offset").collect()
    texts, line = {}, 0
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert len(texts.setdefault(p.doc_id, [])) == p.start
        texts[p.doc_id] += p.ids
        assert zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32
    for p in pieces:
        assert (p.sequence_id, p.offset) == divmod(line, 64)
        line += p.length
    for k, t in enumerate(TEXTS):
        assert texts[k] == whole.encode(t or "", add_special_tokens=False).ids + [2]
    assert packing.pack(none, TOKENIZER).count() == 0


def test_language_of_unseen_texts(spark, none):
    alphabets = {"aa": "abcdefg ", "bb": "efghijk ", "cc": "éßñabcd "}
    rows = [(i, "".join(DRAW.choices(alphabets[x], k=80)), x) for i in range(150) for x in [sorted(alphabets)[i % 3]]]
    rows += [(900, None, "aa"), (901, "12 !?", "bb"), (902, "", None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").withColumn("held_out", language.held_out())
    got = language.predict(df, language.train(df.where("not held_out"))).collect()
    assert all(r.lang_pred == "und" and r.score == 0 for r in got if r.doc_id >= 900)
    tested = [r for r in got if r.held_out and r.doc_id < 900]
    assert tested and np.mean([r.lang == r.lang_pred for r in tested]) > 0.95
    assert language.predict(none, language.train(none)).count() == 0


def test_pipeline_keeps_documents_without_language_labels(spark, tmp_path):
    rows = [(i, prose(60), None, f"s{i}", 0) for i in range(12)] + [(20, None, None, "s1", 0), (21, "12 !?", None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    items = spark.createDataFrame([(1, prose(40))], "item_id bigint, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(12))


def test_fingerprints_and_groups(docs, none):
    prints = []
    for t in TEXTS:
        words = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (t or "").encode()).split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    got = by_id(simhash.near_duplicates(docs))
    assert [(int(got[k].fingerprint, 16), got[k].component_id) for k in range(len(prints))] == list(zip(prints, group))
    assert simhash.near_duplicates(none).count() == 0


def test_tree_loses_no_pair():
    draw = np.random.default_rng(1)
    base = draw.integers(0, 2**63, 3000).astype(np.uint64)
    points = np.unique(np.r_[base, base[:800] ^ np.uint64(1 << 9), base[:300] ^ np.uint64(5)])
    want = {(int(a), int(b)) for i, a in enumerate(points) for b in points[i + 1 :][np.bitwise_count(points[i + 1 :] ^ a) <= 2]}
    found = set()
    for _, held in simhash._deal(points, simhash.tree(points[::5], 8, 2), 2):
        for a, b in simhash.near_pairs(held, 2):
            found |= {(min(x, y), max(x, y)) for x, y in zip(a.tolist(), b.tolist())}
    assert found == want


def test_decontamination_tolerates_changed_words(spark, none):
    draw = random.Random(8)
    some = lambda n: " ".join(draw.choices(VOCABULARY, k=n))
    words = some(40).split()
    changed = " ".join(w if i % 9 else "changed" for i, w in enumerate(words))
    rows = [(1, some(50) + " " + " ".join(words)), (2, re.sub("[a-z]", lambda m: m[0].upper(), changed)), (3, some(300)), (4, None), (5, " ".join(words[:8]))]
    docs = spark.createDataFrame(rows * 2, "doc_id bigint, text string")
    items = spark.createDataFrame([(7, " ".join(words)), (8, None), (9, "")], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, items).collect()} == {(1, 7), (2, 7)}
    assert {r.doc_id for r in decontaminate.remove_contaminated(docs, items).collect()} == {3, 4, 5}
    assert decontaminate.contaminated(none, items).count() == 0
    assert decontaminate.contaminated(docs, items.where("false")).count() == 0


def test_decontamination_finds_items_of_any_length_side_by_side(spark):
    draw = random.Random(9)
    words = iter(f"w{i}" for i in range(10_000))
    items = [[next(words) for _ in range(n)] for n in (3, 4, 5, 6, 6, 7, 8, 8, 10, 12, 20, 2, 1)]
    rows = []
    for i in range(150):
        held = draw.sample(items, draw.randint(1, 6))
        rows.append((i, " ".join(w for item in held for w in [*item, *["other"] * draw.randint(0, 1)])))
    got = decontaminate.contaminated(
        spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id bigint, text string")
    )
    want = {(i, k) for i, text in rows for k, t in enumerate(items) if len(t) > 2 and f" {' '.join(t)} " in f" {text} "}
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want


def test_shards_are_even_and_gapless(spark, docs, none):
    many = docs.crossJoin(spark.range(40).withColumnRenamed("id", "k")).withColumn("doc_id", F.col("doc_id") * 40 + F.col("k"))
    got = sharding.shard(many, shards=4).toPandas()
    assert len(got) == many.count()
    assert got.groupby("shard").slot.apply(lambda s: sorted(s) == list(range(len(s)))).all()
    size = got.groupby("shard")["size"].sum()
    assert size.max() - size.min() <= 2 * got["size"].max()
    assert sharding.shard(none).count() == 0


def test_boilerplate_lines(spark, none):
    rows = [(i, f"own {i}\n  Subscribe now \n\nlast {i}", f"s{i}") for i in range(9)] + [(20, None, "s1"), (21, "few\nfew", None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    df = df.withColumns({c: F.lit("x") for c in ("n_lines", "_id", "_body", "_gone", "gone", "doc", "body", "at")})
    got = by_id(lines.remove_boilerplate(df, sites=8))
    assert got[0].text == rows[0][1]
    assert all(got[i].text == f"own {i}\n\nlast {i}" and got[i].n_removed == 1 for i in range(1, 9))
    assert got[20].text is None and got[21].text == "few\nfew"
    assert all(r.n_removed == 0 for r in lines.remove_boilerplate(df, sites=10).collect())
    assert lines.remove_boilerplate(none).count() == 0


def test_vectors_reach_the_links_of_all_pairs(spark):
    draw = np.random.default_rng(3)
    centre = draw.normal(size=(300, 12))
    near = (centre[:, None] + 0.04 * draw.normal(size=(300, 8, 12))).reshape(-1, 12)
    rows = [(i, v.tolist(), i // 8 % 2) for i, v in enumerate(near)]
    rows += [(5000, rows[0][1], 0), (5001, None, 0), (5002, [0.0] * 12, 0), (5003, [math.nan] * 12, 0), (5004, rows[0][1], None)]
    got = by_id(vectors.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")))
    assert len(got) == len(rows)
    unit = vectors.unit_rows(np.array([r[1] for r in rows[:2401]]))
    label = np.array([r[2] for r in rows[:2401]])
    links = ((unit @ unit.T >= 0.98) & (label[:, None] == label)).sum(1) - 1
    found = np.array([got[r[0]].n_links for r in rows[:2401]])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum()
    assert all(got[k].n_links == 0 and got[k].kept for k in range(5001, 5005))


def test_vectors_in_a_chain_are_one_component(spark):
    # By angle, the ids lie in the order 1, 3, 4, 2, and only neighbours link.
    angles = {1: 0, 3: 10, 4: 20, 2: 30, 7: 90, 6: 100}
    rows = [(k, [math.cos(math.radians(a)), math.sin(math.radians(a))], 0) for k, a in angles.items()]
    got = by_id(vectors.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")))
    assert {k: r.component_id for k, r in got.items()} == {1: 1, 2: 1, 3: 1, 4: 1, 6: 6, 7: 6}
    assert {k for k, r in got.items() if r.kept} == {1, 6}


def test_no_link_is_lost_between_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_VALUES", 16 * 700)
    draw = np.random.default_rng(4)
    dense = draw.normal(size=16) + 0.13 * draw.normal(size=(1500, 16))
    unit = vectors.unit_rows(np.concatenate([dense, draw.normal(size=(1500, 16))]))
    linked = unit @ unit.T >= 0.98
    group = np.arange(len(unit))
    while (group != (least := np.where(linked, group, len(unit)).min(1))).any():
        group = least
    rows = [(i, v.tolist(), 0) for i, v in enumerate(unit)]
    got = by_id(vectors.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")))
    assert [got[i].n_links for i in range(len(unit))] == (linked.sum(1) - 1).tolist()
    assert [got[i].component_id for i in range(len(unit))] == group.tolist()


def test_scores(docs, none):
    words = {k: (t or "").encode().lower().split() + [None] for k, t in enumerate(TEXTS)}
    count = Counter(w for k, ws in words.items() if zlib.crc32(str(k).encode()) % 10 for w in ws)
    total = sum(count.values())
    got = by_id(scoring.score(docs, TOKENIZER, 49_408, 2))
    for k, ws in words.items():
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in ws)
        assert got[k].base_score == pytest.approx(base)
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(ws), sum(w in count for w in ws), total)
        assert got[k].score < 0
    assert scoring.score(none, TOKENIZER, 49_408, 2).count() == 0


def test_scores_learn_context_from_long_documents(spark):
    docs = spark.createDataFrame([(i, "a b " * 12_000) for i in (1, 2, 3)], "doc_id bigint, text string")
    for r in scoring.score(docs, TOKENIZER, 49_408, 2).collect():
        # By frequency alone, each word would cost log10(2) = 0.3.
        assert r.score > -0.1 * r.n_tokens
