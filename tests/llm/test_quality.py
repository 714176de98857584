"""Quality rules against plain versions. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from layerkit.llm import quality

DRAW = random.Random(11)
COMMON = {"xx": ["da", "ko", "éni", "mu"], "yy": ["trö", "sel", "an", "ip"]}


def prose(lang, n):
    rare = lambda: "".join(DRAW.choices("abdeghiklmnoprstué", k=DRAW.randint(3, 9)))
    return " ".join(DRAW.choice(COMMON[lang]) if DRAW.random() < 0.4 else rare() for _ in range(n)) + "."


ODD = [None, "", " \n\n", "one", "a b c d e " * 2, "a b c d e f", "x\nx\n x\ny\r\ny\r\n\nx", "### & <b>|| é€😀\x00 \x7f", "w " * 30, "q" * 300_000]


@pytest.fixture(scope="module")
def judged(spark):
    texts = [(lang, prose(lang, n)) for lang in COMMON for n in (3, 12, 60, 150, 400) for _ in range(12)]
    texts += [("xx", prose("xx", 200).upper()), ("yy", prose("yy", 200).replace(" ", " | ")), ("zz", prose("xx", 200)), (None, prose("yy", 200))]
    texts += [(None, prose("yy", 200).replace(" ", "%% ")), ("xx", "\n".join([prose("xx", 30)] * 4))]
    texts += [(lang, t) for t in ODD for lang in ("xx", None)]
    df = spark.createDataFrame([(i, t, g) for i, (g, t) in enumerate(texts)], "doc_id bigint, text string, lang string")
    df = df.withColumns({"kept": F.lit("x"), "size": F.lit(1)}).repartition(3).checkpoint()
    return texts, {r.doc_id: r for r in quality.judge(df, quality.learn(df)).collect()}


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    covered = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_a_plain_count(judged):
    texts, got = judged
    assert len(got) == len(texts)
    for i, (_, text) in enumerate(texts):
        r, want = got[i], plain(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert r.text == text and r["size"] == 1


def test_running_text_is_kept_and_other_text_is_not(judged):
    texts, got = judged
    prose_rows = [r for i, r in got.items() if i < 120]
    assert all(r.kept == (r.n_words >= 10) for r in prose_rows)
    assert [got[i].kept for i in range(120, 126)] == [False, False, True, True, False, False]
    assert got[122].word_distance is None and got[122].char_distance is not None


def test_distance():
    histogram = quality.np.array([[1, 1, 0], [0, 0, 5], [2, 2, 0], [0, 0, 0]])
    got = quality.distance(histogram, quality.np.array([3, 0, 0]))
    m = [0.75, 0.25]
    want = math.sqrt((0.5 * math.log2(0.5 / m[0]) + 0.5 * math.log2(0.5 / m[1]) + math.log2(1 / m[0])) / 2)
    assert got == pytest.approx([want, 1, want, 0])


def test_no_rows_and_no_references(spark):
    df = spark.createDataFrame([(1, prose("xx", 80), None)], "doc_id bigint, text string, lang string")
    assert quality.learn(df) == {} and quality.judge(df, {}).first().kept
    none = df.where("false")
    assert quality.judge(none, quality.learn(none)).count() == 0
