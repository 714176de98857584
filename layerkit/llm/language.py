"""Language of whole texts by a string kernel.

The kernel of two texts is the number of distinct byte n-grams (one to
``longest`` bytes, the blended spectrum) that both hold, divided by the geometric mean
of what each holds. Landmarks, a bounded sample of labelled texts, span the
Nyström approximation; kernel ridge regression on it fits one score per
language against the rest. An n-gram that no landmark holds adds nothing to any
kernel value with a landmark, so texts are presence rows over the landmarks'
n-grams, and a batch is scored by one product with the landmarks' weighted sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerkit.llm.text import Texts, blocks

UNKNOWN = "und"
PER_LANGUAGE = 400
LONGEST_SAMPLE = 200_000
#: Tasks among which a language is dealt to choose its sample.
PARTS = 16
LANDMARKS = 64
RIDGE = 1e-2
SHARPNESS = 6.0
LONGEST = 3
MOST_CELLS = 8_000_000


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """A quarter of all documents, by id, that nothing is learned from."""
    c = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(c.cast("string").cast("binary")) % 4 == 2


class Grams:
    """Columns of the n-grams of a set of texts; others share one column that is left out."""

    def __init__(self, codes: list[np.ndarray]) -> None:
        self.codes = codes
        self.size = sum(map(len, codes))
        self.tables = []
        at = 0
        for n, held in enumerate(codes, 1):
            table = np.full(256**n, self.size, np.int32)
            table[held] = np.arange(at, at + len(held))
            self.tables.append(table)
            at += len(held)

    @staticmethod
    def _codes(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n, the code of the n-gram at each byte and whether it ends in the same text."""
        data = texts.data.astype(np.int32)
        left = np.repeat(texts.bounds[1:], np.diff(texts.bounds)) - np.arange(len(data))
        code = np.zeros(len(data), np.int32)
        for n in range(1, LONGEST + 1):
            code = code * 256
            code[: len(data) - n + 1] += data[n - 1 :]
            yield code, left >= n

    @classmethod
    def of(cls, texts: Texts) -> "Grams":
        return cls([np.unique(code[whole]) for code, whole in cls._codes(texts)])

    def presence(self, texts: Texts) -> np.ndarray:
        """One row of zeros and ones per text."""
        n = len(texts.bounds) - 1
        found = np.zeros((n, self.size + 1), np.float32)
        row = np.repeat(np.arange(n), np.diff(texts.bounds)) * (self.size + 1)
        for (code, whole), table in zip(self._codes(texts), self.tables):
            found.reshape(-1)[row + np.where(whole, table[code], self.size)] = 1
        return found[:, :-1]


@dataclass
class Model:
    languages: list[str]
    codes: list[np.ndarray]
    weights: np.ndarray

    def score(self, texts: Texts, grams: Grams) -> np.ndarray:
        """Probability-like scores, one row per text and one column per language."""
        found = grams.presence(texts)
        raw = (found @ self.weights) / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))
        e = np.exp(SHARPNESS * (raw - raw.max(1, keepdims=True)))
        return e / e.sum(1, keepdims=True)


def _join(texts: list[str]) -> Texts:
    return next(blocks(pa.array(texts, pa.large_string()), 1 << 62))


def fit(texts: list[str], languages: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> Model:
    """Learn from labelled texts; the first ``landmarks`` of each language span the kernel."""
    names = sorted(set(languages))
    label = np.array([names.index(x) for x in languages])
    chosen = np.concatenate([np.flatnonzero(label == k)[:landmarks] for k in range(len(names))])
    grams = Grams.of(_join([texts[i] for i in chosen]))
    rows = []
    step = max(1, MOST_CELLS // (grams.size + 1))
    marks = np.concatenate([grams.presence(_join([texts[i] for i in chosen[a : a + step]])) for a in range(0, len(chosen), step)])
    marks /= np.sqrt(np.maximum(marks.sum(1, keepdims=True), 1))
    for a in range(0, len(texts), step):
        found = grams.presence(_join(texts[a : a + step]))
        rows.append(found @ marks.T / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1)))
    kernel, among = np.concatenate(rows).astype(float), (marks @ marks.T).astype(float)
    target = np.where(label[:, None] == np.arange(len(names)), 1.0, -1.0)
    left = kernel.T @ kernel + ridge * len(texts) / len(chosen) * (among + 1e-6 * np.eye(len(chosen)))
    return Model(names, grams.codes, (marks.T @ np.linalg.solve(left, kernel.T @ target)).astype(np.float32))


def train(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> Model | None:
    """Fit on at most ``per_language`` texts of each language, chosen by a hash of ``doc_id``.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``. Rows without text,
    letters or language are not used, nor are texts over ``LONGEST_SAMPLE``
    bytes, which bounds the sample; without any other there is no model.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    usable = usable.where(F.octet_length("text") <= LONGEST_SAMPLE)
    # A language may have most of all rows, so parts of it are cut down first.
    ids = usable.select("doc_id", "lang", F.pmod(F.hash("doc_id"), F.lit(PARTS)).alias("part"))
    for group in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id")
        ids = ids.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
    chosen = [r.doc_id for r in ids.select("doc_id").collect()]
    if not chosen:
        return None
    rows = usable.where(F.col("doc_id").isin(chosen)).select("doc_id", "text", "lang").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))
    return fit([r.text for r in rows], [r.lang for r in rows])


def predict(docs: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) in place of such columns.

    A text that is null or holds no letter is ``und`` with score 0. Only the
    text is looked at. All other columns and rows stay as they are.
    """
    docs = docs.drop("lang_pred", "score")
    flag = "_" * (1 + max(map(len, docs.columns)))  # longer than any other name
    if model is None:
        return docs.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    at = docs.columns.index(text)
    schema = docs.withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = Grams(model.codes)
        names = np.array([*model.languages, UNKNOWN], object)
        step = max(1, MOST_CELLS // (grams.size + 1))
        for batch in batches:
            known = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            best, score = np.full(len(known), len(names) - 1), np.zeros(len(known))
            for a in range(0, batch.num_rows, step):
                for texts in blocks(batch.column(at)[a : a + step]):
                    p = model.score(texts, grams)
                    rows = slice(a + texts.rows.start, a + texts.rows.stop)
                    best[rows] = np.where(known[rows], p.argmax(1), len(names) - 1)
                    score[rows] = np.where(known[rows], p.max(1), 0.0)
            yield pa.record_batch(
                [*batch.columns[:-1], pa.array(names[best], pa.string()), pa.array(score, pa.float64())], names=schema.names
            )

    return docs.withColumn(flag, lettered).mapInArrow(run, schema)
