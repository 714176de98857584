"""Quality rules for texts: repetition, and how far a text is from its language.

Each language has two references, learned from all its documents: how often each
class of characters occurs, and how often each common word does. Every document
has the same weight in them, so a few very long ones don't decide. A text's own
histograms are compared with them by the Jensen-Shannon distance (0 to 1). Capitals
throughout, tables, markup and word lists lie far from running text in either.

A short text's histogram is mostly chance, so each rule has a least length
below which it passes no judgement.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerkit.llm.store import stored
from layerkit.llm.text import Texts, Words, blocks, byte_values, find_words, mix, span_hashes

LEAST_WORDS = 10
#: Highest percentage of words in repeated windows of so many words.
MOST_REPEATED, WINDOW = 20, 5
SYMBOLS = b"#*$%&|<>"

#: Classes of characters by their first byte; bytes that continue a character have none.
_CLASS = np.full(256, 6, np.int64)  # control characters
for _k, _held in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\v\f\r", b".,;:!?'\"()-"]):
    _CLASS[list(_held)] = _k
_CLASS[[b for b in range(33, 127) if _CLASS[b] == 6]] = 5
_CLASS[0x80:0xC0], _CLASS[0xC0:0xE0], _CLASS[0xE0:0xF0], _CLASS[0xF0:] = 10, 7, 8, 9
CLASSES, BLANK = 10, 3

#: A word is common if it makes up this share of its language's words.
COMMON = 1 / 500
#: A language with a smaller share of all texts, or fewer texts, has no reference.
LEAST_SHARE, LEAST_TEXTS = 1 / 2000, 20
#: What the words, or the characters, of one text add up to in a reference.
TEXT_WEIGHT = 1_000_000
#: Greatest distance of characters and of words, and words that a text needs to be judged by it.
FAR_CHARS, JUDGED_CHARS = 0.3, 50
FAR_WORDS, JUDGED_WORDS = 0.36, 100

MEASURES = {"n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint", "n_repeat_words": "bigint"}
VERDICT = {"base_failed": "boolean", "char_distance": "double", "word_distance": "double", "kept": "boolean"}


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of one value for each byte or word over each text."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def _counts(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each entry's text holds its hash, and whether the entry is the first of them."""
    _, first, which, n = np.unique(mix(hashes + mix(text.astype(np.uint64))), return_index=True, return_inverse=True, return_counts=True)
    return n[which], np.isin(np.arange(len(hashes)), first, assume_unique=True)


def duplicate_lines(texts: Texts, words: Words) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.sort(np.concatenate([texts.bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, texts.bounds[1:]]))
    worded = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
    starts, ends = starts[worded], ends[worded]
    text = np.searchsorted(texts.bounds, starts, "right") - 1
    _, first = _counts(text, span_hashes(byte_values(texts.data), starts, ends))
    return np.bincount(text[~first], minlength=len(texts.bounds) - 1)


def repeated_words(words: Words, hashes: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """Words of each text that lie in a window of ``size`` words found twice or more in it."""
    n = np.diff(words.first)
    text = np.repeat(np.arange(len(n)), n)
    at = np.flatnonzero(np.arange(len(text)) + size <= words.first[1:][text])
    count, _ = _counts(text[at], span_hashes(hashes, at, at + size))
    edges = np.zeros(len(text) + 1, np.int64)
    edges[at[count > 1]] += 1
    edges[at[count > 1] + size] -= 1
    return _sums(np.cumsum(edges[:-1]) > 0, words.first)


def measure(texts: Texts, words: Words, hashes: np.ndarray) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for each text."""
    kind = _CLASS[texts.data]
    symbol = np.isin(texts.data, np.frombuffer(SYMBOLS, np.uint8))
    return [
        np.diff(words.first),
        _sums((kind != CLASSES) & (kind != BLANK), texts.bounds),
        _sums(symbol, texts.bounds),
        duplicate_lines(texts, words),
        repeated_words(words, hashes),
    ]


def character_classes(texts: Texts) -> np.ndarray:
    """Characters of each class, one row per text."""
    n = len(texts.bounds) - 1
    text = np.repeat(np.arange(n) * (CLASSES + 1), np.diff(texts.bounds))
    return np.bincount(text + _CLASS[texts.data], minlength=n * (CLASSES + 1)).reshape(n, -1)[:, :CLASSES]


def distance(found: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of histograms (rows) from a reference; 0 for empty ones."""
    p = found / np.maximum(found.sum(1, keepdims=True), 1)
    q = np.broadcast_to(reference / max(reference.sum(), 1), p.shape)
    both = (p + q) / 2
    part = lambda x: np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(x > 0, both, 1)), 0).sum(1)
    return np.where(found.sum(1) > 0, np.sqrt(np.clip((part(p) + part(q)) / 2, 0, 1)), 0.0)


@dataclass
class Reference:
    """How often a language has each class of characters, and its common words (sorted hashes; all others last)."""

    chars: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    def histograms(self, text: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
        """Common words, and all others, in each of ``n`` texts."""
        size = len(self.words)
        at = np.minimum(np.searchsorted(self.words, hashes), max(size - 1, 0))
        own = np.where(self.words[at] == hashes, at, size) if size else np.zeros(len(hashes), np.int64)
        return np.bincount(text * (size + 1) + own, minlength=n * (size + 1)).reshape(n, -1)


def learn(docs: DataFrame) -> dict[str, Reference]:
    """References of all languages of ``docs`` (``text``, ``lang``) that are large enough, from all their texts.

    At most 1 / ``LEAST_SHARE`` languages have one, each with at most 1 / ``COMMON`` words.
    Texts of fewer than ``LEAST_WORDS`` words are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column(0).unique():
                rows = batch.filter(pa.compute.equal(batch.column(0), lang))
                chars, held = np.zeros(CLASSES, np.int64), []
                for texts in blocks(rows.column(1)):
                    words = find_words(texts)
                    n = np.diff(words.first)
                    own = character_classes(texts)[n >= LEAST_WORDS]
                    chars += (own * TEXT_WEIGHT // own.sum(1, keepdims=True)).sum(0)
                    weight = np.repeat(np.where(n >= LEAST_WORDS, TEXT_WEIGHT // np.maximum(n, 1), 0), n)
                    word, which = np.unique(words.hashes(texts.data), return_inverse=True)
                    held.append((word, np.bincount(which, weight, len(word))))
                word, which = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
                n = np.bincount(which, np.concatenate([c for _, c in held]), len(word)).astype(np.int64)
                item = np.concatenate([np.arange(CLASSES), word.view(np.int64)])
                kind = np.arange(len(item)) < CLASSES
                yield pa.record_batch(
                    [pa.array([lang.as_py()] * len(item), pa.string()), pa.array(kind), pa.array(item), pa.array(np.concatenate([chars, n]))],
                    names=["lang", "is_char", "item", "n"],
                )

    texts = docs.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).dropna()
    counts = texts.mapInArrow(count, "lang string, is_char boolean, item bigint, n bigint")
    counts = stored(counts.groupBy("lang", "is_char", "item").agg(F.sum("n").alias("n")), "language-counts")
    sizes = counts.where("not is_char").groupBy("lang").agg(F.sum("n").alias("size"))
    # Weights are rounded down, so a text adds up to a little less than its weight.
    least = max(LEAST_TEXTS * TEXT_WEIGHT * 0.9, LEAST_SHARE * (sizes.agg(F.sum("size")).first()[0] or 0))
    known = counts.join(sizes.where(F.col("size") >= least), "lang").where(F.col("is_char") | (F.col("n") >= COMMON * F.col("size")))
    found: dict[str, Reference] = {}
    for lang, rows in known.toPandas().groupby("lang"):
        chars, words = rows[rows.is_char], rows[~rows.is_char]
        order = np.argsort(words["item"].to_numpy().view(np.uint64))
        n = words["n"].to_numpy()[order]
        histogram = np.zeros(CLASSES)
        histogram[chars["item"]] = chars["n"]
        found[lang] = Reference(histogram, words["item"].to_numpy().view(np.uint64)[order], np.append(n, rows["size"].iloc[0] - n.sum()))
    return found


def judge(docs: DataFrame, references: dict[str, Reference]) -> DataFrame:
    """``docs`` with the columns of ``MEASURES`` and ``VERDICT`` in place of such columns.

    ``base_failed`` marks texts of fewer than ``LEAST_WORDS`` words, or with more
    than ``MOST_REPEATED`` percent of them in repeated windows. ``kept`` are the others
    whose characters and words are near enough to their language's. Texts without
    a language, or whose language has no reference, are judged by their
    characters alone, against the nearest reference. A distance that doesn't count,
    as the text is too short or nothing is there to compare with, is null.

    A null or empty text has no words. All other columns and all rows stay as they are.
    """
    added = MEASURES | VERDICT
    docs = docs.drop(*added)
    at, lang_at = docs.columns.index("text"), docs.columns.index("lang")
    schema = docs.select("*", *[F.lit(None).cast(t).alias(c) for c, t in added.items()]).schema

    def distances(texts: Texts, words: Words, hashes: np.ndarray, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = np.diff(words.first)
        chars, far = character_classes(texts), np.full((2, len(n)), np.nan)
        for lang in set(langs):
            own = np.flatnonzero((langs == lang) & (n >= min(JUDGED_CHARS, JUDGED_WORDS)))
            reference = references.get(lang)
            if reference is None:
                if references and len(own):
                    far[0, own] = np.min([distance(chars[own], r.chars) for r in references.values()], axis=0)
                continue
            far[0, own] = distance(chars[own], reference.chars)
            place = np.full(len(n), -1)
            place[own] = np.arange(len(own))
            text = np.repeat(place, n)
            far[1, own] = distance(reference.histograms(text[text >= 0], hashes[text >= 0], len(own)), reference.counts)
        far[0, n < JUDGED_CHARS] = far[1, n < JUDGED_WORDS] = np.nan
        return far[0], far[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in blocks(batch.column(at)):
                words = find_words(texts)
                hashes = words.hashes(texts.data)
                measures = measure(texts, words, hashes)
                langs = np.array(batch.column(lang_at)[texts.rows].cast(pa.string()).to_pylist(), object)
                chars, common = distances(texts, words, hashes, langs)
                failed = (measures[0] < LEAST_WORDS) | (100 * measures[4] > MOST_REPEATED * measures[0])
                kept = ~failed & ~(chars > FAR_CHARS) & ~(common > FAR_WORDS)
                columns = [*measures, failed, pa.array(chars, from_pandas=True), pa.array(common, from_pandas=True), kept]
                yield pa.record_batch([*batch.slice(texts.rows.start, len(langs)).columns, *map(pa.array, columns)], names=schema.names)

    return docs.mapInArrow(run, schema)
