"""Repeated word windows, found through difference-cover anchors.

Of every ``PERIOD`` word positions only those of a difference cover start an
anchor, a short run of words that is hashed. For any two positions some offset
below the period leads both onto the cover, so two equal windows always hold an
equal anchor at the same place. Anchors that occur once are thus ruled out with less
than a third of all positions hashed. Around the others the whole windows
are compared, and all but the first of equal ones go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerkit.llm.repeats import (
    BLOCK,
    Found,
    bucket_count,
    compressed,
    covered,
    later,
    numbers,
    repeats,
    shared,
    unpacked,
)
from layerkit.llm.text import blocks, find_words, span_hashes

WINDOW = 20
PERIOD = 13
COVER = (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1


def _anchors(batch: pa.RecordBatch) -> Iterator[Found]:
    ids = batch.column(0).to_numpy(zero_copy_only=False)
    for texts in blocks(batch.column(1), BLOCK):
        words = find_words(texts)
        n = np.diff(words.first)
        text = np.repeat(np.arange(len(n)), n)
        at = np.arange(len(text)) - words.first[text]
        on = np.isin(np.arange(PERIOD), COVER)[at % PERIOD] & (at + ANCHOR <= n[text]) & (n[text] >= WINDOW)
        start = np.flatnonzero(on)
        hashes = span_hashes(words.hashes(texts.data), start, start + ANCHOR)
        yield hashes, ids[texts.rows][text[start]], at[start]


def _windows(batch: pa.RecordBatch) -> Iterator[Found]:
    for ids, texts, (places,) in unpacked(batch):
        words = find_words(texts)
        n = np.diff(words.first)
        own = [np.flatnonzero(covered(np.maximum(numbers(p) - (PERIOD - 1), 0), PERIOD, k)[: k - WINDOW + 1]) for p, k in zip(places, n)]
        text = np.repeat(np.arange(len(own)), [len(x) for x in own])
        at = np.concatenate(own) if own else np.zeros(0, np.int64)
        start = words.first[text] + at
        yield span_hashes(words.hashes(texts.data), start, start + WINDOW), ids[text], at


KEPT = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, text string"


def remove_repeats(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``text`` without repeated windows.

    A word goes if a window of ``WINDOW`` words over it also starts earlier, in
    a document with a smaller id or before it in the same one. Windows are
    judged on the input. Words are compared as they are; the words that stay
    are joined by one space. A null, empty or short text loses nothing. ``doc_id``
    must not repeat or be null; an empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    buckets = bucket_count(docs)
    small = compressed(docs)
    anchors = repeats(docs, _anchors, shared, buckets, exact=False)
    again = repeats(small.join(anchors, "doc_id"), _windows, later, buckets)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts, (places,) in unpacked(batch):
                data = texts.data.tobytes()
                rows = []
                for doc, a, b, p in zip(ids.tolist(), texts.bounds[:-1], texts.bounds[1:], places):
                    words = data[a:b].split()
                    n = len(words)
                    if p:
                        gone = covered(numbers(p), WINDOW, n)
                        words = [words[i] for i in np.flatnonzero(~gone)]
                    kept = b" ".join(words)
                    rows.append((doc, n, n - len(words), hashlib.sha256(kept).hexdigest(), kept.decode() if with_text else None))
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["doc_id", "n_words", "n_removed", "kept_sha256", "text"])

    kinds = [pa.int64()] * 3 + [pa.string()] * 2
    return small.join(again, "doc_id", "left").mapInArrow(keep, KEPT)
