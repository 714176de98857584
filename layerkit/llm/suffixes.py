"""Repeated byte strings from a suffix order by difference cover.

Only repeats of ``LENGTH`` bytes matter, so suffixes are sorted to that depth.

1. Sampled suffixes start where the position modulo ``PERIOD`` lies in a
   difference cover: for any two positions some offset below the period leads both
   onto it. They are sorted by a triple of letters of ``LETTER`` bytes, which gives
   equal triples one name.
2. Suffixes whose name is theirs alone are told apart. The others are named again,
   twice as deep to either side and at full depth. Equal neighbours at full depth repeat,
   which settles the inside of every long repeat.
3. Where a deeper name has bytes near one of its places that aren't settled, the remaining
   suffixes around all its places are merged in: sorted by their first
   ``LENGTH`` bytes and compared with their neighbours.

Sorting goes by 64-bit hashes of letters: equal strings become neighbours in any fixed
order of letters. Each bucket of hashes is sorted in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerkit.llm.repeats import Found, bucket_count, compressed, covered, in_order, numbers, repeats, shared, unpacked
from layerkit.llm.store import bucketed, stored
from layerkit.llm.text import Texts, blocks, byte_values, span_hashes

LENGTH = 200
PERIOD = 133
#: Every difference modulo 133 is one of two of these.
COVER = (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)
LETTER = 22
TRIPLE = 3 * LETTER
#: A string of ``LENGTH`` bytes holds this many bytes after the triple it shares, or before it.
HALF = (LENGTH - TRIPLE) // 2
WHOLE, RIGHT, LEFT = range(3)
FREQUENT = 4
BLOCK = 2_000_000


def _sampled(batch: pa.RecordBatch) -> Iterator[Found]:
    ids = batch.column(0).to_numpy(zero_copy_only=False)
    for texts in blocks(batch.column(1), BLOCK):
        n = np.diff(texts.bounds)
        most = np.arange(0, int(n.max(initial=0)) + PERIOD, PERIOD)[:, None] + np.array(COVER)
        most = most.reshape(-1)
        count = np.where(n >= LENGTH, np.searchsorted(most, n - TRIPLE, "right"), 0)
        text = np.repeat(np.arange(len(n)), count)
        places = most[np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)]
        start = texts.bounds[text] + places
        yield span_hashes(byte_values(texts.data), start, start + TRIPLE), ids[texts.rows][text], places


def _spans(texts: Texts, ids: np.ndarray, codes: list[np.ndarray]) -> Found:
    """Hashes of the bytes that each code stands for: a place times 8, and twice what is read from there."""
    text = np.repeat(np.arange(len(codes)), [len(x) for x in codes])
    code = np.concatenate(codes)
    kind = (code >> 1 & 3).astype(np.uint64)
    place = texts.bounds[text] + (code >> 3)
    start = place - np.where(kind == LEFT, HALF, 0)
    size = np.where(kind == WHOLE, LENGTH, HALF + TRIPLE)
    return span_hashes(byte_values(texts.data), start, start + size) ^ kind, ids[text], code


def _deeper(batch: pa.RecordBatch) -> Iterator[Found]:
    for ids, texts, (places,) in unpacked(batch, BLOCK):
        own = []
        for p, n in zip(map(numbers, places), np.diff(texts.bounds)):
            whole, right, left = p[p + LENGTH <= n], p[p + HALF + TRIPLE <= n], p[p >= HALF]
            own.append(np.concatenate([8 * whole + 2 * WHOLE, 8 * right + 2 * RIGHT, 8 * left + 2 * LEFT]))
        yield _spans(texts, ids, own)


def _settled(codes: np.ndarray) -> np.ndarray:
    return codes[(codes >> 1 & 3) == WHOLE] >> 3


def _reach(codes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last start of the long strings that hold what each code stands for."""
    place, left = codes >> 3, (codes >> 1 & 3) == LEFT
    low = place - np.where(left, PERIOD - 1, HALF)
    high = place - np.where(left, HALF + 1, 0)
    return np.maximum(low, 0), np.minimum(high, n - LENGTH)


def _names(batch: pa.RecordBatch) -> Iterator[Found]:
    """Deeper names that occur more than once; an odd code says that bytes near it aren't settled."""
    for ids, texts, (codes,) in unpacked(batch, BLOCK):
        own = []
        for c, n in zip(map(numbers, codes), np.diff(texts.bounds)):
            unsettled = np.concatenate([[0], np.cumsum(~covered(_settled(c), LENGTH, n))])
            c = c[(c >> 1 & 3) != WHOLE]
            low, high = _reach(c, n)
            c, low, high = (x[low <= high] for x in (c, low, high))
            own.append(c + (unsettled[high + LENGTH] > unsettled[low]))
        yield _spans(texts, ids, own)


def _open_names(found: Found) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences in order, and for each occurrence how often
    its name is there and whether any of those has unsettled bytes near it."""
    order, new = in_order(found)
    starts = np.flatnonzero(new)
    size = np.diff(np.append(starts, len(order)))
    unsettled = np.maximum.reduceat(found[2][order] & 1, starts) if len(starts) else size
    return order, np.repeat(size, size), np.repeat(unsettled, size) > 0


def _open_in_bucket(found: Found) -> tuple[np.ndarray, np.ndarray]:
    order, _, unsettled = _open_names(found)
    return order[:0], order[unsettled]


def _open_in_block(found: Found) -> tuple[np.ndarray, np.ndarray]:
    """Names with unsettled bytes are picked, and so are frequent ones, lest they pile up in a bucket."""
    order, size, unsettled = _open_names(found)
    odd = order[(found[2][order] & 1) > 0]
    first = odd[np.unique(found[0][odd], return_index=True)[1]]
    picked = unsettled | (size > FREQUENT)
    return np.concatenate([first, order[~picked]]), order[picked]


def _remaining(batch: pa.RecordBatch) -> Iterator[Found]:
    for ids, texts, (codes,) in unpacked(batch, BLOCK):
        own = []
        for c, n in zip(map(numbers, codes), np.diff(texts.bounds)):
            low, high = _reach(c, n)
            change = np.bincount(low, minlength=n + 1) - np.bincount(high + 1, minlength=n + 1)
            own.append(np.flatnonzero(np.cumsum(change) > 0))
        text = np.repeat(np.arange(len(own)), [len(x) for x in own])
        at = np.concatenate(own)
        start = texts.bounds[text] + at
        yield span_hashes(byte_values(texts.data), start, start + LENGTH), ids[text], at


KEPT = "doc_id bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64()] * 3 + [pa.string(), pa.binary()]
    for batch in batches:
        for ids, texts, (codes, places) in unpacked(batch, BLOCK):
            rows = []
            for doc, a, b, c, p in zip(ids.tolist(), texts.bounds[:-1], texts.bounds[1:], codes, places):
                gone = covered(np.concatenate([_settled(numbers(c)), numbers(p)]), LENGTH, b - a)
                kept = texts.data[a:b][~gone].tobytes()
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                rows.append((doc, int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[x.split()[0] for x in KEPT.split(", ")])


def remove_repeats(docs: DataFrame, with_bytes: bool = True) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and the ``kept`` bytes.

    A byte goes if a string of ``LENGTH`` bytes over it also starts anywhere else, in
    the same document or another; overlaps count. Strings never cross documents and
    are judged on the input. Null texts are empty; texts shorter than
    ``LENGTH`` lose nothing. ``doc_id`` must not repeat or be null; an empty table
    gives no rows. A text may have up to 2**28 bytes.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    buckets = bucket_count(docs)
    named = repeats(docs, _sampled, shared, buckets, exact=False)
    tied = bucketed(compressed(docs).join(named, "doc_id"), "tied", "doc_id")
    texts = tied.drop("places")
    deeper = repeats(tied, _deeper, shared, buckets)
    deeper = stored(deeper.withColumnRenamed("places", "codes"), "deeper")
    names = repeats(texts.join(deeper, "doc_id"), _names, _open_in_block, buckets, _open_in_bucket, exact=False)
    merged = repeats(texts.join(names, "doc_id"), _remaining, shared, buckets)
    found = texts.join(deeper, "doc_id").join(merged, "doc_id", "left").mapInArrow(_keep, KEPT)
    whole = docs.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), F.sha2("text", 256).alias("_sha256"), *["text"] * with_bytes)
    columns = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_removed", "n_spans")]
    columns.append(F.coalesce("kept_sha256", "_sha256").alias("kept_sha256"))
    if with_bytes:
        columns.append(F.coalesce("kept", F.col("text").cast("binary")).alias("kept"))
    else:
        found = found.drop("kept")
    return whole.join(found, "doc_id", "left").select("doc_id", "n_bytes", *columns)
