"""Benchmark passages in training texts, found with spaced seeds.

A spaced seed is a fixed mask over consecutive words: only the words at its set
positions are hashed, so a changed word at an ignored position doesn't hide a
copy. Hashes of the texts are joined with those of the benchmark. From each hit
both texts are read on to either side, and the words that agree decide whether
the passage is there.

A bitmap of fixed size drops nearly all hashes that the benchmark doesn't hold
before they leave their task, and never one that it does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerkit.llm.text import blocks, find_words

#: Texts too short for a mask are looked for whole, from so many words on; fewer occur by chance.
SHORTEST = 3
#: Word positions that count; the first mask is the shortest.
MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 3, 4, 7, 8), (0, 2, 3, 6, 7, 9), (0, 1, 5, 6, 8, 11))
BITMAP_BITS = 26
#: Words read on from a hit to either side.
CONTEXT = 32
LEAST_WORDS = 12
#: A word that differs costs as much as so many that agree gain.
MISS = 2
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def seeds(words: np.ndarray, left: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Positions where the mask lies in one text, and its hash there. ``left``: words from here to the text's end."""
    at = np.flatnonzero(left > mask[-1])
    h = np.full(len(at), sum(1 << k for k in mask), np.uint64)
    for k in mask:
        h = (h ^ words[at + k]) * _PRIME
        h ^= h >> np.uint64(29)
    return at, h


def _slots(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (h >> np.uint64(64 - BITMAP_BITS)).astype(np.int64), (h & np.uint64((1 << BITMAP_BITS) - 1)).astype(np.int64)


def _held(bitmap: np.ndarray, h: np.ndarray) -> np.ndarray:
    found = np.ones(len(h), bool)
    for slot in _slots(h):
        found &= (bitmap[slot >> 6] >> (slot & 63).astype(np.uint64)) & np.uint64(1) > 0
    return found


def seed_rows(texts: DataFrame, short: list[int], bitmap: np.ndarray | None = None) -> DataFrame:
    """``id``, word position ``at``, ``seed``, and hashes of the words ``before`` (nearest first) and ``after`` it.

    ``texts`` has an id and a text column. ``short`` are the lengths of the short texts to
    look for. With ``bitmap`` only seeds it may hold are returned. Without it, ``texts``
    are those looked for, and short ones have one seed, of all their words.
    """
    masks = [*MASKS, *(tuple(range(n)) for n in short)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch.column(1)):
                part = part.lower()
                found = find_words(part)
                words = found.hashes(part.data)
                text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
                begin, end = found.first[:-1][text], found.first[1:][text]
                signed = words.view(np.int64)
                for mask in masks:
                    at, h = seeds(words, end - np.arange(len(words)), mask)
                    if bitmap is not None:
                        kept = _held(bitmap, h)
                    else:
                        kept = (len(mask) == len(MASKS[0])) | (end[at] - begin[at] == len(mask))
                    at, h = at[kept], h[kept]
                    for a in range(0, len(at), 10_000):
                        p, s = at[a : a + 10_000], h[a : a + 10_000]
                        before = [signed[max(b, i - CONTEXT) : i][::-1] for i, b in zip(p, begin[p])]
                        after = [signed[i : min(e, i + CONTEXT)] for i, e in zip(p, end[p])]
                        yield pa.record_batch(
                            [
                                batch.column(0)[part.rows].take(pa.array(text[p])),
                                pa.array((p - begin[p]).astype(np.int32)),
                                pa.array(s.view(np.int64)),
                                pa.array(before, pa.list_(pa.int64())),
                                pa.array(after, pa.list_(pa.int64())),
                            ],
                            names=["id", "at", "seed", "before", "after"],
                        )

    rows = texts.toDF("id", "text").select(F.col("id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "id bigint, at int, seed bigint, before array<bigint>, after array<bigint>")


def seed_bitmap(rows: DataFrame) -> np.ndarray:
    """Two bits for each seed, in an array of 2**BITMAP_BITS bits however many seeds there are."""
    size = 1 << BITMAP_BITS
    slots = F.array(F.shiftrightunsigned("seed", 64 - BITMAP_BITS), F.col("seed").bitwiseAND(size - 1))
    slots = rows.select(F.explode(slots).alias("slot"))
    bits = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits"))
    bitmap = np.zeros(size // 64, np.uint64)
    for r in bits.toLocalIterator():
        bitmap[r.word] = r.bits & ((1 << 64) - 1)
    return bitmap


def agreeing(a: str, b: str) -> Column:
    """Words that agree from the start of both lists up to where reading on stops paying."""
    start = F.struct(*[F.lit(0).alias(x) for x in ("score", "same", "best", "found")])

    def step(s: Column, same: Column) -> Column:
        same = F.coalesce(same, F.lit(False))
        score = s["score"] + F.when(same, 1).otherwise(-MISS)
        n = s["same"] + same.cast("int")
        better = score > s["best"]
        return F.struct(
            score.alias("score"),
            n.alias("same"),
            F.when(better, score).otherwise(s["best"]).alias("best"),
            F.when(better, n).otherwise(s["found"]).alias("found"),
        )

    return F.aggregate(F.zip_with(a, b, lambda x, y: x == y), start, step, lambda s: s["found"])


def contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_words`` and ``at`` for each benchmark text found in a document.

    ``n_words`` counts the agreeing words around the best hit (up to ``CONTEXT``
    either side) and ``at`` is that hit's word position. A text counts as found
    with ``least_words`` of them, or four fifths of its words if it is shorter. One
    too short for a mask must be there whole, and one of fewer than ``SHORTEST``
    words is never found, like null and empty ones. Letters A-Z match in either
    case. Repeated rows give one row per pair of ids.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string"))
    words = F.size(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))
    sizes = items.groupBy("item_id").agg(F.min(words).alias("size"))
    few = items.select(words.alias("size")).where(F.col("size").between(SHORTEST, len(MASKS[0]) - 1)).distinct()
    short = sorted(r["size"] for r in few.collect())
    rows = seed_rows(items, short)
    known = rows.join(sizes, rows["id"] == sizes["item_id"]).select(
        "item_id", "seed", "size", F.col("before").alias("item_before"), F.col("after").alias("item_after")
    )
    hits = seed_rows(docs.select("doc_id", "text"), short, seed_bitmap(rows)).join(known, "seed")
    hits = hits.select("id", "item_id", "at", "size", (agreeing("before", "item_before") + agreeing("after", "item_after")).alias("n_words"))
    hits = hits.where(F.col("n_words") >= F.least(F.lit(least_words), F.ceil(F.col("size") * 0.8)))
    best = hits.groupBy(F.col("id").alias("doc_id"), "item_id").agg(F.max(F.struct("n_words", -F.col("at"))).alias("best"))
    return best.select("doc_id", "item_id", F.col("best.n_words").cast("bigint").alias("n_words"), (-F.col("best.col2")).cast("bigint").alias("at"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark text."""
    return docs.join(contaminated(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
