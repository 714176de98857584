"""SimHash near-duplicates, searched with vantage-point trees.

A fingerprint has a bit for each bit of a 64-bit hash: set if it is set in over
half the hashes of a text's word shingles. Distinct fingerprints are dealt to
shards by a vantage-point tree over a bounded sample. At each branch those
within the radius go inside and the others outside. By the triangle inequality
two linked fingerprints on different sides have the outer one within ``bits`` of
the radius, so such outer ones are also sent inside, and every linked pair meets in a
shard. There the same rule splits on until few are left, and those are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from layerkit.llm.store import stored
from layerkit.llm.text import Texts, blocks, find_words, ragged
from layerkit.operators.graph import link_components

WORDS = 3
BITS = 2
SEED = 42
SHARD = 8192
MOST_SHARDS = 32_768
SAMPLES = 16
LEAF = 512
SHINGLES_AT_ONCE = 50_000


def text_fingerprints(texts: Texts, words: int = WORDS) -> np.ndarray:
    """The 64-bit fingerprint of each text of a block."""
    texts = texts.lower()
    found = find_words(texts)
    size = found.ends - found.starts + 1
    ends = np.cumsum(size)  # of words, each with one space after it
    data = np.append(texts.data, np.uint8(32))[ragged(found.starts, size)]
    data[ends - 1] = 32
    data = data.tobytes()
    n = np.diff(found.first)
    shingles = np.where(n > 0, np.maximum(n - words + 1, 1), 0)
    first = ragged(found.first[:-1], shingles)
    text = np.repeat(np.arange(len(n)), shingles)
    last = np.minimum(first + words, found.first[1:][text]) - 1
    begin, end = (ends - size)[first], ends[last] - 1
    ones = np.zeros((len(n), 64), np.int64)
    for a in range(0, len(first), SHINGLES_AT_ONCE):
        b = slice(a, a + SHINGLES_AT_ONCE)
        hashes = [xxh64_intdigest(data[x:y], SEED) for x, y in zip(begin[b].tolist(), end[b].tolist())]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        own = text[b]
        starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        ones[own[starts]] += np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > shingles[:, None], axis=1).view(">u8").reshape(-1).astype(np.uint64)


def fingerprints(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint's 64 bits as a long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in blocks(batch.column(1)):
                prints = text_fingerprints(texts, words).view(np.int64)
                yield pa.record_batch([batch.column(0)[texts.rows], pa.array(prints)], names=["doc_id", "print"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id bigint, print bigint")


def _split(points: np.ndarray, bits: int) -> tuple[np.uint64, int, np.ndarray, np.ndarray] | None:
    """Vantage point, radius, and the members inside and outside, if that parts them."""
    best = None
    for vantage in points[:: max(1, len(points) // 4)][:4]:
        far = np.bitwise_count(points ^ vantage).astype(np.int64)
        count = np.bincount(far, minlength=65 + bits).cumsum()
        # The larger side's members, with copies, for each radius.
        radius = int(np.argmin(np.maximum(count[bits : 65 + bits], count[-1] - count[:65])))
        most = max(count[min(radius + bits, 64)], count[-1] - count[radius])
        if best is None or most < best[0]:
            best = most, vantage, radius, far
    most, vantage, radius, far = best
    return None if most > 0.9 * len(points) else (vantage, radius, far <= radius + bits, far > radius)


def tree(sample: np.ndarray, shards: int, bits: int) -> list[tuple[int, int, int, int]]:
    """Branches (vantage point, radius, inner branch, outer branch); -1 - k is shard k."""
    branches: list[tuple[int, int, int, int]] = []
    leaves = 0

    def grow(points: np.ndarray, want: int) -> int:
        nonlocal leaves
        parted = _split(points, bits) if want > 1 and len(points) > 3 else None
        if parted is None:
            leaves += 1
            return -leaves
        at = len(branches)
        branches.append((0, 0, 0, 0))
        vantage, radius, inside, outside = parted
        branches[at] = (int(vantage), radius, grow(points[inside], want // 2), grow(points[outside], want - want // 2))
        return at

    grow(sample, shards)
    return branches


def _deal(points: np.ndarray, branches: list[tuple[int, int, int, int]], bits: int) -> Iterator[tuple[int, np.ndarray]]:
    todo = [(0 if branches else -1, points)]
    while todo:
        at, held = todo.pop()
        if not len(held):
            continue
        if at < 0:
            yield -1 - at, held
            continue
        vantage, radius, inner, outer = branches[at]
        far = np.bitwise_count(held ^ np.uint64(vantage))
        todo += [(inner, held[far <= radius + bits]), (outer, held[far > radius])]


def near_pairs(points: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of distinct fingerprints at most ``bits`` apart, each at least once."""
    todo = [points]
    while todo:
        held = todo.pop()
        parted = _split(held, bits) if len(held) > LEAF else None
        if parted:
            todo += [held[parted[2]], held[parted[3]]]
            continue
        for a in range(0, len(held), LEAF):
            for b in range(a, len(held), LEAF):
                x, y = np.nonzero(np.bitwise_count(held[a : a + LEAF, None] ^ held[None, b : b + LEAF]) <= bits)
                if a == b:
                    x, y = x[x < y], y[x < y]
                if len(x):
                    yield held[a + x], held[b + y]


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least member of each group after joining the groups of ``a`` and ``b`` pair by pair."""
    while True:
        x, y = labels[a], labels[b]
        if (x == y).all():
            return labels
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels != labels[labels]).any():
            labels = labels[labels]


def print_links(prints: DataFrame, bits: int = BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most ``bits`` apart.

    Each shard returns a spanning star of every group it finds, not all pairs.
    """
    n = prints.count()
    shards = min(MOST_SHARDS, -(-n // SHARD))
    # Drawn by hash, so a task that runs again draws the same.
    draw = F.pmod(F.xxhash64("print"), F.lit(1 << 40)) / float(1 << 40)
    sample = prints.where(draw < SAMPLES * shards / n).collect() if shards > 1 else []
    branches = tree(np.sort(np.array([r[0] for r in sample], np.int64).view(np.uint64)), shards, bits)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, held in _deal(batch.column(0).to_numpy().view(np.uint64), branches, bits):
                yield pa.record_batch([pa.array(np.full(len(held), shard, np.int32)), pa.array(held.view(np.int64))], names=["shard", "print"])

    def search(table: pa.Table) -> pa.Table:
        points = np.sort(table.column("print").to_numpy().view(np.uint64))
        labels = np.arange(len(points))
        for a, b in near_pairs(points, bits):
            labels = merge_labels(labels, np.searchsorted(points, a), np.searchsorted(points, b))
        own = np.flatnonzero(labels != np.arange(len(points)))
        return pa.table({"a": points[own].view(np.int64), "b": points[labels[own]].view(np.int64)})

    dealt = prints.mapInArrow(deal, "shard int, print bigint")
    return dealt.groupBy("shard").applyInArrow(search, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = WORDS, bits: int = BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Rows link when their fingerprints differ in at most ``bits`` bits;
    ``component_id`` is the least ``doc_id`` reachable over links. A text with
    fewer than ``words`` words is one shingle. Null, empty and blank texts have
    fingerprint zero and link like any other. Only ``doc_id`` and ``text`` are
    read; an empty table gives no rows.
    """
    rows = stored(fingerprints(docs, words), "fingerprints")
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("least"))
    labels = link_components(print_links(prints.select("print"), bits))
    groups = prints.join(labels, F.col("print") == F.col("id"), "left").select(
        "print", "least", F.coalesce("label", "print").alias("label")
    )
    least = groups.groupBy("label").agg(F.min("least").alias("component_id"))
    found = groups.join(least, "label").select("print", "component_id")
    return rows.join(found, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
