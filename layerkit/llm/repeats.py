"""Which occurrences of hashed windows repeat, over all documents.

Hashes travel in packed arrays, one for each block of texts and bucket. A hash
that repeats inside a block is sent on once and the rest are decided there, so a
passage in a third of all texts doesn't pile up in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerkit.llm.text import Texts, blocks, mix

BUCKET_BYTES = 8_000_000
BLOCK = 4_000_000

PACKED = "bucket int, hashes binary, docs binary, places binary"
Found = tuple[np.ndarray, np.ndarray, np.ndarray]
Decide = Callable[[Found], tuple[np.ndarray, np.ndarray]]


def _array(values: np.ndarray, kind: str) -> bytes:
    """Compressed by byte position, as neighbours differ mostly in their low bytes."""
    planes = np.ascontiguousarray(values.astype(kind)).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def _values(packed: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def _pack(found: Found, buckets: int, exact: bool = True, hashed: bool = True) -> list[tuple[int, Found]]:
    """The occurrences of each bucket that has any."""
    bucket = ((found[0] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    if not exact:
        found = found[0] & np.uint64(0xFFFFFFFF), *found[1:]
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    if not hashed:
        found = np.zeros(len(order), np.uint64), *found[1:]
    return [(k, tuple(x[order[a:b]] for x in found)) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]


def _rows(rows: list[tuple[int, Found]]) -> pa.RecordBatch:
    columns = [pa.array([r[0] for r in rows], pa.int32())]
    columns += [pa.array([_array(r[1][k], kind) for r in rows], pa.binary()) for k, kind in enumerate(("<u8", "<i8", "<i4"))]
    return pa.record_batch(columns, names=["bucket", "hashes", "docs", "places"])


def unpack(table: pa.Table) -> Found:
    return tuple(
        np.concatenate([np.zeros(0, kind), *[_values(x, kind) for x in table.column(name).to_pylist()]])
        for name, kind in (("hashes", "<u8"), ("docs", "<i8"), ("places", "<i4"))
    )


def in_order(found: Found) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences sorted by hash, document and place, and which of them start a new hash."""
    order = np.lexsort((found[2], found[1], found[0]))
    hashes = found[0][order]
    return order, np.r_[True, hashes[1:] != hashes[:-1]][: len(order)]


def shared(found: Found) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences to send on, and those that are known to repeat."""
    order, new = in_order(found)
    again = ~new | np.r_[~new[1:], False][: len(new)]
    return order[new], order[again]


def later(found: Found) -> tuple[np.ndarray, np.ndarray]:
    """The first occurrence of each hash, and the later ones."""
    order, new = in_order(found)
    return order[new], order[~new]


def pack_rows(found: Found, buckets: int) -> pa.RecordBatch:
    return _rows(_pack(found, buckets))


def bucket_count(docs: DataFrame) -> int:
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    return max(16, size // BUCKET_BYTES)


def _by_document(docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents and places in order, and where each document starts (one more at the end)."""
    order = np.lexsort((places, docs))
    docs, places = docs[order], places[order]
    return docs, places, np.flatnonzero(np.r_[True, docs[1:] != docs[:-1], True]) if len(docs) else np.zeros(1, np.int64)


def repeats(
    rows: DataFrame,
    find: Callable[[pa.RecordBatch], Iterator[Found]],
    decide: Decide,
    buckets: int,
    settle: Decide | None = None,
    exact: bool = True,
) -> DataFrame:
    """``doc_id`` and ``places`` (for ``numbers``) of all occurrences that ``decide`` picks, a row per document.

    ``find`` gives the occurrences in a batch of ``rows``: hash, document and
    place. ``decide`` gives those that others must still be held against and
    those that are picked, first in each block and then among what all blocks of
    a bucket sent on, where ``settle`` may take its place. Unless ``exact``, only half of
    each hash is sent, and a few that differ are taken for equal.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = 0
        for batch in batches:
            for found in find(batch):
                on, picked = decide(found)
                packed = _pack(tuple(x[on] for x in found), buckets, exact)
                if len(picked):  # decided: a negative bucket, only to be dealt out evenly
                    part += 1
                    packed.append((-1 - (part + int(found[1][0])) % buckets, (found[0][:0], found[1][picked], found[2][picked])))
                yield _rows(packed)

    def gather(table: pa.Table) -> pa.Table:
        found = unpack(table)
        picked = (settle or decide)(found)[1] if table.column("bucket")[0].as_py() >= 0 else slice(None)
        docs, places = found[1][picked], found[2][picked]
        # Packed again, by document this time.
        return pa.Table.from_batches([_rows(_pack((mix(docs.view(np.uint64)), docs, places), buckets, hashed=False))])

    def merge(table: pa.Table) -> pa.Table:
        docs, places, cuts = _by_document(*unpack(table)[1:])
        held = [_array(np.diff(places[a:b], prepend=0), "<i4") for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.table({"doc_id": pa.array(docs[cuts[:-1]] if len(docs) else docs, pa.int64()), "places": pa.array(held, pa.binary())})

    there = rows.mapInArrow(spread, PACKED).groupBy("bucket").applyInArrow(gather, PACKED)
    return there.groupBy("bucket").applyInArrow(merge, "doc_id bigint, places binary")


def numbers(places: bytes | None) -> np.ndarray:
    """Each place once: one that repeats both in its block and elsewhere is picked twice."""
    return np.unique(np.cumsum(_values(places, "<i4"), dtype=np.int64)) if places else np.zeros(0, np.int64)


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a run of ``length`` from one of ``starts``."""
    change = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(np.minimum(starts + length, n), minlength=n + 1)[: n + 1]
    return np.cumsum(change)[:n] > 0


def unpacked(batch: pa.RecordBatch, block: int = BLOCK) -> Iterator[tuple[np.ndarray, Texts, list[list]]]:
    """Ids, texts and further columns of a batch of compressed documents, some megabytes at a time."""
    small = zstandard.ZstdDecompressor()
    ids, bodies, *more = (c.to_pylist() for c in batch.columns)
    a = size = 0
    held: list[bytes] = []
    for i, body in enumerate(bodies, 1):
        held.append(small.decompress(body))
        size += len(held[-1])
        if size >= block or i == len(bodies):
            bounds = np.cumsum([0, *map(len, held)])
            texts = Texts(slice(a, i), np.frombuffer(b"".join(held), np.uint8), bounds)
            yield np.array(ids[a:i], np.int64), texts, [c[a:i] for c in more]
            a, size, held = i, 0, []


def compressed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the compressed text, for joins that move all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for texts in blocks(batch.column(1)):
                data = texts.data.tobytes()
                body = [small.compress(data[a:b]) for a, b in zip(texts.bounds[:-1], texts.bounds[1:])]
                yield pa.record_batch([batch.column(0)[texts.rows], pa.array(body, pa.binary())], names=["doc_id", "body"])

    return docs.mapInArrow(run, "doc_id bigint, body binary")
