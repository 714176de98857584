"""Concatenate and cut: token ids of all documents in sequences of one length.

The first pass encodes every document once and stores its ids with their start
in the running total of the task that wrote them. Sums over those tasks' totals
place each task's ids in one global line, which is cut every ``length`` ids.
The second pass turns each document into its pieces. A document on a cut has a
record on both sides, so every id lies in exactly one piece and only the last
sequence can be short. Nothing is sorted or shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerkit.llm import tokens
from layerkit.llm.store import stored
from layerkit.llm.text import blocks

LENGTH = 4096
END_ID = 2
PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


def encode(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Per document: ``doc_id``, ``ids`` (little-endian, 32 bits each, with the
    end id), ``part`` and ``start`` (ids that its task wrote before it).

    ``docs`` has ``doc_id`` and ``text``. A null or empty text is the end id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, part, total = tokens.shared(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for texts in blocks(batch.column(1), 8_000_000):
                ids, bounds = model.encode(texts)
                ids = np.insert(ids.astype("<u4"), bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                offsets = pa.py_buffer(4 * bounds.astype(np.int64))
                held = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(ids)])
                yield pa.record_batch(
                    [
                        batch.column(0)[texts.rows],
                        held.cast(pa.binary()),
                        pa.array(np.full(len(held), part, np.int32)),
                        pa.array(total + bounds[:-1]),
                    ],
                    names=["doc_id", "ids", "part", "start"],
                )
                total += int(bounds[-1])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id bigint, ids binary, part int, start bigint")


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``length`` ids.

    ``start`` counts the document's ids before the piece and ``offset`` the
    sequence's. ``ids_crc32`` is taken over little-endian 32-bit ids;
    ``with_ids`` adds them as ``ids array<int>``. Repeated rows are packed as
    often as they occur, an empty table gives no rows, and columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    encoded = stored(encode(docs, tokenizer, end_id), "packing")
    size = (F.length("ids") / 4).cast("bigint")
    # One row per task of the first pass.
    parts = encoded.groupBy("part").agg(F.max(F.col("start") + size).alias("n")).collect()
    before = np.zeros(max((r.part for r in parts), default=-1) + 2, np.int64)
    for r in parts:
        before[r.part + 1] = r.n
    before = np.cumsum(before)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            pieces = []
            for doc, ids, part, start in zip(*(c.to_pylist() for c in batch.columns)):
                n, at = len(ids) // 4, 0
                line = int(before[part]) + start
                while at < n:
                    sequence, offset = divmod(line + at, length)
                    to = min(n, at + length - offset)
                    piece = ids[4 * at : 4 * to]
                    rows.append((doc, at, to - at, zlib.crc32(piece), n, sequence, offset))
                    if with_ids:
                        pieces.append(np.frombuffer(piece, "<i4"))
                    at = to
            if rows:
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                if with_ids:
                    columns.append(pa.array(pieces, pa.list_(pa.int32())))
                yield pa.record_batch(columns, names=[x.split()[0] for x in schema.split(", ")])

    schema = PIECES + ", ids array<int>" * with_ids
    return encoded.mapInArrow(cut, schema)
