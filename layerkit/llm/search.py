"""Ranked lexical search with blocked posting lists.

Documents are indexed in segments. In each, the documents that hold a term form a
list. A long list is clustered by the similarity of its documents and cut into
blocks, and each block is stored with a summary: for every term, the greatest value
that any of its documents has. A query's weights over a summary bound the
score of all documents of the block. A block is skipped only if that bound is below
the score that a document needs to be among the best, so no result is lost.

Only terms of the queries are indexed. Queries are answered in groups of
``QUERY_BYTES``, each with an index of its own, so neither vocabulary nor index row
grows with the number of queries. All scores are whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerkit.llm.store import stored
from layerkit.llm.text import Texts, Words, blocks, find_words, ragged
from layerkit.sources.tables import workspace

BEST = 20
QUERY_BYTES = 200_000
#: Documents of a segment, and documents times terms.
SEGMENT, CELLS = 4096, 1 << 24
#: Documents of a block. A list that isn't longer has no summary; it is always read.
BLOCK = 128
#: Summaries hold values in this unit, rounded up.
UNIT = 4000
SKETCH = 16

_BREAK = np.zeros(256, bool)
_BREAK[:128] = [not chr(b).isalnum() for b in range(128)]

FORWARD = "doc_id bigint, n bigint, terms binary, counts binary"
SEGMENTS = "ids array<bigint>, first binary, terms binary, values binary, starts binary, lists binary, summaries binary"


def find_terms(texts: Texts) -> Words:
    """Runs of ASCII letters and digits and of characters beyond ASCII."""
    return find_words(texts, _BREAK)


@dataclass
class Query:
    """One text to search for: its terms (places in the vocabulary), each once, and how often it has them."""

    terms: np.ndarray
    counts: np.ndarray


def read_queries(texts: list[str | None]) -> tuple[np.ndarray, list[Query]]:
    """The vocabulary (sorted hashes) and each text's terms."""
    hashes: list[np.ndarray] = []
    for part in blocks(pa.array(texts, pa.large_string())):
        part = part.lower()
        words = find_terms(part)
        hashes += np.split(words.hashes(part.data), words.first[1:-1])
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
    return vocabulary, [Query(*np.unique(np.searchsorted(vocabulary, h), return_counts=True)) for h in hashes]


def forward(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each document's number of terms ``n``, and which terms of the vocabulary it has how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in blocks(batch.column(1)):
                texts = texts.lower()
                words = find_terms(texts)
                n, hashes = np.diff(words.first), words.hashes(texts.data)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[at] == hashes
                text = np.repeat(np.arange(len(n)), n)[known]
                key, count = np.unique(text * len(vocabulary) + at[known], return_counts=True)
                bounds = np.searchsorted(key, np.arange(1, len(n)) * len(vocabulary))
                packed = [[x.tobytes() for x in np.split(v.astype("<i4"), bounds)] for v in (key % len(vocabulary), count)]
                yield pa.record_batch([batch.column(0)[texts.rows], pa.array(n), *[pa.array(p, pa.binary()) for p in packed]], names=["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, FORWARD)


def document_counts(rows: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4"), minlength=size)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], names=["term", "n"])

    found = np.zeros(size, np.int64)
    for r in rows.select("terms").mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect():
        found[r.term] = r.n
    return found


def _clustered(near: np.ndarray, block: int) -> np.ndarray:
    """An order of documents (rows of ``near``) in which similar ones are neighbours."""
    centres = near[::block]
    return np.argsort((near @ centres.T).argmax(1), kind="stable")


def build(rows: DataFrame, weights: np.ndarray, documents: int, length: int) -> DataFrame:
    """One row per segment: its documents' values by document and by term, and the summaries of all blocks."""
    size = len(weights)
    most = max(64, min(SEGMENT, CELLS // size))
    axes = np.random.default_rng(0).normal(size=(size, SKETCH)) * weights[:, None]

    def segment(batch: pa.RecordBatch) -> pa.RecordBatch:
        n = batch.column(1).to_numpy()
        packed = batch.column(2).to_pylist()
        held = np.array([len(x) // 4 for x in packed])
        text = np.repeat(np.arange(len(n)), held)
        term = np.frombuffer(b"".join(packed), "<i4")
        count = np.frombuffer(b"".join(batch.column(3).to_pylist()), "<i4").astype(np.int64)
        norm = 100 - 25 + 25 * n * documents // length
        value = 1_000_000_000 * count // (1000 * count + 12 * norm[text])
        table = np.zeros((len(n), size), np.uint8)
        table[text, term] = -(-value // UNIT)
        near = (table.astype(np.float32) @ axes.astype(np.float32)).astype(np.float32)
        near /= np.maximum(np.sqrt((near * near).sum(1, keepdims=True)), 1e-9)
        lists = text[np.argsort(term, kind="stable")]
        starts = np.searchsorted(np.sort(term), np.arange(size + 1))
        summaries = []
        for a, b in zip(starts[:-1], starts[1:]):
            if b - a > BLOCK:
                lists[a:b] = lists[a:b][_clustered(near[lists[a:b]], BLOCK)]
                summaries += [table[lists[k : min(k + BLOCK, b)]].max(0).tobytes() for k in range(a, b, BLOCK)]
        packed = [np.r_[0, np.cumsum(held)], term, value, starts, lists]
        columns = [pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())), *[pa.array([x.astype("<i4").tobytes()]) for x in packed]]
        return pa.record_batch([*columns, pa.array([b"".join(summaries)])], names=["ids", "first", "terms", "values", "starts", "lists", "summaries"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, most):
                yield segment(batch.slice(a, most))

    return rows.where(F.octet_length("terms") > 0).mapInArrow(run, SEGMENTS)


class Segment:
    """One row of the index, to be searched."""

    def __init__(self, row: dict, block: int = BLOCK) -> None:
        self.size = block
        self.ids = row["ids"]
        self.first, self.terms, self.values, self.starts, self.lists = (np.frombuffer(row[c], "<i4") for c in ("first", "terms", "values", "starts", "lists"))
        size = len(self.starts) - 1
        self.summaries = np.frombuffer(row["summaries"], np.uint8).reshape(-1, size)
        length = np.diff(self.starts)
        self.long = length > block
        self.block = np.r_[0, np.cumsum(np.where(self.long, -(-length // block), 0))]
        self.top = np.zeros(size, self.values.dtype)
        np.maximum.at(self.top, self.terms, self.values)

    def scores(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of documents; ``weights`` has one for each term of the vocabulary."""
        size = self.first[docs + 1] - self.first[docs]
        at = ragged(self.first[docs], size)
        return np.add.reduceat(weights[self.terms[at]] * self.values[at], np.cumsum(size) - size) if len(docs) else np.zeros(0, np.int64)

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int, best: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``least`` or more, or of these at least the ``best`` highest, and their scores."""
        own = weights[terms]
        reach = own * self.top[terms]
        begin, end = self.starts[terms], self.starts[terms + 1]
        short = ~self.long[terms]
        if (end - begin)[short].sum() < best:
            short[reach.argmax()] = True  # the strongest term's documents tell what the best ones score
        found = np.unique(self.lists[ragged(begin[short], (end - begin)[short])])
        score = self.scores(found, weights)
        if len(score) >= best:
            least = max(least, int(np.partition(score, -best)[-best]))
        # Documents with the weakest terms alone can't reach the score.
        order = np.argsort(reach)
        able = np.zeros(len(terms), bool)
        able[order] = np.cumsum(reach[order]) >= least
        more = []
        for i in np.flatnonzero(able & ~short):
            summary = self.summaries[self.block[terms[i]] : self.block[terms[i] + 1], terms]
            for k in np.flatnonzero(summary.astype(np.int64) @ own * UNIT >= least):
                more.append(self.lists[begin[i] + k * self.size : min(begin[i] + (k + 1) * self.size, end[i])])
        if more:
            more = np.setdiff1d(np.concatenate(more), found)
            found, score = np.r_[found, more], np.r_[score, self.scores(more, weights)]
        kept = score >= least
        return found[kept], score[kept]


def best_matches(index: DataFrame, queries: list[Query], weights: np.ndarray, best: int) -> DataFrame:
    """``query`` (its place), ``doc_id`` and ``score``: every document among the ``best`` of a query, and some others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = [np.zeros(0, np.int64)] * len(queries)
        own = np.zeros(len(weights), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                segment, found = Segment(row, BLOCK), []
                for q, query in enumerate(queries):
                    if not len(query.terms):
                        continue
                    own[query.terms] = weights[query.terms] * query.counts
                    least = int(tops[q][0]) if len(tops[q]) == best else 1
                    docs, score = segment.search(query.terms, own, least, best)
                    own[query.terms] = 0
                    if len(docs):
                        tops[q] = np.sort(np.r_[tops[q], score])[-best:]
                        found.append((np.full(len(docs), q, np.int32), docs, score))
                if found:
                    q, docs, score = map(np.concatenate, zip(*found))
                    ids = pa.array(segment.ids, pa.int64()).take(pa.array(docs))
                    yield pa.record_batch([pa.array(q), ids, pa.array(score)], names=["query", "doc_id", "score"])

    return index.mapInArrow(run, "query int, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item's text: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    The score of a document sums, over the item's terms with repeats, a weight that
    falls with the number of documents holding the term, times a value that grows with its
    count in the document and falls with the document's length. Letters A-Z match in
    either case. Only scores above 0 count; equal ones are in the order of ``doc_id``, null last.

    Null and empty texts match nothing. Repeated documents are ranked side by
    side, and repeated items are answered once.
    """
    spark = docs.sparkSession
    items = items.select("item_id", F.col("text").cast("string").alias("text")).where(F.octet_length("text") > 0).distinct()
    groups = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // QUERY_BYTES)
    results = []
    for group in range(groups):
        asked = items.where(F.pmod(F.xxhash64("text"), F.lit(groups)) == group).collect()
        vocabulary, queries = read_queries([r.text for r in asked])
        if not len(vocabulary):
            continue
        rows = stored(forward(docs, vocabulary), "forward")
        documents, length = rows.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        counts = document_counts(rows, len(vocabulary))
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in counts.tolist()])
        folder = workspace(spark, "segments")
        # A row is a few megabytes, so row groups are closed by size and not by count.
        sizes = {"parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1", "parquet.block.size": str(16 << 20)}
        build(rows, weights, documents, max(length, 1)).write.options(compression="zstd", **sizes).parquet(folder)
        found = best_matches(spark.read.schema(SEGMENTS).parquet(folder), queries, weights, best)
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(asked)], f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        results.append(ranked.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    if not results:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias("doc_id"), F.lit(0).cast("bigint").alias("score")).where("false")
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
