"""How likely each text is: a smoothed unigram model of words, and an attention model.

Both learn from the training documents. Counts of words, tokens and tokens' neighbours
cover all of them; the attention weights are fitted on windows from documents of any
length, whose number grows with the corpus.

Words that make up more than one in ``FREQUENT`` training tokens, at most that
many words, go to every task with their counts. The other words of each text are
dealt out by hash, where no word can have a large share.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerkit.llm import packing
from layerkit.llm.attention import BATCH, CLASSES, COMMON, STEPS, WINDOW, Attention, centroids, contexts
from layerkit.llm.repeats import BLOCK, PACKED, pack_rows, unpack
from layerkit.llm.store import stored
from layerkit.llm.text import blocks, find_words

FREQUENT = 1 << 20
BUCKET_BYTES = 32_000_000
#: One window to fit on for so many training tokens, and at least so many windows if there are.
TOKENS_PER_WINDOW = 2048
LEAST_WINDOWS = 25_000
ROWS_AT_ONCE = 1_000_000
SMOOTHING = 0.1


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """A tenth of all documents, by id, that nothing is learned from."""
    c = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(c.cast("string").cast("binary")) % 10 == 0


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (a hash) and ``n`` over all texts, with A-Z in lower case."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in blocks(batch.column(0), BLOCK):
                texts = texts.lower()
                word, n = np.unique(find_words(texts).hashes(texts.data), return_counts=True)
                yield pa.record_batch([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def base_parts(docs: DataFrame, words: np.ndarray, counts: np.ndarray, buckets: int) -> DataFrame:
    """Per document, in parts to be added up: ``n_tokens``, ``n_known`` and ``logs``, the sum
    of log10(count + ``SMOOTHING``), without the end of the text.

    ``words`` are the frequent words in order, with their ``counts``.
    """
    logs = np.log10(counts + SMOOTHING)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, learned = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 2))
            for texts in blocks(batch.column(1), BLOCK):
                texts = texts.lower()
                found = find_words(texts)
                n = np.diff(found.first)
                text = np.repeat(np.arange(len(n)), n)
                own, which = np.unique(found.hashes(texts.data), return_inverse=True)
                at = np.minimum(np.searchsorted(words, own), max(len(words) - 1, 0))
                often = words[at] == own if len(words) else np.zeros(len(own), bool)
                log = np.where(often, logs[at], 0.0) if len(words) else np.zeros(len(own))
                known = np.bincount(text, often[which], len(n)).astype(np.int64)
                rare = ~often[which]
                doc = ids[texts.rows][text[rare]]
                rows = pack_rows((own[which[rare]], doc, learned[texts.rows][text[rare]].astype(np.int32)), buckets)
                some = pa.table(
                    {
                        "doc_id": batch.column(0)[texts.rows],
                        "n_tokens": n,
                        "n_known": known,
                        "logs": np.bincount(text, log[which], len(n)),
                    }
                )
                for part in (rows, some.to_batches()[0]):
                    names = part.schema.names
                    yield pa.record_batch([part.column(x.name) if x.name in names else pa.nulls(part.num_rows, x.type) for x in kinds], schema=kinds)

    kinds = pa.schema(
        [("bucket", pa.int32()), ("hashes", pa.binary()), ("docs", pa.binary()), ("places", pa.binary())]
        + [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("logs", pa.float64())]
    )

    def gather(table: pa.Table) -> pa.Table:
        word, doc, learned = unpack(table)
        _, which = np.unique(word, return_inverse=True)
        count = np.bincount(which, learned)[which] if len(word) else np.zeros(0)
        docs, own = np.unique(doc, return_inverse=True)
        return pa.table(
            {
                "doc_id": docs,
                "n_tokens": np.zeros(len(docs), np.int64),
                "n_known": np.bincount(own, count > 0, len(docs)).astype(np.int64),
                "logs": np.bincount(own, np.log10(count + SMOOTHING), len(docs)),
            }
        )

    sums = "doc_id bigint, n_tokens bigint, n_known bigint, logs double"
    parts = stored(docs.mapInArrow(spread, f"{PACKED}, {sums}"), "words")
    rare = parts.where(F.col("bucket").isNotNull()).select("bucket", "hashes", "docs", "places").groupBy("bucket").applyInArrow(gather, sums)
    return parts.where(F.col("bucket").isNull()).select("doc_id", "n_tokens", "n_known", "logs").unionByName(rare)


def token_counts(encoded: DataFrame) -> np.ndarray:
    """How often each token id occurs, over all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for ids in batch.column(0).to_pylist():
                n = np.bincount(np.frombuffer(ids, "<u4"), minlength=len(total))
                n[: len(total)] += total
                total = n
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], names=["token", "n"])

    # At most one row per entry of the vocabulary.
    rows = encoded.select("ids").mapInArrow(run, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r.token for r in rows), default=0) + 1, np.int64)
    for r in rows:
        counts[r.token] = r.n
    return counts


def neighbour_counts(encoded: DataFrame, slots: np.ndarray) -> DataFrame:
    """``token``, ``slot`` and ``n``: how often each token has each neighbour, over all documents.

    ``slots`` has the slot of each token as a neighbour; those after a token count from ``COMMON`` + 1 on.
    """
    width = 2 * (COMMON + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, one = np.zeros(len(slots) * width, np.int32), np.int32(1)  # of another type, adding would be far slower
        for batch in batches:
            # Every text ends with the end id, so that is what comes before each first token.
            ids = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4").astype(np.int64)
            slot = slots[ids]
            np.add.at(total, ids * width + np.roll(slot, 1), one)
            np.add.at(total, ids * width + COMMON + 1 + np.roll(slot, -1), one)
        held = np.flatnonzero(total)
        for a in range(0, len(held), ROWS_AT_ONCE):
            token, slot = np.divmod(held[a : a + ROWS_AT_ONCE], width)
            n = total[held[a : a + ROWS_AT_ONCE]].astype(np.int64)
            yield pa.record_batch([pa.array(token), pa.array(slot), pa.array(n)], names=["token", "slot", "n"])

    cells = encoded.select("ids").mapInArrow(run, "token bigint, slot bigint, n bigint")
    return cells.groupBy("token", "slot").agg(F.sum("n").alias("n"))


def token_classes(encoded: DataFrame, counts: np.ndarray) -> np.ndarray:
    """Each token's class, by the frequent tokens that come before and after it in all documents.

    Tokens that no document holds share the last class.
    """
    own = np.full(len(counts), CLASSES - 1)
    ranked = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    if len(ranked) < 2:
        return own
    slots = np.full(len(counts), COMMON)
    slots[ranked[:COMMON]] = np.arange(min(COMMON, len(ranked)))
    cells = stored(neighbour_counts(encoded, slots), "neighbours")
    top = ranked[: 16 * CLASSES]
    place = np.zeros(len(counts), np.int64)
    place[top] = np.arange(len(top))
    token, slot, n = (c.to_numpy() for c in cells.where(F.col("token").isin(top.tolist())).toArrow().columns)
    centres = centroids(contexts(place[token], slot, n), min(CLASSES - 1, len(ranked)))

    def assign(table: pa.Table) -> pa.Table:
        token, slot, n = (table.column(c).to_numpy() for c in ("token", "slot", "n"))
        token, at = np.unique(token, return_inverse=True)
        return pa.table({"token": token, "own": (contexts(at, slot, n) @ centres.T).argmax(1)})

    # At most one row per entry of the vocabulary.
    found = cells.groupBy((F.col("token") % 64).alias("part")).applyInArrow(assign, "token bigint, own bigint").toArrow()
    own[found.column("token").to_numpy()] = found.column("own").to_numpy()
    return own


def sample_windows(encoded: DataFrame, share: float, start: int) -> DataFrame:
    """``key``, a hash to order by, and ``ids`` of a share of all windows of all documents.

    A window has ``WINDOW`` ids and the one before them; ``start`` fills up what lies outside of the text.
    """
    limit = np.uint64(min(share, 1.0) * 2**63)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            size = np.array([len(x) // 4 for x in texts])
            count = -(-size // WINDOW)
            text = np.repeat(np.arange(len(size)), count)
            place = WINDOW * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
            key = batch.column(0).to_numpy().view(np.uint64)[text] * np.uint64(0x9E3779B97F4A7C15) + place.astype(np.uint64)
            for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
                key = (key ^ key >> np.uint64(shift)) * np.uint64(factor)
            key = (key ^ key >> np.uint64(31)) >> np.uint64(1)
            taken = np.flatnonzero(key <= limit)
            at = place[taken, None] + np.arange(-1, WINDOW)
            there = (at >= 0) & (at < size[text[taken], None])
            ids = np.frombuffer(b"".join(texts), "<u4")
            at += (np.cumsum(size) - size)[text[taken], None]
            held = np.where(there, ids[np.clip(at, 0, len(ids) - 1)], start).astype("<u4")
            yield pa.record_batch([pa.array(key[taken].view(np.int64)), pa.array([x.tobytes() for x in held], pa.binary())], names=["key", "ids"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "key bigint, ids binary")


def fit(learned: DataFrame, vocabulary: int) -> Attention:
    """The attention model of all documents of ``learned``."""
    seen = token_counts(learned)
    seen = np.pad(seen, (0, vocabulary - len(seen)))
    total = max(int(seen.sum()), 1)
    share = max(LEAST_WINDOWS, total / TOKENS_PER_WINDOW) * WINDOW / total
    sample = stored(sample_windows(learned, share, len(seen)), "windows")
    n = sample.count()
    steps = max(STEPS, n // BATCH) if n else 0
    unpacked = lambda rows: np.frombuffer(b"".join(r.ids for r in rows), "<u4").reshape(-1, WINDOW + 1).astype(np.int64)

    def batches() -> Iterator[np.ndarray]:
        ordered = sample.orderBy("key", "ids").select("ids")
        if n < STEPS * BATCH:
            held, draw = unpacked(ordered.collect()), np.random.default_rng(1)
            for _ in range(steps):
                yield held[draw.integers(0, n, BATCH)]
            return
        rows = ordered.toLocalIterator()  # holds one partition at a time
        for _ in range(steps):
            yield unpacked(islice(rows, BATCH))

    return Attention(seen, token_classes(learned, seen), batches() if n else (), steps)


def score(docs: DataFrame, tokenizer: str, vocabulary: int, end_id: int) -> DataFrame:
    """``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``base_score`` is the log10 probability of the text's words and its end under
    smoothed counts, and ``score`` that of its token ids under the attention
    model. Null and empty texts are an end alone. ``doc_id`` must not repeat or be
    null; an empty table gives no rows, and without training documents all
    counts are zero.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), (~held_out()).alias("learned"))
    size, ends = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if("learned")).first()
    counts = stored(word_counts(rows.where("learned")), "word-counts")
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total, distinct = words + ends, distinct + (ends > 0)
    often = counts.where(F.col("n") > total / FREQUENT).toArrow()
    word, n = often.column("word").to_numpy().view(np.uint64), often.column("n").to_numpy()
    order = np.argsort(word)
    parts = base_parts(rows, word[order], n[order], max(16, size // BUCKET_BYTES))
    each = math.log10(total + SMOOTHING * (distinct + 1))
    base = parts.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "logs")])
    base = base.select(
        "doc_id",
        (F.col("n_tokens") + 1).alias("n_tokens"),
        (F.col("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("logs") + math.log10(ends + SMOOTHING) - (F.col("n_tokens") + 1) * each).alias("base_score"),
    )
    encoded = stored(packing.encode(rows, tokenizer, end_id), "encoded").select("doc_id", "ids", held_out().alias("held_out"))
    model = fit(encoded.where(~F.col("held_out")), vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(1).to_pylist()
            bounds = np.cumsum([0, *[len(x) // 4 for x in ids]])
            scores = model.score(np.frombuffer(b"".join(ids), "<u4"), bounds)
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(scores)], names=["doc_id", "held_out", "score"])

    scored = encoded.mapInArrow(run, "doc_id bigint, held_out boolean, score double")
    return scored.join(base, "doc_id").select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
