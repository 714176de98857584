"""Shards of nearly equal size by sampled splitters.

Documents are ordered by the hash of their text and then by id, so equal texts
are neighbours. A sample, drawn with a chance in proportion to size, gives the
quantiles that cut this order into many ranges of similar size. A range that
still holds too many rows is cut again at quantiles of its own rows. Running totals
over the ranges and inside each one place every document on one line, which is
cut into shards. A cut inside a group of equal texts moves to the group's edge,
unless the group is large beside a shard. Only built-in functions run.
"""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerkit.llm.store import stored

SHARDS = 16
RANGE_ROWS = 20_000
MOST_RANGES = 4096
SAMPLES = 32
#: Equal texts stay in one shard up to this part of a shard's bytes.
TOGETHER = 0.01
LEAST_ID = -(1 << 63)

Key = tuple[int, int]


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32`` and ``body``, a hash of the text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("bigint"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("body"),
    )


def range_of(splitters: list[Key]) -> Column:
    """How many splitters lie before the row, by binary search."""
    if not splitters:
        return F.lit(0)
    bodies, ids = (F.lit(list(x)) for x in zip(*splitters))
    doc_id = F.coalesce("doc_id", F.lit(0))

    def step(low: Column, width: Column) -> Column:
        at = low + width - 1
        before = (F.get(bodies, at) < F.col("body")) | ((F.get(bodies, at) == F.col("body")) & (F.get(ids, at) < doc_id))
        return F.when(F.coalesce(before, F.lit(False)), low + width).otherwise(low)

    widths = [1 << k for k in reversed(range(len(splitters).bit_length()))]
    return F.aggregate(F.lit(widths), F.lit(0), step)


def _sample(rows: DataFrame, chance: Column) -> list:
    """Rows drawn by a hash of their key, so a task that runs again draws the same."""
    draw = F.pmod(F.xxhash64("body", "doc_id", F.lit(1)), F.lit(1 << 40)) / float(1 << 40)
    drawn = rows.where(draw < chance).select("body", F.coalesce("doc_id", F.lit(0)).alias("doc_id"))
    return drawn.collect()


def _quantiles(keys: list[Key], parts: int) -> list[Key]:
    """Keys that cut ``keys`` into ``parts``, at the edge of a group of equal texts unless it fills half a part."""
    keys = sorted(keys)
    held = Counter(body for body, _ in keys)
    found = [keys[len(keys) * i // parts] for i in range(1, parts)] if keys else []
    return [(body, doc_id if 2 * held[body] * parts > len(keys) else LEAST_ID) for body, doc_id in found]


def splitters(rows: DataFrame, n: int, total: int) -> list[Key]:
    """Sorted keys that cut the rows into ranges of similar size, none with far more than ``RANGE_ROWS`` rows."""
    ranges = min(MOST_RANGES, -(-n // RANGE_ROWS))
    if ranges < 2:
        return []
    most = 2 * max(RANGE_ROWS, n // ranges)
    drawn = _sample(rows, F.col("size") * (SAMPLES * ranges / total))
    found = sorted(set(_quantiles([(r.body, r.doc_id) for r in drawn], ranges)))
    counts = {r["range"]: r["count"] for r in rows.groupBy(range_of(found).alias("range")).count().collect()}
    over = {k: -(-c // (most // 2)) for k, c in counts.items() if c > most}
    if over:
        inside = rows.where(range_of(found).isin(list(over)))
        drawn = _sample(inside, F.lit(SAMPLES * ranges / n))
        bounds = [None, *found, None]
        for k, parts in over.items():
            low, high = bounds[k], bounds[k + 1]
            own = [(r.body, r.doc_id) for r in drawn]
            own = [x for x in own if (low is None or x > low) and (high is None or x <= high)]
            found = found + _quantiles(own, parts)
    return sorted(set(found))


def shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (gapless from 0 in each shard) of every row.

    Shards differ in bytes by no more than the largest documents on their
    borders and a hundredth. A null text has size 1. Equal texts share a shard, but for groups
    that take over a hundredth of one. Only ``doc_id`` and ``text`` are read. Rows that repeat
    both take slots of their own; an empty table gives no rows.
    """
    rows = stored(measured(docs), "measured")
    n, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    cut = splitters(rows, n, total)
    rows = rows.withColumn("range", range_of(cut))
    # One row per range, of which there are at most a few thousand.
    sums = {r["range"]: (r.bytes, r.rows) for r in rows.groupBy("range").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect()}
    each = [sums.get(k, (0, 0)) for k in range(len(cut) + 1)]
    before = [F.get(F.lit([0, *accumulate(x[:-1])]), F.col("range")).cast("bigint") for x in zip(*each)]
    order = Window.partitionBy("range").orderBy("body", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    same = Window.partitionBy("range", "body").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.select(
        "doc_id",
        "size",
        "text_crc32",
        (before[0] + F.sum("size").over(order) - F.col("size")).alias("start"),
        (F.sum("size").over(same) - F.col("size")).alias("into"),
        (before[1] + F.count(F.lit(1)).over(order) - 1).alias("row"),
    )
    # ``into`` counts the bytes of equal texts before the row.
    start = F.when(F.col("into") < int(TOGETHER * total / shards), F.col("start") - F.col("into")).otherwise(F.col("start"))
    placed = placed.withColumn("start", start)
    placed = stored(placed.withColumn("shard", F.expr(f"cast(start * {shards} div {max(total, 1)} as int)")), "placed")
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")
    )
