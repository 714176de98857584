"""Near-duplicate texts within blocks, found through their rarest trigrams.

Texts become sets of character trigrams. Two sets that are similar enough must
share one of each other's rarest members, early enough for the rest to suffice, so only texts
of a block that do are compared, by their exact Jaccard similarity. No matching pair of texts is lost. Keys
with the same text count as one, so copies don't multiply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalise(text: str | Column) -> Column:
    """Lower-cased text with runs of whitespace collapsed, padded with spaces."""
    c = F.col(text) if isinstance(text, str) else text
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(F.trim(c)), r"\s+", " "), F.lit(" "))


def trigrams(norm: str) -> Column:
    """Distinct character trigrams of a normalised text column, as 64-bit hashes.

    Hashing keeps set operations on long texts linear: Spark deduplicates and
    intersects arrays of longs with hash sets, but arrays of strings by
    pairwise comparison. The argument must be a plain column, or it would be
    re-evaluated for every position inside the lambda.
    """
    c = F.col(norm)
    return F.array_distinct(
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(c) - 2, F.lit(1))),
            lambda i: F.xxhash64(F.substring(c, i, 3)),
        )
    )


#: Words of 64 bits in the marks of a set.
MARKS = 4


def marks(grams: Column) -> list[Column]:
    """``mark_0`` and so on: a bit per part of all trigrams, set if the set has an odd number of that part.

    Two sets differ in at least as many members as their marks do in bits.
    """
    bit = lambda g: F.call_function("shiftleft", F.lit(1).cast("long"), g.bitwiseAND(F.lit(63)).cast("int"))
    word = lambda g: F.shiftright(g, 6).bitwiseAND(F.lit(MARKS - 1))
    odd = lambda i: F.aggregate(F.filter(grams, lambda g: word(g) == i), F.lit(0).cast("long"), lambda m, g: m.bitwiseXOR(bit(g)))
    return [odd(i).alias(f"mark_{i}") for i in range(MARKS)]


def rare_grams(docs: DataFrame, threshold: float) -> DataFrame:
    """``_place``, ``_doc``, ``size``, ``gram``, ``at`` and marks: each text's rarest trigrams that others of its place have, too.

    Two sets with a Jaccard similarity of ``threshold`` share so many members
    that, in any common order, each one's first ``size * (1 - threshold) + 1``
    hold a shared one. With those first that are rarest in the place, few of its other texts share
    them. ``at`` is the position in that order, from 1.
    """
    grams = docs.select("_place", "_doc", F.size("grams").alias("size"), F.explode("grams").alias("gram"))
    counts = grams.groupBy("_place", "gram").count()
    ordered = grams.join(counts, ["_place", "gram"]).groupBy("_place", "_doc", "size").agg(F.array_sort(F.collect_list(F.struct("count", "gram"))).alias("g"))
    # The small addend keeps rounding from shortening the list.
    first = (F.floor(F.col("size") * (1 - threshold) + 1e-6) + 1).cast("int")
    ordered = ordered.select("*", *marks(F.col("g.gram")))
    names = [f"mark_{i}" for i in range(MARKS)]
    rare = ordered.select("_place", "_doc", "size", *names, F.posexplode(F.slice("g", F.lit(1), first)).alias("at", "g"))
    return rare.where(F.col("g.count") > 1).select("_place", "_doc", "size", *names, F.col("g.gram").alias("gram"), (F.col("at") + 1).alias("at"))


def may_match(threshold: float) -> Column:
    """Whether two sets can be similar enough, by their sizes, their marks and the
    positions ``at_a`` and ``at_b`` of a shared member, if it is their first shared one."""
    both = F.col("size_a") + F.col("size_b")
    differ = sum((F.bit_count(F.col(f"mark_{i}_a").bitwiseXOR(F.col(f"mark_{i}_b"))) for i in range(MARKS)), F.lit(0))
    most = F.least(F.col("size_a") - F.col("at_a"), F.col("size_b") - F.col("at_b")) + 1
    return (most >= both * (threshold / (1 + threshold)) - 1e-6) & (differ <= both * ((1 - threshold) / (1 + threshold)) + 1e-6)


def near_duplicates(items: DataFrame, key: str, block: list[str], text: str, threshold: float = 0.7) -> DataFrame:
    """Pairs ``key_a < key_b`` of one block whose trigram sets have Jaccard
    similarity of at least ``threshold``, with that ``similarity``.

    ``items`` holds one row per (key, text); a key may have several texts. Every
    two different texts that match give a pair of their least keys, and keys
    with the same text are each paired with the least of them, so all keys that
    match are connected. A NULL in a block column equals another NULL.
    """
    # Structs with equal fields are equal even where a field is NULL.
    texts = items.select(F.col(key).alias("_key"), F.struct(*block).alias("_block"), normalise(text).alias("_norm")).distinct().checkpoint()
    # Grouping also stops the normalisation from being inlined into the trigram lambda.
    least = texts.groupBy("_block", "_norm").agg(F.min("_key").alias("_least"))
    docs = least.select("_block", "_least", F.xxhash64("_block").alias("_place"), F.xxhash64("_block", "_norm").alias("_doc"), trigrams("_norm").alias("grams")).checkpoint()
    rare = rare_grams(docs, threshold).checkpoint()
    a, b = (rare.select("_place", "gram", *[F.col(c).alias(f"{c}_{x}") for c in ("_doc", "size", "at", *(f"mark_{i}" for i in range(MARKS)))]) for x in "ab")
    near = a.join(b, ["_place", "gram"]).where(
        (F.col("_doc_a") < F.col("_doc_b"))
        & (F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * threshold - 1e-6)
        & may_match(threshold)
    )
    near = near.select("_doc_a", "_doc_b").distinct()
    for x in "ab":
        near = near.join(docs.select(*[F.col(c).alias(f"{c}_{x}") for c in ("_doc", "_block", "_least", "grams")]), f"_doc_{x}")
    similarity = F.size(F.array_intersect("grams_a", "grams_b")) / F.size(F.array_union("grams_a", "grams_b"))
    near = near.where(F.col("_block_a") == F.col("_block_b"))
    near = near.select(F.col("_block_a").alias("_block"), "_least_a", "_least_b", similarity.alias("similarity")).where(F.col("similarity") >= threshold)
    same = texts.join(least, ["_block", "_norm"])
    pairs = near.unionByName(same.select("_block", F.col("_least").alias("_least_a"), F.col("_key").alias("_least_b"), F.lit(1.0).alias("similarity")))
    pairs = pairs.where(F.col("_least_a") != F.col("_least_b"))
    return pairs.groupBy(
        *[F.col("_block")[c].alias(c) for c in block],
        F.least("_least_a", "_least_b").alias("key_a"),
        F.greatest("_least_a", "_least_b").alias("key_b"),
    ).agg(F.max("similarity").alias("similarity"))
