"""Boilerplate lines: lines that spread over many sites.

Each distinct line gets a HyperLogLog sketch of the sites that hold it. Sketches
merge, so a line on every page costs one sketch per task before the shuffle.
Lines whose estimate lies near the threshold are counted exactly. Of every line
on enough sites the first occurrence stays and the others go, so text that is
copied everywhere survives once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerkit.llm.store import stored

SITES = 8
LG_REGISTERS = 10
#: Over three standard errors of a sketch with 2**LG_REGISTERS registers.
MARGIN = 0.15
BLANKS = " \t\r\f\v"
#: Tasks among which the occurrences of one line are dealt.
SALTS = 16


def split_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``body`` (hash of the text), ``site``, ``at`` and ``line`` (hashes) of each line that isn't blank."""
    found = docs.select(
        "doc_id", F.xxhash64("text").alias("body"), F.col("source").alias("site"), F.posexplode(F.split("text", "\n")).alias("at", "words")
    )
    found = found.withColumn("words", F.btrim("words", F.lit(BLANKS))).where(F.col("words") != "")
    return found.select("doc_id", "body", "site", "at", F.struct(F.xxhash64("words"), F.hash("words")).alias("line"))


def occurrences(lines: DataFrame, some: DataFrame, how: str = "inner") -> DataFrame:
    """``lines`` joined with ``some``, a row for each of few lines.

    A line may make up a large share of all, so its occurrences are dealt out by
    document, and ``some`` goes to each of those tasks.
    """
    some = some.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = lines.withColumn("salt", F.pmod(F.hash("doc_id", "body"), F.lit(SALTS)))
    return dealt.join(some, ["line", "salt"], how).drop("salt")


def spread_lines(lines: DataFrame, sites: int = SITES) -> DataFrame:
    """``line`` and ``first`` (its first occurrence) of each line on ``sites`` or more sites."""
    spread = lines.groupBy("line").agg(
        F.min(F.struct("doc_id", "body", "at")).alias("first"),
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LG_REGISTERS))).alias("about"),
    )
    spread = stored(spread.where(F.col("about") >= sites * (1 - MARGIN)), "spread-lines")
    near = spread.where(F.col("about") <= sites * (1 + MARGIN)).select("line")
    exact = occurrences(lines, near, "left_semi").groupBy("line", "site").count()
    exact = exact.groupBy("line").agg(F.count("site").alias("exactly"))
    spread = spread.join(exact, "line", "left")
    return spread.where(F.coalesce("exactly", "about") >= sites).select("line", "first")


def without(text: Column, gone: Column) -> Column:
    """The text without the lines at the positions ``gone``."""

    def kept(lines: Column) -> Column:
        rest = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(rest, lambda i: F.get(lines, i)), "\n")

    # The lambda's variable holds the split text, which is then split only once.
    return F.get(F.transform(F.array(F.split(text, "\n")), kept), 0)


def remove_boilerplate(docs: DataFrame, sites: int = SITES) -> DataFrame:
    """``docs`` without repeats of lines that ``sites`` or more distinct sources hold.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``n_lines`` and
    ``n_removed`` are added in place of such columns and all rows and other
    columns stay. Lines are compared without outer blanks; blank lines always
    stay. A null source counts as no site. A null text stays null with no
    lines. Of each line the occurrence with the least ``doc_id`` and position stays;
    repeated rows count as one document.
    """
    docs = docs.drop("n_lines", "n_removed")
    lines = stored(split_lines(docs), "lines")
    spread = spread_lines(lines, sites)
    gone = occurrences(lines, spread).where(F.struct("doc_id", "body", "at") != F.col("first"))
    gone = gone.groupBy("doc_id", "body").agg(F.collect_set("at").alias("gone"))
    # The join's own columns are kept apart from those of ``docs``, whatever their names.
    marked = docs.select(F.struct("*").alias("doc")).join(
        gone, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("doc.text") == F.col("body")), "left"
    )
    text, found = F.col("doc.text"), F.col("gone").isNotNull()
    return marked.select(
        *[F.when(found, without(text, F.col("gone"))).otherwise(text).alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns],
        F.coalesce(F.size(F.split(text, "\n")), F.lit(0)).alias("n_lines"),
        F.when(found, F.size("gone")).otherwise(0).alias("n_removed"),
    )
