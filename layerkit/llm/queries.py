"""Report queries over the document tables, each one operator with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.llm import decontaminate, language, lines, merkle, packing, quality, scoring, search, sharding, simhash, substrings, suffixes, tokens, vectors
from layerkit.llm.store import documents
from layerkit.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
VOCABULARY = 49_408


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's token ids lie in training sequences of 4,096."""
    return packing.pack(documents(spark, tables_dir), tokens.tokenizer_path(TOKENIZER))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of them."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang", language.held_out().alias("held_out"))
    model = language.train(docs.where(~F.col("held_out")))
    return language.predict(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near copies."""
    return simhash.near_duplicates(documents(spark, tables_dir))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark text, with the text and where it was found."""
    return decontaminate.contaminated(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def byte_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes."""
    found = sharding.shard(documents(spark, tables_dir))
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without lines that spread over many sources."""
    return lines.remove_boilerplate(documents(spark, tables_dir)).select("doc_id", "n_lines", "n_removed", "text")


def repeated_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats twenty words that occur earlier, and a digest of the rest."""
    return substrings.remove_repeats(documents(spark, tables_dir), with_text=False).drop("text")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats 200 bytes found anywhere else, and a digest of the rest."""
    return suffixes.remove_repeats(documents(spark, tables_dir), with_bytes=False)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's links and group of near copies under its label."""
    return vectors.near_duplicates(read_table(spark, tables_dir, "embeddings"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under word counts and under the attention model."""
    path = tokens.tokenizer_path(TOKENIZER)
    return scoring.score(documents(spark, tables_dir), path, VOCABULARY, packing.END_ID)


def tampering_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle proof for each document, checked against texts a third of which are put in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    return merkle.audit(documents(spark, tables_dir), F.when(chosen, F.translate("text", upper, upper.lower())).otherwise(F.col("text")))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition in each document, and whether it reads like running text of its language."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang")
    return quality.judge(docs, quality.learn(docs)).drop("text", "lang")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents nearest to each benchmark text by their common terms."""
    return search.search(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
