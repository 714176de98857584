"""Raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, and its result is
written to shared storage before the next one starts, so a lost executor costs
at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.llm import decontaminate, language, lines, packing, simhash, tokens
from layerkit.llm.store import documents, stored
from layerkit.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: those without any letter.

    Without labelled documents to learn from, all others are still kept.
    """
    model = language.train(docs.where(~language.held_out()))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return language.predict(docs, model).where(F.col("lang_pred") != language.UNKNOWN).select(docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines that spread over many sources out of all texts but one."""
    cleaned = lines.remove_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies."""
    groups = simhash.near_duplicates(docs)
    return docs.join(groups.where(F.col("doc_id") == F.col("component_id")), "doc_id", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a text of the benchmark."""
    return decontaminate.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, cut into sequences of 4,096."""
    return packing.pack(docs, tokens.tokenizer_path(TOKENIZER), with_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_boilerplate_lines),
    ("near copies", keep_one_near_copy),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
