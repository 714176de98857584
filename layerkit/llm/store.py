"""Reading the input tables and keeping intermediate ones on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerkit.sources.tables import read_table, workspace


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written once as Parquet under ``spark.checkpoint.dir`` and read back.

    What was computed survives lost executors and isn't computed again.
    """
    folder = workspace(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def bucketed(df: DataFrame, name: str, key: str) -> DataFrame:
    """As ``stored``, dealt out by ``key``: later joins on it don't move these rows again."""
    spark = df.sparkSession
    folder = workspace(spark, name)
    table = "_".join(folder.rsplit("/", 1)[1].split("-"))
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.option("path", folder).option("compression", "zstd").bucketBy(count, key).saveAsTable(table)
    return spark.table(table)
