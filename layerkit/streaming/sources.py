"""Streaming reads of the captured tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from layerkit.sources.tables import is_folder


def table_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of one table as they appear.

    The table ``<name>.parquet`` may be one file, a folder of part files or a
    folder partitioned by column values. The schema is declared, never inferred.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    # Spark takes a plain path to be a folder; a pattern may also match a file.
    return reader.parquet(path if is_folder(spark, path) else f"{path[:-1]}[t]")
