"""Defaults of the packaged jobs: table names, the run date and the checks.

Operators never read these; only the jobs and report queries in
``layerkit.plans`` and ``layerkit.streaming`` do, and every one of them
takes its own parameters to override them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from layerkit.schemas import RAW_SCHEMA
from layerkit.sources.tables import read_table

# Table names inside a folder of tables.
LANDING = "brewery_landing"
RESPONSES = "api_responses"
RUNS = "fetch_runs"
CHECKS = "quality_checks"

# Run date the packaged queries use when the caller gives none. The clean
# layer keeps records loaded on or after it.
PRESET_RUN_DATE = _dt.date(2025, 12, 15)

# The clean layer's quality report: repeated ids and NULLs in five columns.
QUALITY_KEYS = ("id",)
QUALITY_NOT_NULL = ("id", "name", "country", "state", "brewery_type")
CHECKED_LAYER = "silver"


def landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed raw records, read with the raw layer's declared schema."""
    path = f"{tables_dir.rstrip('/')}/{LANDING}.parquet"
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RESPONSES)


def runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RUNS)


def checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CHECKS)
