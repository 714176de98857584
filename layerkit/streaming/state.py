"""Stateful building blocks for streams that land in append-only file sinks.

Spark's file sink only appends, and exactly-once delivery comes from its
commit log plus the query checkpoint. A running aggregate is therefore kept
as checkpointed per-key state (``applyInPandasWithState``) and every change
is appended as a new *version* of the key's totals; readers take the latest
version per key. Late rows simply produce a newer version, so the final
result equals the batch computation over everything that arrived.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType

from layerkit.sources.tables import _path_exists


def running_totals(stream: DataFrame, keys: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """Per-key running sums of ``measures``, emitted as versioned rows.

    Each micro-batch adds its rows to the key's checkpointed totals and emits
    one row ``keys + totals + version`` for every key it touched.
    """
    keys = list(keys)
    names = list(measures)
    rows = stream.select(*keys, *[m.cast("long").alias(n) for n, m in measures.items()])
    key_fields = [stream.schema[k] for k in keys]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.groupby(keys, dropna=False, as_index=False, sort=False)[names].sum()

    # Each task adds up its rows first, so a frequent key doesn't send them all to one call.
    rows = rows.mapInPandas(add_up, rows.schema)
    out_schema = StructType(
        key_fields + [StructField(n, LongType(), False) for n in names] + [StructField("version", LongType(), False)]
    )
    state_schema = StructType([StructField("version", LongType(), False)] + [StructField(n, LongType(), False) for n in names])

    def update(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.exists:
            version, *totals = state.get
        else:
            version, totals = 0, [0] * len(names)
        for pdf in batches:
            sums = pdf[names].sum()
            totals = [t + int(sums[n]) for t, n in zip(totals, names)]
        version += 1
        state.update(tuple([version] + totals))
        record = dict(zip(keys, key))
        record.update(zip(names, totals))
        record["version"] = version
        yield pd.DataFrame([record], columns=keys + names + ["version"])

    return rows.groupBy(*keys).applyInPandasWithState(
        update, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def latest_versions(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """Read a versioned totals sink, keeping each key's latest version."""
    if not _path_exists(spark, path):
        return spark.createDataFrame([], schema)
    log = spark.read.schema(schema).parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("version").desc())
    return log.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "version")


def read_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not _path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def land_stream(df: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Append a stream to a Parquet sink with its own checkpoint; with
    ``available_now`` process everything available and stop."""
    writer = df.writeStream.format("parquet").outputMode("append").option("path", path).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
