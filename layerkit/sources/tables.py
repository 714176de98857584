"""Reading and writing layers: Parquet directories partitioned Hive-style.

A :class:`Layer` names a URI, its declared schema, its partition columns and
any storage options. Reads always pass the declared schema, so an empty or
missing layer reads as no rows, partition values keep their declared type,
and columns come back in declared order. Writes choose their overwrite scope
per write: the whole table, or only the partitions present in the batch.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WHOLE_TABLE = "static"
PARTITIONS_IN_BATCH = "dynamic"
APPEND = "append"


@dataclass(frozen=True)
class Layer:
    """A stored table: where it lives, its schema and how it is partitioned."""

    uri: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    options: dict[str, str] = field(default_factory=dict)

    def at(self, uri: str) -> "Layer":
        return Layer(uri, self.schema, self.partition_by, dict(self.options))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables, e.g. ``<dir>/brewery_landing.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def storage_options(layer: Layer) -> dict[str, str]:
    """The layer's options. A file system with settings of its own isn't shared
    with others of the same address, which Hadoop would otherwise do."""
    scheme, found, _ = layer.uri.partition("://")
    own = {f"fs.{scheme}.impl.disable.cache": "true"} if found and layer.options else {}
    return own | layer.options


def _path_exists(spark: SparkSession, uri: str, options: dict[str, str] | None = None) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    conf = jvm.org.apache.hadoop.conf.Configuration(spark.sparkContext._jsc.hadoopConfiguration())
    for key, value in (options or {}).items():
        conf.set(key, value)
    return path.getFileSystem(conf).exists(path)


def is_folder(spark: SparkSession, uri: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path) and fs.getFileStatus(path).isDirectory()


def read_layer(spark: SparkSession, layer: Layer) -> DataFrame:
    """Read a layer with its declared schema, in declared column order.

    Partition columns are recovered from directory names with their declared
    types. A layer that does not exist yet reads as no rows.
    """
    if not _path_exists(spark, layer.uri, storage_options(layer)):
        return spark.createDataFrame([], layer.schema)
    reader = spark.read.schema(layer.schema).options(**storage_options(layer))
    if layer.partition_by:
        reader = reader.option("basePath", layer.uri)
    df = reader.parquet(layer.uri)
    return df.select(*[f.name for f in layer.schema.fields])


def write_layer(df: DataFrame, layer: Layer, scope: str = WHOLE_TABLE, rebalance: bool = True) -> None:
    """Write ``df`` to the layer, partitioned by its partition columns.

    ``scope`` is ``"static"`` to replace the whole table, or ``"dynamic"`` to
    replace only the partitions that ``df`` holds and keep all others, or
    ``"append"`` to keep all rows.
    An empty batch writes no rows and raises no error.

    With ``rebalance`` rows of a partitioned layer are first rebalanced on
    the partition columns: each directory is written by few tasks (few
    files), and adaptive execution splits the partitions of hot values and
    merges small ones.
    """
    if scope not in (WHOLE_TABLE, PARTITIONS_IN_BATCH, APPEND):
        raise ValueError(f"unknown overwrite scope {scope!r}")
    if scope == PARTITIONS_IN_BATCH and not layer.partition_by:
        raise ValueError("partition overwrite needs a partitioned layer")
    names = [f.name for f in layer.schema.fields]
    if rebalance and layer.partition_by:
        df = df.hint("rebalance", *layer.partition_by)
    writer = df.select(*names).write.options(**storage_options(layer))
    if scope == APPEND:
        writer = writer.mode("append")
    else:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", scope)
    if layer.partition_by:
        writer = writer.partitionBy(*layer.partition_by)
    writer.parquet(layer.uri)


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for the tables one run writes.

    It lies under the shared folder named by ``spark.checkpoint.dir`` (or the
    context's checkpoint directory), so every executor can reach it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for written layers")
    return f"{base.rstrip('/')}/layerkit/{name}-{uuid.uuid4().hex}"


def s3a_options(
    endpoint: str,
    *,
    path_style: bool = True,
    ssl: bool = True,
    credentials_provider: str | None = None,
) -> dict[str, str]:
    """Hadoop S3A options for an S3-compatible store with a custom endpoint.

    Credentials are not taken here: they come from the cluster's
    configuration or the provider chain named by ``credentials_provider``.
    The options apply to one read or write, so several stores can coexist.
    """
    opts = {
        "fs.s3a.endpoint": endpoint,
        "fs.s3a.path.style.access": "true" if path_style else "false",
        "fs.s3a.connection.ssl.enabled": "true" if ssl else "false",
    }
    if credentials_provider:
        opts["fs.s3a.aws.credentials.provider"] = credentials_provider
    return opts
