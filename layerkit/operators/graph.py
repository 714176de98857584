"""Connected components of ids linked in pairs or through shared keys.

Links are turned into stars around each component's least id by two
alternating steps (Kiveris et al., "Connected Components in MapReduce and
Beyond"): every vertex points its larger neighbours at its least one, then its
smaller neighbours and itself. Chains halve in length each round. A vertex
with many links costs one aggregated row per task and a join with one row per
vertex, so no task gathers its neighbours.

Each round is written to the shared scratch folder and read back: that cuts
the lineage, survives lost executors, and keeps size estimates from
multiplying from round to round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerkit.sources.tables import workspace


def _mark(links: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), total).first())


def link_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``id`` and ``label`` (least id of its component) for every linked id.

    ``links`` has two columns of one orderable type; order within a pair,
    repeated pairs and pairs of an id with itself don't matter. Pairs with a
    NULL are ignored, and ids with no link to another id are left out.
    """
    spark = links.sparkSession
    folder = workspace(spark, "components")
    first, second = (F.col(c) for c in links.columns)
    links = links.where(first.isNotNull() & second.isNotNull())
    links = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    links = links.where(F.col("a") != F.col("b")).distinct()
    # Each round reads the links several times; what they come from runs once.
    links.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    before = None
    for i in range(max_rounds):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (
            both.join(least, "a")
            .where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.least("m", "a").alias("b"))
            .distinct()
        )
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = small.unionByName(least.withColumnRenamed("m", "b")).distinct()
        links.write.parquet(f"{folder}/round-{i}")
        links = spark.read.parquet(f"{folder}/round-{i}")
        mark = _mark(links)
        if mark == before or not mark[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("label")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("label")).distinct()
            )
        before = mark
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def components(nodes: DataFrame, memberships: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``id`` and ``label`` (least id of its component) for every node.

    ``nodes`` has one column ``id``; ``memberships`` has ``id`` and ``key``.
    Ids that share a key are linked through the key's least id. Ids without
    keys are their own component.
    """
    members = memberships.where(F.col("key").isNotNull()).select("id", "key").distinct()
    least = members.groupBy("key").agg(F.min("id").alias("least"))
    links = members.join(least, "key").select("id", "least")
    labels = link_components(links, max_rounds)
    return nodes.distinct().join(labels, "id", "left").select("id", F.coalesce("label", "id").alias("label"))


def with_sizes(labels: DataFrame) -> DataFrame:
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("cluster_id"), "cluster_size")
