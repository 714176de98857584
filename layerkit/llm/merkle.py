"""Merkle manifests: digests that prove which rows a dataset holds.

Every row is a leaf. The rows of each group stand in key order, and every
``FANOUT`` consecutive nodes become one node above them, until one is left. Those
last nodes, in group order, are the leaves of a tree of their own, which ends in
the root of the dataset.

Each level is stored when it is built. To check leaves, a recursive query climbs from
node to node: it appends the siblings it meets and folds the claimed digest into
each node's. A leaf is what it claims to be if that ends in the root. The leaves
under one lowest node meet the same siblings from there on, so they climb together.

A node near the root lies on the way of very many leaves. It is stored once for each
``SPREAD`` leaves below it, so no task gathers them all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerkit.llm.store import stored
from layerkit.operators.summarize import rank_rows

FANOUT = 8
SPREAD = 4096
BYTES = 32
#: Number of the tree over all groups; groups count from 0.
TOP = -1
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB = """
WITH RECURSIVE climb AS (
  SELECT run, folded, siblings, subroot, part, tree, level, place, slot FROM {start}
  UNION ALL
  SELECT run,
         transform(folded, x -> unhex(sha2(cast(lower(hex(concat(before, x, after))) AS binary), 256))),
         concat(siblings, before, after),
         coalesce(subroot, own),
         part, up_tree, up_level, up_place, up_slot
  FROM (
    SELECT c.run, c.folded, c.siblings, c.subroot, c.part, n.up_tree, n.up_level, n.up_place, n.up_slot,
           substring(n.members, 1, 32 * c.slot) AS before,
           substring(n.members, 32 * c.slot + 33) AS after,
           CASE WHEN n.tree = -1 THEN substring(n.members, 32 * c.slot + 1, 32) END AS own
    FROM climb c JOIN {nodes} n ON c.part = n.part AND c.tree = n.tree AND c.level = n.level AND c.place = n.place
  )
)
SELECT run, folded, siblings, subroot FROM climb WHERE tree IS NULL
"""


def digest(hashes: Column) -> Column:
    """SHA-256 of hashes that stand end to end, written as hexadecimal text."""
    return F.unhex(F.sha2(F.lower(F.hex(hashes)).cast("binary"), 256))


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of values end to end: ``-`` for null, else the bytes of its text, ``:`` and the text."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


def _end_to_end(hashes: Column) -> Column:
    return F.unhex(F.array_join(F.transform(hashes, F.hex), ""))


def _parent(groups: int) -> list[Column]:
    """Where the node above a node is, and the node's place in it; null above the root."""
    inner, tree, place = F.col("size") > 1, F.col("tree"), F.col("place")
    number = F.when(inner, place).otherwise(tree)
    return [
        F.when(inner, tree).when((tree != TOP) & F.lit(groups > 1), F.lit(TOP)).cast("bigint").alias("up_tree"),
        F.when(inner, F.col("level") + 1).otherwise(1).alias("up_level"),
        F.floor(number / FANOUT).alias("up_place"),
        F.pmod(number, F.lit(FANOUT)).cast("int").alias("up_slot"),
    ]


def _levels(nodes: DataFrame, level: int, name: str) -> list[DataFrame]:
    """Stored levels above ``nodes``. A tree ends with the level in which it has one node.

    ``nodes`` has ``tree``, ``size`` (nodes of the tree in this level), ``place``,
    ``hash``, and the numbers of the first and last leaf below (``low``, ``high``).
    """
    built = []
    while nodes.where(F.col("size") > 1).limit(1).count():
        level += 1
        above = nodes.where(F.col("size") > 1).groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"))
        above = above.agg(
            F.ceil(F.first("size") / FANOUT).alias("size"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            _end_to_end(F.sort_array(F.collect_list(F.struct("place", "hash")))["hash"]).alias("members"),
        )
        nodes = stored(above.withColumns({"hash": digest(F.col("members")), "level": F.lit(level)}), f"{name}-{level}")
        built.append(nodes)
    return built


@dataclass
class Manifest:
    """``root`` (None without rows) and two stored tables.

    ``runs`` has a row for each lowest node, with the rows below it in ``leaves``
    and their digests end to end in ``members``. ``nodes`` has all higher nodes, each with its parent.
    """

    root: bytes | None
    leaf: str
    runs: DataFrame
    nodes: DataFrame


def build(rows: DataFrame, group: str, key: str, leaf: str = "leaf") -> Manifest:
    """The manifest of ``rows``, whose digests are in ``leaf``.

    Groups are in bytewise order, null first, and so are the keys in each; rows
    with equal keys are in the order of their digests. All columns are kept in ``leaves``.
    """
    columns = rows.columns
    order = [F.col(group).asc_nulls_first(), F.col(key).asc_nulls_first(), F.col(leaf).asc()]
    placed = rank_rows(stored(rows, "leaves"), order, "_at")
    groups = placed.groupBy(group).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_size"))
    groups = stored(rank_rows(groups, [F.col("_first")], "_tree"), "groups").withColumnRenamed(group, "_group")
    count = groups.count()
    place = F.col("_at") - F.col("_first")
    runs = placed.join(groups, F.col(group).eqNullSafe(F.col("_group"))).groupBy(
        (F.col("_tree") - 1).alias("tree"), F.floor(place / FANOUT).alias("place")
    )
    runs = runs.agg(
        F.ceil(F.first("_size") / FANOUT).alias("size"),
        F.min("_at").alias("low"),
        F.max("_at").alias("high"),
        F.sort_array(F.collect_list(F.struct("_at", F.struct(*columns).alias("row"))))["row"].alias("leaves"),
    )
    runs = runs.withColumn("members", _end_to_end(F.col("leaves")[leaf])).withColumn("level", F.lit(1))
    alone = F.size("leaves") == 1
    single = alone & (F.col("size") == 1)
    runs = stored(runs.withColumn("hash", F.when(single, F.col("members")).otherwise(digest(F.col("members")))), "runs")
    trees = [runs.drop("leaves"), *_levels(runs, 1, "level")]
    tops = trees[0].where("size = 1")
    for level in trees[1:]:
        tops = tops.unionByName(level.where("size = 1"))
    subroots = tops.select(F.lit(TOP).cast("bigint").alias("tree"), F.col("tree").alias("place"), F.lit(count).alias("size"), "hash", "low", "high")
    over = _levels(subroots, 0, "top")
    nodes = runs.drop("leaves").where("false")
    for level in [*trees[1:], *over]:
        nodes = nodes.unionByName(level)
    last = (over[-1] if over else subroots).select("hash").first()
    return Manifest(bytes(last[0]) if last else None, leaf, runs.select("*", *_parent(count)), nodes.select("*", *_parent(count)))


def climb(manifest: Manifest, claimed: str) -> DataFrame:
    """Every leaf's columns with its ``subroot``, ``siblings`` and ``folded_root``.

    ``siblings`` are the digests, end to end, that lead from the leaf to the root.
    ``folded_root`` is what they and the digest in column ``claimed`` come to.
    """
    if manifest.root is None:
        return manifest.runs.select(F.inline("leaves")).select("*", *[F.lit(b"").alias(c) for c in ("subroot", "siblings", "folded_root")])
    part = lambda number: F.floor(F.col(number) / SPREAD)
    before = lambda i: F.substring("members", F.lit(1), i * BYTES)
    after = lambda i: F.substring("members", (i + 1) * BYTES + 1, F.lit(FANOUT * BYTES))
    only = (F.col("size") == 1) & (F.size("leaves") == 1)
    fold = lambda x, i: F.when(only, x[claimed]).otherwise(digest(F.concat(before(i), x[claimed], after(i))))
    runs = manifest.runs.select("*", F.transform("leaves", fold).alias("first_fold"))
    start = runs.select(
        F.col("low").alias("run"),
        F.array_distinct("first_fold").alias("folded"),  # equal digests stay equal on the way up
        F.lit(b"").alias("siblings"),
        F.lit(None).cast("binary").alias("subroot"),
        part("low").alias("part"),
        *[F.col(f"up_{c}").alias(c) for c in ("tree", "level", "place", "slot")],
    )
    nodes = manifest.nodes.withColumn("part", F.explode(F.sequence(part("low"), part("high"))))
    spark = nodes.sparkSession
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")  # read when the query runs
    try:
        done = stored(spark.sql(CLIMB, start=start, nodes=nodes), "climbed")
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    ends = F.transform("first_fold", lambda x: F.get("folded", F.array_position(F.array_distinct("first_fold"), x) - 1))
    done = done.join(runs, F.col("run") == F.col("low")).select(
        F.posexplode(F.arrays_zip("leaves", ends.alias("folded"))).alias("i", "own"),
        "members",
        "siblings",
        F.coalesce("subroot", F.lit(manifest.root)).alias("subroot"),
    )
    siblings = F.concat(before(F.col("i")), after(F.col("i")), "siblings")
    return done.select("own.leaves.*", "subroot", siblings.alias("siblings"), F.col("own.folded").alias("folded_root"))


def audit(docs: DataFrame, tampered: Column) -> DataFrame:
    """A proof for every document, and whether it holds for texts that may have been changed.

    The digest of ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text`` is a leaf of a
    manifest by ``lang``. The leaf computed with the text ``tampered`` is then folded
    up to the root. Returns ``doc_id``, ``leaf``, ``subroot`` (of its language), ``root``,
    ``proof_sha256`` (digest of all siblings on its way), ``folded_root`` and ``verified``.

    A null in any column is a value of its own. Repeated rows are leaves side by side.
    Other columns are ignored, and an empty table gives no rows.
    """
    fields = ("doc_id", "source", "lang", "n_chars")
    leaf = row_digest(*fields, "text")
    changed = ~F.col("text").eqNullSafe(tampered)
    rows = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), leaf.alias("leaf"), F.when(changed, row_digest(*fields, tampered)).alias("claimed"))
    manifest = build(rows.withColumn("claimed", F.coalesce("claimed", "leaf")), "lang", "doc_id")
    hexed = lambda c: F.lower(F.hex(c))
    found = climb(manifest, "claimed")
    root = F.lit(manifest.root).cast("binary")
    return found.select(
        "doc_id",
        *[hexed(c).alias(c) for c in ("leaf", "subroot")],
        hexed(root).alias("root"),
        F.sha2(hexed("siblings").cast("binary"), 256).alias("proof_sha256"),
        hexed("folded_root").alias("folded_root"),
        (F.col("folded_root") == root).alias("verified"),
    )
