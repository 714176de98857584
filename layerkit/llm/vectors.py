"""Near-duplicate embeddings by a robust-pruned neighbour graph.

Vectors of a label with many of them are dealt to regions, each around a centre. One that lies
so near to another region that a vector there could link to it is copied there, so every link lies
whole in a region. A task builds the graph of a region (see ``neighbours``) and searches it for all
its vectors. It then compares some of them with the whole region and, if links were missed, compares all.

Centres are kept apart, so a dense group isn't cut up. A region too large for a task is dealt by hash
to blocks, of which each two are compared; a crowded vector is compared with its whole region.
So no link is lost, however dense a group is. Products are taken in single precision; those too close
to the threshold for it are taken again in double precision. A task returns how many links
each vector has and a spanning star of every group, not the pairs.

Equal vectors are one node that counts as many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerkit.llm import neighbours
from layerkit.llm.simhash import merge_labels
from layerkit.llm.store import stored
from layerkit.operators.graph import link_components

COSINE = 0.98
#: Numbers in the vectors of a block.
BLOCK_VALUES = 4_000_000
#: Products held at once.
MOST_PRODUCTS = 8_000_000
UNSURE_AT_ONCE = 100_000
#: Most centres over all labels; they are sent to every task.
MOST_CENTRES = 4096
#: Vectors drawn for each centre wanted, and the cosine that centres of a label stay below.
DRAWN = 4
APART = 0.7
#: Vectors of a region whose links are checked in full, and the share that must have been found.
AUDITED = 128
RECALL = 0.99


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def _linked(close: np.ndarray, left: np.ndarray, right: np.ndarray, cosine: float, margin: float) -> np.ndarray:
    """Which rows of ``left`` and ``right`` link, given their products to within ``margin``."""
    found = close >= cosine
    a, b = np.nonzero(np.abs(close - cosine) <= margin)
    for k in range(0, len(a), UNSURE_AT_ONCE):
        x, y = a[k : k + UNSURE_AT_ONCE], b[k : k + UNSURE_AT_ONCE]
        found[x, y] = np.einsum("nd,nd->n", left[x], right[y]) >= cosine
    return found


def _join(labels: np.ndarray, rows: np.ndarray, others: np.ndarray, found: np.ndarray) -> np.ndarray:
    """``labels`` after joining all that ``found`` links, without a list of all pairs.

    Each time every row and every column joins one other group that it links to, so the
    number of groups left to join at least halves.
    """
    while True:
        apart = found & (labels[rows][:, None] != labels[others])
        a, b = np.flatnonzero(apart.any(1)), np.flatnonzero(apart.any(0))
        if not len(a):
            return labels
        one = np.concatenate([rows[a], rows[apart[:, b].argmax(0)]])
        labels = merge_labels(labels, one, np.concatenate([others[apart[a].argmax(1)], others[b]]))


def compare(
    unit: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray | None, cosine: float, labels: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """How many vectors each row links to, and the first row of its group.

    Rows of ``left`` are compared with those of ``right`` or, without ``right``, with each other.
    Groups are joined to those in ``labels``.
    """
    counts = np.zeros(len(unit), np.int64)
    labels = np.arange(len(unit)) if labels is None else labels
    single = unit.astype(np.float32)
    margin = rounding(unit)
    step = max(1, MOST_PRODUCTS // max(len(left if right is None else right), 1))
    for k in range(0, len(left), step):
        rows, others = left[k : k + step], left[k:] if right is None else right
        close = single[rows] @ single[others].T
        if right is None:
            close[np.tril_indices(len(rows), 0, len(others))] = -2
        near = close >= cosine - margin
        a, b = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        if not len(a):
            continue
        rows, others = rows[a], others[b]
        found = _linked(close[np.ix_(a, b)], unit[rows], unit[others], cosine, margin)
        counts[rows] += found @ copies[others]
        counts[others] += copies[rows] @ found
        labels = _join(labels, rows, others, found)
    return counts, labels


def search(unit: np.ndarray, copies: np.ndarray, home: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """As ``compare`` for all rows, through the neighbour graph; links of two rows outside ``home`` may be missing."""
    everything = np.arange(len(unit))
    if len(unit) <= neighbours.SHARD:
        return compare(unit, copies, everything, None, cosine)
    single = unit.astype(np.float32)
    graph = neighbours.build(single)
    own = np.flatnonzero(home)
    pairs, crowded = [np.zeros(0, np.int64)], []
    for k in range(0, len(own), neighbours.QUERIES):
        a, b, many = neighbours.within(single, graph, own[k : k + neighbours.QUERIES], cosine)
        pairs.append(np.minimum(a, b) * len(unit) + np.maximum(a, b))
        crowded.append(many)
    crowded = np.concatenate(crowded) if crowded else everything[:0]
    rest = np.ones(len(unit), bool)
    rest[crowded] = False
    pairs = np.unique(np.concatenate(pairs))
    a, b = pairs // len(unit), pairs % len(unit)
    a, b = a[rest[a] & rest[b]], b[rest[a] & rest[b]]
    parts = range(0, len(a), UNSURE_AT_ONCE)
    true = [np.einsum("nd,nd->n", unit[a[k : k + UNSURE_AT_ONCE]], unit[b[k : k + UNSURE_AT_ONCE]]) >= cosine for k in parts]
    true = np.concatenate(true) if true else np.zeros(0, bool)
    a, b = a[true], b[true]
    counts = np.zeros(len(unit), np.int64)
    np.add.at(counts, a, copies[b])
    np.add.at(counts, b, copies[a])
    labels = merge_labels(everything.copy(), a, b)
    for others in (None, np.flatnonzero(rest)):
        more, labels = compare(unit, copies, crowded, others, cosine, labels)
        counts += more
    return (counts, labels) if recall(unit, copies, own, counts, cosine) >= RECALL else compare(unit, copies, everything, None, cosine)


def recall(unit: np.ndarray, copies: np.ndarray, rows: np.ndarray, counts: np.ndarray, cosine: float) -> float:
    """The share of links in ``counts`` among all links of some of ``rows``."""
    some = rows[:: max(1, len(rows) // AUDITED)]
    step = max(1, MOST_PRODUCTS // len(unit))
    links = sum(int(((unit[some[k : k + step]] @ unit.T >= cosine) @ copies).sum()) for k in range(0, len(some), step))
    links -= int(copies[some].sum())
    return float(counts[some].sum() / links) if links > 0 else 1.0


def rounding(unit: np.ndarray) -> float:
    """Bounds the error of a product in single precision."""
    return (unit.shape[1] + 4) * 2.0**-23


def _nodes(rows: DataFrame) -> DataFrame:
    """Each distinct usable vector with its least id, its number of copies and its shards."""
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
    usable &= ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable &= F.exists("vector", lambda x: x != 0)
    kept = rows.where(F.coalesce(usable, F.lit(False)))
    nodes = kept.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    nodes = nodes.withColumn("label", F.concat_ws("/", F.size("vector").cast("string"), F.col("label").cast("string")))
    return stored(nodes, "vectors")


def spread(unit: np.ndarray, most: int) -> np.ndarray:
    """At most ``most`` of the vectors, any two of them well apart."""
    kept = unit[:1]
    for x in unit[1:]:
        if len(kept) < most and (kept @ x).max() < APART:
            kept = np.vstack([kept, x])
    return kept


def region_rows(unit: np.ndarray, centres: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, their regions, and whether each is at home there, nearest to its centre.

    A vector and one that it links to are at most ``sqrt(2 - 2 * cosine)`` apart. A border between two centres
    that is further away than that can't lie between them.
    """
    close = unit @ centres.T
    home = close.argmax(1)
    between = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    reach = np.sqrt(2 - 2 * cosine) * between[home] + 1e-9
    rows, regions = np.nonzero(close.max(1)[:, None] - close <= reach)
    return rows, regions, regions == home[rows]


def regions(nodes: DataFrame, cosine: float = COSINE) -> DataFrame:
    """The nodes with ``region`` and ``home``; those near a border are in several regions, at home in one."""
    values = F.count(F.lit(1)) * F.first(F.size("vector"))
    sizes = nodes.groupBy("label").agg(values.alias("values")).where(F.col("values") > BLOCK_VALUES)
    # Labels beyond the bound stay one region each, which is compared in blocks.
    large = sizes.orderBy(F.desc("values"), "label").limit(MOST_CENTRES // 2).collect()
    whole = nodes.withColumns({"region": F.lit(0), "home": F.lit(True)})
    if not large:
        return whole
    scale = min(1.0, MOST_CENTRES / sum(2 + 2 * r["values"] / BLOCK_VALUES for r in large))
    want = {r["label"]: max(2, int(scale * (2 + 2 * r["values"] / BLOCK_VALUES))) for r in large}
    chosen = nodes.sparkSession.createDataFrame([(r["label"], want[r["label"]], r["values"]) for r in large], "label string, want int, values bigint")
    marked = nodes.join(F.broadcast(chosen), "label", "left")
    draw = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 40)) / float(1 << 40)
    drawn: dict[str, list] = {}
    for r in marked.where(draw < DRAWN * F.col("want") * F.size("vector") / F.col("values")).select("label", "id", "vector").collect():
        drawn.setdefault(r["label"], []).append((r["id"], r["vector"]))
    centres = {k: spread(unit_rows(_scaled(np.array([v for _, v in sorted(rows)]))), want[k]) for k, rows in drawn.items()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            for label in np.unique(labels):
                held = batch.take(pa.array(np.flatnonzero(labels == label)))
                unit = _matrix(held.column("vector"))
                around = centres.get(label, unit[:1])
                step = max(1, MOST_PRODUCTS // (8 * len(around)))
                for k in range(0, len(unit), step):
                    rows, region, home = region_rows(unit[k : k + step], around, cosine)
                    for j in range(0, len(rows), step):
                        part = held.take(pa.array(k + rows[j : j + step]))
                        columns = [*part.columns, pa.array(region[j : j + step].astype(np.int32)), pa.array(home[j : j + step])]
                        yield pa.record_batch(columns, names=[*part.schema.names, "region", "home"])

    dealt = marked.where(F.col("want").isNotNull()).select(nodes.columns).mapInArrow(deal, whole.schema)
    small = marked.where(F.col("want").isNull()).select(nodes.columns)
    return stored(small.withColumns({"region": F.lit(0), "home": F.lit(True)}).unionByName(dealt), "regions")


def _scaled(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.abs(vectors).max(1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors of a column whose lists are of one length."""
    return unit_rows(_scaled(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)))


def links(nodes: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``id``, ``n_links`` (vectors linked to it) and ``least`` (least id reachable) by each region or two blocks of it.

    Vectors without links are left out.
    """
    nodes = regions(nodes, cosine)
    size = F.count(F.lit(1)) * F.first(F.size("vector"))
    # Few regions need more than one block: at most one for each full block.
    large = nodes.groupBy("label", "region").agg(F.ceil(size / BLOCK_VALUES).cast("int").alias("blocks")).where(F.col("blocks") > 1)
    dealt = nodes.join(F.broadcast(large), ["label", "region"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    x, y = F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")
    dealt = dealt.select("label", "region", x, y, "blocks", "block", "home", "id", "copies", "vector")

    def find(group: pa.Table) -> pa.Table:
        group = group.sort_by("id").combine_chunks()
        ids, copies, block, home = (group.column(c).to_numpy() for c in ("id", "copies", "block", "home"))
        unit = _matrix(group.column("vector").combine_chunks())
        x, y = group.column("x")[0].as_py(), group.column("y")[0].as_py()
        if group.column("blocks")[0].as_py() == 1:
            counts, labels = search(unit, copies, home, cosine)
        else:
            counts, labels = compare(unit, copies, np.flatnonzero(block == x), None if x == y else np.flatnonzero(block == y), cosine)
        own = np.flatnonzero(counts)
        return pa.table({"id": ids[own], "n_links": np.where(home, counts, 0)[own], "least": ids[labels[own]]})

    return dealt.groupBy("label", "region", "x", "y").applyInArrow(find, "id bigint, n_links bigint, least bigint")


def near_duplicates(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Rows with equal
    labels link if their cosine is at least ``cosine``. ``n_links`` counts the
    others linked directly, ``component_id`` is the least id reachable and ``kept``
    marks the row with that id. Null labels, and vectors that are null, zero
    or hold a null or non-finite value, link with nothing. Vectors of different length
    never link. A row without ``vec_id`` links with nothing. Rows that repeat one are vectors of their own
    if they are equal, and share their links and group if not. An empty table gives no rows.
    """
    rows = vectors.select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector"), "label")
    nodes = _nodes(rows)
    found = stored(links(nodes, cosine), "links")
    groups = link_components(found.select("id", "least"))
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links")).join(groups.withColumnRenamed("label", "component"), "id", "left")
    known = nodes.join(counts, "id", "left").select(
        F.col("vector"),
        F.col("label").alias("_label"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"),
    )
    own = F.concat_ws("/", F.size("vector").cast("string"), F.col("label").cast("string"))
    joined = rows.withColumn("_label", F.when(F.col("id").isNotNull() & F.col("label").isNotNull(), own)).join(known, ["vector", "_label"], "left")
    component = F.coalesce("component", "id")
    return joined.select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )
