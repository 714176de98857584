"""A robust-pruned flat graph over unit vectors, searched for all vectors within a range.

Vectors join the cluster shards of their two nearest centres, so shards overlap. In a
shard each vector's nearest members are thinned: one is left out if a kept one is
clearly nearer to it than the vector is. A vector's lists from all its shards, and the links back,
are united. A search walks greedily from the medoids of the nearest shards and from the vector itself,
then widens to all neighbours that lie within the range or a little beyond.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from layerkit.llm.text import ragged

#: Most vectors in a cluster shard, and how many there are for each centre.
SHARD = 1024
PER_CENTRE = 128
NEAREST = 32
#: How much nearer a kept neighbour must be to another for that one to be left out, squared.
ALPHA = 1.44
#: How far beyond the range a search goes on, squared.
SLACK = 2.25
#: A vector with more neighbours than this is left to a full comparison.
MOST_NEAR = 64
QUERIES = 4096
PRODUCTS = 100_000


class Graph(NamedTuple):
    first: np.ndarray  # where each vector's neighbours start in ``ends``
    size: np.ndarray
    ends: np.ndarray
    starts: np.ndarray  # medoids of the shards nearest to each vector


def _products(unit: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    parts = [np.einsum("nd,nd->n", unit[a[k : k + PRODUCTS]], unit[b[k : k + PRODUCTS]]) for k in range(0, len(a), PRODUCTS)]
    return np.concatenate(parts) if parts else np.zeros(0, unit.dtype)


def prune(close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (member, neighbour) of a shard, given the cosines of all its members."""
    n = len(close)
    close = close.copy()
    np.fill_diagonal(close, -2)
    near = np.argsort(-close, axis=1, kind="stable")[:, : min(NEAREST, n - 1)]
    own = 1 - np.take_along_axis(close, near, 1)
    kept = np.ones(near.shape, bool)
    for k in range(near.shape[1]):
        between = 1 - close[near[:, k, None], near[:, k + 1 :]]
        kept[:, k + 1 :] &= ~(kept[:, k, None] & (ALPHA * between <= own[:, k + 1 :]))
    rows, places = np.nonzero(kept)
    return rows, near[rows, places]


def build(unit: np.ndarray) -> Graph:
    n = len(unit)
    draw = np.random.default_rng(n).permutation(n)
    centres = unit[draw[: max(2, n // PER_CENTRE)]]
    nearest = np.concatenate([np.argsort(-(unit[k : k + QUERIES] @ centres.T), axis=1)[:, :2] for k in range(0, n, QUERIES)])
    order = np.argsort(nearest.ravel(), kind="stable")
    bounds = np.searchsorted(nearest.ravel()[order], np.arange(len(centres) + 1))
    medoids = np.zeros(len(centres), np.int64)
    links = []
    for c in range(len(centres)):
        members = order[bounds[c] : bounds[c + 1]] // 2
        if not len(members):
            continue
        medoids[c] = members[np.argmax(unit[members] @ unit[members].mean(0))]
        pieces = -(-len(members) // SHARD)
        for piece in (members[k::pieces] for k in range(pieces)):
            a, b = prune(unit[piece] @ unit[piece].T)
            links.append(piece[a] * n + piece[b])
            links.append(piece[b] * n + piece[a])
    both = np.unique(np.concatenate(links))
    first = np.searchsorted(both, np.arange(n + 1) * n)
    return Graph(first[:-1], np.diff(first), both % n, medoids[nearest])


def _walk(unit: np.ndarray, graph: Graph, who: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where each walk ends that always goes on to the neighbour nearest to ``who``."""
    at, best = at.copy(), _products(unit, who, at)
    moving = np.flatnonzero(graph.size[at])
    while len(moving):
        size = graph.size[at[moving]]
        ends = graph.ends[ragged(graph.first[at[moving]], size)]
        walks = np.repeat(moving, size)
        close = _products(unit, who[walks], ends)
        top = np.maximum.reduceat(close, np.cumsum(size) - size)
        better = top > best[moving]
        hit = np.flatnonzero((close == np.repeat(top, size)) & np.repeat(better, size))
        at[walks[hit]] = ends[hit]
        best[moving] = np.maximum(top, best[moving])
        moving = moving[better]
    return at


def within(unit: np.ndarray, graph: Graph, queries: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a query and a vector within the range or a little beyond, and the queries with too many of them."""
    n, wide = len(unit), 1 - SLACK * (1 - cosine)
    who = np.repeat(queries, graph.starts.shape[1])
    ends = _walk(unit, graph, who, graph.starts[queries].ravel())
    keys = np.unique(np.concatenate([who * n + ends, queries * n + queries]))
    fresh = seen = keys[_products(unit, keys // n, keys % n) >= wide]
    crowded = np.zeros(n, bool)
    while len(fresh):
        crowded |= np.bincount(seen // n, minlength=n) > MOST_NEAR
        fresh = fresh[~crowded[fresh // n]]
        size = graph.size[fresh % n]
        keys = np.unique(np.repeat(fresh // n, size) * n + graph.ends[ragged(graph.first[fresh % n], size)])
        keys = np.setdiff1d(keys, seen, assume_unique=True)
        fresh = keys[_products(unit, keys // n, keys % n) >= wide]
        seen = np.union1d(seen, fresh)
    a, b = seen // n, seen % n
    found = (a != b) & ~crowded[a]
    return a[found], b[found], np.flatnonzero(crowded)
