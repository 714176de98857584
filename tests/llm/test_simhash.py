"""Fingerprint links over several shards, against all pairs."""

import numpy as np

from layerkit.llm import simhash


def test_no_link_is_lost_between_shards(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD", 100)
    draw = np.random.default_rng(1)
    points = draw.integers(0, 1 << 63, 900, np.uint64)
    dense = np.repeat(points[:1], 600) ^ (np.uint64(1) << draw.integers(0, 64, 600, np.uint64)) ^ (np.uint64(1) << draw.integers(0, 64, 600, np.uint64))
    points = np.unique(np.concatenate([points, dense, points[:200] ^ np.uint64(5), points[:200] ^ np.uint64(1 << 40)]))
    near = np.bitwise_count(points[:, None] ^ points) <= 2
    expected = simhash.merge_labels(np.arange(len(points)), *np.nonzero(near))
    rows = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "print bigint")
    links = simhash.print_links(rows).collect()
    a, b = (np.searchsorted(points, np.array([r[k] for r in links], np.int64).view(np.uint64)) for k in (0, 1))
    assert near.sum() > len(points) and (simhash.merge_labels(np.arange(len(points)), a, b) == expected).all()
