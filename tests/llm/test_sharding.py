"""Shards: sizes, checksums, slots and groups of equal texts."""

import random
import zlib

import pytest

from layerkit.llm import sharding


@pytest.mark.parametrize("range_rows", [20_000, 200])
def test_equal_texts_share_a_shard_unless_they_are_many(spark, monkeypatch, range_rows):
    monkeypatch.setattr(sharding, "RANGE_ROWS", range_rows)
    draw = random.Random(1)
    texts = ["é" * draw.randint(1, 40) + str(i) for i in range(900)]
    texts = texts * 3 + ["hot text"] * 1500 + [None, None, ""]
    got = sharding.shard(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), shards=8).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    places, sizes, slots = {}, [0] * 8, [[] for _ in range(8)]
    for r in got:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        places.setdefault(data, set()).add(r.shard)
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert {k for k, shards in places.items() if len(shards) > 1} <= {b"hot text"}
    assert max(sizes) - min(sizes) <= 0.02 * sum(sizes) / 8 + 2 * max(r.size for r in got)
    assert all(sorted(s) == list(range(len(s))) for s in slots)


def test_repeated_rows_and_missing_ids_take_slots_of_their_own(spark):
    rows = [(1, "a"), (1, "a"), (None, "b"), (None, None)]
    got = sharding.shard(spark.createDataFrame(rows, "doc_id bigint, text string"), shards=1).collect()
    assert sorted(r.slot for r in got) == [0, 1, 2, 3]
    assert sorted((r.doc_id or 0, r.size) for r in got) == [(0, 1), (0, 2), (1, 2), (1, 2)]
