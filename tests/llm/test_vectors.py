"""The neighbour graph and its regions, against comparisons of all pairs."""

import numpy as np
import pytest

from layerkit.llm import neighbours, vectors

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def all_links(unit):
    linked = unit @ unit.T >= 0.98
    group = np.arange(len(unit))
    while (group != (least := np.where(linked, group, len(unit)).min(1))).any():
        group = least
    return linked.sum(1) - 1, group


def small_groups(draw, groups, size=24):
    centre = draw.normal(size=(groups, size))
    return vectors.unit_rows((centre[:, None] + 0.1 * draw.normal(size=(groups, 4, size))).reshape(-1, size))


def test_the_graph_finds_nearly_all_links_and_no_others():
    draw = np.random.default_rng(1)
    dense = vectors.unit_rows(draw.normal(size=24) + 0.1 * draw.normal(size=(600, 24)))
    unit = np.concatenate([small_groups(draw, 700), dense])
    single = unit.astype(np.float32)
    a, b, crowded = neighbours.within(single, neighbours.build(single), np.arange(len(unit)), 0.98)
    linked = unit @ unit.T >= 0.98
    np.fill_diagonal(linked, False)
    found = np.zeros_like(linked)
    found[a, b] = True
    assert set(crowded) >= set(np.flatnonzero(linked.sum(1) > neighbours.MOST_NEAR))
    sparse = np.setdiff1d(np.arange(len(unit)), crowded)
    assert (found & linked)[sparse].sum() >= 0.97 * linked[sparse].sum() > 0
    counts, _ = vectors.search(unit, np.ones(len(unit), int), np.ones(len(unit), bool), 0.98)
    assert (counts <= linked.sum(1)).all() and counts.sum() >= 0.99 * linked.sum()
    assert (counts[crowded] == linked[crowded].sum(1)).all()


def test_missed_links_lead_to_a_full_comparison(monkeypatch):
    unit = small_groups(np.random.default_rng(2), 300)
    nothing = np.zeros(0, np.int64)
    monkeypatch.setattr(neighbours, "within", lambda *_: (nothing, nothing, nothing))
    counts, _ = vectors.search(unit, np.ones(len(unit), int), np.ones(len(unit), bool), 0.98)
    assert (counts == all_links(unit)[0]).all()


def test_linked_vectors_meet_where_each_is_at_home():
    unit = small_groups(np.random.default_rng(3), 300, 6)
    centres = vectors.spread(unit, 12)
    assert len(centres) > 4
    rows, region, home = vectors.region_rows(unit, centres, 0.98)
    assert sorted(rows[home]) == list(range(len(unit)))
    held = np.zeros((len(unit), len(centres)), bool)
    held[rows, region] = True
    own = region[home][np.argsort(rows[home])]
    a, b = np.nonzero(unit @ unit.T >= 0.98)
    assert (own[a] != own[b]).any() and held[a, own[b]].all()


def test_regions_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_VALUES", 8 * 500)
    draw = np.random.default_rng(4)
    dense = vectors.unit_rows(draw.normal(size=8) + 0.1 * draw.normal(size=(700, 8)))
    unit = np.concatenate([small_groups(draw, 300, 8), dense])
    counts, groups = all_links(unit)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(unit)]
    rows += [(None, rows[0][1], 0), (9000, rows[5][1], 1), (9001, rows[5][1], 1)]
    got = vectors.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    found = {r.vec_id: r for r in got}
    assert [found[i].n_links for i in range(len(unit))] == counts.tolist()
    assert [found[i].component_id for i in range(len(unit))] == groups.tolist()
    assert (found[None].n_links, found[None].component_id, found[None].kept) == (0, None, True)
    assert [(found[k].n_links, found[k].component_id) for k in (9000, 9001)] == [(1, 9000)] * 2


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 0.0], None), (2, [1.0, 0.0], None)]])
def test_tables_without_usable_vectors(spark, rows):
    got = vectors.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.n_links, r.kept) for r in got] == [(0, True)] * len(rows)
