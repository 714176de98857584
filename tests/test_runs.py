"""Backfills, restarts and reports that must not fail a run. All rows are made up for the tests."""

import datetime as dt
import random

import numpy as np
import pytest

from fixture_tables import data_dir
from layerkit.operators import approx, paging, quality
from layerkit.plans import layers
from layerkit.sources.tables import Layer, read_layer, workspace


def test_one_date_of_a_backfill_can_be_written_again(spark, sf0001):
    root = workspace(spark, "test-backfill")
    whole = {tuple(r) for r in layers.backfill_layer_history(spark, sf0001, uri=root).collect()}
    day = max(r[1] for r in whole)
    stored = layers.Layers.under(root)
    before = sorted(map(str, read_layer(spark, stored.bronze).collect()))
    assert {tuple(r) for r in layers.backfill_layer_history(spark, sf0001, date=day, uri=root).collect()} == whole
    assert sorted(map(str, read_layer(spark, stored.bronze).collect())) == before


def test_restarts_append_what_is_missing(spark):
    fresh = layers.finish_stopped_runs(spark, data_dir("sf0.01")).toPandas()
    assert len(fresh) and not fresh[fresh.id.fillna("").str.strip(" ") != ""].duplicated(["run_id", "id"]).any()


def test_missing_records_keep_blank_ids_and_the_cap(spark):
    records = [(1, 2, 0, "a"), (1, 2, 1, None), (1, 2, 2, "b"), (1, 2, 3, " "), (1, 3, 0, "b"), (1, 3, 1, "c"), (1, 3, 2, "d"), (2, 1, 0, "a")]
    records = spark.createDataFrame(records, "run_id long, page int, position int, id string")
    landed = spark.createDataFrame([(1, "a"), (1, None), (1, " ")], "run_id long, id string")
    room = spark.createDataFrame([(1, 4), (2, 0)], "run_id long, left long")
    got = paging.missing_records(records, landed, room).collect()
    assert sorted((r.run_id, r.page, r.position) for r in got) == [(1, 2, 1), (1, 2, 2), (1, 2, 3), (1, 3, 1)]


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_percentiles_equal_numpy(spark, width):
    draw = random.Random(1)
    groups = {None: 400, "a": 1, "b": 2, "c": 41, "same": 30}
    rows = [(g, 5 if g == "same" else int(draw.gauss(0, 50)) * 3) for g, n in groups.items() for _ in range(n)] + [("a", None), ("none", None)]
    got = approx.percentiles_by_group(spark.createDataFrame(rows, "g string, v long"), ["g"], "v", [0, 0.5, 0.95, 1], width).collect()
    assert {r.g: r.n for r in got} == groups
    for r in got:
        assert r.percentiles == pytest.approx(np.quantile([v for g, v in rows if g == r.g and v is not None], [0, 0.5, 0.95, 1]).tolist())


def test_drift_needs_a_full_baseline(spark):
    day = lambda i: dt.date(2025, 1, 1) + dt.timedelta(days=2 * i)
    rows = [("x", day(i), float(v)) for i, v in enumerate([1, 2, 1, 2, 1, 2, 1, 90, 2])] + [("flat", day(i), 5.0 + (i == 7)) for i in range(8)]
    got = quality.drift(spark.createDataFrame(rows, "s string, d date, v double"), ["s"], "d", "v").collect()
    assert {(r.s, r.d) for r in got if r.alert} == {("x", day(7)), ("flat", day(7))}
    assert all((r.baseline_mean is None) == (r.d < day(7)) for r in got)


def test_a_report_that_cannot_be_stored_is_still_returned(spark):
    report = spark.createDataFrame([("m", "2025-01-01")], "metric string, created_at string")
    nowhere = Layer("nosuchscheme://host/report", report.schema, ("created_at",))
    assert layers.store_report(report, nowhere).collect() == report.collect()
