"""Type inference beats the majority label on held-out rows."""

import pytest
from fixture_tables import data_dir

from layerkit.plans import reports


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_held_out_accuracy_beats_majority(spark, scale):
    tables = data_dir(scale)
    preds, evaluation = reports.predict_missing_type(spark, tables)
    ev = evaluation.first()
    assert ev.held_out_rows > 0
    assert ev.accuracy >= ev.majority_share + 0.10, (ev.accuracy, ev.majority_share)
    targets = reports.clean_rows(spark, tables).where("brewery_type IS NULL OR brewery_type = ''")
    assert preds.count() == targets.count()
    labels = {r[0] for r in reports.clean_rows(spark, tables).where("brewery_type <> ''").select("brewery_type").distinct().collect()}
    assert {r.predicted_type for r in preds.collect()} <= labels


def test_accuracy_per_type_adds_up(spark):
    tables = data_dir("sf0.01")
    labelled = reports.clean_rows(spark, tables).where("brewery_type <> ''").select("id", "brewery_type").collect()
    held = [r for r in labelled if r.id[-1:] in ("0", "1", "2")]
    got = {r.brewery_type: r for r in reports.type_prediction_accuracy(spark, tables).collect()}
    assert set(got) == {r.brewery_type for r in labelled}
    assert all(r.held_out_rows == sum(h.brewery_type == t for h in held) for t, r in got.items())
    assert sum(r.predicted_rows for r in got.values()) == len(held)
    assert all(r.recall == (r.correct_rows / r.held_out_rows if r.held_out_rows else None) for r in got.values())
    assert all(r.precision == (r.correct_rows / r.predicted_rows if r.predicted_rows else None) for r in got.values())
    _, evaluation = reports.predict_missing_type(spark, tables)
    assert sum(r.correct_rows for r in got.values()) / len(held) == pytest.approx(evaluation.first().accuracy)
