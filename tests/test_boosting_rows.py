"""Boosting aggregates passengers with identical binned features into one weighted row."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyfold.learning import mllib
from tallyfold.plans.passengers import classifiers
from tallyfold.sources.schemas import PASSENGERS_EVAL, PASSENGERS_TRAIN
from tests.support import write_input_table


def make_passenger(passenger_id):
    # Synthetic data: no two passengers have the same age or fare.
    age = passenger_id / 10
    fare = passenger_id * 7 % 600 / 4
    survived = int((age > 30 or fare > 120) != (passenger_id % 5 == 0))
    return passenger_id, survived, "female", age, 0, 0, fare, "First", "A", "Port", "y"


def test_binning_bounds_training_rows_and_preserves_predictions(
    spark, tmp_path, monkeypatch
):
    original_fit, fit_stats = mllib._fit, []

    def fit_spy(estimator, examples, width):
        fit_stats.append(tuple(examples.agg(count("*"), F.sum("weight")).first()))
        return original_fit(estimator, examples, width)

    def predict_probabilities():
        scored_df = classifiers.boosted_survival_trees(
            spark, str(tmp_path), steps=2, depth=2
        )
        return [row.probability for row in sorted(scored_df.collect())]

    for table in (PASSENGERS_TRAIN, PASSENGERS_EVAL):
        write_input_table(tmp_path, table, [make_passenger(i) for i in range(600)])
    monkeypatch.setattr(mllib, "_fit", fit_spy)
    monkeypatch.setattr(classifiers, "BOOSTING_BINS", 4)
    binned_probs = predict_probabilities()
    row_count, total_weight = fit_stats.pop()
    assert row_count <= 4 * 4 * 2 and total_weight == 600

    monkeypatch.setattr(classifiers, "_rounded_up", lambda name, _: col(name))
    assert binned_probs == pytest.approx(predict_probabilities(), abs=1e-12)
    assert fit_stats == [(600, 600)] and len(set(binned_probs)) > 2
