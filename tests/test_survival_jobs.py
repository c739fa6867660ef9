"""Tests for survival model quality, job outputs and absence of evaluation data leakage."""

import numpy as np
import pandas as pd
import pytest

from tallyfold.plans.passengers import classifiers, features, networks
from tallyfold.plans.passengers.saved_networks import network_evaluation
from tallyfold.plans.passengers.table import INPUT_COLUMNS, TEXT_COLUMNS
from tallyfold.sources import schemas
from tests.support import (
    assert_same_rows,
    read_csv_lines,
    write_input_table,
    to_sorted_rows,
    settings,
)

PREDICTION_JOBS = [
    classifiers.linear_survival_classifier,
    classifiers.boosted_survival_trees,
    networks.survival_network_job,
]


def test_all_classifiers_outperform_baseline(spark, medium_data, tmp_path):
    metrics = classifiers.compare_classifiers(
        spark, medium_data, str(tmp_path)
    ).toPandas()
    metrics = metrics.set_index("model")
    for model in ("linear", "boosted_trees", "network"):
        predictions = pd.read_parquet(tmp_path / "predictions" / model)
        assert (
            metrics.correct[model]
            == (predictions.prediction == predictions.survived).sum()
        )
        assert (
            metrics.eval_rows[model]
            == len(predictions)
            == metrics.eval_rows["baseline"]
        )
        assert metrics.accuracy[model] >= metrics.accuracy["baseline"] + 0.15


def test_regularised_networks_outperform_baseline_and_are_saved(
    spark, medium_data, tmp_path
):
    metrics_df = networks.compare_regularisers(spark, medium_data, str(tmp_path))
    inputs = {
        "saved_networks": str(tmp_path / "saved_networks"),
        "passengers_eval": f"{medium_data}/passengers_eval.parquet",
    }
    reloaded_metrics_df = network_evaluation(spark, inputs)
    assert_same_rows(
        to_sorted_rows(metrics_df),
        to_sorted_rows(reloaded_metrics_df.drop("baseline_accuracy")),
    )
    assert (
        reloaded_metrics_df.where(
            "accuracy >= baseline_accuracy + 0.1 AND log_loss < 0.5"
        ).count()
        == 5
    )


@pytest.mark.parametrize(
    "job", [networks.penalised_network_weights, networks.max_norm_network_weights]
)
def test_returned_weights_achieve_low_regularised_loss(spark, medium_data, job):
    train = pd.read_parquet(f"{medium_data}/passengers_train.parquet")
    train = train.assign(
        **{name: pd.Categorical(train[name]).codes for name in TEXT_COLUMNS}
    )
    train = train[train.survived.isin([0, 1])].dropna()
    x = train[list(INPUT_COLUMNS)].to_numpy(float)
    y = train.survived.to_numpy()
    baseline_loss = -np.log(np.where(y == 1, y.mean(), 1 - y.mean())).mean()

    for variant, weights in job(spark, medium_data).toPandas().groupby("variant"):
        activations = (x - x.mean(axis=0)) / x.std(axis=0)
        penalty = 0.0
        power = 2 - (variant == "l1")
        for layer_no, layer_rows in weights.groupby("layer"):
            layer = layer_rows.pivot(
                index="unit", columns="input_no", values="weight"
            ).to_numpy()
            activations = activations @ layer[:, 1:].T + layer[:, 0]
            if layer_no < 3:
                activations = np.maximum(activations, 0)
                layer_penalty = np.sum(np.abs(layer[:, 1:]) ** power) + np.sum(
                    activations**power
                ) / len(y)
                penalty += 0.0 if variant == "max_norm" else 0.01 * layer_penalty
                max_weight_norm = np.linalg.norm(layer[:, 1:], axis=1).max()
                assert "max_norm" not in variant or max_weight_norm <= 2 + 1e-9
        assert len(weights) == 221
        assert (
            np.logaddexp(0, (1 - 2 * y) * activations[:, 0]).mean() + penalty
            < 0.85 * baseline_loss
        )


def test_training_history_shows_decreasing_loss(spark, small_data):
    history = networks.network_training_history(spark, small_data).toPandas()
    assert (
        history.step.tolist() == list(range(1, 201)) and history.batch_rows.min() > 100
    )
    assert history.loss.tail(20).mean() < 0.75 * history.loss.head(3).mean()


@pytest.mark.parametrize("job", PREDICTION_JOBS)
def test_prediction_is_independent_of_other_evaluation_rows(
    spark, awkward_data, tmp_path, job
):
    output_dir = tmp_path / "out"
    predictions_df = job(spark, awkward_data, str(output_dir), steps=3)
    probabilities = dict(predictions_df["passenger_id", "probability"].collect())
    assert set(probabilities) == {3, 4, 5} and probabilities[3] == probabilities[4]
    assert (
        "baseline_accuracy" in read_csv_lines(output_dir / "reports" / "evaluation")[0]
    )

    eval_df = spark.read.parquet(f"{awkward_data}/passengers_eval.parquet")
    eval_df.where("passenger_id = 3").write.parquet(str(tmp_path / "alone"))
    inputs = {
        "passengers_train": f"{awkward_data}/passengers_train.parquet",
        "passengers_eval": str(tmp_path / "alone"),
    }
    assert job(spark, inputs, steps=3).first().probability == probabilities[3]


@pytest.mark.parametrize("job", PREDICTION_JOBS)
@pytest.mark.parametrize("kept", ["false", "survived = 0"])
def test_scoring_succeeds_with_empty_or_single_class_training_set(
    spark, awkward_data, tmp_path, job, kept
):
    train_df = spark.read.parquet(f"{awkward_data}/passengers_train.parquet")
    train_df.where(kept).write.parquet(str(tmp_path / "train"))
    inputs = {
        "passengers_train": str(tmp_path / "train"),
        "passengers_eval": f"{awkward_data}/passengers_eval.parquet",
    }
    assert job(spark, inputs, steps=2).where("probability BETWEEN 0 AND 1").count() == 3


def write_passengers(folder, num_rows, decks):
    rng = np.random.default_rng(0)
    age, fare, noise = rng.uniform(1, 80, (3, num_rows))
    rows = [
        (
            n,
            int(age[n] + noise[n] < fare[n] + 40),
            ("male", "female")[n % 2],
            age[n],
            n % 3,
            0,
        )
        + (fare[n], "First", f"deck {n % decks}", "Port", "y")
        for n in range(num_rows)
    ]
    write_input_table(folder, schemas.PASSENGERS_EVAL, rows[::20])
    return write_input_table(folder, schemas.PASSENGERS_TRAIN, rows)


def test_boosted_trees_are_independent_of_partitioning(spark, tmp_path, monkeypatch):
    inputs = write_passengers(tmp_path, 25_000, decks=3)
    expected = to_sorted_rows(
        classifiers.boosted_survival_trees(spark, inputs, steps=4)
    )
    monkeypatch.setattr("tallyfold.learning.mllib.task_count", lambda *_: 7)
    conf_overrides = {
        "spark.sql.shuffle.partitions": 7,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, conf_overrides):
        actual = to_sorted_rows(
            classifiers.boosted_survival_trees(spark, inputs, steps=4)
        )
    assert_same_rows(actual, expected)


def test_networks_support_custom_layers_and_cardinality_above_one_hot_limit(
    spark, tmp_path
):
    inputs = write_passengers(tmp_path, 10_100, decks=10_100)
    weights_df = networks.penalised_network_weights(
        spark, inputs, steps=2, hidden_units=[3]
    )
    assert weights_df.count() == 2 * (3 * 10 + 4)
    with pytest.raises(ValueError, match="at most 500 categories"):
        features.one_hot_features(spark, inputs, max_categories=500)


def test_vocabularies_are_saved_for_later_scoring(spark, awkward_data, tmp_path):
    features.category_codes(spark, awkward_data, str(tmp_path))
    vocabulary = pd.read_parquet(tmp_path / "vocabulary")
    codes = vocabulary[vocabulary.column_name == "sex"].sort_values("code")
    assert codes.category.tolist() == ["Male", "female", "female ", "male"]

    vectors_df = features.one_hot_features(spark, awkward_data, str(tmp_path))
    positions = pd.read_parquet(tmp_path / "one_hot_vocabulary").sort_values("position")
    assert positions.category.tolist()[:5] == [
        "male",
        "female",
        "Male",
        None,
        "female ",
    ]
    assert len(vectors_df.first().features) == len(positions) + 2
