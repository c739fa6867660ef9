"""Tests for network gradients, distributed versus local training, and checkpoint recovery."""

import numpy as np
import pytest

from tallyfold.learning import network_progress, network_training
from tallyfold.learning.network import init_layers, compute_loss_sums
from tallyfold.learning.network_training import (
    AdamState,
    train_on_all,
    train_on_batches,
)
from tallyfold.plans.passengers.saved_networks import (
    VARIANTS,
    network_evaluation,
    network_resume_training,
)
from tests.support import (
    assert_same_rows,
    make_blocks,
    make_examples_df,
    make_labelled_points,
    to_sorted_rows,
)

X, Y = make_labelled_points(90, 5)
LAYERS = [layer * 2 + 0.05 for layer in init_layers([5, 4, 3, 1], seed=1)]


def objective(layers, regulariser):
    activations, penalty = X, 0.0
    for layer in layers[:-1]:
        activations = np.maximum(activations @ layer[:, 1:].T + layer[:, 0], 0)
        for strength, power in ((regulariser.l1, 1), (regulariser.l2, 2)):
            reg_term = np.sum(np.abs(layer[:, 1:]) ** power) + np.sum(
                activations**power
            ) / len(X)
            penalty += strength * reg_term
    logits = activations @ layers[-1][0, 1:] + layers[-1][0, 0]
    return np.logaddexp(0, (1 - 2 * Y) * logits).mean() + penalty


def compute_numeric_gradient(layers, regulariser):
    gradient = [np.zeros_like(layer) for layer in layers]
    for depth, layer in enumerate(layers):
        for index in np.ndindex(layer.shape):
            for sign in (1, -1):
                perturbed = [matrix.copy() for matrix in layers]
                perturbed[depth][index] += sign * 1e-6
                gradient[depth][index] += (
                    sign * objective(perturbed, regulariser) / 2e-6
                )
    return gradient


def flatten_layers(layers):
    return np.concatenate([layer.ravel() for layer in layers])


def test_gradient_matches_finite_differences():
    sums = compute_loss_sums(LAYERS, VARIANTS["plain"], X, Y)
    expected = flatten_layers(compute_numeric_gradient(LAYERS, VARIANTS["plain"]))
    assert sums[3:] / len(Y) == pytest.approx(expected, abs=1e-7)


def test_distributed_adam_matches_local_adam_with_numeric_gradients(spark):
    with make_blocks(spark, X, Y) as blocks:
        trained = train_on_all(
            blocks, [AdamState.start(LAYERS, r) for r in VARIANTS.values()], 6, 0.01
        )

    for network, regulariser in zip(trained, VARIANTS.values(), strict=True):
        layers = [layer.copy() for layer in LAYERS]
        first_moment = [0, 0, 0]
        second_moment = [0, 0, 0]
        for step in range(1, 7):
            for i, gradient in enumerate(compute_numeric_gradient(layers, regulariser)):
                first_moment[i] = 0.9 * first_moment[i] + 0.1 * gradient
                second_moment[i] = 0.999 * second_moment[i] + 0.001 * gradient**2
                denominator = np.sqrt(second_moment[i] / (1 - 0.999**step)) + 1e-7
                layers[i] -= 0.01 * first_moment[i] / (1 - 0.9**step) / denominator
            for unit in (*layers[0], *layers[1]) if regulariser.max_norm else ():
                unit[1:] *= min(1, 2 / np.linalg.norm(unit[1:]))
        assert flatten_layers(network.layers) == pytest.approx(
            flatten_layers(layers), abs=1e-5
        )
    assert np.linalg.norm(trained[0].layers[0][:, 1:], axis=1).max() > 2


def test_steps_are_distributed_and_independent_of_task_count(spark, monkeypatch):
    def train():
        networks = [AdamState.start(LAYERS, VARIANTS["max_norm_l2"])]
        df = make_examples_df(spark, x, y)
        return train_on_batches(
            df, len(y), networks, [0.01] * 7, batch_rows=256, seed=3
        )[0]

    x, y = make_labelled_points(3000, 5)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "training")
    baseline, tracker = train(), sc.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", None)
    for job_id in sorted(tracker.getJobIdsForGroup("training"))[-7:]:
        (stage_id,) = tracker.getJobInfo(job_id).stageIds
        assert tracker.getStageInfo(stage_id).numTasks > 1

    monkeypatch.setattr(network_training, "task_count", lambda *_: 5)
    assert flatten_layers(train().layers) == pytest.approx(
        flatten_layers(baseline.layers), abs=1e-12
    )
    assert (
        len(baseline.history) == 7
        and sum(score.rows for score in baseline.history) == 3000
    )


@pytest.mark.parametrize(("batch_rows", "epochs"), [(1, 2), (4, 8)])
def test_batch_size_determines_epoch_count_for_small_table(spark, batch_rows, epochs):
    networks = [AdamState.start(LAYERS, VARIANTS["plain"])]
    df = make_examples_df(spark, X[:4], Y[:4])
    (network,) = train_on_batches(df, 4, networks, [0.01] * 8, batch_rows, seed=3)
    assert sum(score.rows for score in network.history) == 4 * epochs


def test_resumed_training_matches_uninterrupted_run(
    spark, awkward_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(network_progress, "SAVE_EVERY", 2)
    expected = to_sorted_rows(network_resume_training(spark, awkward_data, steps=5))
    start_steps = []

    def interrupt_second_call(blocks, networks, steps, rate):
        start_steps.append(len(networks[0].history))
        if len(start_steps) == 2:
            raise KeyboardInterrupt
        return train_on_all(blocks, networks, steps, rate)

    monkeypatch.setattr(network_progress, "train_on_all", interrupt_second_call)
    with pytest.raises(KeyboardInterrupt):
        network_resume_training(spark, awkward_data, str(tmp_path), steps=5)
    assert (
        to_sorted_rows(
            network_resume_training(spark, awkward_data, str(tmp_path), steps=5)
        )
        == expected
    )
    assert start_steps[:4] == [0, 2, 2, 4]


def test_checkpoint_is_ignored_when_training_data_changes(
    spark, awkward_data, tmp_path
):
    train_df = spark.read.parquet(f"{awkward_data}/passengers_train.parquet")
    train_df.withColumn("fare", train_df.fare + 50).write.parquet(
        str(tmp_path / "changed")
    )
    changed_inputs = {
        "passengers_train": str(tmp_path / "changed"),
        "saved_networks": f"{awkward_data}/saved_networks.parquet",
    }
    before = to_sorted_rows(
        network_resume_training(spark, awkward_data, str(tmp_path), steps=2)
    )
    after = to_sorted_rows(
        network_resume_training(spark, changed_inputs, str(tmp_path), steps=2)
    )
    assert (
        before
        != after
        == to_sorted_rows(network_resume_training(spark, changed_inputs, steps=2))
    )


def test_initial_and_final_losses_match_saved_networks(spark, awkward_data, tmp_path):
    losses_df = network_resume_training(spark, awkward_data, str(tmp_path), steps=3)
    paths_by_step = {
        0: f"{awkward_data}/saved_networks.parquet",
        3: str(tmp_path / "saved_networks"),
    }
    for step, path in paths_by_step.items():
        inputs = {
            "saved_networks": path,
            "passengers_eval": f"{awkward_data}/passengers_train.parquet",
        }
        expected = to_sorted_rows(
            network_evaluation(spark, inputs).select("variant", "log_loss")
        )
        assert_same_rows(
            to_sorted_rows(losses_df.filter(losses_df.step == step).drop("step")),
            expected,
        )


def test_returns_no_losses_without_valid_passengers(spark, empty_data):
    assert network_resume_training(spark, empty_data).count() == 0
