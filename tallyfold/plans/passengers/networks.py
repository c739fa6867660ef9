"""Train neural networks from scratch to predict survival, under five regularisation schemes.

The default architecture has two hidden layers of ten units. String columns are ordinal-encoded
with the sorted training vocabulary, and all features are standardised. Training uses Adam with a
decaying learning rate, on shuffled mini-batches that together cover every valid row.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfold.catalog import job
from tallyfold.learning.network import absorb_input_scaling, init_layers
from tallyfold.learning.network_training import AdamState, train_on_batches
from tallyfold.operators import encoding
from tallyfold.plans.passengers.saved_networks import (
    STEPS,
    VARIANTS,
    SurvivalNetwork,
    evaluate_scores,
    score_passengers,
    prepare_training_rows,
    write_networks,
)
from tallyfold.plans.passengers.table import (
    INPUT_COLUMNS,
    SEED,
    TEXT_COLUMNS,
    PassengerDatasets,
    read_passengers,
    report_inputs,
    usable,
)
from tallyfold.session import run_concurrently
from tallyfold.small_tables import create_literal_table
from tallyfold.sources.output import JobOutput
from tallyfold.sources.schemas import PASSENGERS_TRAIN
from tallyfold.sources.tables import Inputs, read_table

HIDDEN_UNITS = (10, 10)
BATCH_ROWS = 256
FIRST_RATE, LAST_RATE = 0.03, 0.001


class TrainingConfig(NamedTuple):
    """Hyperparameters. Batches exceed ``batch_rows`` if needed to cover every row in ``steps``."""

    steps: int = STEPS
    batch_rows: int = BATCH_ROWS
    hidden_units: Sequence[int] = HIDDEN_UNITS
    seed: int = SEED


class TrainingResult(NamedTuple):
    """Trained networks by variant, with the fitted categories and scaling statistics."""

    variants: dict[str, AdamState]
    categories: encoding.Categories
    scaling: encoding.ScalingStats

    def networks(self) -> list[SurvivalNetwork]:
        """Return the networks with scaling folded into their weights, for unscaled features."""
        _, means, scales = self.scaling
        return [
            SurvivalNetwork(
                variant,
                self.categories,
                absorb_input_scaling(state.layers, means, scales),
            )
            for variant, state in self.variants.items()
        ]


def train_networks(
    train_df: DataFrame, variants: Sequence[str], config: TrainingConfig
) -> TrainingResult:
    """Train the given variants together, with the same initial weights and mini-batches."""
    vocabulary_df = encoding.build_sorted_vocabulary(train_df, TEXT_COLUMNS)
    categories = encoding.collect_categories(vocabulary_df, TEXT_COLUMNS)
    features_df = prepare_training_rows(train_df, categories)
    scaling = encoding.fit_scaling(features_df, "features", len(INPUT_COLUMNS))
    layers = init_layers((len(INPUT_COLUMNS), *config.hidden_units, 1), config.seed)
    trained_states = train_on_batches(
        features_df.withColumn("features", scaling.apply(col("features"))),
        scaling.rows,
        [AdamState.start(layers, VARIANTS[variant]) for variant in variants],
        np.linspace(FIRST_RATE, LAST_RATE, config.steps).tolist(),
        config.batch_rows,
        config.seed,
    )
    return TrainingResult(
        dict(zip(variants, trained_states, strict=True)), categories, scaling
    )


@job
def survival_network_job(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    steps: int = STEPS,
    batch_rows: int = BATCH_ROWS,
    hidden_units: Sequence[int] = HIDDEN_UNITS,
    seed: int = SEED,
) -> DataFrame:
    """Train the unregularised network and return predicted and actual evaluation outcomes.

    The job writes the network and the predictions, and reports inputs, loss and accuracy.
    """
    out = JobOutput(spark, output, "survival_network_job")
    config = TrainingConfig(steps, batch_rows, hidden_units, seed)
    scores_df, _ = _train_and_evaluate(
        read_passengers(spark, inputs), ["plain"], config, out
    )
    return scores_df.drop("variant", "survived")


@job
def compare_regularisers(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    steps: int = STEPS,
    batch_rows: int = BATCH_ROWS,
    hidden_units: Sequence[int] = HIDDEN_UNITS,
    seed: int = SEED,
) -> DataFrame:
    """Train the network under each regulariser, and compare evaluation loss and accuracy.

    The job writes the networks, and every variant's predictions with the actual outcomes.
    """
    out = JobOutput(spark, output, "compare_regularisers")
    config = TrainingConfig(steps, batch_rows, hidden_units, seed)
    _, metrics_df = _train_and_evaluate(
        read_passengers(spark, inputs), [*VARIANTS], config, out
    )
    return metrics_df.select(
        "variant", "eval_rows", col("log_loss").alias("loss"), "accuracy"
    )


@job
def penalised_network_weights(
    spark: SparkSession,
    inputs: Inputs,
    *,
    steps: int = STEPS,
    batch_rows: int = BATCH_ROWS,
    hidden_units: Sequence[int] = HIDDEN_UNITS,
    seed: int = SEED,
) -> DataFrame:
    """Return the weights learned on standardised features with an L1 and with an L2 penalty."""
    return _tabulate_weights(
        spark,
        inputs,
        ["l1", "l2"],
        TrainingConfig(steps, batch_rows, hidden_units, seed),
    )


@job
def max_norm_network_weights(
    spark: SparkSession,
    inputs: Inputs,
    *,
    steps: int = STEPS,
    batch_rows: int = BATCH_ROWS,
    hidden_units: Sequence[int] = HIDDEN_UNITS,
    seed: int = SEED,
) -> DataFrame:
    """Return the weights learned on standardised features under max-norm, with and without L2."""
    config = TrainingConfig(steps, batch_rows, hidden_units, seed)
    return _tabulate_weights(spark, inputs, ["max_norm", "max_norm_l2"], config)


@job
def network_training_history(
    spark: SparkSession,
    inputs: Inputs,
    *,
    steps: int = STEPS,
    batch_rows: int = BATCH_ROWS,
    hidden_units: Sequence[int] = HIDDEN_UNITS,
    seed: int = SEED,
) -> DataFrame:
    """Return the unregularised network's loss and accuracy on each batch, before its update."""
    config = TrainingConfig(steps, batch_rows, hidden_units, seed)
    result = train_networks(
        read_table(spark, inputs, PASSENGERS_TRAIN), ["plain"], config
    )
    rows = [
        (step, *batch_metrics)
        for step, batch_metrics in enumerate(result.variants["plain"].history, 1)
    ]
    return create_literal_table(
        spark, rows, "step int, batch_rows bigint, loss double, accuracy double"
    )


def _train_and_evaluate(
    passengers: PassengerDatasets,
    variants: Sequence[str],
    config: TrainingConfig,
    out: JobOutput,
) -> tuple[DataFrame, DataFrame]:
    networks, _ = run_concurrently(
        out.spark,
        lambda: train_networks(passengers.train, variants, config).networks(),
        lambda: report_inputs(passengers, out),
    )
    scores_df, _ = run_concurrently(
        out.spark,
        lambda: out.table(
            "predictions", score_passengers(usable(passengers.evaluation), networks)
        ),
        lambda: write_networks(networks, out),
    )
    return scores_df, out.report("evaluation", evaluate_scores(scores_df, networks))


def _tabulate_weights(
    spark: SparkSession, inputs: Inputs, variants: Sequence[str], config: TrainingConfig
) -> DataFrame:
    """Train the variants and return one row per weight.

    Layers and units are numbered from 1. Input 0 is the bias.
    """
    result = train_networks(
        read_table(spark, inputs, PASSENGERS_TRAIN), variants, config
    )
    rows = [
        (variant, layer_index + 1, unit_index + 1, input_index, float(weight))
        for variant, state in result.variants.items()
        for layer_index, layer in enumerate(state.layers)
        for (unit_index, input_index), weight in np.ndenumerate(layer)
    ]
    schema = "variant string, layer int, unit int, input_no int, weight double"
    return create_literal_table(spark, rows, schema)
