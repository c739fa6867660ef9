"""Scoring, evaluation and resumed training for saved survival networks."""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, floor, least, lit, posexplode

from tallyfold.catalog import job
from tallyfold.functions.values import percentage
from tallyfold.learning.blocks import BlockDataset
from tallyfold.learning.network import Layers, Regulariser, predict_network_probability
from tallyfold.learning.network_progress import train_with_checkpoints
from tallyfold.learning.network_training import AdamState, evaluate_networks
from tallyfold.operators import metrics
from tallyfold.operators.encoding import Categories, assemble_encoded_features
from tallyfold.plans.passengers.table import INPUT_COLUMNS, actual_outcome, usable
from tallyfold.small_tables import collect_at_most, create_literal_table
from tallyfold.sources.output import JobOutput
from tallyfold.sources.schemas import PASSENGERS_EVAL, PASSENGERS_TRAIN, SAVED_NETWORKS
from tallyfold.sources.tables import Inputs, read_table

STEPS = 200
MAX_NETWORKS = 1000

# The regularisation schemes to compare, keyed by variant name.
VARIANTS = {
    "plain": Regulariser(),
    "l1": Regulariser(l1=0.01),
    "l2": Regulariser(l2=0.01),
    "max_norm": Regulariser(max_norm=2.0),
    "max_norm_l2": Regulariser(l2=0.01, max_norm=2.0),
}

# A network needs far more compute per value than a linear model, so its tasks can be smaller.
MIN_TASK_VALUES = 100_000


class SurvivalNetwork(NamedTuple):
    """A network that takes unscaled features, with the categories that encode string columns."""

    variant: str
    categories: Categories
    layers: Layers


def read_networks(spark: SparkSession, inputs: Inputs) -> list[SurvivalNetwork]:
    """Load the networks in the ``saved_networks`` table, sorted by variant."""
    rows = collect_at_most(
        read_table(spark, inputs, SAVED_NETWORKS), MAX_NETWORKS, "networks"
    )
    if not rows:
        raise LookupError("there are no saved networks")
    return [
        SurvivalNetwork(
            row.variant,
            row.categories.asDict(),
            [np.column_stack([layer.biases, layer.weights]) for layer in row.layers],
        )
        for row in sorted(rows, key=lambda row: row.variant)
    ]


def write_networks(networks: Sequence[SurvivalNetwork], out: JobOutput) -> None:
    """Write networks as a ``saved_networks`` table, which other jobs can take as input."""
    rows = [
        (
            variant,
            categories,
            [
                {"weights": layer[:, 1:].tolist(), "biases": layer[:, 0].tolist()}
                for layer in layers
            ],
        )
        for variant, categories, layers in networks
    ]
    out.table(
        SAVED_NETWORKS.name,
        create_literal_table(out.spark, rows, SAVED_NETWORKS.ddl).coalesce(1),
    )


def prepare_training_rows(
    passengers_df: DataFrame, categories: Categories
) -> DataFrame:
    """Return ``id``, ``label`` and the unscaled ``features`` of the valid passenger rows."""
    return usable(passengers_df).select(
        col("passenger_id").alias("id"),
        col("survived").alias("label"),
        assemble_encoded_features(INPUT_COLUMNS, categories).alias("features"),
    )


def score_passengers(
    passengers_df: DataFrame, networks: Sequence[SurvivalNetwork]
) -> DataFrame:
    """Score every passenger with every network in one scan, and format the results for display.

    The result has ``variant``, ``passenger_id``, ``survived``, ``probability`` (null if a numeric
    feature is missing), ``predicted_survival`` and ``actual_outcome``.
    """
    encodings = {repr(network.categories): network.categories for network in networks}
    inputs = array(
        *[
            assemble_encoded_features(INPUT_COLUMNS, categories)
            for categories in encodings.values()
        ]
    )
    encoding_indices = lit(
        [list(encodings).index(repr(network.categories)) for network in networks]
    )
    variants = posexplode(lit([network.variant for network in networks]))
    exploded_df = passengers_df.withColumn("inputs", inputs).select(
        "passenger_id", "survived", "inputs", variants.alias("position", "variant")
    )
    position = col("position")
    layers = [network.layers for network in networks]
    probability = predict_network_probability(
        layers, position, col("inputs")[encoding_indices[position]]
    )
    return exploded_df.withColumn("probability", probability).select(
        "variant",
        "passenger_id",
        "survived",
        "probability",
        percentage(col("probability")).alias("predicted_survival"),
        actual_outcome().alias("actual_outcome"),
    )


def evaluate_scores(
    scores_df: DataFrame, networks: Sequence[SurvivalNetwork]
) -> DataFrame:
    """Aggregate the scores of valid rows into each network's unpenalised log loss and accuracy."""
    label = col("survived")
    probability = col("probability")
    metrics_df = scores_df.groupBy("variant").agg(
        count("*").alias("eval_rows"),
        metrics.log_loss(label, probability).alias("log_loss"),
        metrics.accuracy(label, metrics.predict_label(probability)).alias("accuracy"),
        metrics.baseline_accuracy(label).alias("baseline_accuracy"),
    )
    variants = [(network.variant,) for network in networks]
    variants_df = create_literal_table(
        scores_df.sparkSession, variants, "variant string"
    )
    return variants_df.join(metrics_df, "variant", "left").fillna(0, "eval_rows")


@job
def network_predictions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each saved network's prediction and the actual outcome for every evaluation row."""
    passengers_df = read_table(spark, inputs, PASSENGERS_EVAL, spread=True)
    return score_passengers(passengers_df, read_networks(spark, inputs)).drop(
        "survived"
    )


@job
def network_evaluation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each saved network's log loss, accuracy and baseline on the valid evaluation rows."""
    networks = read_networks(spark, inputs)
    passengers_df = usable(read_table(spark, inputs, PASSENGERS_EVAL))
    return evaluate_scores(score_passengers(passengers_df, networks), networks)


@job
def network_calibration(
    spark: SparkSession, inputs: Inputs, *, bins: int = 10
) -> DataFrame:
    """Compare each saved network's predicted and actual survival rates by probability bin.

    This shows whether the predicted probabilities are well calibrated. Empty bins are omitted.
    """
    passengers_df = usable(read_table(spark, inputs, PASSENGERS_EVAL))
    bin_index = least(floor(col("probability") * bins), lit(bins - 1)).cast("int")
    return (
        score_passengers(passengers_df, read_networks(spark, inputs))
        .groupBy("variant", bin_index.alias("bin"))
        .agg(
            count("*").alias("passengers"),
            avg("probability").alias("predicted_rate"),
            avg("survived").alias("actual_rate"),
        )
    )


@job
def network_resume_training(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    steps: int = STEPS,
    rate: float = 0.001,
) -> DataFrame:
    """Resume full-batch training of the saved networks, each with its variant's regulariser.

    The result has each network's training loss after every step, from step 0. The final networks
    are written as ``saved_networks``. An interrupted run resumes from its checkpoint in ``output``.
    """
    passengers_df = read_table(spark, inputs, PASSENGERS_TRAIN)
    out = JobOutput(spark, output, "network_resume_training")
    row_count = usable(passengers_df).count()
    networks_by_encoding = defaultdict(list)
    for network in read_networks(spark, inputs):
        networks_by_encoding[repr(network.categories)].append(network)

    final_networks, loss_rows = [], []
    for networks in networks_by_encoding.values():
        if not row_count:
            final_networks += networks
            continue
        train_df = prepare_training_rows(passengers_df, networks[0].categories)
        initial_states = [
            AdamState.start(network.layers, VARIANTS[network.variant])
            for network in networks
        ]
        blocks = BlockDataset.pack(
            train_df, len(INPUT_COLUMNS), row_count, min_task_values=MIN_TASK_VALUES
        )
        with blocks:
            trained_states = train_with_checkpoints(
                spark, blocks, initial_states, steps, rate, out.path("progress")
            )
            final_metrics = evaluate_networks(blocks, trained_states)
        for network, state, (rows_seen, total_loss, *_) in zip(
            networks, trained_states, final_metrics, strict=True
        ):
            loss_curve = [
                *(entry.loss for entry in state.history),
                total_loss / rows_seen,
            ]
            loss_rows += [(network.variant, *point) for point in enumerate(loss_curve)]
            final_networks.append(network._replace(layers=state.layers))
    write_networks(final_networks, out)
    return create_literal_table(
        spark, loss_rows, "variant string, step int, log_loss double"
    )
