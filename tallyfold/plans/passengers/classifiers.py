"""Linear and boosted-tree classifiers on one-hot passenger features, compared with a neural net."""

import math
from functools import partial, reduce

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

from tallyfold.catalog import job
from tallyfold.functions.vectors import assemble_features
from tallyfold.learning import mllib
from tallyfold.learning.bin_edges import bin_edges
from tallyfold.learning.blocks import BlockDataset, Split
from tallyfold.operators import metrics
from tallyfold.operators.encoding import (
    MAX_ONE_HOT_CATEGORIES,
    Categories,
    with_one_hot,
)
from tallyfold.plans.passengers.features import fit_one_hot_categories
from tallyfold.plans.passengers.networks import TrainingConfig, train_networks
from tallyfold.plans.passengers.saved_networks import score_passengers
from tallyfold.plans.passengers.table import (
    CONTINUOUS_COLUMNS,
    INPUT_COLUMNS,
    SEED,
    PassengerDatasets,
    read_passengers,
    report_inputs,
    usable,
)
from tallyfold.session import run_concurrently
from tallyfold.sources.output import JobOutput
from tallyfold.sources.tables import Inputs

LINEAR_STEPS = 100
BOOSTING_STEPS = 10
BOOSTING_DEPTH = 3
BOOSTING_RATE = 0.3
BOOSTING_BINS = 32
# Each counting pass rescans a task's ages and fares. This many values, with their ids and labels,
# take 32 MB.
MAX_THRESHOLD_TASK_VALUES = 2_000_000


@job
def linear_survival_classifier(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    steps: int = LINEAR_STEPS,
    max_categories: int = MAX_ONE_HOT_CATEGORIES,
) -> DataFrame:
    """Fit a logistic regression, score the valid evaluation rows, and report accuracy."""
    out = JobOutput(spark, output, "linear_survival_classifier")
    estimator = mllib.logistic_regression(steps)
    return _classify(estimator, read_passengers(spark, inputs), max_categories, out)


@job
def boosted_survival_trees(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    steps: int = BOOSTING_STEPS,
    depth: int = BOOSTING_DEPTH,
    rate: float = BOOSTING_RATE,
    seed: int = SEED,
    max_categories: int = MAX_ONE_HOT_CATEGORIES,
) -> DataFrame:
    """Fit boosted trees, score the valid evaluation rows, and report accuracy."""
    estimator = mllib.boosted_trees(steps, depth, rate, seed)
    out = JobOutput(spark, output, "boosted_survival_trees")
    return _classify(estimator, read_passengers(spark, inputs), max_categories, out)


@job
def compare_classifiers(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    seed: int = SEED,
    max_categories: int = MAX_ONE_HOT_CATEGORIES,
) -> DataFrame:
    """Compare a linear model, boosted trees and a neural network with a majority-class baseline.

    The three models are trained concurrently, and the predictions of each are written.
    """
    passengers = read_passengers(spark, inputs)
    out = JobOutput(spark, output, "compare_classifiers")
    categories = fit_one_hot_categories(passengers.train, out, max_categories)
    score_with_estimator = partial(_fit_and_score, passengers, categories)
    tree_estimator = mllib.boosted_trees(
        BOOSTING_STEPS, BOOSTING_DEPTH, BOOSTING_RATE, seed
    )

    def score_with_network() -> DataFrame:
        networks = train_networks(
            passengers.train, ["plain"], TrainingConfig(seed=seed)
        ).networks()
        return score_passengers(usable(passengers.evaluation), networks)

    scorers = {
        "linear": partial(
            score_with_estimator, mllib.logistic_regression(LINEAR_STEPS)
        ),
        "boosted_trees": partial(score_with_estimator, tree_estimator),
        "network": score_with_network,
    }

    def evaluate_model(model_name: str) -> DataFrame:
        predictions_df = out.table(
            f"predictions/{model_name}", _select_predictions(scorers[model_name]())
        )
        correct_count = count_if(col("prediction") == col("survived"))
        return predictions_df.agg(lit(model_name), count("*"), correct_count)

    *count_dfs, _ = run_concurrently(
        spark,
        *[partial(evaluate_model, name) for name in scorers],
        lambda: report_inputs(passengers, out),
    )
    majority_count = metrics.majority_count(col("survived"))
    count_dfs.append(
        usable(passengers.evaluation).agg(lit("baseline"), count("*"), majority_count)
    )
    metrics_df = reduce(DataFrame.union, count_dfs).toDF(
        "model", "eval_rows", "correct"
    )
    accuracy = try_divide("correct", "eval_rows")
    return out.report("accuracy", metrics_df.withColumn("accuracy", accuracy))


def _fit_and_score(
    passengers: PassengerDatasets, categories: Categories, estimator: Estimator
) -> DataFrame:
    train_df = usable(passengers.train).select(
        *INPUT_COLUMNS, col("survived").alias("label")
    )
    featuriser = partial(
        with_one_hot, categories=categories, numeric=CONTINUOUS_COLUMNS
    )
    if mllib.requires_binary_features(estimator):
        thresholds = _compute_split_thresholds(usable(passengers.train))
        featuriser = _build_indicator_featuriser(thresholds, categories)
        train_df = train_df.withColumns(
            {name: _rounded_up(name, edges) for name, edges in thresholds.items()}
        )
    return mllib.fit_predict_probability(
        estimator, featuriser, train_df, usable(passengers.evaluation)
    )


def _compute_split_thresholds(train: DataFrame) -> dict[str, list[float]]:
    """Return each continuous column's candidate splits: its training quantiles, ascending."""
    df = train.select("passenger_id", "survived", assemble_features(CONTINUOUS_COLUMNS))
    df = df.toDF("id", "label", "features")
    num_features = len(CONTINUOUS_COLUMNS)
    blocks = BlockDataset.pack(
        df, num_features, df.count(), max_task_values=MAX_THRESHOLD_TASK_VALUES
    )
    with blocks:
        (edges,) = bin_edges(blocks, [Split()], BOOSTING_BINS)
    edges_by_column = zip(CONTINUOUS_COLUMNS, edges.tolist(), strict=True)
    return {
        name: sorted(set(column_edges[:-1])) for name, column_edges in edges_by_column
    }


def _rounded_up(name: str, thresholds: list[float]) -> Column:
    """Round a column up to the nearest threshold, which preserves its indicator features.

    Rows that no tree can distinguish become duplicates, and are fitted as a single row weighted by
    their count.
    """
    upper_bounds = [when(col(name) <= edge, edge) for edge in thresholds]
    return coalesce(*upper_bounds, lit(math.inf))


def _build_indicator_featuriser(
    thresholds: dict[str, list[float]], categories: Categories
) -> mllib.Featuriser:
    """Build a featuriser that encodes continuous columns as ``value > threshold`` indicators.

    Splitting on an indicator is equivalent to splitting the original column at that threshold.
    """
    indicators = {
        f"{name}_above_{index}": (col(name) > edge).cast("double")
        for name, edges in thresholds.items()
        for index, edge in enumerate(edges)
    }
    return lambda df: with_one_hot(
        df.withColumns(indicators), categories, list(indicators)
    )


def _select_predictions(scores_df: DataFrame) -> DataFrame:
    prediction = metrics.predict_label(col("probability")).alias("prediction")
    return scores_df.select("passenger_id", "survived", "probability", prediction)


def _classify(
    estimator: Estimator,
    passengers: PassengerDatasets,
    max_categories: int,
    out: JobOutput,
) -> DataFrame:
    categories = fit_one_hot_categories(passengers.train, out, max_categories)
    scores_df = _fit_and_score(passengers, categories, estimator)
    predictions_df = out.table("predictions", _select_predictions(scores_df))
    label = col("survived")
    out.report(
        "evaluation",
        predictions_df.agg(
            count("*").alias("eval_rows"),
            metrics.log_loss(label, col("probability")).alias("log_loss"),
            metrics.accuracy(label, col("prediction")).alias("accuracy"),
            metrics.baseline_accuracy(label).alias("baseline_accuracy"),
        ),
    )
    return predictions_df
