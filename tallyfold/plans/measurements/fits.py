"""Fit single models on the full wide table and return their weights or nodes for inspection.

Only usable rows are included: those with a 0/1 target and no missing features. Features are not
scaled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyfold.catalog import job
from tallyfold.learning.blocks import Split
from tallyfold.learning.least_squares import BayesianRidge, Lasso
from tallyfold.learning.margins import MarginParams, MarginTrainer
from tallyfold.learning.models import LEAF, MarginModel
from tallyfold.learning.moments import Moments, compute_split_moments
from tallyfold.learning.trees import TreeParams, TreeTrainer
from tallyfold.plans.measurements.table import read_wide_table
from tallyfold.small_tables import create_literal_table
from tallyfold.sources.schemas import feature_names
from tallyfold.sources.tables import Inputs

ALL_ROWS = Split()
PATH_ALPHAS = (0.001, 0.01, 0.1, 1.0)
READABLE_TREE_BINS = 128


@job
def logistic_regression_weights(
    spark: SparkSession, inputs: Inputs, *, c: float = 1.0
) -> DataFrame:
    """Fit L1- and L2-regularised logistic regressions; return their weights and objectives."""
    params_by_penalty = {
        penalty: MarginParams("logistic", c, penalty) for penalty in ("l1", "l2")
    }
    return _classifier_weights(spark, inputs, "penalty", params_by_penalty)


@job
def linear_svm_weights(
    spark: SparkSession, inputs: Inputs, *, c: float = 1.0
) -> DataFrame:
    """Fit linear SVMs with hinge and squared hinge loss; return their weights and objectives."""
    params_by_loss = {
        loss: MarginParams(loss, c) for loss in ("hinge", "squared_hinge")
    }
    return _classifier_weights(spark, inputs, "loss", params_by_loss)


@job
def lasso_path(
    spark: SparkSession, inputs: Inputs, *, alphas: Sequence[float] = PATH_ALPHAS
) -> DataFrame:
    """Compute the lasso regularisation path, showing which weights stay non-zero as alpha grows."""
    moments, rows = _moments(spark, inputs), []
    for alpha_no, alpha in enumerate(alphas if moments.rows else (), start=1):
        model = Lasso(alpha).solve(moments)
        objective = Lasso(alpha).objective(moments, model.weights)
        rows += [
            (alpha_no, alpha, term, weight, objective)
            for term, weight in _get_coefficients(model)
        ]
    schema = "alpha_no int, alpha double, term string, weight double, objective double"
    return create_literal_table(spark, rows, schema)


@job
def bayesian_ridge_weights(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Fit a Bayesian ridge regression and return its weights and estimated precisions.

    The result is empty unless both classes are present.
    """
    moments, rows = _moments(spark, inputs), []
    if moments.yy > 0:
        model, *precisions = BayesianRidge().posterior(moments)
        rows = [
            (term, weight, *precisions) for term, weight in _get_coefficients(model)
        ]
    schema = (
        "term string, weight double, noise_precision double, weight_precision double"
    )
    return create_literal_table(spark, rows, schema)


@job
def decision_tree_nodes(
    spark: SparkSession, inputs: Inputs, *, max_depth: int = 4
) -> DataFrame:
    """Fit a shallow decision tree using Gini impurity and return its nodes with their row counts.

    The root is node 1. At node k, values <= the threshold go to node 2k and the rest to 2k+1.
    """
    with read_wide_table(spark, inputs).blocks() as blocks:
        trainer = TreeTrainer(blocks, READABLE_TREE_BINS)
        feature_cols = feature_names(blocks.width)
        (tree,) = trainer.fit([(TreeParams(max_depth=max_depth), ALL_ROWS)])
    node_ids, rows = {0: 1}, []
    for index, (node, class_counts) in enumerate(
        zip(tree.nodes, tree.class_counts, strict=True)
    ):
        node_id = node_ids[index]
        split_rule = (None, None)
        if node.feature != LEAF:
            node_ids |= {node.left_node: 2 * node_id, node.right_node: 2 * node_id + 1}
            split_rule = (feature_cols[node.feature], node.threshold)
        if sum(class_counts):
            rows.append(
                (node_id, *split_rule, sum(class_counts), class_counts[1], node.label)
            )
    schema = "node int, feature string, threshold double, row_count bigint, positives bigint, label int"
    return create_literal_table(spark, rows, schema)


def _moments(spark: SparkSession, inputs: Inputs) -> Moments:
    return compute_split_moments(read_wide_table(spark, inputs).blocks(), [ALL_ROWS])[
        ALL_ROWS
    ]


def _get_coefficients(model: MarginModel) -> list[tuple[str, float]]:
    feature_cols = feature_names(len(model.weights))
    return [
        ("intercept", model.intercept),
        *zip(feature_cols, model.weights.tolist(), strict=True),
    ]


def _classifier_weights(
    spark: SparkSession,
    inputs: Inputs,
    name_col: str,
    params_by_name: Mapping[str, MarginParams],
) -> DataFrame:
    """Return fitted coefficients per named parameter set; empty unless both classes are present."""
    trials = [(params, ALL_ROWS) for params in params_by_name.values()]
    rows = []
    with read_wide_table(spark, inputs).blocks() as blocks:
        if blocks.class_counts([ALL_ROWS]).all():
            trainer = MarginTrainer(blocks)
            models = trainer.fit(trials)
            objectives = trainer.objectives(trials, models)
            for name, model, objective in zip(
                params_by_name, models, objectives, strict=True
            ):
                rows += [
                    (name, term, weight, objective)
                    for term, weight in _get_coefficients(model)
                ]
    schema = f"{name_col} string, term string, weight double, objective double"
    return create_literal_table(spark, rows, schema)
