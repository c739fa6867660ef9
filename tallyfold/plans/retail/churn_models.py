"""Decision tree churn models, using a random train/test split (50/50 by default)."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, xxhash64

from tallyfold.catalog import job
from tallyfold.functions.months import DEFAULT_PERIODS, ChurnPeriods
from tallyfold.functions.vectors import assemble_features
from tallyfold.learning.blocks import BlockDataset, Split
from tallyfold.learning.full_trees import FullTree
from tallyfold.learning.models import LEAF, TreeModel
from tallyfold.learning.trees import TreeParams, TreeTrainer
from tallyfold.operators import metrics
from tallyfold.operators.cleaning import complete_rows
from tallyfold.operators.sampling import TRAIN, with_train_test_split
from tallyfold.plans.retail.churn import (
    compute_churn_status,
    in_period,
    aggregate_invoices,
)
from tallyfold.plans.retail.lines import read_clean_lines
from tallyfold.sources.output import JobOutput
from tallyfold.sources.schemas import LABELLED_INVOICES
from tallyfold.sources.tables import Inputs, read_table

TEST_SHARE = 0.5
SEED = 0

INVOICE_FEATURES = ("invoice", "value_m", "invoice_month", "customer_id")
HISTORY_FEATURES = ("invoices", "gross_value", "idle_months")

# The risk score is a leaf's churn rate, so each leaf needs enough samples to estimate it.
RISK_TREE = TreeParams(max_depth=4, min_leaf_share=0.08)
RISK_TREE_BINS = 128

log = logging.getLogger(__name__)


def buying_history(lines: DataFrame, periods: ChurnPeriods) -> DataFrame:
    """Build features for each first-period customer from that period only, plus a ``churn`` label.

    ``idle_months`` counts the months from the customer's latest invoice to the end of the period.
    """
    in_first = in_period(periods.first)
    customers = compute_churn_status(
        aggregate_invoices(lines),
        periods,
        invoices=count_if(in_first),
        gross_value=F.sum(when(in_first, col("value_m"))),
        idle_months=periods.first.end - F.max(when(in_first, col("month_index"))),
    )
    churn = col("churned").cast("int").alias("churn")
    return customers.filter("in_first").select("customer_id", *HISTORY_FEATURES, churn)


@job
def train_test_split(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Randomly split complete labelled invoices into exact-size train/test sets and write both."""
    invoices = _split_invoices(spark, inputs, test_share, seed)
    stored = JobOutput(spark, output, "train_test_split").table(
        "invoices", invoices, ["side"]
    )
    return stored.select("invoice", "churn", "side")


@job
def churn_model(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    features: Sequence[str] = INVOICE_FEATURES,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Fit an unpruned decision tree on labelled invoices and predict churn for all complete rows.

    Train and test accuracy are reported to show overfitting. A feature list that includes the label
    is rejected. Invoice IDs may be strings, as in the output of ``churn_training_table``; they then
    identify rows but are excluded from the features. The job writes the tree and the predictions.
    """
    out = JobOutput(spark, output, "churn_model")
    invoices = _split_invoices(spark, inputs, test_share, seed)
    if dict(invoices.dtypes)["invoice"] == "string" and "invoice" in features:
        log.info(
            "the invoices are not all numbers, so they are left out of the features"
        )
        features = [name for name in features if name != "invoice"]
    tree = FullTree.fit(
        _select_training_rows(invoices, "invoice", features),
        len(features),
        out.path("tree"),
    )
    scoring_df = invoices.select(
        "invoice", "churn", "side", assemble_features(features).alias("features")
    )
    predictions = out.table("predictions", tree.with_prediction(scoring_df, "int"))
    out.report(
        "accuracy",
        predictions.groupBy("side").agg(
            count("*").alias("invoices"),
            metrics.accuracy(col("churn"), col("prediction")).alias("accuracy"),
            metrics.baseline_accuracy(col("churn")).alias("baseline_accuracy"),
        ),
    )
    return predictions


@job
def churn_risk_from_history(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    periods: ChurnPeriods = DEFAULT_PERIODS,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Estimate each first-period customer's churn risk from their purchases in that period."""
    out = JobOutput(spark, output, "churn_risk_from_history")
    history = out.table(
        "buying_history", buying_history(read_clean_lines(spark, inputs), periods)
    )
    customers = with_train_test_split(history, "customer_id", test_share, seed)
    train_df = _select_training_rows(customers, "customer_id", HISTORY_FEATURES)
    with BlockDataset.pack(train_df, len(HISTORY_FEATURES), history.count()) as blocks:
        (tree,) = TreeTrainer(blocks, RISK_TREE_BINS).fit([(RISK_TREE, Split())])
    return customers.withColumn("risk", _leaf_positive_rate(tree, HISTORY_FEATURES))


def _split_invoices(
    spark: SparkSession, inputs: Inputs, test_share: float, seed: int
) -> DataFrame:
    """Split complete invoices into train/test sets, casting IDs to bigint only if lossless."""
    string_id_table = replace(
        LABELLED_INVOICES, columns=LABELLED_INVOICES.columns | {"invoice": "string"}
    )
    invoices = read_table(spark, inputs, string_id_table)
    numeric_id = col("invoice").try_cast("bigint")
    if invoices.filter(~numeric_id.cast("string").eqNullSafe(col("invoice"))).isEmpty():
        invoices = invoices.withColumn("invoice", numeric_id)
    return with_train_test_split(complete_rows(invoices), "invoice", test_share, seed)


def _select_training_rows(
    df: DataFrame, key_col: str, features: Sequence[str]
) -> DataFrame:
    return df.filter(col("side") == TRAIN).select(
        xxhash64(key_col).alias("id"),
        col("churn").alias("label"),
        assemble_features(features, label="churn").alias("features"),
    )


def _leaf_positive_rate(
    tree: TreeModel, features: Sequence[str], node_index: int = 0
) -> Column:
    """Return the fraction of positive training labels in each row's leaf, or 0.5 if it is empty."""
    node = tree.nodes[node_index]
    counts = tree.class_counts[node_index]
    if node.feature == LEAF:
        return lit(counts[1] / sum(counts) if sum(counts) else 0.5)
    left, right = (
        _leaf_positive_rate(tree, features, child)
        for child in (node.left_node, node.right_node)
    )
    return when(col(features[node.feature]) <= node.threshold, left).otherwise(right)
