"""Fit individual models with MLlib.

Training data has a ``label`` column and the columns that ``featurise`` turns into a ``features``
array. Rows are deduplicated and weighted by their count, so duplicates add no training cost.
"""

import math
from collections.abc import Callable

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tallyfold.learning.blocks import task_count
from tallyfold.session import cached

# MLlib caches a task's rows as objects, and boosting reads them several times within one task.
MAX_TASK_VALUES = 4_000_000

Featuriser = Callable[[DataFrame], DataFrame]


def logistic_regression(steps: int) -> Estimator:
    """Build an unpenalised logistic regression with an intercept."""
    return LogisticRegression(family="binomial", maxIter=steps, regParam=0.0)


def boosted_trees(steps: int, depth: int, learning_rate: float, seed: int) -> Estimator:
    """Build a gradient-boosted tree classifier with logistic loss. All features must be 0 or 1.

    For non-binary features, MLlib would take thresholds from a partitioning-dependent sample.
    """
    return GBTClassifier(
        maxIter=steps, maxDepth=depth, stepSize=learning_rate, seed=seed
    )


def requires_binary_features(estimator: Estimator) -> bool:
    """Return whether the estimator accepts only binary (0/1) features."""
    return isinstance(estimator, GBTClassifier)


def fit_predict_probability(
    estimator: Estimator,
    featurise: Featuriser,
    train_df: DataFrame,
    scoring_df: DataFrame,
) -> DataFrame:
    """Fit a binary classifier and add the positive-class ``probability`` to ``scoring_df``.

    The probability equals the label if all training rows are identical, and 0.5 if there are none.
    """
    with cached(
        train_df.groupBy(*train_df.columns).agg(count("*").alias("weight"))
    ) as distinct_df:
        num_distinct = distinct_df.count()
        first_row = featurise(distinct_df).first()
        if num_distinct < 2:
            return scoring_df.withColumn(
                "probability", lit(float(first_row.label) if num_distinct else 0.5)
            )
        width = len(first_row.features)
        model = _fit(
            estimator,
            featurise(_rebalance_partitions(distinct_df, num_distinct * width)),
            width,
        )
    vectors_df = featurise(scoring_df).withColumn(
        "_vector", array_to_vector("features")
    )
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(vectors_df).select(*scoring_df.columns, probability)


def _rebalance_partitions(rows: DataFrame, values: int) -> DataFrame:
    """Coalesce small inputs, and repartition large ones into even partitions of bounded size.

    ``coalesce`` can neither add partitions nor balance them, so large inputs need a shuffle.
    """
    num_tasks = task_count(rows, values)
    min_partitions = math.ceil(values / MAX_TASK_VALUES)
    if min_partitions == 1:
        return rows.coalesce(num_tasks)
    return rows.repartition(max(num_tasks, min_partitions), *rows.columns)


def _fit(estimator: Estimator, examples: DataFrame, width: int) -> Model:
    # Declaring the class count saves MLlib a pass to infer it, and handles single-class data.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    attr_type = "binary" if requires_binary_features(estimator) else "numeric"
    feature_metadata = {
        "ml_attr": {
            "num_attrs": width,
            "attrs": {attr_type: [{"idx": n} for n in range(width)]},
        }
    }
    columns = [
        array_to_vector("features").alias("_vector", metadata=feature_metadata),
        col("label").cast("double").alias("label", metadata=label_metadata),
    ]
    weighted_estimator = (
        estimator.copy().setFeaturesCol("_vector").setWeightCol("weight")
    )
    return weighted_estimator.fit(examples.select(*columns, "weight"))
