"""Binary classification metrics. The aggregate metrics are null for an empty group."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, count, count_if, greatest, log, try_divide, when

# Clip probabilities this far from 0 and 1, so a confident wrong prediction has a finite loss.
PROBABILITY_MARGIN = 1e-7


def predict_label(probability: Column) -> Column:
    """Return 1 if the probability is above 0.5, otherwise 0."""
    return (probability > 0.5).cast("int")


def accuracy(label: Column, prediction: Column) -> Column:
    """Compute the fraction of predictions that match their label."""
    return avg((label == prediction).cast("int"))


def majority_count(label: Column) -> Column:
    """Count the rows in the majority class."""
    return greatest(count_if(label == 1), count_if(label == 0))


def baseline_accuracy(label: Column) -> Column:
    """Compute the accuracy of always predicting the majority class."""
    return try_divide(majority_count(label), count(label))


def log_loss(label: Column, probability: Column) -> Column:
    """Compute the mean cross-entropy, in nats, of positive-class probabilities."""
    clipped = (
        when(probability < PROBABILITY_MARGIN, PROBABILITY_MARGIN)
        .when(probability > 1 - PROBABILITY_MARGIN, 1 - PROBABILITY_MARGIN)
        .otherwise(probability)
    )
    return avg(-log(when(label == 1, clipped).when(label == 0, 1 - clipped)))
