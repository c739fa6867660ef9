"""Feature engineering for passenger data. Encodings are fitted on the training table only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if

from tallyfold.catalog import job
from tallyfold.operators import encoding
from tallyfold.operators.sampling import assign_shuffled_batches
from tallyfold.plans.passengers.table import (
    CONTINUOUS_COLUMNS,
    ONE_HOT_COLUMNS,
    SEED,
    TEXT_COLUMNS,
    read_passengers,
)
from tallyfold.small_tables import create_literal_table
from tallyfold.sources.output import JobOutput
from tallyfold.sources.schemas import PASSENGERS_TRAIN
from tallyfold.sources.tables import Inputs, read_table


def fit_one_hot_categories(
    train_df: DataFrame, out: JobOutput, max_categories: int
) -> encoding.Categories:
    """Collect each one-hot column's categories in first-seen order and save their positions."""
    vocabulary_df = encoding.build_first_seen_vocabulary(
        train_df, ONE_HOT_COLUMNS, "passenger_id"
    )
    categories = encoding.collect_categories(
        vocabulary_df, ONE_HOT_COLUMNS, max_categories
    )
    entries = [(name, value) for name, values in categories.items() for value in values]
    rows = [(position, *entry) for position, entry in enumerate(entries)]
    schema = "position int, column_name string, category string"
    out.table(
        "one_hot_vocabulary", create_literal_table(out.spark, rows, schema).coalesce(1)
    )
    return categories


@job
def category_codes(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Ordinal-encode the string columns of both tables using the sorted training vocabulary.

    The vocabulary is saved. Nulls and categories unseen in training are encoded as -1.
    """
    passengers = read_passengers(spark, inputs)
    out = JobOutput(spark, output, "category_codes")
    vocabulary_df = out.table(
        "vocabulary", encoding.build_sorted_vocabulary(passengers.train, TEXT_COLUMNS)
    )
    encoded_df = encoding.with_category_codes(
        passengers.stacked(), vocabulary_df, TEXT_COLUMNS
    )
    return encoded_df.select(
        "dataset", "passenger_id", *[f"{name}_code" for name in TEXT_COLUMNS]
    )


@job
def category_code_mismatch(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find categories missing from one table, and codes that differ if each is encoded alone."""
    return encoding.compare_vocabularies(*read_passengers(spark, inputs), TEXT_COLUMNS)


@job
def survival_by_category(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute outcome counts and the survival rate for each category in the training table.

    The counts of relatives are treated as categorical, and null is its own category. Rows with a
    label other than 0 or 1 are excluded.
    """
    labelled_df = read_table(spark, inputs, PASSENGERS_TRAIN).filter(
        col("survived").isin(0, 1)
    )
    return (
        encoding.unpivot_categories(labelled_df, ONE_HOT_COLUMNS, "survived")
        .groupBy("column_name", "category")
        .agg(
            count_if(col("survived") == 1).alias("survivors"),
            count_if(col("survived") == 0).alias("victims"),
            avg("survived").alias("survival_rate"),
        )
    )


@job
def one_hot_features(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    max_categories: int = encoding.MAX_ONE_HOT_CATEGORIES,
) -> DataFrame:
    """Build feature vectors from the one-hot columns, age and fare, and save the vocabulary."""
    passengers = read_passengers(spark, inputs)
    out = JobOutput(spark, output, "one_hot_features")
    categories = fit_one_hot_categories(passengers.train, out, max_categories)
    features_df = encoding.with_one_hot(
        passengers.stacked(), categories, CONTINUOUS_COLUMNS
    )
    return features_df.select("dataset", "passenger_id", "features", "unseen_columns")


@job
def shuffle_batches(
    spark: SparkSession,
    inputs: Inputs,
    *,
    batch_size: int = 5,
    epochs: int = 2,
    seed: int = SEED,
) -> DataFrame:
    """Shuffle the training rows for each epoch and assign them to mini-batches."""
    labels_df = read_table(spark, inputs, PASSENGERS_TRAIN).select(
        "passenger_id", "survived"
    )
    return assign_shuffled_batches(labels_df, "passenger_id", batch_size, epochs, seed)
