"""Scoring, ensemble voting and evaluation using ``saved_models``. No models are trained here."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from tallyfold.catalog import job
from tallyfold.learning.families import MODEL_FAMILIES, ENSEMBLE_FAMILIES, ModelFamily
from tallyfold.learning.model_store import load_fold_models
from tallyfold.learning.models import FoldModel
from tallyfold.learning.scoring import (
    select_held_out_scores,
    score_column_name,
    with_model_scores,
)
from tallyfold.operators import metrics
from tallyfold.operators.ordering import drop_last_per_group
from tallyfold.plans.measurements.folds import held_out_rows, listed_keys
from tallyfold.plans.measurements.table import (
    FOLDS,
    WideTable,
    has_target,
    read_wide_table,
    with_feature_text,
    write_feature_csv,
)
from tallyfold.plans.measurements.voting import (
    model_keys,
    predictions_by_model,
    with_held_out_vote,
    with_vote,
    write_submission,
)
from tallyfold.session import cached, checkpoint_dataframe, run_concurrently
from tallyfold.small_tables import create_literal_table
from tallyfold.sources.output import JobOutput
from tallyfold.sources.schemas import SAVED_MODELS, WIDE_TEST
from tallyfold.sources.tables import Inputs, read_table

MATCHED_FAMILIES = ("logistic", "svm_linear", "svm_poly", "lasso", "decision_tree")


def load_saved_models(
    spark: SparkSession,
    inputs: Inputs,
    families: Sequence[ModelFamily],
    folds: int,
    num_features: int,
) -> list[FoldModel]:
    """Load all fold models for the given families; fail on a missing model or feature mismatch."""
    return load_fold_models(
        read_table(spark, inputs, SAVED_MODELS),
        model_keys(families, folds),
        num_features,
    )


def first_fold_scores(spark: SparkSession, inputs: Inputs, folds: int) -> DataFrame:
    """Return each row's scores and vote from the first fold that contains it, without features.

    Rows are scored by every fold's models during the scan, so the join moves scores, not features.
    """
    df, num_features = read_wide_table(spark, inputs)
    models = load_saved_models(spark, inputs, MODEL_FAMILIES, folds, num_features)
    model_scores_df = with_model_scores(df, models, num_features).drop("features")
    fold_df = model_scores_df.join(
        _first_fold_per_id(spark, inputs, folds), "id", "left"
    )
    return with_vote(select_held_out_scores(fold_df, models))


@job
def score_with_fold_models(
    spark: SparkSession, inputs: Inputs, *, folds: int = FOLDS
) -> DataFrame:
    """Score ``wide_test`` with one column per ensemble fold model; null if a feature is missing."""
    df, num_features = read_wide_table(spark, inputs, WIDE_TEST)
    models = load_saved_models(spark, inputs, ENSEMBLE_FAMILIES, folds, num_features)
    return with_model_scores(df, models, num_features).drop("features")


@job
def saved_model_submission(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    folds: int = FOLDS
) -> DataFrame:
    """Score ``wide_test`` by the saved ensemble's majority vote; write ids and scores as CSV."""
    test_table = read_wide_table(spark, inputs, WIDE_TEST)
    models = load_saved_models(
        spark, inputs, ENSEMBLE_FAMILIES, folds, test_table.width
    )
    return write_submission(
        test_table, models, JobOutput(spark, output, "saved_model_submission")
    )


@job
def stitch_fold_scores(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    folds: int = FOLDS
) -> DataFrame:
    """Return out-of-fold scores from all six model families, plus the ensemble vote.

    Each row uses the first fold that contains it. Rows with no fold or a missing feature are kept
    with null scores. The full table is written as CSV, including features.
    """
    out = JobOutput(spark, output, "stitch_fold_scores")
    scored_table = _score_out_of_fold(spark, inputs, folds)
    return _write_scores(scored_table, lit(True), "all_scores", out)


@job
def matching_predictions(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    folds: int = FOLDS
) -> DataFrame:
    """Return rows whose held-out prediction equals the target, per family and for the ensemble.

    Rows that the ensemble predicts correctly are written as CSV with their features and all scores.
    """
    out = JobOutput(spark, output, "matching_predictions")
    is_correct = _is_scored() & (col("score_final") == col("target"))
    scored_table = _score_out_of_fold(spark, inputs, folds)
    scores_df = _write_scores(scored_table, is_correct, "matching_rows", out)
    return _matches(scores_df, [*MATCHED_FAMILIES, "final"])


@job
def matching_all_but_last(
    spark: SparkSession, inputs: Inputs, *, folds: int = FOLDS
) -> DataFrame:
    """Return each family's correctly predicted rows, except the one with the highest id."""
    scores_df = checkpoint_dataframe(first_fold_scores(spark, inputs, folds))
    return drop_last_per_group(
        _matches(scores_df, MATCHED_FAMILIES).drop("score"), "model", "id"
    )


@job
def fold_model_accuracy(
    spark: SparkSession, inputs: Inputs, *, folds: int = FOLDS
) -> DataFrame:
    """Evaluate each saved model on its fold's usable rows against the majority-class baseline."""
    table = read_wide_table(spark, inputs)
    models = load_saved_models(spark, inputs, MODEL_FAMILIES, folds, table.width)
    model_scores_df = with_model_scores(table.usable(), models, table.width).drop(
        "features"
    )
    held_out_df = select_held_out_scores(
        held_out_rows(model_scores_df, listed_keys(spark, inputs, folds)), models
    )
    label = col("label")
    metrics_df = (
        predictions_by_model(
            held_out_df, ["fold", "label"], [family.name for family in MODEL_FAMILIES]
        )
        .groupBy(col("model").alias("family"), "fold")
        .agg(
            count("*").alias("eval_rows"),
            count_if(col("prediction") == label).alias("correct"),
            metrics.accuracy(label, col("prediction")).alias("accuracy"),
            metrics.baseline_accuracy(label).alias("baseline_accuracy"),
        )
    )
    model_rows = [(model.name, model.family, model.fold) for model in models]
    models_df = create_literal_table(
        spark, model_rows, "model_name string, family string, fold int"
    )
    model_metrics_df = models_df.join(metrics_df, ["family", "fold"], "left")
    return model_metrics_df.select("model_name", *metrics_df.columns).fillna(
        0, ["eval_rows", "correct"]
    )


@job
def held_out_confusion(
    spark: SparkSession, inputs: Inputs, *, folds: int = FOLDS
) -> DataFrame:
    """Compute the held-out confusion matrix for each model family and the ensemble vote.

    Includes precision and recall for class 1, because with imbalanced classes accuracy can hide
    poor performance on the minority class.
    """
    scores_df = first_fold_scores(spark, inputs, folds).filter(has_target())
    masked_df = scores_df.withColumn(
        "score_final", when(_is_scored(), col("score_final"))
    )
    model_names = [*(family.name for family in MODEL_FAMILIES), "final"]
    is_positive = col("target") == 1
    predicted_positive = col("prediction") == 1
    true_positives = count_if(is_positive & predicted_positive)
    return (
        predictions_by_model(masked_df, ["target"], model_names)
        .dropna()
        .groupBy("model")
        .agg(
            true_positives.alias("true_positives"),
            count_if(~is_positive & predicted_positive).alias("false_positives"),
            count_if(is_positive & ~predicted_positive).alias("false_negatives"),
            count_if(~is_positive & ~predicted_positive).alias("true_negatives"),
            try_divide(true_positives, count_if(predicted_positive)).alias("precision"),
            try_divide(true_positives, count_if(is_positive)).alias("recall"),
        )
    )


def _first_fold_per_id(spark: SparkSession, inputs: Inputs, folds: int) -> DataFrame:
    return (
        listed_keys(spark, inputs, folds).groupBy("id").agg(F.min("fold").alias("fold"))
    )


def _score_out_of_fold(spark: SparkSession, inputs: Inputs, folds: int) -> WideTable:
    """Score rows after joining their fold, so that only that fold's six models are evaluated."""
    df, num_features = read_wide_table(spark, inputs, spread=True)
    models = load_saved_models(spark, inputs, MODEL_FAMILIES, folds, num_features)
    first_folds_df = _first_fold_per_id(spark, inputs, folds)
    fold_df = df.join(first_folds_df, "id", "left").select(
        "id", "target", "fold", "features"
    )
    return WideTable(with_held_out_vote(fold_df, models, num_features), num_features)


def _write_scores(
    scored_table: WideTable, export_filter: Column, csv_name: str, out: JobOutput
) -> DataFrame:
    """Export the filtered rows as CSV with features, and write and return all rows' scores."""
    with cached(scored_table.rows) as df:
        export_df = with_feature_text(df.filter(export_filter))
        scores_df, _ = run_concurrently(
            out.spark,
            lambda: out.table("scores", df.drop("features")),
            lambda: write_feature_csv(out, csv_name, export_df, scored_table.width),
        )
    return scores_df


def _is_scored() -> Column:
    return col(score_column_name(ENSEMBLE_FAMILIES[0].name)).isNotNull()


def _matches(scores_df: DataFrame, model_names: Sequence[str]) -> DataFrame:
    usable_df = scores_df.filter(has_target() & _is_scored())
    predictions_df = predictions_by_model(usable_df, ["id", "target"], model_names)
    correct_df = predictions_df.filter(col("prediction") == col("target"))
    return correct_df.select("model", "id", col("prediction").alias("target"), "score")
