"""Streaming inference on unlabelled rows with the voting ensemble."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from tallyfold.catalog import job
from tallyfold.learning.families import LOGISTIC, ENSEMBLE_FAMILIES
from tallyfold.learning.model_store import load_fold_models
from tallyfold.plans.measurements.table import FOLDS, pack_features
from tallyfold.plans.measurements.voting import model_keys, vote_on
from tallyfold.sources.output import JobOutput
from tallyfold.sources.schemas import (
    SAVED_MODELS,
    WIDE_TEST,
    feature_names,
    with_features,
)
from tallyfold.sources.tables import Inputs, read_table
from tallyfold.streaming.runner import FILES_PER_BATCH, read_table_stream, run_stream


@job
def stream_ensemble_scoring(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    folds: int = FOLDS,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score incoming ``wide_test`` rows with the saved models and append predictions exactly once.

    The feature count is inferred from the models. The job is stateless and needs no shuffle, and
    the file sink's metadata log prevents duplicate rows after a restart.
    """
    out = JobOutput(spark, output, "stream_ensemble_scoring")
    models_df = read_table(spark, inputs, SAVED_MODELS)
    (num_features,) = (
        models_df.filter(col("family") == LOGISTIC.name)
        .agg(F.max(size("weights")))
        .first()
    )
    models = load_fold_models(
        models_df, model_keys(ENSEMBLE_FAMILIES, folds), num_features or 0
    )
    df = read_table_stream(
        spark, inputs, with_features(WIDE_TEST, num_features), files_per_batch
    )
    predictions = vote_on(pack_features(df, feature_names(num_features)), models)
    output_path = out.path("decisions")
    run_stream(
        predictions.writeStream.format("parquet").option("path", output_path),
        out,
        every,
    )
    return spark.read.schema(predictions.schema).parquet(output_path)
