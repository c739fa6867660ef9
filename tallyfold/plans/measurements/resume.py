"""K-fold training that can be interrupted at any point and resumed from its output directory."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyfold.catalog import job
from tallyfold.learning.blocks import BlockDataset, Split
from tallyfold.learning.families import ENSEMBLE_FAMILIES, ModelFamily
from tallyfold.learning.folds import Folds
from tallyfold.learning.model_store import ModelKey
from tallyfold.learning.models import FoldModel
from tallyfold.learning.scoring import score_column_name, with_held_out_scores
from tallyfold.operators.versions import content_fingerprint
from tallyfold.plans.measurements.table import FOLDS, WideTable, read_wide_table
from tallyfold.plans.measurements.tuning import model_store
from tallyfold.plans.measurements.voting import model_keys
from tallyfold.session import run_concurrently
from tallyfold.small_tables import collect_at_most, create_literal_table
from tallyfold.sources.folders import is_complete
from tallyfold.sources.output import JobOutput
from tallyfold.sources.tables import Inputs

CUTS_SCHEMA = "folds int, cuts array<bigint>, input_fingerprint string"
SCORES_SCHEMA = "id bigint, fold int, score int"


def train_missing_models(
    table: WideTable, out: JobOutput, folds: int = FOLDS, last_fold: int | None = None
) -> list[ModelKey]:
    """Fit and save missing untuned ensemble models up to ``last_fold``, and return their keys.

    Held-out scores are written before their model, so a saved model always has scores.
    """
    saved_runs = _read_saved_runs(out, folds)
    missing_keys = [
        key
        for key in model_keys(ENSEMBLE_FAMILIES, last_fold or folds)
        if key not in saved_runs
    ]
    run_id = max(saved_runs.values(), default=0) + 1

    def train_family(family: ModelFamily, blocks: BlockDataset, df: DataFrame) -> None:
        missing_folds = [fold for name, fold in missing_keys if name == family.name]
        if not missing_folds:
            return
        fitted = family.trainer(blocks).fit(
            [(family.untuned, Split(n - 1)) for n in missing_folds]
        )
        models = [
            FoldModel(family.name, *pair)
            for pair in zip(missing_folds, fitted, strict=True)
        ]
        scored_df = with_held_out_scores(
            df.filter(col("fold").isin(missing_folds)), models, table.width
        )
        score = col(score_column_name(family.name)).alias("score")
        out.table(
            _scores_table_name(family.name, run_id),
            scored_df.select("id", "fold", score),
        )
        model_store(out).save(models, run_id)

    with table.blocks() as dataset:
        fold_assignment = _load_or_create_folds(dataset.rows(), out, folds)
        fold_blocks = dataset.with_roles(fold_assignment.role_rule())
        fold_df = dataset.rows().withColumn("fold", fold_assignment.fold())
        run_concurrently(
            out.spark,
            *[
                partial(train_family, family, fold_blocks, fold_df)
                for family in ENSEMBLE_FAMILIES
            ],
        )
    return missing_keys


def compare_reloaded_scores(
    table: WideTable, out: JobOutput, folds: int = FOLDS
) -> DataFrame:
    """Join each row's training-time score with its score from the reloaded model."""
    spark = out.spark
    saved_runs = _read_saved_runs(out, folds)
    saved_score_dfs = [
        spark.read.schema(SCORES_SCHEMA)
        .parquet(out.path(_scores_table_name(family, run_id)))
        .filter(col("fold") == fold)
        .select(
            "id",
            lit(family).alias("family"),
            lit(run_id).alias("trained_in_run"),
            "score",
        )
        for (family, fold), run_id in saved_runs.items()
    ]
    models = model_store(out).load(model_keys(ENSEMBLE_FAMILIES, folds), table.width)
    fold_df = table.usable().withColumn(
        "fold", _load_or_create_folds(table.usable(), out, folds).fold()
    )
    rescored_df = with_held_out_scores(fold_df, models, table.width)
    score_cols = [
        col(score_column_name(family.name)).alias(family.name)
        for family in ENSEMBLE_FAMILIES
    ]
    reloaded_df = rescored_df.unpivot(
        ["id", "label", "fold"], score_cols, "family", "reloaded_score"
    )
    return reloaded_df.join(
        reduce(DataFrame.unionByName, saved_score_dfs), ["id", "family"], "left"
    ).select(
        "id",
        "family",
        col("label").alias("target"),
        "fold",
        "trained_in_run",
        "score",
        "reloaded_score",
    )


@job
def model_store_resume(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    folds: int = FOLDS,
) -> DataFrame:
    """Simulate a restart: stop training before the last fold, then resume from the model store.

    The second run relies only on the input and the output directory. The result shows which run
    trained each row's models, and that reloaded models reproduce their original scores. Raises
    ``ValueError`` if the output directory was created from different input data.
    """
    table = read_wide_table(spark, inputs)
    out = JobOutput(spark, output, "model_store_resume")
    train_missing_models(table, out, folds, last_fold=folds - 1)
    train_missing_models(table, out, folds)
    return compare_reloaded_scores(table, out, folds)


def _load_or_create_folds(df: DataFrame, out: JobOutput, num_folds: int) -> Folds:
    """Create the folds on the first run and reload them later, keeping assignments stable."""
    path = out.path("folds")
    fingerprint = content_fingerprint(df.select("id", "label", "features"))
    if not is_complete(out.spark, path):
        folds = Folds.deal(df, num_folds)
        metadata_df = create_literal_table(
            out.spark, [(num_folds, folds.cuts, fingerprint)], CUTS_SCHEMA
        )
        out.table("folds", metadata_df)
        return folds
    saved = out.spark.read.schema(CUTS_SCHEMA).parquet(path).first()
    if saved.folds != num_folds:
        raise ValueError(
            f"{out.folder} was started with {saved.folds} folds, not {num_folds}"
        )
    if saved.input_fingerprint != fingerprint:
        raise ValueError(f"{out.folder} was started on other rows; use another folder")
    return Folds(num_folds, saved.cuts)


def _read_saved_runs(out: JobOutput, folds: int) -> dict[ModelKey, int]:
    keys = model_keys(ENSEMBLE_FAMILIES, folds)
    saved_df = model_store(out).table(keys).select("family", "fold", "run")
    return {
        (row.family, row.fold): row.run
        for row in collect_at_most(saved_df, len(keys), "models")
    }


def _scores_table_name(family: str, run_id: int) -> str:
    return f"scores/{family}_run_{run_id}"
