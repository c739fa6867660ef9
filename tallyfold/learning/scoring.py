"""Score batch or streaming DataFrames with many models in one scan, without a join or shuffle.

Features are transferred to Python once per Arrow batch, regardless of the number of models. Rows
with a missing feature get null scores.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, when
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tallyfold.learning.models import REGRESSION_FAMILIES, FoldModel
from tallyfold.learning.passes import arrow_to_matrix


def score_column_name(family: str) -> str:
    """Return the name of the column that holds a family's held-out scores."""
    return f"score_{family}"


def with_model_scores(
    df: DataFrame, models: Sequence[FoldModel], num_features: int
) -> DataFrame:
    """Score each row's ``features`` with every model, adding a column named after each model."""
    return _with_scores(
        df, [(model.name, None, model) for model in models], num_features, lit(0)
    )


def with_held_out_scores(
    df: DataFrame, models: Sequence[FoldModel], num_features: int
) -> DataFrame:
    """Score each row with its ``fold``'s models, adding a ``score_column_name`` column per family."""
    score_specs = [
        (score_column_name(model.family), model.fold, model) for model in models
    ]
    return _with_scores(df, score_specs, num_features, col("fold"))


def select_held_out_scores(
    scored_df: DataFrame, models: Sequence[FoldModel]
) -> DataFrame:
    """Replace the columns of ``with_model_scores`` with those of ``with_held_out_scores``.

    When ``fold`` comes from a join, this allows scoring first so only the scores go through the join.
    """
    scores_by_family = defaultdict(list)
    for model in models:
        scores_by_family[model.family].append(
            when(col("fold") == model.fold, col(model.name))
        )
    held_out_cols = {
        score_column_name(family): coalesce(*scores)
        for family, scores in scores_by_family.items()
    }
    return scored_df.withColumns(held_out_cols).drop(*[model.name for model in models])


def _with_scores(
    df: DataFrame,
    score_specs: Sequence[tuple[str, int | None, FoldModel]],
    num_features: int,
    fold_col: Column,
) -> DataFrame:
    """Add scores for each ``(column, fold, model)`` spec. A fold of None scores all rows."""
    is_continuous = {
        column: model.family in REGRESSION_FAMILIES for column, _, model in score_specs
    }
    schema = StructType(
        [
            StructField(column, DoubleType() if continuous else IntegerType())
            for column, continuous in is_continuous.items()
        ]
    )

    @arrow_udf(schema)
    def score(feature_arrays: pa.Array, fold_numbers: pa.Array) -> pa.Array:
        features = arrow_to_matrix(feature_arrays, num_features)
        folds = fold_numbers.to_numpy(zero_copy_only=False)
        valid_mask = ~np.isnan(features).any(axis=1)
        predictions = {
            column: np.full(len(features), np.nan) for column in is_continuous
        }
        for fold in {fold for _, fold, _ in score_specs}:
            row_mask = valid_mask if fold is None else valid_mask & (folds == fold)
            fold_features = features[row_mask]
            for column, _, model in (spec for spec in score_specs if spec[1] == fold):
                predictions[column][row_mask] = model.model.predict(fold_features)
        columns = [
            pa.array(
                raw if is_continuous[name] else (raw > 0).astype("int32"),
                mask=np.isnan(raw),
            )
            for name, raw in predictions.items()
        ]
        return pa.StructArray.from_arrays(columns, list(predictions))

    return df.withColumn("_scores", score("features", fold_col)).select(
        *df.columns, "_scores.*"
    )
