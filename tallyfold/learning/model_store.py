"""Serialize models as table rows and store them by family and fold.

Models are saved as plain Parquet with the ``saved_models`` schema, so any tool can read them and
loading executes no code. For quadratic models, ``weights`` holds the linear weights followed by the
pairwise weights.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import concat_ws

from tallyfold.learning.models import (
    FoldModel,
    MarginModel,
    Node,
    TreeModel,
    model_name,
)
from tallyfold.session import run_concurrently
from tallyfold.small_tables import collect_at_most, create_literal_table
from tallyfold.sources.folders import child, is_complete
from tallyfold.sources.output import write_table
from tallyfold.sources.schemas import SAVED_MODELS, ddl

STORED_SCHEMA = ddl(SAVED_MODELS.columns | {"run": "int"})

ModelKey = tuple[str, int]


def load_fold_models(
    models_df: DataFrame, keys: Sequence[ModelKey], num_features: int
) -> list[FoldModel]:
    """Load one model per (family, fold); raise on a missing model or a feature count mismatch."""
    requested_df = models_df.filter(
        concat_ws(":", "family", "fold").isin([f"{f}:{n}" for f, n in keys])
    )
    rows = collect_at_most(requested_df, len(keys), "models, one per family and fold")
    models_by_key = {
        (row.family, row.fold): _from_row(row, num_features) for row in rows
    }
    if missing := [model_name(*key) for key in keys if key not in models_by_key]:
        raise LookupError(f"the saved models lack {missing}")
    if incompatible := [
        model.name
        for model in models_by_key.values()
        if not model.model.accepts(num_features)
    ]:
        raise ValueError(
            f"the models {incompatible} do not match a table of {num_features} features"
        )
    return [models_by_key[key] for key in keys]


class ModelStore:
    """Stores each model in its own subdirectory. Partially written models count as missing."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def save(self, models: Sequence[FoldModel], run: int = 1) -> None:
        """Write each model under its family and fold, recording the training run."""
        run_concurrently(
            self._spark, *[partial(self._save_one, model, run) for model in models]
        )

    def has(self, key: ModelKey) -> bool:
        """Return whether the model for a (family, fold) key has been fully written."""
        return is_complete(self._spark, self._path(key))

    def table(self, keys: Sequence[ModelKey]) -> DataFrame:
        """Return the requested models as a DataFrame, skipping missing or incomplete ones."""
        paths = [self._path(key) for key in keys if self.has(key)]
        if not paths:
            return create_literal_table(self._spark, [], STORED_SCHEMA)
        return self._spark.read.schema(STORED_SCHEMA).parquet(*paths)

    def load(self, keys: Sequence[ModelKey], num_features: int) -> list[FoldModel]:
        """Load models by family and fold. See ``load_fold_models``."""
        return load_fold_models(self.table(keys), keys, num_features)

    def _path(self, key: ModelKey) -> str:
        return child(self._folder, model_name(*key))

    def _save_one(self, model: FoldModel, run: int) -> None:
        model_df = create_literal_table(
            self._spark, [(*_to_row(model), run)], STORED_SCHEMA
        )
        write_table(model_df, self._path((model.family, model.fold)))


def _to_row(fold_model: FoldModel) -> tuple:
    key = (fold_model.name, fold_model.family, fold_model.fold)
    model = fold_model.model
    if isinstance(model, TreeModel):
        return *key, 0.0, [], [node._asdict() for node in model.nodes]
    return (
        *key,
        model.intercept,
        np.concatenate([model.weights, model.pair_weights]),
        [],
    )


def _from_row(row: Row, num_features: int) -> FoldModel:
    if row.nodes:
        model = TreeModel([Node(**node.asDict()) for node in row.nodes])
    else:
        model = MarginModel(
            row.intercept, *np.split(np.array(row.weights, float), [num_features])
        )
    return FoldModel(row.family, row.fold, model)
