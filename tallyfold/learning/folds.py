"""Fold assignment for nested cross-validation.

Outer folds give every row an out-of-fold score. The training rows of each outer fold are split into
stratified inner folds for hyperparameter tuning. Both levels are defined by split points on the
rows' shuffle keys, so they add no data to the cached blocks and require no repartitioning.
"""

from dataclasses import dataclass, field, replace
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from tallyfold.learning.blocks import RoleRule
from tallyfold.operators import sampling

FOLD_SEED = 12883823


def fold_shuffle_keys() -> list[Column]:
    """Return the outer and inner shuffle keys, in that order, used to assign rows to folds."""
    return [
        sampling.shuffle_key("id", FOLD_SEED),
        sampling.shuffle_key("id", FOLD_SEED, draw=0),
    ]


@dataclass(frozen=True)
class Folds:
    """One train/test layout per outer fold. With a single outer fold, no rows are held out."""

    count: int = 1
    cuts: list[int] = field(default_factory=list)
    inner_cuts: dict[tuple, list[int]] = field(default_factory=dict)

    @classmethod
    def deal(cls, df: DataFrame, count: int) -> Self:
        """Randomly assign rows to equal-sized outer folds by ``id``."""
        (cuts,) = sampling.find_fold_split_points(df, "id", count, FOLD_SEED)
        return cls(count, cuts)

    def nested(self, df: DataFrame, num_inner_folds: int) -> Self:
        """Split each layout's training rows by ``id`` into inner folds stratified on ``label``.

        The layout's held-out rows are excluded to prevent label leakage.
        """
        layouts = explode(sequence(lit(0), lit(self.count - 1)))
        train_df = df.withColumn("layout", layouts)
        if self.count > 1:
            train_df = train_df.filter(self.fold() != col("layout") + 1)
        keys_df = train_df.select(
            "layout", "label", fold_shuffle_keys()[1].alias("key")
        )
        cuts = sampling.find_split_points(
            keys_df, lambda n: sampling.stratified_fold_sizes(n, num_inner_folds)
        )
        return replace(self, inner_cuts=cuts)

    def fold(self) -> Column:
        """Return each row's 1-based outer fold number, derived from its ``id``."""
        return sampling.part_number(fold_shuffle_keys()[0], self.cuts)

    def role_rule(self) -> RoleRule:
        """Return the function that assigns fold roles in blocks keyed by ``fold_shuffle_keys``."""
        return partial(_assign_fold_roles, self.count, self.cuts, self.inner_cuts)


def _assign_fold_roles(
    count: int, cuts: list[int], inner_cuts: dict, keys: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    roles = np.ones((len(labels), count), int)
    for (layout, label), class_cuts in inner_cuts.items():
        for cut in class_cuts:
            roles[:, layout] += (labels == label) & (keys[:, 1] >= cut)
    if count > 1:
        outer_folds = np.searchsorted(
            np.array(cuts, np.int64), keys[:, 0], side="right"
        )
        roles[np.arange(len(labels)), outer_folds] = 0
    return roles
