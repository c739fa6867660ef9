"""Fitted models over a fixed number of numeric features."""

from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

LEAF = -1

# Families scored with the raw prediction. All others score 1 if the prediction exceeds 0, else 0.
REGRESSION_FAMILIES = ("lasso", "bayes")


def upper_triangle_mask(num_features: int) -> np.ndarray:
    """Return the mask of feature pairs ``i <= j``, which defines the order of pairwise weights."""
    return ~np.tri(num_features, k=-1, dtype=bool)


def compute_quadratic_terms(
    features: np.ndarray, pair_weights: np.ndarray
) -> np.ndarray:
    """Return each row's weighted sum of pairwise feature products without materializing them."""
    num_features = features.shape[1]
    weight_matrix = np.zeros((num_features, num_features), features.dtype)
    weight_matrix[upper_triangle_mask(num_features)] = pair_weights
    return np.vecdot(features @ weight_matrix, features)


@dataclass(frozen=True)
class MarginModel:
    """A linear model with an intercept and optional pairwise weights for a quadratic kernel."""

    intercept: float
    weights: np.ndarray
    pair_weights: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the margin of each row."""
        margins = self.intercept + np.vecdot(features, self.weights)
        if len(self.pair_weights):
            margins += compute_quadratic_terms(features, self.pair_weights)
        return margins

    def accepts(self, num_features: int) -> bool:
        """Return whether the model can score rows with ``num_features`` features."""
        num_pairs = num_features * (num_features + 1) // 2
        return len(self.weights) == num_features and len(self.pair_weights) in (
            0,
            num_pairs,
        )


class Node(NamedTuple):
    """A tree node. Values ``<= threshold`` go left; ``feature`` is ``LEAF`` for leaf nodes."""

    feature: int
    threshold: float
    left_node: int
    right_node: int
    label: int


@dataclass(frozen=True)
class TreeModel:
    """A classification tree stored root first, with optional per-node class counts."""

    nodes: list[Node]
    class_counts: list[tuple[int, int]] = field(default_factory=list)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return each row's leaf label, traversing the tree level by level for all rows at once."""
        feature, threshold, left, right, label = map(
            np.array, zip(*self.nodes, strict=True)
        )
        node_ids = np.zeros(len(features), int)
        for _ in self.nodes:
            active_rows = np.flatnonzero(feature[node_ids] != LEAF)
            if not len(active_rows):
                return label[node_ids].astype(float)
            active_nodes = node_ids[active_rows]
            goes_left = (
                features[active_rows, feature[active_nodes]] <= threshold[active_nodes]
            )
            node_ids[active_rows] = np.where(
                goes_left, left[active_nodes], right[active_nodes]
            )
        raise ValueError("the tree has a path that never reaches a leaf")

    def accepts(self, num_features: int) -> bool:
        """Return whether the model can score rows with ``num_features`` features."""
        return all(node.feature < num_features for node in self.nodes)


Model = MarginModel | TreeModel


class FoldModel(NamedTuple):
    """A model of the given family, trained with ``fold`` held out."""

    family: str
    fold: int
    model: Model

    @property
    def name(self) -> str:
        """The name under which the model is saved."""
        return model_name(self.family, self.fold)


def model_name(family: str, fold: int) -> str:
    """Return the name under which the model of a family and fold is saved."""
    return f"{family}_fold_{fold}"
