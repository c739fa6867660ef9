"""Executor-side aggregation of losses, gradients and Hessians per block for margin models."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyfold.learning.blocks import Block, Split
from tallyfold.learning.models import compute_quadratic_terms, upper_triangle_mask

LOSSES = ("logistic", "hinge", "squared_hinge")


class LossRequest(NamedTuple):
    """A request to evaluate a model's loss on the training rows of a split.

    The first element of ``weights`` is the intercept. ``band`` is the width of the margin range
    over which the hinge loss is smoothed; 0 disables smoothing.
    """

    weights: np.ndarray
    pair_weights: np.ndarray
    loss: str
    band: float
    split: Split
    wants_hessian: bool = False


class LossSums(NamedTuple):
    """The result of a ``LossRequest``. ``slack`` bounds the hinge smoothing error at the optimum."""

    loss: float
    slack: float
    curvature: float
    slopes: np.ndarray
    pair_slopes: np.ndarray
    hessian: np.ndarray


def block_sums(probes: Sequence[LossRequest], block: Block) -> list[list]:
    """Return the ``LossSums`` fields for each request, batched into two shared matrix products."""
    weights = np.array([request.weights for request in probes])
    margins = weights[:, 1:] @ block.features.T + weights[:, :1]
    train_indices = {
        split: np.flatnonzero(split.trains(block))
        for split in {r.split for r in probes}
    }
    # Pairwise products dominate the cost of a kernel fit, and single precision halves it.
    float32_features = {
        split: block.features[train_indices[split]].astype(np.float32)
        for split in {request.split for request in probes if len(request.pair_weights)}
    }

    row_gradients = np.zeros_like(margins)
    results = []
    for index, request in enumerate(probes):
        rows = train_indices[request.split]
        signs = 2 * block.labels[rows] - 1
        margin = margins[index, rows]
        pair_gradient = hessian = np.zeros(0)
        if len(request.pair_weights):
            margin += compute_quadratic_terms(
                float32_features[request.split], request.pair_weights
            )
        loss, duality_gap, neg_derivative, curvature = _compute_loss_terms(
            request.loss, request.band, signs * margin
        )
        row_gradients[index, rows] = margin_gradient = -signs * neg_derivative
        if len(request.pair_weights):
            gram = _weighted_gram_matrix(
                float32_features[request.split], margin_gradient
            )
            pair_gradient = gram[upper_triangle_mask(len(gram))]
        if request.wants_hessian:
            design_matrix = np.c_[np.ones(len(rows)), block.features[rows]]
            hessian = _weighted_gram_matrix(design_matrix, curvature)
        results.append((loss, duality_gap, curvature.sum(), pair_gradient, hessian))

    gradients = np.column_stack(
        [row_gradients.sum(axis=1), row_gradients @ block.features]
    )
    return [
        [*result[:3], gradient, *result[3:]]
        for result, gradient in zip(results, gradients, strict=True)
    ]


def add_fields(left: list, right: list) -> list:
    """Add two partial ``block_sums`` results for the same request, field by field."""
    return [a + b for a, b in zip(left, right, strict=True)]


def add_sums(left: list[list], right: list[list]) -> list[list]:
    """Add two results of ``block_sums``."""
    return [add_fields(*pair) for pair in zip(left, right, strict=True)]


def _compute_loss_terms(
    loss: str, band: float, signed_margin: np.ndarray
) -> tuple[float, float, np.ndarray, np.ndarray]:
    """Return the total loss and duality gap, and each row's negative derivative and curvature.

    ``signed_margin`` is the margin times the sign of the label. The smoothed hinge is a shifted and
    scaled logistic loss, and the duality gap is that of the unsmoothed problem.
    """
    violation, band = (
        (-signed_margin, 1.0) if loss == "logistic" else (1 - signed_margin, band)
    )
    hinge = np.maximum(violation, 0)
    if loss == "squared_hinge":
        return float(hinge @ hinge), 0.0, 2 * hinge, 2 * np.sign(hinge)
    if not band:
        return float(hinge.sum()), 0.0, np.sign(hinge), np.zeros_like(hinge)
    softplus = hinge / band + np.log1p(
        np.exp(-np.minimum(np.abs(violation) / band, 60))
    )
    sigmoid = -np.expm1(-softplus)
    duality_gap = hinge.sum() - sigmoid @ violation if loss == "hinge" else 0.0
    return (
        float(band * softplus.sum()),
        float(duality_gap),
        sigmoid,
        sigmoid * (1 - sigmoid) / band,
    )


def _weighted_gram_matrix(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum the rows' weighted outer products, skipping weights below floating-point precision.

    Positive and negative weights are summed separately, each as ``X.T @ X``, which halves the
    arithmetic.
    """
    threshold = np.finfo(features.dtype).eps * np.abs(weights).max(initial=0)

    def positive_weight_gram(row_weights: np.ndarray) -> np.ndarray:
        scaled = features[row_weights > threshold]
        scaled *= np.sqrt(row_weights[row_weights > threshold, None]).astype(
            features.dtype
        )
        return scaled.T @ scaled

    return positive_weight_gram(weights) - positive_weight_gram(-weights)
