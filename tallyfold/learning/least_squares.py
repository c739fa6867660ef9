"""Lasso and Bayesian ridge regression. All fits share moments computed in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tallyfold.learning.blocks import BlockDataset, Split
from tallyfold.learning.models import MarginModel
from tallyfold.learning.moments import FoldMoments, Moments
from tallyfold.learning.quadratic import minimise_quadratic


@dataclass(frozen=True)
class Lasso:
    """Minimises half the mean squared error plus ``alpha`` times the L1 norm of the weights."""

    alpha: float = 1.0

    def objective(self, moments: Moments, weights: np.ndarray) -> float:
        """Return the objective value for the given weights and their optimal intercept."""
        mse = _squared_error(moments, weights) / max(moments.rows, 1)
        return float(mse / 2 + self.alpha * np.abs(weights).sum())

    def solve(self, moments: Moments) -> MarginModel:
        """Return the exact minimiser."""
        zeros = np.zeros_like(moments.xy)
        penalties = np.where(np.diag(moments.xx) > 0, self.alpha * moments.rows, np.inf)
        weights = minimise_quadratic(moments.xx, -moments.xy, zeros, penalties)
        return _build_model_with_intercept(moments, weights)


@dataclass(frozen=True)
class BayesianRidge:
    """Ridge regression whose precisions maximise the evidence under Gamma priors (MacKay, 1992)."""

    updates: int = 300
    prior: float = 1e-6

    def solve(self, moments: Moments) -> MarginModel:
        """Return the posterior mean."""
        return self.posterior(moments)[0]

    def posterior(self, moments: Moments) -> tuple[MarginModel, float, float]:
        """Return the posterior mean, the noise precision and the weight precision.

        Working in the eigenbasis of the Gram matrix reduces each update to vector operations.
        """
        non_constant = np.flatnonzero(np.diag(moments.xx) > 0)
        eigenvalues, basis = np.linalg.eigh(
            moments.xx[np.ix_(non_constant, non_constant)]
        )
        is_nonzero = (
            eigenvalues
            > eigenvalues.max(initial=0) * len(non_constant) * np.finfo(float).eps
        )
        eigenvalues = eigenvalues[is_nonzero]
        basis = basis[:, is_nonzero]
        projected_xy = basis.T @ moments.xy[non_constant]
        explained_ss = projected_xy**2 / eigenvalues
        residual_ss = max(0.0, moments.yy - explained_ss.sum())

        twice_prior = 2 * self.prior
        noise_precision = moments.rows / moments.yy if moments.yy else 1.0
        weight_precision = 1.0
        for _ in range(self.updates):
            shrinkage = eigenvalues / (eigenvalues + weight_precision / noise_precision)
            squared_norm = np.sum((projected_xy * shrinkage / eigenvalues) ** 2)
            squared_error = residual_ss + explained_ss @ (1 - shrinkage) ** 2
            weight_precision = (shrinkage.sum() + twice_prior) / (
                squared_norm + twice_prior
            )
            noise_precision = (moments.rows - shrinkage.sum() + twice_prior) / (
                squared_error + twice_prior
            )

        weights = np.zeros(len(moments.xy))
        weights[non_constant] = basis @ (
            projected_xy / (eigenvalues + weight_precision / noise_precision)
        )
        return (
            _build_model_with_intercept(moments, weights),
            float(noise_precision),
            float(weight_precision),
        )


class LeastSquaresTrainer:
    """Fits any number of lasso and Bayesian ridge regressions in a single pass over the data."""

    def __init__(self, blocks: BlockDataset) -> None:
        self._moments = FoldMoments(blocks)

    def fit(
        self, trials: Sequence[tuple[Lasso | BayesianRidge, Split]]
    ) -> list[MarginModel]:
        """Fit one model per (hyperparameters, split) pair."""
        moments = {
            split: self._moments.of(split) for split in {split for _, split in trials}
        }
        return [params.solve(moments[split]) for params, split in trials]


def _squared_error(moments: Moments, weights: np.ndarray) -> float:
    return max(
        0.0, moments.yy - 2 * weights @ moments.xy + weights @ moments.xx @ weights
    )


def _build_model_with_intercept(moments: Moments, weights: np.ndarray) -> MarginModel:
    return MarginModel(float(moments.mean_y - weights @ moments.mean_x), weights)
