"""Gradient preconditioning for margin-based models, to reduce the number of training passes."""

from typing import NamedTuple, Self

import numpy as np

from tallyfold.learning.models import upper_triangle_mask
from tallyfold.learning.moments import Moments

# With no L2 penalty, this fraction of the variance damps steps along constant or repeated features.
L1_DAMPING = 0.1
# Interaction terms share one step size until the data curvature reaches this multiple of their
# L2 penalty.
EVEN_PAIRS_LIMIT = 8


class CovariancePreconditioner(NamedTuple):
    """A preconditioner that approximates the Hessian of any loss from feature mean and covariance.

    It is computed once and shared by all fits, avoiding the extra passes that uncentred, unscaled
    or correlated features would otherwise require.
    """

    mean: np.ndarray
    covariance: np.ndarray
    eigenvalues: np.ndarray
    basis: np.ndarray
    damping: np.ndarray

    @classmethod
    def of(cls, moments: Moments) -> Self:
        """Build the preconditioner from the eigendecomposition of the feature covariance."""
        covariance = moments.xx / max(moments.rows, 1)
        eigenvalues, basis = np.linalg.eigh(covariance)
        variances = np.where(np.diag(covariance) > 0, np.diag(covariance), 1.0)
        damping = L1_DAMPING * variances @ basis**2
        return cls(
            moments.mean_x, covariance, np.maximum(eigenvalues, 0), basis, damping
        )

    def step(
        self,
        scale: float,
        l2_coefs: tuple[float, float],
        fit_intercept: bool,
        gradient: np.ndarray,
    ) -> np.ndarray:
        """Compute the preconditioned step for the intercept, weights and any interaction weights.

        ``scale`` is the loss curvature summed over all rows. ``l2_coefs`` holds the L2 penalty
        coefficients for the linear weights and the pairwise interaction weights.
        """
        mean, basis, (l2, pair_l2) = self.mean, self.basis, l2_coefs
        curvatures = scale * self.eigenvalues + (l2 or scale * self.damping)
        intercept_grad = gradient[0]
        weight_grad = gradient[1 : 1 + len(mean)]

        weights = basis @ ((weight_grad - intercept_grad * mean) @ basis / curvatures)
        intercept = intercept_grad / scale - weights @ mean
        pair_weights = np.zeros(0)
        if pair_l2:
            pair_matrix = self._pair_step(scale, pair_l2, gradient)
            weights = weights - 2 * (pair_matrix @ mean)
            intercept += mean @ pair_matrix @ mean - np.sum(
                pair_matrix * self.covariance
            )
            np.fill_diagonal(pair_matrix, np.diag(pair_matrix) / 2)
            pair_weights = 2 * pair_matrix[upper_triangle_mask(len(mean))]
        if not fit_intercept:
            # Sherman-Morrison update: the intercept is fixed, so the weights absorb its step.
            mean_direction = basis @ (mean @ basis / curvatures)
            weights = weights + mean_direction * intercept / (
                1 / scale + mean_direction @ mean
            )
            intercept = 0.0
        return np.concatenate([[intercept], weights, pair_weights])

    def _pair_step(self, scale: float, l2: float, gradient: np.ndarray) -> np.ndarray:
        """Scale the centred interaction terms' step by their variance for Gaussian features."""
        mean = self.mean
        basis = self.basis
        dim = len(self.mean)
        pair_grad = np.zeros((dim, dim))
        pair_grad[upper_triangle_mask(dim)] = pair_grad.T[upper_triangle_mask(dim)] = (
            gradient[1 + dim :]
        )
        shift = np.outer(gradient[1 : 1 + dim] - gradient[0] * mean / 2, mean)
        centred_grad = pair_grad - shift - shift.T - gradient[0] * self.covariance
        if 2 * scale * self.eigenvalues.max() ** 2 < EVEN_PAIRS_LIMIT * l2:
            return centred_grad / (2 * scale * self.eigenvalues.mean() ** 2 + l2)
        curvatures = np.outer(2 * scale * self.eigenvalues, self.eigenvalues) + l2
        return basis @ (basis.T @ centred_grad @ basis / curvatures) @ basis.T
