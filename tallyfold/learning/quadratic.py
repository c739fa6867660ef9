"""Solver for model-sized quadratics with an L1 penalty, used for lasso fits and Newton steps."""

import numpy as np

# Keeps the system non-singular when features are constant, duplicated or outnumber the rows.
DAMPING = 1e-11
# Rounding tolerance: a zero weight stays zero unless its gradient exceeds its penalty by this
# relative margin.
ENTRY_MARGIN = 1e-7
MAX_MOVES_PER_WEIGHT = 50


def minimise_quadratic(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise a quadratic with ``gradient`` at ``initial_weights``, plus L1 ``penalties``.

    Uses an active-set method (Lee et al., 2007). With the signs fixed, the problem is a linear
    system. Weights that reach zero leave the active set, and new ones enter once the current
    subproblem is solved. Inactive weights are exactly 0, and an infinite penalty fixes a weight at 0.
    """
    damped_hessian = hessian + np.diag(DAMPING * (np.diag(hessian) + DAMPING))
    weights, is_solved = initial_weights.copy(), False
    for _ in range(MAX_MOVES_PER_WEIGHT * len(initial_weights)):
        neg_gradient = -gradient - hessian @ (weights - initial_weights)
        entering = (
            is_solved
            & (weights == 0)
            & (np.abs(neg_gradient) > penalties * (1 + ENTRY_MARGIN))
        )
        signs = np.sign(np.where(entering, neg_gradient, weights))
        while True:
            if is_solved and not entering.any():
                return weights
            active = np.flatnonzero((weights != 0) | (penalties == 0) | entering)
            direction = np.zeros_like(weights)
            rhs = neg_gradient[active] - penalties[active] * signs[active]
            direction[active] = np.linalg.solve(
                damped_hessian[np.ix_(active, active)], rhs
            )
            if not (sign_mismatch := entering & (direction * signs <= 0)).any():
                break
            entering &= ~sign_mismatch

        zero_crossings = np.flatnonzero(
            (penalties > 0) & (weights * (weights + direction) < 0)
        )
        step_sizes = -weights[zero_crossings] / direction[zero_crossings]
        weights += step_sizes.min(initial=1.0) * direction
        weights[zero_crossings[step_sizes == step_sizes.min(initial=1.0)]] = 0
        is_solved = not len(zero_crossings)
    return weights
