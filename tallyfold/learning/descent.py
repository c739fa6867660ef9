"""Minimise many objectives in lockstep, so that one pass over the data advances all of them.

Each optimizer is a generator that yields an evaluation request and is sent the result.
"""

import logging
from collections import deque
from collections.abc import Callable, Generator, Sequence
from typing import Any, NamedTuple

import numpy as np

LBFGS_MEMORY = 10
SUFFICIENT_DECREASE = 1e-4
MIN_STEP_SIZE = 1e-9
# Absolute tolerance. On single-class data the objective would otherwise decrease indefinitely.
NEGLIGIBLE_THRESHOLD = 1e-9

log = logging.getLogger(__name__)


class Evaluation(NamedTuple):
    """The value and gradient of an objective's smooth part at a point, with a preconditioner.

    If ``is_exact``, the preconditioner uses the true Hessian and already accounts for the L1 term.
    """

    value: float
    gradient: np.ndarray
    precondition: Callable[[np.ndarray], np.ndarray]
    is_exact: bool


def run_optimizers(
    optimizers: Sequence[Generator], evaluate: Callable[[list], Sequence]
) -> list:
    """Run optimizers to completion, batching each round's requests into one ``evaluate`` call."""
    results: dict[int, Any] = {}
    responses: dict[int, Any] = dict.fromkeys(range(len(optimizers)))
    while True:
        requests = {}
        for index, response in responses.items():
            try:
                requests[index] = optimizers[index].send(response)
            except StopIteration as stop:
                results[index] = stop.value
        if not requests:
            return [results[index] for index in range(len(optimizers))]
        log.debug("%d of %d fits need another pass", len(requests), len(optimizers))
        responses = dict(zip(requests, evaluate(list(requests.values())), strict=True))


def minimise_lbfgs(
    evaluate: Callable[[np.ndarray], Generator[Any, Any, Evaluation]],
    point: np.ndarray,
    l1_indices: np.ndarray,
    tolerance: float,
    max_iter: int,
) -> Generator[Any, Any, tuple[np.ndarray, int]]:
    """Minimise a smooth objective plus an L1 penalty on the coordinates in ``l1_indices``.

    This is L-BFGS with the orthant constraints of OWL-QN (Andrew and Gao, 2007): a penalised
    coordinate is clipped at zero instead of changing sign. With exact steps, it reduces to Newton's
    method. It converges when both the last decrease and the predicted next one are below
    ``tolerance`` times the objective, and returns the solution and the iteration count.
    """
    current = yield from evaluate(point)
    objective = current.value + np.abs(point[l1_indices]).sum()
    decrease = np.inf
    history: deque = deque(maxlen=LBFGS_MEMORY)
    constrained = l1_indices[:0] if current.is_exact else l1_indices
    for iteration in range(max_iter):
        pseudo_grad = _pseudo_gradient(point, current.gradient, l1_indices)
        direction = -_apply_inverse_hessian(pseudo_grad, history, current.precondition)
        at_zero = constrained[point[constrained] == 0]
        direction[at_zero] *= direction[at_zero] * pseudo_grad[at_zero] < 0
        predicted_decrease = -_dot(pseudo_grad, direction)
        is_stationary = predicted_decrease <= max(
            tolerance**2 * objective, NEGLIGIBLE_THRESHOLD
        )
        if is_stationary or max(predicted_decrease, decrease) <= tolerance * objective:
            return point, iteration

        # Backtracking line search with quadratic interpolation, until the Armijo condition holds.
        step_size = 1.0
        while True:
            trial = point + step_size * direction
            trial[constrained[trial[constrained] * point[constrained] < 0]] = 0
            candidate = yield from evaluate(trial)
            decrease = objective - candidate.value - np.abs(trial[l1_indices]).sum()
            if decrease > 0 and decrease >= SUFFICIENT_DECREASE * _dot(
                pseudo_grad, point - trial
            ):
                break
            step_size *= max(
                0.1, 0.5 / (1 + abs(decrease) / (step_size * predicted_decrease))
            )
            if step_size < MIN_STEP_SIZE:
                return point, iteration

        step = trial - point
        grad_diff = candidate.gradient - current.gradient
        grad_diff[at_zero] *= step[at_zero] != 0
        if (curvature := _dot(step, grad_diff)) > 0 and not candidate.is_exact:
            history.append((step, grad_diff, curvature))
        point = trial
        current = candidate
        objective = objective - decrease
    return point, max_iter


def _pseudo_gradient(
    point: np.ndarray, gradient: np.ndarray, l1_indices: np.ndarray
) -> np.ndarray:
    """Add the L1 subgradient. At zero, it cancels a gradient of magnitude up to 1."""
    pseudo_grad = gradient.copy()
    signs = np.sign(point[l1_indices])
    pseudo_grad[l1_indices] += np.where(
        signs == 0, -np.clip(gradient[l1_indices], -1, 1), signs
    )
    return pseudo_grad


def _apply_inverse_hessian(
    grad: np.ndarray, history: deque, precondition: Callable
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion, starting from the rescaled preconditioner."""
    if not history:
        return precondition(grad)
    result, alphas = grad.copy(), []
    for step, grad_diff, curvature in reversed(history):
        alphas.append(_dot(step, result) / curvature)
        result -= alphas[-1] * grad_diff
    _, grad_diff, curvature = history[-1]
    result = precondition(result) * (
        curvature / _dot(grad_diff, precondition(grad_diff))
    )
    for (step, grad_diff, curvature), alpha in zip(
        history, reversed(alphas), strict=True
    ):
        result += step * (alpha - _dot(grad_diff, result) / curvature)
    return result


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose thread wake-up overhead exceeds the work itself."""
    return np.einsum("i,i", left, right)
