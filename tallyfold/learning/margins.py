"""Batched training of logistic regressions and support vector machines over shared data passes.

Each fit minimises ``c`` times its total loss plus a penalty on the weights, on unscaled features,
with an unpenalised intercept. In each pass, executors sum the loss and gradient of all active fits.

A degree-2 polynomial kernel is fitted in its explicit feature space, as weights on feature pairs.
Its cost is linear rather than quadratic in the row count, and no support vectors are stored.
"""

import logging
from collections import defaultdict
from collections.abc import Generator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np

from tallyfold.learning.blocks import BlockDataset, Split
from tallyfold.learning.curvature import CovariancePreconditioner
from tallyfold.learning.descent import (
    NEGLIGIBLE_THRESHOLD,
    Evaluation,
    minimise_lbfgs,
    run_optimizers,
)
from tallyfold.learning.losses import (
    LOSSES,
    LossSums,
    LossRequest,
    add_fields,
    add_sums,
    block_sums,
)
from tallyfold.learning.models import MarginModel, upper_triangle_mask
from tallyfold.learning.moments import compute_split_moments
from tallyfold.learning.quadratic import minimise_quadratic

PENALTIES = ("l1", "l2")

# The hinge loss is smoothed over a band of margins. The band shrinks until the smoothing error is
# at most HINGE_GAP, as a fraction of the objective.
INITIAL_SMOOTHING_BAND = 0.4
BAND_SHRINK_FACTOR = 0.4
HINGE_GAP = 0.01
# Convergence tolerance while the band is still shrinking, as a fraction of the expected gap.
INTERMEDIATE_TOLERANCE = 0.01

# Convergence tolerance on relative improvement, for both tuning trials and final fits. A hinge fit
# without the exact Hessian only needs to converge to well within the smoothing gap.
TOLERANCE = 1e-7
HINGE_TOLERANCE = HINGE_GAP * INTERMEDIATE_TOLERANCE
# Trials that do not converge in this many L-BFGS steps fall back to the solver used for final fits.
GRADIENT_STEPS = 50
# Maximum Hessian entries a task returns per pass; remaining fits are deferred to another pass.
MAX_HESSIAN_VALUES = 2_500_000
# Up to this many values per task, collecting partial sums to the driver is cheaper than a shuffle.
MAX_COLLECTED_VALUES = 30_000

# The intercept is unpenalised, so nothing else limits its step where the loss is nearly linear.
MAX_INTERCEPT_STEP = 10

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MarginParams:
    """Hyperparameters of a margin model.

    If ``degree`` is set, the kernel is ``(x.z / num_features + coef0) ** degree``. The ``l1``
    penalty is the sum of absolute weights, and ``l2`` is half the sum of squared weights.
    """

    loss: str
    c: float = 1.0
    penalty: str = "l2"
    fit_intercept: bool = True
    max_iterations: int = 1000
    degree: int | None = None
    coef0: float = 0.0

    def __post_init__(self) -> None:
        if self.loss not in LOSSES or self.penalty not in PENALTIES:
            raise ValueError(
                f"the loss must be in {LOSSES} and the penalty in {PENALTIES}"
            )
        if self.c <= 0 or self.coef0 < 0:
            raise ValueError("c must be positive and coef0 must not be negative")
        if self.degree not in (None, 1, 2) or (self.degree and self.penalty != "l2"):
            raise ValueError("a kernel needs degree 1 or 2 and the l2 penalty")

    def ridges(self, num_features: int) -> tuple[float, float]:
        """Return the L2 penalty coefficients for the linear and the pairwise weights."""
        if self.degree == 2:
            return num_features / (2 * max(self.coef0, 1e-6)), float(num_features**2)
        return float(num_features if self.degree else self.penalty == "l2"), 0.0


class MarginTrainer:
    """Fits margin models on splits of a block dataset.

    A fit on a layout's full training set can warm-start from the mean of the earlier trials with
    the same hyperparameters and layout.
    """

    def __init__(self, blocks: BlockDataset) -> None:
        self._blocks = blocks
        self._tried: dict[tuple[MarginParams, int], list[np.ndarray]] = defaultdict(
            list
        )

    def fit(self, trials: Sequence[tuple[MarginParams, Split]]) -> list[MarginModel]:
        """Fit one model per (hyperparameters, split) pair."""
        models = run_optimizers(
            [self._descent(*trial) for trial in trials], self._measure
        )
        for (params, split), model in zip(trials, models, strict=True):
            if split.role:
                self._tried[params, split.layout].append(_to_parameter_vector(model))
        return models

    def objectives(
        self,
        trials: Sequence[tuple[MarginParams, Split]],
        models: Sequence[MarginModel],
    ) -> list[float]:
        """Return the exact objective value of each trial's model, without hinge smoothing."""
        solvers = [
            _NewtonSolver(params, split, self._blocks.width) for params, split in trials
        ]
        points = list(map(_to_parameter_vector, models))
        results = self._measure(
            [solver.probe(p, 0.0) for solver, p in zip(solvers, points, strict=True)]
        )
        return [
            float(solver.smooth_value(point, sums) + np.abs(point[solver.sparse]).sum())
            for solver, point, sums in zip(solvers, points, results, strict=True)
        ]

    def _descent(self, params: MarginParams, split: Split) -> Generator:
        """Use Newton's method, except for degree-2 kernels and trials L-BFGS solves quickly."""
        warm_starts = [] if split.role else self._tried[params, split.layout]
        if params.degree == 2:
            solver = _LbfgsSolver(params, split, self._shapes[split.layout])
        else:
            solver = _NewtonSolver(params, split, self._blocks.width)
        if split.role and solver.is_exact:
            capped_params = replace(
                params, max_iterations=min(params.max_iterations, GRADIENT_STEPS)
            )
            lbfgs_solver = _LbfgsSolver(
                capped_params, split, self._shapes[split.layout]
            )
            model = yield from lbfgs_solver.solve(
                np.zeros_like(solver.ridge), INITIAL_SMOOTHING_BAND
            )
            if lbfgs_solver.has_converged:
                return model
            warm_starts = [_to_parameter_vector(model)]
        # Newton's method overshoots from a start where many rows are in the hinge's linear region.
        if not warm_starts or (solver.is_exact and params.loss == "hinge"):
            model = yield from solver.solve(
                np.zeros_like(solver.ridge), INITIAL_SMOOTHING_BAND
            )
        else:
            model = yield from solver.solve(
                np.mean(warm_starts, axis=0),
                INITIAL_SMOOTHING_BAND * BAND_SHRINK_FACTOR,
            )
        if not solver.has_converged:
            log.warning("%s reached its limit of iterations", params)
        return model

    @cached_property
    def _shapes(self) -> list[CovariancePreconditioner]:
        layouts = [Split(layout) for layout in range(self._blocks.layouts)]
        return list(
            map(
                CovariancePreconditioner.of,
                compute_split_moments(self._blocks, layouts).values(),
            )
        )

    def _measure(self, requests: list[LossRequest]) -> list[LossSums]:
        hessian_counts = np.cumsum([request.wants_hessian for request in requests])
        hessians_per_pass = max(1, MAX_HESSIAN_VALUES // self._blocks.width**2)
        batch_size = int(np.searchsorted(hessian_counts, hessians_per_pass, "right"))
        sums = self._sums(requests[:batch_size])
        remaining_sums = (
            self._measure(requests[batch_size:]) if requests[batch_size:] else []
        )
        return [LossSums(*fields) for fields in sums] + remaining_sums

    def _sums(self, requests: list[LossRequest]) -> list[list]:
        """Evaluate requests in one pass.

        Large results, such as pairwise gradients, are reduced on the executors.
        """
        sizes = [
            len(r.weights) ** (1 + r.wants_hessian) + len(r.pair_weights)
            for r in requests
        ]
        compute_sums = partial(block_sums, requests)
        if sum(sizes) <= MAX_COLLECTED_VALUES:
            return self._blocks.total(compute_sums, add_sums)
        sums = self._blocks.total_by_key(
            lambda block: enumerate(compute_sums(block)), add_fields
        )
        return [sums[index] for index in sorted(sums)] or compute_sums(
            self._blocks.empty_block()
        )


class _NewtonSolver:
    """Minimises one objective on one split using Newton's method.

    A ``point`` is a parameter vector: the intercept, the weights, and then any pairwise weights.
    """

    is_exact = True

    def __init__(self, params: MarginParams, split: Split, num_features: int) -> None:
        self.setting = params
        self.split = split
        self.width = num_features
        self.tolerance = TOLERANCE
        self.has_converged = False
        ridge, pair_ridge = params.ridges(num_features)
        self.ridge = np.r_[0.0, np.full(num_features, ridge)]
        if pair_ridge:
            pair_penalties = pair_ridge / 2 * (1 + np.eye(num_features))
            self.ridge = np.r_[
                self.ridge, pair_penalties[upper_triangle_mask(num_features)]
            ]
        self.sparse = np.arange(1, 1 + num_features if params.penalty == "l1" else 1)
        self.gap = float(params.loss == "hinge")

    def model(self, point: np.ndarray) -> MarginModel:
        """Convert a parameter vector to a model."""
        return MarginModel(float(point[0]), *np.split(point[1:], [self.width]))

    def probe(self, point: np.ndarray, band: float) -> LossRequest:
        """Build a request to evaluate the loss at ``point``."""
        model = self.model(point)
        weights = np.r_[model.intercept, model.weights]
        pair_weights = model.pair_weights.astype("float32")
        wants_hessian = self.is_exact and band > 0
        return LossRequest(
            weights, pair_weights, self.setting.loss, band, self.split, wants_hessian
        )

    def smooth_value(self, point: np.ndarray, sums: LossSums) -> float:
        """Return the objective value excluding the L1 penalty."""
        return self.setting.c * sums.loss + np.sum(self.ridge * point**2) / 2

    def gradient(self, point: np.ndarray, sums: LossSums) -> np.ndarray:
        """Return the gradient of ``smooth_value``."""
        loss_gradient = self.setting.c * np.concatenate([sums.slopes, sums.pair_slopes])
        loss_gradient[0] *= self.setting.fit_intercept
        return loss_gradient + self.ridge * point

    def step(
        self, point: np.ndarray, sums: LossSums, gradient: np.ndarray
    ) -> np.ndarray:
        """Return the step to subtract from ``point`` to minimise the local quadratic model."""
        hessian = self.setting.c * sums.hessian + np.diag(self.ridge)
        hessian[0, 0] = max(hessian[0, 0], abs(gradient[0]) / MAX_INTERCEPT_STEP)
        penalties = np.zeros_like(point)
        penalties[0], penalties[self.sparse] = (
            0 if self.setting.fit_intercept else np.inf
        ), 1
        return point - minimise_quadratic(
            hessian, self.gradient(point, sums), point, penalties
        )

    def solve(
        self, start: np.ndarray, band: float
    ) -> Generator[LossRequest, LossSums, MarginModel]:
        """Run the optimiser once for a smooth loss, or once per smoothing band for hinge loss."""
        previous_point = None
        steps_left = self.setting.max_iterations
        while True:
            expected_gap = min(self.gap * BAND_SHRINK_FACTOR, 1.0)
            tolerance = max(self.tolerance, expected_gap * INTERMEDIATE_TOLERANCE)
            evaluate = partial(self._evaluate, band)
            point, steps = yield from minimise_lbfgs(
                evaluate, start, self.sparse, tolerance, steps_left
            )
            start = point
            steps_left = steps_left - max(steps, 1)
            self.has_converged = steps_left > 0
            if steps_left <= 0 or max(self.gap, expected_gap / 2) <= HINGE_GAP:
                return self.model(point)
            if self.gap > HINGE_GAP:
                # The solution is almost linear in the band width, so extrapolate the next start.
                start = (
                    point
                    if previous_point is None
                    else point + BAND_SHRINK_FACTOR * (point - previous_point)
                )
                band = band * BAND_SHRINK_FACTOR
                previous_point = point

    def _evaluate(
        self, band: float, point: np.ndarray
    ) -> Generator[LossRequest, LossSums, Evaluation]:
        sums = yield self.probe(point, band)
        value = self.smooth_value(point, sums)
        step_fn = partial(self.step, point, sums)
        self.gap = (
            self.setting.c * sums.slack / value if value > NEGLIGIBLE_THRESHOLD else 0.0
        )
        return Evaluation(value, self.gradient(point, sums), step_fn, self.is_exact)


class _LbfgsSolver(_NewtonSolver):
    """Minimises the same objective using L-BFGS, preconditioned by the feature covariance."""

    is_exact = False

    def __init__(
        self,
        params: MarginParams,
        split: Split,
        preconditioner: CovariancePreconditioner,
    ) -> None:
        super().__init__(params, split, len(preconditioner.mean))
        self.tolerance = HINGE_TOLERANCE if params.loss == "hinge" else TOLERANCE
        # Centring the features lets L1 clip a weight to zero without perturbing the intercept.
        self.origin = preconditioner.mean * (
            params.penalty == "l1" and params.fit_intercept
        )
        self.shape = preconditioner._replace(mean=preconditioner.mean - self.origin)

    def model(self, point: np.ndarray) -> MarginModel:
        model = super().model(point)
        return replace(
            model, intercept=model.intercept - float(model.weights @ self.origin)
        )

    def gradient(self, point: np.ndarray, sums: LossSums) -> np.ndarray:
        gradient = super().gradient(point, sums)
        gradient[1 : 1 + self.width] -= gradient[0] * self.origin
        return gradient

    def step(
        self, point: np.ndarray, sums: LossSums, gradient: np.ndarray
    ) -> np.ndarray:
        scale = self.setting.c * max(sums.curvature, 1)
        l2_penalties = self.setting.ridges(self.width)
        return self.shape.step(
            scale, l2_penalties, self.setting.fit_intercept, gradient
        )


def _to_parameter_vector(model: MarginModel) -> np.ndarray:
    return np.r_[model.intercept, model.weights, model.pair_weights]
