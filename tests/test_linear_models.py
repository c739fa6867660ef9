"""Compare margin-based and least-squares models with reference solvers on the same data."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from tallyfold.learning import passes
from tallyfold.learning.blocks import Split
from tallyfold.learning.least_squares import BayesianRidge, Lasso, LeastSquaresTrainer
from tallyfold.learning.margins import MarginParams, MarginTrainer
from tallyfold.learning.moments import compute_split_moments
from tallyfold.plans.measurements import fits
from tests.support import (
    make_blocks,
    make_examples_df,
    make_labelled_points,
    write_wide_train,
)

X, Y = make_labelled_points(240, 6)
SIGNS = 2 * Y - 1


def solve_dual_svm(kernel, signs, c):
    """Solve the soft-margin dual with SMO; return its objective (a lower bound) and the margins."""
    dual_coefs = np.zeros(len(signs))
    residual = signs.copy()
    lower = np.minimum(0, c * signs)
    upper = np.maximum(0, c * signs)
    while True:
        i = np.where(dual_coefs < upper, residual, -np.inf).argmax()
        gaps = np.where(dual_coefs > lower, residual[i] - residual, 0).clip(min=0)
        if gaps.max() < 1e-3:
            return dual_coefs @ (signs + residual) / 2, signs - residual + residual[i]
        curvature = np.maximum(kernel[i, i] + np.diag(kernel) - 2 * kernel[i], 1e-12)
        j = (gaps**2 / curvature).argmax()
        step = min(
            gaps[j] / curvature[j], upper[i] - dual_coefs[i], dual_coefs[j] - lower[j]
        )
        dual_coefs[[i, j]] += step, -step
        residual -= step * (kernel[i] - kernel[j])


def get_weights_by(terms_df, group_col):
    """Return each model's intercept, weights and objective, keyed by ``group_col``."""
    groups = terms_df.toPandas().groupby(group_col)
    return {
        k: (g.weight.iloc[0], g.weight.to_numpy()[1:], g.objective.iloc[0])
        for k, g in groups
    }


@pytest.mark.parametrize("fit_intercept", [True, False])
@pytest.mark.parametrize("penalty", ["l1", "l2"])
def test_logistic_regression_matches_mllib_objective(spark, penalty, fit_intercept):
    c = 0.2
    examples_df = make_examples_df(spark, X[:, :-1], Y).coalesce(1)

    def compute_objective(intercept, weights):
        reg_term = np.abs(weights).sum() if penalty == "l1" else weights @ weights / 2
        return (
            c * np.logaddexp(0, -SIGNS * (X[:, :-1] @ weights + intercept)).sum()
            + reg_term
        )

    mllib_model = LogisticRegression(
        regParam=1 / (c * len(Y)),
        elasticNetParam=float(penalty == "l1"),
        standardization=False,
        fitIntercept=fit_intercept,
    ).fit(examples_df.withColumn("features", array_to_vector("features")))
    params = MarginParams("logistic", c, penalty, fit_intercept)
    with make_blocks(spark, X[:, :-1], Y) as blocks:
        (model,) = MarginTrainer(blocks).fit([(params, Split())])
    mllib_objective = compute_objective(
        mllib_model.intercept, mllib_model.coefficients.toArray()
    )
    assert compute_objective(model.intercept, model.weights) <= mllib_objective * 1.002
    assert fit_intercept or model.intercept == 0


@pytest.mark.parametrize(("rows", "width"), [(240, 6), (30, 40)])
def test_svm_objective_is_close_to_dual_bound(spark, tmp_path, rows, width):
    x, y = make_labelled_points(rows, width)
    signs = 2 * y - 1
    results = get_weights_by(
        fits.linear_svm_weights(spark, write_wide_train(tmp_path, x, y)), "loss"
    )
    bounds = {
        "hinge": solve_dual_svm(x @ x.T, signs, 1.0)[0],
        "squared_hinge": solve_dual_svm(x @ x.T + np.eye(rows) / 2, signs, 1e9)[0],
    }
    for power, loss in enumerate(bounds, start=1):
        intercept, weights, objective = results[loss]
        slack = np.maximum(0, 1 - signs * (x @ weights + intercept))
        assert objective == pytest.approx(np.sum(slack**power) + weights @ weights / 2)
        assert bounds[loss] <= objective <= bounds[loss] * 1.02


@pytest.mark.parametrize(("degree", "coef0"), [(1, 5.0), (2, 0.5), (2, 8.0)])
def test_polynomial_svm_matches_kernel_solution(spark, degree, coef0):
    bound, expected = solve_dual_svm((X @ X.T / 6 + coef0) ** degree, SIGNS, 0.3)
    with make_blocks(spark, X, Y) as blocks:
        trainer = MarginTrainer(blocks)
        trials = [(MarginParams("hinge", 0.3, degree=degree, coef0=coef0), Split())]
        (model,) = trainer.fit(trials)
        (objective,) = trainer.objectives(trials, [model])
    assert bound <= objective <= bound * 1.02
    assert np.mean((model.predict(X) > 0) == (expected > 0)) >= 0.98


def test_reported_logistic_objective_matches_weights(spark, tmp_path):
    results = get_weights_by(
        fits.logistic_regression_weights(spark, write_wide_train(tmp_path, X, Y)),
        "penalty",
    )
    for penalty, (intercept, weights, objective) in results.items():
        reg_term = np.abs(weights).sum() if penalty == "l1" else weights @ weights / 2
        loss = np.logaddexp(0, -SIGNS * (X @ weights + intercept)).sum()
        assert objective == pytest.approx(loss + reg_term)
    assert results["l1"][1][-1] == 0


def test_large_feature_offset_changes_only_intercept(spark):
    x = X[:, :-2]
    offset = np.array([1e4, -3e3, 50, 0])
    param_grid = [MarginParams("logistic", penalty="l1"), MarginParams("hinge")]
    trials = [(params, Split(0, role)) for params in param_grid for role in (0, 1)]
    with make_blocks(spark, x, Y) as original, make_blocks(
        spark, x + offset, Y
    ) as shifted:
        before = MarginTrainer(original).fit(trials)
        after = MarginTrainer(shifted).fit(trials)
    for original_model, shifted_model in zip(before, after, strict=True):
        assert shifted_model.predict(x + offset) == pytest.approx(
            original_model.predict(x), abs=0.01
        )


def test_evicted_blocks_are_recomputed(spark):
    trials = [(MarginParams("logistic"), Split())]
    with make_blocks(spark, X, Y) as blocks:
        (before,) = MarginTrainer(blocks).fit(trials)
        spark.catalog.clearCache()
        (after,) = MarginTrainer(blocks).fit(trials)
    assert after.weights.tolist() == before.weights.tolist()


def test_fit_uses_only_training_split(spark):
    flipped_y = np.where(np.arange(len(Y)) % 3 == 0, 1 - Y, Y)
    trials = [
        (MarginParams("hinge"), Split(0, 1)),
        (MarginParams("logistic"), Split(0, 2)),
    ]
    with make_blocks(spark, X, Y) as original, make_blocks(
        spark, X, flipped_y
    ) as flipped:
        before = MarginTrainer(original).fit(trials)
        after = MarginTrainer(flipped).fit(trials)
    assert before[0].weights == pytest.approx(after[0].weights, abs=1e-9)
    assert before[1].weights != pytest.approx(after[1].weights, abs=0.01)


@pytest.mark.parametrize("label", [0.0, 1.0])
def test_single_class_training_data_predicts_that_class(spark, label):
    param_grid = [MarginParams(loss) for loss in ("logistic", "hinge", "squared_hinge")]
    param_grid += [
        MarginParams("logistic", penalty="l1"),
        MarginParams("hinge", degree=2),
    ]
    with make_blocks(spark, X, np.full(len(Y), label)) as blocks:
        models = MarginTrainer(blocks).fit([(params, Split()) for params in param_grid])
    assert all(((model.predict(X) > 0) == label).all() for model in models)


@pytest.mark.parametrize(
    "job",
    [
        fits.logistic_regression_weights,
        fits.linear_svm_weights,
        fits.bayesian_ridge_weights,
    ],
)
def test_single_class_input_returns_no_weights(spark, tmp_path, job):
    assert job(spark, write_wide_train(tmp_path, X, np.ones(len(Y)))).count() == 0


@pytest.mark.parametrize(("rows", "width"), [(240, 6), (30, 40)])
def test_lasso_path_satisfies_kkt_conditions(spark, tmp_path, rows, width):
    x, y = make_labelled_points(rows, width)
    path = get_weights_by(
        fits.lasso_path(spark, write_wide_train(tmp_path, x, y)), "alpha"
    )
    for alpha, (intercept, weights, objective) in path.items():
        residuals = y - x @ weights - intercept
        neg_gradient = x.T @ residuals / rows
        active = weights != 0
        assert residuals.mean() == pytest.approx(0, abs=1e-9)
        assert neg_gradient[active] == pytest.approx(
            alpha * np.sign(weights[active]), abs=1e-6
        )
        assert np.abs(neg_gradient).max() <= alpha + 1e-6
        assert objective == pytest.approx(
            np.mean(residuals**2) / 2 + alpha * np.abs(weights).sum()
        )
    assert not path[1.0][1].any() and path[0.001][1][-1] == 0


@pytest.mark.parametrize(("rows", "width"), [(240, 6), (30, 40)])
def test_bayesian_ridge_matches_reference_implementation(spark, tmp_path, rows, width):
    raw_x, raw_y = make_labelled_points(rows, width)
    x = raw_x - raw_x.mean(axis=0)
    y = raw_y - raw_y.mean()
    noise_precision = rows / (y @ y)
    weight_precision = 1.0
    eigenvalues = np.linalg.eigvalsh(x.T @ x)
    for iteration in range(301):
        weights = np.linalg.solve(
            x.T @ x + weight_precision / noise_precision * np.eye(width), x.T @ y
        )
        if iteration < 300:
            effective_dof = np.sum(
                noise_precision
                * eigenvalues
                / (weight_precision + noise_precision * eigenvalues)
            )
            weight_precision = (effective_dof + 2e-6) / (weights @ weights + 2e-6)
            noise_precision = (rows - effective_dof + 2e-6) / (
                np.sum((y - x @ weights) ** 2) + 2e-6
            )

    actual = fits.bayesian_ridge_weights(
        spark, write_wide_train(tmp_path, raw_x, raw_y)
    ).toPandas()
    intercept = raw_y.mean() - weights @ raw_x.mean(axis=0)
    assert actual.weight.tolist() == pytest.approx(
        [intercept, *weights], rel=1e-6, abs=1e-9
    )
    assert actual.iloc[0, 2:].tolist() == pytest.approx(
        [noise_precision, weight_precision], rel=1e-6
    )
    assert actual.weight.iloc[-1] == 0


def test_regressors_predict_zero_for_empty_training_split(spark):
    with make_blocks(spark, X[:1], Y[:1]) as blocks:
        trials = [(Lasso(), Split(0, 1)), (BayesianRidge(), Split(0, 1))]
        models = LeastSquaresTrainer(blocks).fit(trials)
    assert not any(model.predict(X).any() for model in models)


def test_moments_are_stable_with_large_offset_and_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(passes, "FAN_IN", 2)
    monkeypatch.setattr("tallyfold.learning.blocks.task_count", lambda *_: 5)
    moments = compute_split_moments(make_blocks(spark, X + 1e9, Y), [Split()])[Split()]
    assert moments.rows == len(Y)
    assert moments.xx / len(Y) == pytest.approx(np.cov(X.T, bias=True), abs=1e-5)
