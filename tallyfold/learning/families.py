"""The ensemble's six model families and their hyperparameter search spaces."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any, Protocol

import numpy as np

from tallyfold.learning.blocks import BlockDataset, Split
from tallyfold.learning.least_squares import BayesianRidge, Lasso, LeastSquaresTrainer
from tallyfold.learning.margins import MarginParams, MarginTrainer
from tallyfold.learning.models import Model
from tallyfold.learning.trees import SPLITTERS, TreeParams, TreeTrainer

# Random search space. Numeric ranges and categorical options are both sampled uniformly.
MAX_COST = 4.0
ITERATIONS = range(50, 251)
KERNEL_DEGREES = (1, 2)
MAX_COEF0 = 10.0
TREE_DEPTHS = (None, 1, 2, 3, 4)
TREE_LEAVES = (None, *range(10, 101, 10))
MAX_SPLIT_FRACTION = 0.15
MAX_LEAF_FRACTION = 0.1
ALPHA_RANGE = (0.001, 1.0)

ModelParams = MarginParams | TreeParams | Lasso | BayesianRidge


class Trainer(Protocol):
    """Fits multiple models on the same blocks, sharing passes over the data between them."""

    def fit(self, trials: Sequence[tuple[Any, Split]]) -> Sequence[Model]:
        """Fit one model per (hyperparameters, split) pair."""


@dataclass(frozen=True)
class ModelFamily:
    """A model type with its trainer, default hyperparameters and hyperparameter sampler.

    ``searched`` maps the name of each hyperparameter that ``draw`` samples to its Spark type.
    """

    name: str
    trainer: Callable[[BlockDataset], Trainer]
    untuned: ModelParams
    searched: dict[str, str]
    draw: Callable[[np.random.Generator], ModelParams] | None

    def settings(self, num_samples: int, seed: int) -> list[ModelParams]:
        """Sample hyperparameters deterministically from the seed, or fall back to the defaults."""
        if self.draw is None or num_samples < 1:
            return [self.untuned]
        random = np.random.default_rng(seed)
        return [self.draw(random) for _ in range(num_samples)]

    def values(self, params: ModelParams) -> list:
        """Return the values of the tuned hyperparameters."""
        return [getattr(params, name) for name in self.searched]


def _random_choice(random: np.random.Generator, options: Sequence) -> Any:
    return options[random.integers(len(options))]


def _sample_cost(random: np.random.Generator) -> float:
    return MAX_COST * (1 - random.random())


def _sample_logistic_params(random: np.random.Generator) -> MarginParams:
    return MarginParams(
        "logistic",
        c=_sample_cost(random),
        penalty=_random_choice(random, ("l1", "l2")),
        fit_intercept=_random_choice(random, (True, False)),
        max_iterations=_random_choice(random, ITERATIONS),
    )


def _sample_linear_svm_params(random: np.random.Generator) -> MarginParams:
    return MarginParams(
        _random_choice(random, ("hinge", "squared_hinge")),
        c=_sample_cost(random),
        fit_intercept=_random_choice(random, (True, False)),
        max_iterations=_random_choice(random, ITERATIONS),
    )


def _sample_polynomial_svm_params(random: np.random.Generator) -> MarginParams:
    return MarginParams(
        "hinge",
        c=_sample_cost(random),
        degree=_random_choice(random, KERNEL_DEGREES),
        coef0=random.uniform(0, MAX_COEF0),
    )


def _sample_tree_params(random: np.random.Generator) -> TreeParams:
    return TreeParams(
        criterion=_random_choice(random, ("gini", "entropy")),
        max_depth=_random_choice(random, TREE_DEPTHS),
        max_leaves=_random_choice(random, TREE_LEAVES),
        min_split_share=random.uniform(0, MAX_SPLIT_FRACTION),
        min_leaf_share=random.uniform(0, MAX_LEAF_FRACTION),
    )


def _sample_tree_params_with_splitter(random: np.random.Generator) -> TreeParams:
    return replace(
        _sample_tree_params(random), splitter=_random_choice(random, SPLITTERS)
    )


def _sample_lasso_params(random: np.random.Generator) -> Lasso:
    return Lasso(random.uniform(*ALPHA_RANGE))


LOGISTIC = ModelFamily(
    "logistic",
    MarginTrainer,
    MarginParams("logistic"),
    {
        "c": "double",
        "penalty": "string",
        "fit_intercept": "boolean",
        "max_iterations": "int",
    },
    _sample_logistic_params,
)
SVM_LINEAR = ModelFamily(
    "svm_linear",
    MarginTrainer,
    MarginParams("squared_hinge"),
    {
        "c": "double",
        "loss": "string",
        "fit_intercept": "boolean",
        "max_iterations": "int",
    },
    _sample_linear_svm_params,
)
SVM_POLY = ModelFamily(
    "svm_poly",
    MarginTrainer,
    MarginParams("hinge", degree=2, coef0=1.0),
    {"c": "double", "degree": "int", "coef0": "double"},
    _sample_polynomial_svm_params,
)
LASSO = ModelFamily(
    "lasso", LeastSquaresTrainer, Lasso(), {"alpha": "double"}, _sample_lasso_params
)
DECISION_TREE = ModelFamily(
    "decision_tree",
    TreeTrainer,
    TreeParams(max_depth=4),
    {
        "criterion": "string",
        "max_depth": "int",
        "max_leaves": "int",
        "min_split_share": "double",
        "min_leaf_share": "double",
    },
    _sample_tree_params,
)
TREE_WITH_SPLITTER = replace(
    DECISION_TREE,
    searched=DECISION_TREE.searched | {"splitter": "string"},
    draw=_sample_tree_params_with_splitter,
)
BAYES = ModelFamily("bayes", LeastSquaresTrainer, BayesianRidge(), {}, None)

MODEL_FAMILIES = (LOGISTIC, SVM_LINEAR, SVM_POLY, LASSO, DECISION_TREE, BAYES)
ENSEMBLE_FAMILIES = (LOGISTIC, DECISION_TREE, SVM_LINEAR)
