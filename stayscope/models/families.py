"""Preprocessing, hyperparameters, search spaces and MLlib estimators for the four model families.

Gini trees are fitted as regression trees on the 0/1 label. The variance of a binary label is half
its Gini impurity, so the splits are the same, and a leaf's mean is its cancellation rate.
MLlib's tree classifiers prune sibling leaves that predict the same class, losing their separate
probabilities, so entropy trees are trained with pruning disabled.
"""

import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor

from stayscope.features.recipe import (
    BOOSTING_ENCODING,
    LINEAR_ENCODING,
    TREE_ENCODING,
    Encoding,
)
from stayscope.models.entropy_tree import UnprunedTreeClassifier
from stayscope.schema import SEED

Hyperparameters = dict[str, Any]
# Hyperparameter combinations to evaluate; None selects the family's full search.
Candidates = Sequence[Hyperparameters] | None

IS_VALIDATION = "_held_back"
VALIDATION_MODULUS = 10
EARLY_STOPPING_ROWS = 10_000
TREE_BINS = 64
# Beyond this depth, caching each row's node ID is cheaper than traversing from the root.
MAX_TRAVERSAL_DEPTH = 12

# Hyperparameters restricted to a fixed set of values. MLlib's boosting has no leaf regularization.
PARAM_CHOICES = {
    "class_weight": ("none", "balanced"),
    "criterion": ("gini", "entropy"),
    "l2_regularization": (0.0,),
}
# Common aliases for hyperparameter values.
PARAM_VALUE_ALIASES = {
    ("class_weight", None): "none",
    ("criterion", "log_loss"): "entropy",
}


@dataclass(frozen=True)
class ModelFamily:
    """Configuration for one type of model.

    Attributes:
        key: Identifier used in directory names and on the command line.
        title: Display name used in reports.
        encoding: Feature encoding the model expects.
        defaults: Default values for all supported hyperparameters.
        space: Hyperparameter search space.
        draws: Number of random search candidates, or None for a full grid search.
        estimator: Builds the MLlib estimator from hyperparameters and the training row count.
        rows_per_task: Minimum number of rows that justifies an additional training task.
        max_width: Maximum feature vector size. Trees store one bin per row and feature.
        unlimited_depth: Depth used when ``max_depth`` is None; MLlib's limit is 30.
    """

    key: str
    title: str
    encoding: Encoding
    defaults: Hyperparameters
    space: Mapping[str, Sequence]
    draws: int | None
    estimator: Callable[[Hyperparameters, int], Estimator]
    rows_per_task: int
    max_width: int = 50_000
    unlimited_depth: int = 30

    def settings(self, overrides: Mapping[str, Any] | None = None) -> Hyperparameters:
        """Merge ``overrides`` with the defaults, rejecting any the estimator would ignore."""
        params = self._completed(overrides or {})
        if not _split_minimum_is_implied(params):
            raise ValueError(
                "min_samples_split is supported only up to twice min_samples_leaf"
            )
        return params

    def candidates(
        self,
        space_overrides: Mapping[str, Sequence] | None = None,
        draws: int | None = None,
        seed: int = SEED,
    ) -> list[Hyperparameters]:
        """Return the parameter grid in order, or a seeded sample of it without replacement.

        ``space_overrides`` replaces the search values of the given hyperparameters. Combinations
        where ``min_samples_split`` exceeds twice ``min_samples_leaf`` are excluded. Reducing
        ``draws`` returns a prefix of the same sequence.
        """
        space = {**self.space, **(space_overrides or {})}
        grid = [
            self._completed(dict(zip(space, values)))
            for values in product(*space.values())
        ]
        grid = list(filter(_split_minimum_is_implied, grid))
        for minimum in (space_overrides or {}).get("min_samples_split", ()):
            if all(params["min_samples_split"] != minimum for params in grid):
                raise ValueError(
                    f"min_samples_split {minimum} exceeds twice every leaf minimum"
                )
        draws = self.draws if draws is None else draws
        if draws is None:
            return grid
        random.Random(seed).shuffle(grid)
        return grid[:draws]

    def _completed(self, overrides: Mapping[str, Any]) -> Hyperparameters:
        aliases = PARAM_VALUE_ALIASES | {("max_depth", None): self.unlimited_depth}
        normalized = {
            name: aliases.get((name, value), value) for name, value in overrides.items()
        }
        params = self.defaults | normalized
        unknown = sorted(set(params) - set(self.defaults))
        if unknown:
            raise ValueError(
                f"{self.title} does not support {', '.join(unknown)}; "
                f"its settings are {', '.join(self.defaults)}"
            )
        for name, value in params.items():
            if value not in PARAM_CHOICES.get(name, [value]):
                allowed = ", ".join(map(str, PARAM_CHOICES[name]))
                raise ValueError(f"{name} must be one of {allowed}, not {value!r}")
        return params


def get_effective_params(params: Hyperparameters) -> Hyperparameters:
    """Drop ``min_samples_split`` so that candidates producing the same model compare equal."""
    return {
        name: value for name, value in params.items() if name != "min_samples_split"
    }


def estimate_max_nodes(params: Hyperparameters, rows: int) -> int:
    """Return an upper bound on a model's node count. MLlib keeps all nodes on the driver."""
    if "max_depth" not in params:
        return 0
    max_leaves = min(2 ** params["max_depth"], rows // params["min_samples_leaf"] + 1)
    return 2 * max_leaves * params.get("n_estimators", params.get("max_iter", 1))


def _split_minimum_is_implied(params: Hyperparameters) -> bool:
    """Return whether ``min_samples_leaf`` already enforces ``min_samples_split``.

    MLlib has no ``min_samples_split``, but never splits a node too small for two leaves.
    """
    return params.get("min_samples_split", 2) <= 2 * params.get("min_samples_leaf", 1)


def _build_logistic_regression(params: Hyperparameters, rows: int) -> Estimator:
    # MLlib averages the loss, and class weights sum to the row count, so C scales by that count.
    # The tolerance must hold for 20 consecutive iterations, which converges to within 0.001% of
    # the minimum.
    return LogisticRegression(
        regParam=1 / (params["C"] * rows), standardization=False, maxIter=2500, tol=1e-5
    )


def _tree_params(params: Hyperparameters) -> dict[str, Any]:
    return {
        "maxDepth": params["max_depth"],
        "minInstancesPerNode": params["min_samples_leaf"],
        "maxBins": params["max_bins"],
    }


def _build_decision_tree(params: Hyperparameters, rows: int) -> Estimator:
    tree_kwargs = _tree_params(params) | {"minInfoGain": params["min_info_gain"]}
    if params["criterion"] == "entropy":
        return UnprunedTreeClassifier(impurity="entropy", **tree_kwargs)
    return DecisionTreeRegressor(**tree_kwargs)


def _build_random_forest(params: Hyperparameters, rows: int) -> Estimator:
    return RandomForestRegressor(
        numTrees=params["n_estimators"],
        featureSubsetStrategy=str(params["max_features"]),
        cacheNodeIds=params["max_depth"] > MAX_TRAVERSAL_DEPTH,
        **_tree_params(params),
    )


def _build_gradient_boosting(params: Hyperparameters, rows: int) -> Estimator:
    booster = GBTClassifier(
        stepSize=params["learning_rate"],
        maxIter=params["max_iter"],
        subsamplingRate=params["subsample"],
        validationTol=0.0,
        **_tree_params(params),
    )
    return (
        booster.setValidationIndicatorCol(IS_VALIDATION)
        if rows > EARLY_STOPPING_ROWS
        else booster
    )


# Conventional values for each hyperparameter. Depth 30 represents unlimited depth, and for
# boosting, depth 5 approximates a tree with 31 leaves.
LOGISTIC_REGRESSION = ModelFamily(
    key="logistic_regression",
    title="Logistic Regression",
    encoding=LINEAR_ENCODING,
    defaults={"C": 0.5, "class_weight": "balanced"},
    space={
        "C": (0.1, 0.5, 1.0, 2.0, 5.0),
        "class_weight": PARAM_CHOICES["class_weight"],
    },
    draws=None,
    estimator=_build_logistic_regression,
    rows_per_task=50_000,
    max_width=10_000_000,
)
DECISION_TREE = ModelFamily(
    key="decision_tree",
    title="Decision Tree",
    encoding=TREE_ENCODING,
    defaults={
        "criterion": "gini",
        "max_depth": 16,
        "min_samples_leaf": 5,
        "min_samples_split": 2,
        "class_weight": "balanced",
        "min_info_gain": 0.0,
        "max_bins": TREE_BINS,
    },
    space={
        "criterion": PARAM_CHOICES["criterion"],
        "max_depth": (4, 6, 8, 12, 16, 24, 30),
        "min_samples_leaf": (1, 2, 5, 10, 20),
        "class_weight": PARAM_CHOICES["class_weight"],
    },
    draws=30,
    estimator=_build_decision_tree,
    rows_per_task=10_000,
)
RANDOM_FOREST = ModelFamily(
    key="random_forest",
    title="Random Forest",
    encoding=TREE_ENCODING,
    defaults={
        "n_estimators": 200,
        "max_depth": 8,
        "min_samples_leaf": 8,
        "min_samples_split": 2,
        "max_features": "sqrt",
        "class_weight": "none",
        "max_bins": TREE_BINS,
    },
    space={
        "n_estimators": (200, 300, 400, 500),
        "max_depth": (8, 12, 18, 24, 30),
        "min_samples_leaf": (1, 2, 4, 8),
        "min_samples_split": (2, 5, 10, 20),
        "max_features": ("sqrt", "log2", 0.5, 0.8),
        "class_weight": PARAM_CHOICES["class_weight"],
    },
    draws=30,
    estimator=_build_random_forest,
    rows_per_task=2_000,
)
GRADIENT_BOOSTING = ModelFamily(
    key="gradient_boosting",
    title="Gradient Boosting",
    encoding=BOOSTING_ENCODING,
    defaults={
        "learning_rate": 0.1,
        "max_iter": 200,
        "max_depth": 4,
        "min_samples_leaf": 20,
        "max_bins": 255,
        "subsample": 1.0,
        "l2_regularization": 0.0,
    },
    space={
        "learning_rate": (0.03, 0.05, 0.08, 0.1, 0.15),
        "max_iter": (200, 300, 400, 500),
        "max_depth": (4, 5, 6, 8, 12),
        "min_samples_leaf": (20, 30, 50, 80),
        "max_bins": (128, 255),
    },
    draws=25,
    estimator=_build_gradient_boosting,
    rows_per_task=25_000,
    unlimited_depth=5,
)
FAMILIES = {
    family.key: family
    for family in (LOGISTIC_REGRESSION, DECISION_TREE, RANDOM_FOREST, GRADIENT_BOOSTING)
}


def get_family(key: str) -> ModelFamily:
    """Look up a model family by key."""
    if key not in FAMILIES:
        raise ValueError(
            f"Unknown model family {key}; choose from {', '.join(FAMILIES)}"
        )
    return FAMILIES[key]
