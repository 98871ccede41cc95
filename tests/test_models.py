"""Tests for the four model families: optimality, invariants, holdout AUC, bundles and tuning."""

import time
from dataclasses import replace
from functools import partial
from itertools import count

import numpy as np
import pytest

from stayscope.concurrency import ResourceBudget, run_concurrently
from stayscope.features.preprocessor import FEATURES
from stayscope.models.families import (
    DECISION_TREE,
    FAMILIES,
    GRADIENT_BOOSTING,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    estimate_max_nodes,
)
from stayscope.models.training import TrainingSet
from stayscope.operators.scores import SCORE, TRUTH
from stayscope.queries import inputs, modelling
from stayscope.schema import ID, LABEL
from tests.support import pairwise_auc, read_csv_folder, collect_rows_by_key


@pytest.fixture(scope="module")
def training(prepared_rows):
    return TrainingSet.of(prepared_rows)


def collect_design_matrix(training, df):
    """Collect IDs, labels and the linear model's design matrix, with a leading intercept column."""
    rows = training.preprocessor.vectors(df, LOGISTIC_REGRESSION.encoding).collect()
    features = np.array([[1, *row[FEATURES].toArray()] for row in rows])
    return [row[ID] for row in rows], np.array([row[LABEL] for row in rows]), features


@pytest.fixture(scope="module")
def exact_logistic(training):
    """Return the L2-regularised logistic objective and its minimiser, found by Newton's method."""
    _, labels, features = collect_design_matrix(training, training.rows)
    sample_weights = 0.5 * len(labels) / (2 * np.bincount(labels)[labels])
    penalty_mask = np.arange(features.shape[1]) > 0

    def objective(coefs):
        losses = np.logaddexp(0, (1 - 2 * labels) * (features @ coefs))
        return (coefs[penalty_mask] ** 2).sum() / 2 + sample_weights @ losses

    coefs = np.zeros(features.shape[1])
    for _ in range(12):
        probabilities = 1 / (1 + np.exp(-features @ coefs))
        gradient = (
            features.T @ (sample_weights * (probabilities - labels))
            + coefs * penalty_mask
        )
        hessian = (
            features.T * sample_weights * probabilities * (1 - probabilities)
        ) @ features + np.diag(penalty_mask)
        coefs -= np.linalg.solve(hessian, gradient)
    return objective, coefs


def compute_holdout_auc(scores_df):
    scores_pdf = scores_df.toPandas()
    assert scores_pdf[SCORE].between(0, 1).all()
    assert (scores_pdf.y_pred == (scores_pdf[SCORE] >= 0.5)).all()
    labelled_pdf = scores_pdf.dropna()
    return pairwise_auc(labelled_pdf[TRUTH], labelled_pdf[SCORE])


def test_logistic_coefficients_minimise_the_objective(
    spark, small_dir, exact_logistic, tmp_path
):
    objective, optimal_coefs = exact_logistic
    coefs_pdf = modelling.logistic_coefficients(
        spark, small_dir, str(tmp_path)
    ).toPandas()
    coefs_pdf = coefs_pdf.sort_values("slot")
    assert objective(coefs_pdf.importance.to_numpy()) == pytest.approx(
        objective(optimal_coefs), rel=1e-5
    )
    assert list(coefs_pdf.feature[:2]) == ["intercept", "num__lead_time"]
    ranked_pdf = coefs_pdf[1:].sort_values(
        ["abs_importance", "slot"], ascending=[False, True]
    )
    assert list(ranked_pdf["rank"]) == list(range(1, len(coefs_pdf)))
    assert len(read_csv_folder(tmp_path / "feature_importance")) == len(coefs_pdf)


def test_published_model_matches_reference_scores_on_new_bookings(
    spark, small_dir, training, exact_logistic
):
    ids, _, features = collect_design_matrix(
        training, inputs.read_prepared_feed(spark, small_dir)
    )
    expected_scores = 1 / (1 + np.exp(-features @ exact_logistic[1]))
    scores = collect_rows_by_key(modelling.score_new_bookings(spark, small_dir), ID)
    assert scores.keys() == set(ids)
    assert np.abs([scores[key][SCORE] for key in ids] - expected_scores).mean() < 0.001


def test_leaf_score_equals_weighted_cancellation_rate(spark, awkward_dir):
    pdf = modelling.decision_tree_leaves(spark, awkward_dir).toPandas()
    sample_weights = 1 / pdf.groupby(LABEL)[ID].transform("size")
    canceled_weight = (
        (sample_weights * pdf[LABEL]).groupby(pdf.leaf_id).transform("sum")
    )
    expected_scores = canceled_weight / sample_weights.groupby(pdf.leaf_id).transform(
        "sum"
    )
    np.testing.assert_allclose(pdf[SCORE], expected_scores, atol=1e-9)
    assert pdf.leaf_id.value_counts().min() >= 5
    assert pairwise_auc(pdf[LABEL], pdf[SCORE]) > 0.8


def test_random_forest_meets_minimum_holdout_auc(spark, medium_dir):
    assert compute_holdout_auc(modelling.random_forest_scores(spark, medium_dir)) > 0.78


def test_forest_importances_cover_all_features_and_sum_to_one(
    spark, small_dir, training
):
    importances = collect_rows_by_key(
        modelling.forest_feature_importances(spark, small_dir), "feature"
    )
    num_features = training.preprocessor.width(RANDOM_FOREST.encoding)
    assert sorted(row.slot for row in importances.values()) == list(range(num_features))
    assert sum(row.abs_importance for row in importances.values()) == pytest.approx(1)
    assert importances["num__babies"].importance == 0
    assert importances["num__lead_time"].rank <= 5


def test_gradient_boosting_stops_early_and_meets_minimum_holdout_auc(spark, medium_dir):
    scores_df = modelling.gradient_boosting_scores(spark, medium_dir)
    assert compute_holdout_auc(scores_df) > 0.8
    assert 1 < scores_df.first().rounds < GRADIENT_BOOSTING.defaults["max_iter"]


def test_hyperparameter_candidates_are_distinct_and_deterministic():
    assert [len(family.candidates()) for family in FAMILIES.values()] == [
        10,
        30,
        30,
        25,
    ]
    candidates = DECISION_TREE.candidates()
    assert len({str(candidate) for candidate in candidates}) == 30
    assert DECISION_TREE.candidates(draws=4) == candidates[:4]
    assert DECISION_TREE.candidates(seed=1) != candidates
    assert [
        tuple(candidate.values()) for candidate in LOGISTIC_REGRESSION.candidates()[:3]
    ] == [
        (0.1, "none"),
        (0.1, "balanced"),
        (0.5, "none"),
    ]


def test_hyperparameter_value_aliases_are_normalised():
    overrides = {"criterion": "log_loss", "max_depth": None, "class_weight": None}
    params = DECISION_TREE.settings(overrides)
    assert (params["criterion"], params["max_depth"], params["class_weight"]) == (
        "entropy",
        30,
        "none",
    )
    assert GRADIENT_BOOSTING.settings({"max_depth": None})["max_depth"] == 5


@pytest.mark.parametrize(
    ("narrowed", "complaint"),
    [
        ({"splitter": ["random"]}, "does not support splitter"),
        ({"criterion": ["x"]}, "one of"),
        ({"min_samples_split": [2, 41]}, "41 exceeds twice every leaf minimum"),
    ],
)
def test_unsupported_hyperparameters_are_rejected(narrowed, complaint):
    with pytest.raises(ValueError, match=complaint):
        DECISION_TREE.candidates(narrowed)


def test_min_samples_split_is_accepted_up_to_twice_min_samples_leaf():
    assert DECISION_TREE.settings({"min_samples_split": 10})["min_samples_split"] == 10
    with pytest.raises(ValueError, match="up to twice min_samples_leaf"):
        DECISION_TREE.settings({"min_samples_split": 11})
    assert {
        candidate["min_samples_split"] for candidate in RANDOM_FOREST.candidates()
    } == {2, 5, 10}


def test_resource_budget_limits_concurrent_model_fits(spark):
    memory_budget = ResourceBudget(10)
    in_flight = []
    snapshots = []

    def fit(size):
        with memory_budget.taking(size):
            in_flight.append(size)
            snapshots.append(list(in_flight))
            time.sleep(0.05)
            in_flight.remove(size)

    run_concurrently(spark, [partial(fit, size) for size in (6, 50, 6, 3, 1)])
    assert len(snapshots) == 5 and all(
        sum(snapshot) <= 10 or snapshot == [50] for snapshot in snapshots
    )
    deep_forest_params = RANDOM_FOREST.settings(
        {"n_estimators": 500, "max_depth": 30, "min_samples_leaf": 1}
    )
    assert estimate_max_nodes(deep_forest_params, 9999) == 500 * 20_000
