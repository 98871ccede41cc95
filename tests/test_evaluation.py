"""Tests for metrics, curves, rankings and search summaries using hand-verifiable scores."""

import numpy as np
import pandas as pd
import pytest

from stayscope.operators import ranking
from stayscope.operators.ranking import ScoreLadder
from stayscope.operators.scores import MODEL, SCORE, TRUTH
from stayscope.queries import evaluation
from stayscope.schema import ID
from stayscope.sources.tables import create_local_dataframe
from tests.support import pairwise_auc, collect_rows_by_key

HAND_CHECKED_SCORES = [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.5), (0, 0.3), (0, 0.1)]


def make_scores(spark, **pairs_by_model):
    rows = [
        (name, row_id, *pair)
        for name, pairs in pairs_by_model.items()
        for row_id, pair in enumerate(pairs)
    ]
    return create_local_dataframe(
        spark, rows, f"{MODEL} string, {ID} bigint, {TRUTH} bigint, {SCORE} double"
    )


def test_metrics_match_hand_computed_values(spark):
    df = make_scores(
        spark, a=HAND_CHECKED_SCORES, flat=[(0, 0.5), (1, 0.5)], sure=[(0, 1.0)]
    )
    metrics = collect_rows_by_key(ScoreLadder.of(df).all_metrics(), MODEL)
    a, overconfident = metrics["a"], metrics["sure"]
    assert (a.tn, a.fp, a.fn, a.tp) == (2, 1, 0, 3)
    assert (
        a.roc_auc,
        a.average_precision_pr_auc,
        a.brier_score,
        a.log_loss,
    ) == pytest.approx((0.833333, 0.805556, 0.173333, 0.515521), abs=1e-6)
    assert metrics["flat"].roc_auc == 0.5
    assert (overconfident.roc_auc, overconfident.average_precision_pr_auc) == (None, 0)
    assert overconfident.log_loss == pytest.approx(52 * np.log(2))


def test_dropping_intermediate_roc_points_preserves_auc(spark, as_if_huge):
    rng = np.random.default_rng(2)
    scores = rng.random(800).round(3)
    labels = (rng.random(800) < scores).astype(int)
    ranked_scores = ScoreLadder.of(
        make_scores(spark, a=zip(labels.tolist(), scores.tolist()))
    )
    curve = ranked_scores.roc_curves().toPandas().sort_values("point")
    assert list(curve.point) == list(range(len(curve)))
    assert len(curve) < len(set(scores))
    auc = (curve.fpr.diff() * curve.tpr.rolling(2).mean()).sum()
    assert auc == pytest.approx(pairwise_auc(labels, scores))


def test_approx_auc_is_accurate_for_clustered_and_tied_scores(spark):
    rng = np.random.default_rng(4)
    probs = rng.random(12_000)
    labels = (rng.random(len(probs)) < probs).astype(int)
    scores = {"crowded": 0.5 + probs * 1e-9, "tied": probs.round(1), "flat": probs * 0}
    pdfs = [
        pd.DataFrame({MODEL: name, TRUTH: labels, SCORE: p})
        for name, p in scores.items()
    ]
    pdfs.append(pd.DataFrame({MODEL: "one class", TRUTH: 0, SCORE: [0.1, 0.2]}))
    estimates = collect_rows_by_key(
        ranking.approx_roc_auc(spark.createDataFrame(pd.concat(pdfs))), MODEL
    )
    for name, values in scores.items():
        assert estimates[name].positives == labels.sum()
        assert estimates[name].roc_auc == pytest.approx(
            pairwise_auc(labels, values), abs=0.001
        )
    assert estimates["flat"].roc_auc == 0.5
    assert estimates["one class"][1:] == (0, 2, None)


def test_approx_auc_is_close_to_exact_for_logged_models(spark, medium_dir):
    exact = collect_rows_by_key(evaluation.ranking_metrics(spark, medium_dir), MODEL)
    estimates = collect_rows_by_key(evaluation.approx_roc_auc(spark, medium_dir), MODEL)
    assert estimates.keys() == exact.keys()
    for name, estimate in estimates.items():
        assert estimate[1:] == pytest.approx(exact[name][1:4], abs=0.001)
