"""Test the quality classifier for held-out accuracy and absence of data leakage."""

import zlib

import numpy as np
from pyspark.sql import functions as F

from stayscope.llm import queries, recipe
from stayscope.llm.boosted_trees import BoostedTrees, BoostingConfig
from stayscope.llm.quality import QualityClassifier
from stayscope.sources.tables import create_local_dataframe, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_with_ids,
    prose,
    with_conflicting_columns,
)
from tests.support import pairwise_auc, collect_rows_by_key, collect_column

LABELS_SCHEMA = "doc_id long, quality int"


def make_spam_text(seed: int) -> str:
    """Generate uppercase spam text with excessive punctuation."""
    return prose(seed, 60).upper().replace(" ", "!!$ ")


def test_trees_learn_feature_interaction_and_match_reference_traversal():
    samples = np.random.default_rng(0).normal(size=(4000, 5)).astype(np.float32)
    labels = ((samples[:, 0] > 0.5) ^ (samples[:, 3] > 0.5)).astype(float)
    model = BoostedTrees.fit(samples[:3000], labels[:3000], BoostingConfig())
    probabilities = model.probabilities(samples[3000:])
    assert ((probabilities > 0.5) == labels[3000:]).mean() > 0.97

    for row, probability in zip(samples[3000:3020], probabilities):
        margin = model.bias
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert np.isclose(probability, 1 / (1 + np.exp(-margin)))


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    scores = collect_rows_by_key(queries.quality_scores(spark, medium_dir), "doc_id")
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.3)
    labels_df = read_table(spark, medium_dir, "labels")
    held_out = [row for row in labels_df.collect() if scores[row.doc_id].held_out]
    y_true = [row.quality for row in held_out]
    predictions = [scores[row.doc_id] for row in held_out]
    assert np.mean(np.equal(y_true, [row.predicted for row in predictions])) > 0.9
    assert pairwise_auc(y_true, [row.score for row in predictions]) > 0.8

    flipped_label = F.when(recipe.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    texts_df = read_table(spark, medium_dir, "documents").select("doc_id", "text")
    texts_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        collect_rows_by_key(queries.quality_scores(spark, str(tmp_path)), "doc_id")
        == scores
    )


def test_scores_edge_case_rows_and_drops_only_spam(spark, tmp_path):
    rows = [
        (n, prose(n, 30 + 20 * n) if n % 2 else make_spam_text(n)) for n in range(60)
    ]
    rows += [rows[1], (None, prose(70, 50_000)), (61, None)]
    docs = with_conflicting_columns(make_documents_with_ids(spark, rows))
    edge_case_labels = [(None, 1), (1, 1), (2, 1), (3, None), (61, 7), (999, 0)]
    labels_df = create_local_dataframe(
        spark, [*((n, n % 2) for n in range(60)), *edge_case_labels], LABELS_SCHEMA
    )
    classifier = QualityClassifier.fit(docs, labels_df, max_training_rows=40)

    accepted_df = classifier.keep_accepted(docs.filter(F.isnotnull("text")))
    assert accepted_df.columns == docs.columns
    assert collect_column(accepted_df.orderBy("doc_id"), "doc_id") == [
        None,
        1,
        *range(1, 60, 2),
    ]

    edge_case_df = documents(spark, EDGE_CASE_TEXTS).orderBy("doc_id")
    scores = collect_column(edge_case_df, classifier.score())
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]
    classifier.save(spark, f"{tmp_path}/model.json")
    assert (
        collect_column(
            edge_case_df,
            QualityClassifier.load(spark, f"{tmp_path}/model.json").score(),
        )
        == scores
    )


def test_score_defaults_to_one_half_without_training_data(spark):
    empty_df = documents(spark, [])
    classifier = QualityClassifier.fit(
        empty_df, create_local_dataframe(spark, [(1, 1)], LABELS_SCHEMA)
    )
    assert classifier.keep_accepted(empty_df).count() == 0
    assert collect_column(documents(spark, ["any text"]), classifier.score()) == [0.5]
