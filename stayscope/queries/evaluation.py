"""Queries that evaluate and compare models from their logged scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.features.categories import MISSING_CATEGORY
from stayscope.functions.metrics import CONFUSION_CELLS
from stayscope.functions.values import code_to_string, nan_to_null
from stayscope.operators import comparison, confusion, ranking, scores
from stayscope.operators.ranking import ScoreLadder
from stayscope.operators.scores import MODEL
from stayscope.plans.compare import write_ranking
from stayscope.plans.evaluate import evaluate, for_print, write_predictions
from stayscope.queries import inputs
from stayscope.schema import ID
from stayscope.sources.scratch import materialize
from stayscope.sources.sinks import write_csv

# The logged models that are candidates for production.
COMPARED_MODELS = ("linear_v1", "tree_v1", "forest_v1", "boosted_v1")


def scores_to_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each model's output (probabilities, margins or votes) to [0, 1]."""
    return scores.to_probabilities(inputs.score_log(spark, data_dir))


def evaluate_classifiers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate every logged model with thirteen metrics, and write its evaluation bundle."""
    scores_df = materialize(
        scores_to_probabilities(spark, data_dir).filter(scores.is_valid_score())
    )
    return evaluate(
        scores_df, inputs.resolve_output_folder(spark, output, "evaluation")
    )


def threshold_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert probabilities to predicted labels, write them as CSV and read them back."""
    scores_df = inputs.read_valid_scores(spark, data_dir)
    return write_predictions(
        scores_df, inputs.resolve_output_folder(spark, output, "predictions")
    )


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and the nine metrics derived from it."""
    matrices = confusion.confusion_matrices(inputs.read_valid_scores(spark, data_dir))
    return confusion.threshold_metrics(matrices)


def classification_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute precision, recall, F1 and support per class, and write them with four decimals."""
    matrices = confusion.confusion_matrices(inputs.read_valid_scores(spark, data_dir))
    report = materialize(confusion.class_report(matrices))
    output = inputs.resolve_output_folder(spark, output, "evaluation")
    write_csv(for_print(report), f"{output}/classification_report")
    return report


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics across decision thresholds, and flag each model's best threshold."""
    return confusion.threshold_sweep(inputs.read_valid_scores(spark, data_dir))


def calibration_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed cancellation rates in ten bins per model."""
    return confusion.calibration_curves(inputs.read_valid_scores(spark, data_dir))


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC-AUC and average precision."""
    return ScoreLadder.of(inputs.read_valid_scores(spark, data_dir)).ranking_metrics()


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC-AUC cheaply, for test sets with high-cardinality scores."""
    return ranking.approx_roc_auc(inputs.read_valid_scores(spark, data_dir))


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve, dropping redundant intermediate points."""
    return ScoreLadder.of(inputs.read_valid_scores(spark, data_dir)).roc_curves()


def precision_recall_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall at every distinct score."""
    return ScoreLadder.of(
        inputs.read_valid_scores(spark, data_dir)
    ).precision_recall_curves()


def probability_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of predicted probabilities per model and true class."""
    counts = materialize(
        ranking.score_counts(inputs.read_valid_scores(spark, data_dir))
    )
    return ranking.probability_histograms(counts)


def metrics_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model per booking agent to find where it underperforms."""
    agents_df = nan_to_null(inputs.bookings(spark, data_dir)).select(ID, "agent")
    scores_df = inputs.read_valid_scores(spark, data_dir).join(agents_df, ID)
    scores_df = scores_df.withColumn(
        "agent", F.coalesce(code_to_string("agent"), F.lit(MISSING_CATEGORY))
    )
    positives = (F.col("tp") + F.col("fn")).alias("positives")
    metrics = ScoreLadder.of(scores_df, [MODEL, "agent"]).all_metrics()
    return metrics.select(
        MODEL, "agent", "test_rows", positives, "accuracy", "brier_score", "roc_auc"
    )


def rank_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the candidate models on their common bookings, and write the ranking and best model."""
    return write_ranking(
        _rank_compared_models(spark, data_dir),
        inputs.resolve_output_folder(spark, output, "ranking"),
    )


def comparison_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the comparison to long format, to show whether one model leads on every metric."""
    return comparison.metric_by_metric(_rank_compared_models(spark, data_dir))


def comparison_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the candidate models' ROC curves on their common bookings, for overlay plots."""
    return _common_cumulative_counts(spark, data_dir).roc_curves()


def _common_cumulative_counts(spark: SparkSession, data_dir: str) -> ScoreLadder:
    return ScoreLadder.of(
        scores.select_common_scores(inputs.score_log(spark, data_dir), COMPARED_MODELS)
    )


def _rank_compared_models(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = (
        _common_cumulative_counts(spark, data_dir).all_metrics().drop(*CONFUSION_CELLS)
    )
    return comparison.rank_models(metrics, len(COMPARED_MODELS))
