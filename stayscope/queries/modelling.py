"""Queries that fit a standard model on all historical bookings for interpretation or scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.models.classifier import Classifier
from stayscope.models.families import (
    DECISION_TREE,
    GRADIENT_BOOSTING,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    ModelFamily,
)
from stayscope.models.training import TrainingSet, tree_count
from stayscope.plans.score import publish_model, score_feed
from stayscope.queries import inputs
from stayscope.sources.scratch import materialize
from stayscope.sources.sinks import write_csv


def logistic_coefficients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a class-balanced L2 logistic regression, then write and return its coefficients."""
    return _fit_and_write_importances(spark, data_dir, output, LOGISTIC_REGRESSION)


def forest_feature_importances(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the encoded features by random forest importance and write the result."""
    return _fit_and_write_importances(spark, data_dir, output, RANDOM_FOREST)


def decision_tree_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced decision tree and return each training booking's leaf and score."""
    training_set = _load_training_set(spark, data_dir)
    return Classifier.fit(training_set, DECISION_TREE).leaves(training_set.rows)


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 200-tree random forest on historical bookings and score the feed."""
    classifier = Classifier.fit(_load_training_set(spark, data_dir), RANDOM_FOREST)
    return classifier.score(inputs.read_prepared_feed(spark, data_dir))


def gradient_boosting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees with early stopping on historical bookings and score the feed."""
    classifier = Classifier.fit(_load_training_set(spark, data_dir), GRADIENT_BOOSTING)
    scored_df = classifier.score(inputs.read_prepared_feed(spark, data_dir))
    return scored_df.withColumn("rounds", F.lit(tree_count(classifier.model)))


def score_new_bookings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a logistic regression model bundle, then reload it and score the feed."""
    output = inputs.resolve_output_folder(spark, output, "scoring")
    bundle = publish_model(
        inputs.bookings(spark, data_dir), LOGISTIC_REGRESSION, output
    )
    return score_feed(inputs.read_feed(spark, data_dir), bundle, output)


def _load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return TrainingSet.of(inputs.materialize_prepared(spark, data_dir))


def _fit_and_write_importances(
    spark: SparkSession, data_dir: str, output: str | None, family: ModelFamily
) -> DataFrame:
    importances_df = materialize(
        Classifier.fit(_load_training_set(spark, data_dir), family).importances()
    )
    write_csv(
        importances_df,
        f"{inputs.resolve_output_folder(spark, output, family.key)}/feature_importance",
    )
    return importances_df
