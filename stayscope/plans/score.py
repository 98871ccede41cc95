"""Publish a model trained on the full history, and score incoming bookings with it."""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame

from stayscope.models.classifier import BUNDLE, Classifier
from stayscope.models.families import ModelFamily, Hyperparameters
from stayscope.models.training import TrainingSet
from stayscope.operators.cleaning import clean_new_bookings, deduplicate_feed
from stayscope.plans.model_run import STANDARD_OPTIONS, RunOptions
from stayscope.plans.prepare import prepare
from stayscope.schema import SPARSE_CANDIDATE_COLUMNS
from stayscope.sources.sinks import write_table


def publish_model(
    raw_df: DataFrame,
    family: ModelFamily,
    output: str,
    hyperparameters: Hyperparameters | None = None,
    options: RunOptions = STANDARD_OPTIONS,
) -> str:
    """Fit on the standard columns of all prepared rows, and return the saved bundle's path."""
    prepared = prepare(raw_df, output)
    bundle_path = f"{output}/{BUNDLE}"
    training_set = TrainingSet.of(
        prepared.rows.drop(*SPARSE_CANDIDATE_COLUMNS), options.recipe
    )
    metadata = {"preparation": asdict(prepared.notes)}
    classifier = Classifier.fit(
        replace(training_set, seed=options.seed), family, hyperparameters, metadata
    )
    replace(classifier, threshold=options.threshold).save(
        raw_df.sparkSession, bundle_path
    )
    return bundle_path


def score_feed(feed: DataFrame, bundle_path: str, output: str) -> DataFrame:
    """Write one prediction per booking that has guests, using only the saved model bundle."""
    classifier = Classifier.load(feed.sparkSession, bundle_path)
    predictions = classifier.score(clean_new_bookings(deduplicate_feed(feed)))
    return write_table(predictions, f"{output}/predictions")
