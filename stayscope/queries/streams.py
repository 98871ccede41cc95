"""Queries that backfill a streaming job from a stored table and return its final result.

Pass the ``output`` directory of a previous run to resume from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from stayscope.models.classifier import BUNDLE, Classifier
from stayscope.models.families import LOGISTIC_REGRESSION
from stayscope.plans.score import publish_model
from stayscope.queries import inputs
from stayscope.sources.tables import table_path
from stayscope.streaming import jobs
from stayscope.streaming.replay import replay_as_stream


def stream_load_booking_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the CSV exports into the typed table as they arrive."""
    job = jobs.ExportLoadJob(
        spark, inputs.resolve_output_folder(spark, output, "export-stream")
    )
    return _backfill(job, data_dir, "booking_files")


def stream_prepare_bookings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a deduplicated modelling table from the stream of labelled bookings."""
    job = jobs.ModellingTableJob(
        spark, inputs.resolve_output_folder(spark, output, "modelling-stream")
    )
    return _backfill(job, data_dir, "booking_feed")


def stream_score_bookings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the logistic regression model if none is saved, then score incoming bookings."""
    output = inputs.resolve_output_folder(spark, output, "scoring-stream")
    bundle_path = f"{output}/{BUNDLE}"
    if not Classifier.is_saved(spark, bundle_path):
        publish_model(inputs.bookings(spark, data_dir), LOGISTIC_REGRESSION, output)
    return _backfill(
        jobs.RiskScoringJob(spark, output, bundle_path), data_dir, "booking_feed"
    )


def stream_daily_anomalies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain daily counts of missing values, invalid rows and labels for incoming bookings."""
    job = jobs.DailyAnomaliesJob(
        spark, inputs.resolve_output_folder(spark, output, "anomaly-stream")
    )
    return _backfill(job, data_dir, "booking_feed")


def stream_daily_confusion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each model's daily confusion matrix and Brier score from the score log."""
    job = jobs.DailyConfusionMatrixJob(
        spark, inputs.resolve_output_folder(spark, output, "confusion-stream")
    )
    return _backfill(job, data_dir, "score_log")


def _backfill(job: jobs.StreamingJob, data_dir: str, table_name: str) -> DataFrame:
    return job.catch_up(
        replay_as_stream(
            job.spark, table_path(data_dir, table_name), f"{job.output}/staging"
        )
    )
