"""Shared readers for the raw and prepared input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.operators.cleaning import (
    clean_history,
    clean_new_bookings,
    deduplicate_feed,
)
from stayscope.operators.scores import select_valid_scores
from stayscope.schema import ID, SPARSE_CANDIDATE_COLUMNS
from stayscope.sources.folders import ExportFolder
from stayscope.sources.scratch import new_scratch_path, materialize_to_parquet
from stayscope.sources.tables import read_table, table_path


def bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw historical bookings."""
    return read_table(spark, data_dir, "bookings")


def read_booking_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical bookings without the ID column."""
    return bookings(spark, data_dir).drop(ID)


def read_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazily clean the historical bookings and return the standard modelling columns."""
    return clean_history(bookings(spark, data_dir)).drop(*SPARSE_CANDIDATE_COLUMNS)


def materialize_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the prepared bookings to Parquet to avoid recomputing them on each pass."""
    return materialize_to_parquet(read_prepared(spark, data_dir))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the booking feed, including redelivered records."""
    return read_table(spark, data_dir, "booking_feed")


def read_prepared_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazily deduplicate and clean the feed and return the standard modelling columns."""
    return clean_new_bookings(deduplicate_feed(read_feed(spark, data_dir))).drop(
        *SPARSE_CANDIDATE_COLUMNS
    )


def open_exports(spark: SparkSession, data_dir: str) -> ExportFolder:
    """Open the table of exported files."""
    return ExportFolder.in_table(spark, table_path(data_dir, "booking_files"))


def score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw log of model scores."""
    return read_table(spark, data_dir, "score_log")


def read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid, deduplicated scores for evaluation."""
    return select_valid_scores(score_log(spark, data_dir))


def resolve_output_folder(spark: SparkSession, output: str | None, purpose: str) -> str:
    """Return ``output`` if set, otherwise a new scratch path."""
    return output or new_scratch_path(spark, purpose)
