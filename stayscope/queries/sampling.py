"""Queries that sample, split and weight rows."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.functions.values import nan_to_null
from stayscope.operators import sampling
from stayscope.queries import inputs
from stayscope.schema import ID, LABEL
from stayscope.sources.scratch import materialize

SAMPLE_SIZE = 20_000


def sample_bookings(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Draw a reproducible uniform sample of an exact size."""
    return nan_to_null(sampling.sample_rows(inputs.bookings(spark, data_dir), size))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the modelling table into training and test sets with exact class proportions."""
    labels_df = _load_labels(spark, data_dir)
    return labels_df.withColumn(
        "split", sampling.split_name(sampling.stratified_split(labels_df))
    )


def assign_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row of the modelling table to one of five shuffled, stratified folds."""
    return sampling.with_stratified_folds(_load_labels(spark, data_dir))


def compute_balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row weights that give canceled and non-canceled bookings equal total weight."""
    labels_df = _load_labels(spark, data_dir)
    class_sizes = sampling.class_sizes(labels_df)
    return labels_df.withColumns(
        {
            "class_rows": sampling.class_size(class_sizes),
            "weight": sampling.balanced_weight(class_sizes),
        }
    )


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(inputs.read_prepared(spark, data_dir).select(ID, LABEL))
