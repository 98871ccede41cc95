"""Exploratory queries that break down cancellations by booking attribute."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.operators import cleaning, explore, profile
from stayscope.queries import inputs
from stayscope.schema import get_categorical_columns


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count canceled and non-canceled bookings to measure class imbalance."""
    return profile.label_distribution(inputs.bookings(spark, data_dir))


def hotel_cancellation_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate hotels against the label, as shares of each hotel's bookings."""
    return explore.crosstab_share(inputs.bookings(spark, data_dir), "hotel")


def monthly_booking_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count canceled and non-canceled bookings per arrival month, in calendar order."""
    return explore.monthly_counts(
        inputs.bookings(spark, data_dir), "arrival_date_month"
    )


def lead_time_density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lead time density of canceled and non-canceled bookings."""
    return explore.class_density(inputs.bookings(spark, data_dir), "lead_time")


def adr_box_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of the daily rate for canceled and non-canceled bookings."""
    return explore.box_stats_by_class(inputs.bookings(spark, data_dir), "adr")


def segment_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 market segments by cancellation rate in the raw data."""
    return explore.top_rates(inputs.bookings(spark, data_dir), "market_segment")


def cleaned_segment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 segments by cancellation rate, excluding duplicate and zero-guest rows."""
    deduped_df = cleaning.drop_exact_duplicates(inputs.bookings(spark, data_dir))
    return explore.top_rates(cleaning.clean_rows(deduped_df), "market_segment")


def category_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute booking count and cancellation rate for each value of every categorical feature."""
    prepared_df = inputs.read_prepared(spark, data_dir)
    return explore.category_rates(prepared_df, get_categorical_columns(prepared_df))
