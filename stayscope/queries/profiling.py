"""Queries that profile the bookings and report on data quality."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.operators import correlation, profile, sketches
from stayscope.operators.distributions import box_stats, histograms
from stayscope.operators.frequencies import COLUMN, Frequencies
from stayscope.plans.describe import describe_stages, report_anomalies
from stayscope.queries import inputs
from stayscope.schema import (
    CODE_COLUMNS,
    ID,
    LABEL,
    get_categorical_columns,
    get_numeric_columns,
)


def describe_prepared_bookings(
    spark: SparkSession, data_dir: str, output: str | None = None, full: bool = True
) -> DataFrame:
    """Write profiling reports for the raw and prepared bookings and return both overviews."""
    stages = {
        "raw": inputs.read_booking_values(spark, data_dir),
        "prepared": inputs.materialize_prepared(spark, data_dir).drop(ID),
    }
    return describe_stages(
        stages, inputs.resolve_output_folder(spark, output, "description"), full
    )


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of table size, duplicates, missing values and invalid rows."""
    return profile.compute_overview(inputs.read_booking_values(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type, missing count and exact distinct count."""
    raw_df = inputs.read_booking_values(spark, data_dir)
    return profile.column_profile(
        profile.compute_column_stats(Frequencies.of(raw_df)), raw_df.columns
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise numeric columns: count, mean, spread, exact quartiles, nulls and skewness."""
    return profile.numeric_summary(
        _numeric_frequencies(inputs.read_booking_values(spark, data_dir))
    )


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise categorical columns: missing values, distinct count and mode."""
    raw_df = inputs.read_booking_values(spark, data_dir)
    return profile.categorical_summary(
        _categorical_column_stats(raw_df), raw_df.columns
    )


def anomaly_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report duplicates, sparse columns, negative values, invalid rows and class balance."""
    raw_df = inputs.read_booking_values(spark, data_dir)
    return report_anomalies(
        raw_df, inputs.resolve_output_folder(spark, output, "anomalies")
    )


def missing_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns that have missing values by missing rate."""
    raw_df = inputs.read_booking_values(spark, data_dir)
    return profile.missing_ranking(profile.missing_counts(raw_df), raw_df.columns)


def top_cardinality_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categorical features by cardinality, which determines their one-hot encoded width."""
    return profile.top_cardinality(
        _categorical_column_stats(inputs.read_prepared(spark, data_dir))
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 30-bin histogram for each numeric column except the label."""
    return histograms(_measure_frequencies(spark, data_dir), [COLUMN]).drop("bin_width")


def numeric_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics and outlier counts for each numeric column except the label."""
    return box_stats(_measure_frequencies(spark, data_dir), [COLUMN])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between all numeric columns, including the label."""
    raw_df = inputs.read_booking_values(spark, data_dir)
    return correlation.correlation_matrix(raw_df, get_numeric_columns(raw_df))


def cleaning_effect_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare numeric column statistics and the cancellation rate before and after preparation."""
    raw_df = inputs.read_booking_values(spark, data_dir)
    stages = {"raw": raw_df, "prepared": inputs.read_prepared(spark, data_dir)}
    return profile.compare_stages(
        stages, get_numeric_columns(raw_df, without=CODE_COLUMNS)
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the table in a single pass using approximate distinct value and row counts."""
    return sketches.approx_column_profile(inputs.read_booking_values(spark, data_dir))


def approx_quartile_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and clipping bounds for the measure columns in a single pass."""
    raw_df = inputs.read_booking_values(spark, data_dir)
    measure_columns = get_numeric_columns(raw_df, without=(LABEL, *CODE_COLUMNS))
    return sketches.approx_quartile_fences(raw_df, measure_columns)


def _categorical_column_stats(df: DataFrame) -> DataFrame:
    return profile.compute_column_stats(
        Frequencies.of(df.select(*get_categorical_columns(df)))
    )


def _numeric_frequencies(df: DataFrame) -> DataFrame:
    return Frequencies.of(df.select(*get_numeric_columns(df))).numbers


def _measure_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _numeric_frequencies(inputs.read_booking_values(spark, data_dir).drop(LABEL))
