"""Queries that clean bookings and audit the cleaning steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.functions.booking import log_scaled
from stayscope.functions.labels import binary_label, label_status
from stayscope.functions.values import nan_to_null
from stayscope.operators import audit, cleaning
from stayscope.plans.merge import ModellingStore
from stayscope.plans.prepare import prepare, write_notes
from stayscope.queries import inputs
from stayscope.schema import ID, LABEL, SKEWED_COLUMNS, SPARSE_CANDIDATE_COLUMNS


def prepare_bookings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the modelling table and its audit notes, and return the standard modelling columns."""
    raw_df = inputs.bookings(spark, data_dir)
    prepared_df = prepare(
        raw_df, inputs.resolve_output_folder(spark, output, "prepared")
    ).rows
    return prepared_df.drop(*SPARSE_CANDIDATE_COLUMNS)


def prepare_new_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform labelled and unlabelled feed bookings to the training schema."""
    return inputs.read_prepared_feed(spark, data_dir)


def merge_feed_into_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the prepared history, merge in new labelled feed bookings and return the table."""
    store = ModellingStore(
        spark, inputs.resolve_output_folder(spark, output, "modelling-table")
    )
    store.start(inputs.bookings(spark, data_dir))
    store.merge(inputs.read_feed(spark, data_dir))
    return store.rows()


def coerce_cancellation_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's free-text labels as 0 or 1 and flag missing or unknown values."""
    feed_df = inputs.read_feed(spark, data_dir)
    label = binary_label(feed_df)
    status = label_status(feed_df)
    return (
        feed_df.select(ID, LABEL)
        .distinct()
        .select(
            ID,
            F.col(LABEL).alias("raw_label"),
            label.alias(LABEL),
            status.alias("status"),
        )
    )


def drop_duplicate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical bookings, returning the lowest ID and row count for each group."""
    return cleaning.drop_exact_duplicates(inputs.bookings(spark, data_dir))


def preparation_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an audit of shapes, duplicates, dropped and derived columns, and corrected values."""
    notes = audit.preparation_notes(
        cleaning.deduplicate_history(inputs.bookings(spark, data_dir))
    )
    return write_notes(
        spark, notes, inputs.resolve_output_folder(spark, output, "audit")
    )


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns are dropped and which become numeric or categorical features."""
    raw_df = inputs.bookings(spark, data_dir)
    return audit.column_roles(
        raw_df, audit.preparation_notes(cleaning.drop_exact_duplicates(raw_df))
    )


def fill_domain_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing children, country, agent and company with defaults and add presence flags."""
    filled_df = cleaning.fill_domain_defaults(inputs.bookings(spark, data_dir))
    return filled_df.select(ID, *cleaning.DOMAIN_DEFAULTS, "has_agent", "has_company")


def log_skewed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform lead time, daily rate and waiting days to reduce skewness."""
    log_columns = [
        log_scaled(F.col(name)).alias(f"log_{name}") for name in SKEWED_COLUMNS
    ]
    return nan_to_null(inputs.bookings(spark, data_dir)).select(ID, *log_columns)
