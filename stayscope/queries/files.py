"""Queries over the folder of CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.plans.describe import describe
from stayscope.plans.load import load_exports
from stayscope.queries import inputs
from stayscope.schema import DATA_COLUMNS
from stayscope.sources import exports
from stayscope.sources.tables import read_table


def load_booking_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all exports into one typed table, quarantining rejected files and records."""
    export_folder = inputs.open_exports(spark, data_dir)
    loaded_df = load_exports(
        export_folder, inputs.resolve_output_folder(spark, output, "loaded")
    )
    return exports.accepted_records(loaded_df).drop("record_number")


def describe_booking_files(
    spark: SparkSession, data_dir: str, output: str | None = None, full: bool = True
) -> DataFrame:
    """Write the profiling bundle for the exports' accepted records, and return its overview."""
    accepted_df = load_booking_files(spark, data_dir).select(*DATA_COLUMNS)
    return describe(
        accepted_df,
        inputs.resolve_output_folder(spark, output, "description"),
        full=full,
    )


def audit_booking_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's load status and its rejected record counts by reason."""
    return exports.file_audit(exports.parse_records(_read_records(spark, data_dir)))


def rejected_booking_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every rejected file and record with its reason, so that it can be fixed upstream."""
    return exports.rejections(exports.parse_records(_read_records(spark, data_dir)))


def normalize_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every header field to its snake_case column name, and detect name collisions."""
    return exports.header_fields(read_table(spark, data_dir, "booking_files"))


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's schema from all of its values, to detect schema drift between exports."""
    return exports.inferred_schemas(_read_records(spark, data_dir))


def column_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's columns by inferred type."""
    return exports.file_type_distribution(infer_file_schemas(spark, data_dir))


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.split_records(read_table(spark, data_dir, "booking_files"))
