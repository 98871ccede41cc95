"""Table writers. Each overwrites existing output, so jobs are safe to rerun."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

# Standard CSV: a header row, quotes escaped by doubling, and whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _create_overwrite_writer(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_by) if partition_by else writer


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and read it back, which also truncates its lineage."""
    _create_overwrite_writer(df, partition_by).parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame of any size as CSV files with headers."""
    _create_overwrite_writer(df, partition_by).options(**CSV_DIALECT).csv(path)


def write_summary_csv(summary_df: DataFrame, path: str) -> None:
    """Write a summary as a single CSV file. Its size must not grow with the input data."""
    write_csv(summary_df.coalesce(1), path)


def write_json_lines(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a DataFrame of any size as JSON Lines, including null fields."""
    _create_overwrite_writer(df, partition_by).option("ignoreNullFields", False).json(
        path
    )


def write_text_files(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write the single string column of ``df`` as plain text files."""
    _create_overwrite_writer(df, partition_by).text(path)


def read_csv_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv` back losslessly.

    ``nullValue`` is set to a sentinel that never occurs in the data, which keeps quoted empty
    strings distinct from empty (null) fields.
    """
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=True, nullValue="\0", mode="FAILFAST"
    )
    return reader.schema(schema).csv(path).select(*schema.names)
