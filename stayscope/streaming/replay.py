"""Streaming sources that read a landing directory or replay a stored table in micro-batches."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayscope.sources import documents

MAX_FILES_PER_BATCH = 1000


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``source_dir``, regardless of file age."""
    reader = spark.readStream.schema(schema)
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(source_dir)


def replay_as_stream(
    spark: SparkSession, path: str, staging_dir: str, batches: int = 3
) -> DataFrame:
    """Replay a Parquet table in about ``batches`` micro-batches to backfill a streaming job.

    The file source reads whole files. A table with enough files is streamed in place; otherwise
    it is first copied to smaller files in ``staging_dir``, preserving row order.
    """
    df = spark.read.parquet(path)
    file_count = documents.list_input_files(df).count()
    if file_count < batches:
        # Reuse staged files on resume; new file names would cause rows to be read twice.
        if not documents.exists(spark, f"{staging_dir}/_SUCCESS"):
            writer = df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / batches)
            )
            writer.mode("overwrite").parquet(staging_dir)
        path, file_count = staging_dir, batches
    return read_parquet_stream(
        spark,
        path,
        df.schema,
        min(math.ceil(file_count / batches), MAX_FILES_PER_BATCH),
    )
