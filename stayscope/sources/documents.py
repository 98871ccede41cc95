"""I/O for small files, such as reports and manifests, on any Hadoop-compatible file system."""

import json
import re
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so that it resolves the same on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def require_complete_listing(spark: SparkSession, directory: str) -> None:
    """Raise if the JVM would silently skip non-ASCII local file names, as in the POSIX locale."""
    file_system, _ = _resolve_hadoop_path(spark, directory)
    encoding = spark._jvm.java.lang.System.getProperty("sun.jnu.encoding")
    if file_system.getUri().getScheme() == "file" and encoding in (
        "ANSI_X3.4-1968",
        "US-ASCII",
    ):
        raise RuntimeError(
            f"Files with accented names in {directory} would be skipped; "
            "start Spark with LC_ALL=C.UTF-8"
        )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``, keeping the file listing in the JVM."""
    spark = df.sparkSession
    jvm_sql = spark._jvm.org.apache.spark.sql
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    jdf = spark._jsparkSession.createDataset(
        input_files, jvm_sql.Encoders.STRING()
    ).toDF()
    return DataFrame(jdf, spark).toDF("uri")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a UTF-8 text file, overwriting any existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a UTF-8 text file, or return None if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write ``document`` as indented JSON."""
    write_text(spark, path, json.dumps(document, indent=2, ensure_ascii=False) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file, or return None if it is missing or malformed (e.g. partially written)."""
    try:
        return json.loads(read_text(spark, path) or "null")
    except json.JSONDecodeError:
        return None
