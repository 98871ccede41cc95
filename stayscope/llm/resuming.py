"""Run corpus stages with checkpoints so an interrupted job resumes after the last completed stage.

Each stage attempt writes a uniquely named table, then a success marker recording that table and
its input. Tables are never overwritten, and partially written tables are never read.
"""

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stayscope.sources import documents

SUCCESS_MARKER_FILE = "finished.json"
REPORT_FILE = "report.json"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    docs: DataFrame,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    checkpoint_dir: str,
    input_version: str,
) -> DataFrame:
    """Run named ``stages`` in order, save each to ``checkpoint_dir``, and return the final output.

    ``input_version`` identifies the input. A stage is rerun if that version changed or an upstream
    stage was rerun. A report in ``checkpoint_dir`` lists each stage's output row count and duration
    in seconds.
    """
    spark, report = docs.sparkSession, []
    for name, stage in stages:
        marker = documents.read_json(
            spark, f"{checkpoint_dir}/{name}/{SUCCESS_MARKER_FILE}"
        )
        if marker is None or marker["input"] != input_version:
            table = f"{name}/rows-{uuid.uuid4().hex}"
            start_time = time.perf_counter()
            stage(spark, docs, data_dir).write.parquet(
                f"{checkpoint_dir}/{table}", compression="zstd"
            )
            elapsed_seconds = round(time.perf_counter() - start_time, 1)
            marker = {
                "stage": name,
                "input": input_version,
                "table": table,
                "seconds": elapsed_seconds,
            }
            documents.write_json(
                spark, f"{checkpoint_dir}/{name}/{SUCCESS_MARKER_FILE}", marker
            )
        input_version = marker["table"]
        docs = spark.read.parquet(f"{checkpoint_dir}/{input_version}")
        report.append(marker | {"rows": docs.count()})
    documents.write_json(spark, f"{checkpoint_dir}/{REPORT_FILE}", report)
    return docs
