"""Scratch storage for intermediate results in the shared ``spark.checkpoint.dir`` directory.

Nothing is stored on executor-local disks, so jobs can recover from the loss of any executor.
"""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from stayscope.sources.sinks import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def ensure_scratch_dir(spark: SparkSession) -> str:
    """Return the shared scratch directory, and use it as the checkpoint directory if none is set.

    Only local sessions may fall back to a temporary directory.
    """
    sc = spark.sparkContext
    with _setup_lock:
        scratch_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not scratch_dir:
            if sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            scratch_dir = tempfile.mkdtemp(prefix="stayscope-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{ensure_scratch_dir(spark)}/stayscope/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint to avoid recomputing it on reuse."""
    ensure_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize a wide ``df`` as Parquet so that later reads benefit from column pruning."""
    return write_table(df, new_scratch_path(df.sparkSession, "table"))
