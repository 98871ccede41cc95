"""SparkSession factories with the library's default settings, none of which affect results."""

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Delete a checkpoint once no DataFrame refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Outputs have few partitions (e.g. one per model), so concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # A study runs several hundred distinct stages, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_cluster_session() -> SparkSession:
    """Get or create the session for an application configured by ``spark-submit``."""
    return _create_session_builder().getOrCreate()


def create_local_session(
    cores: int = 8, driver_memory: str = "8g", checkpoints: str | None = None
) -> SparkSession:
    """Create a local session with ``cores`` threads and one shuffle partition per thread.

    ``checkpoints`` is used as the checkpoint directory unless ``spark.checkpoint.dir`` is set.
    """
    spark = (
        _create_session_builder()
        .master(f"local[{cores}]")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoints and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoints)
    return spark


def _create_session_builder() -> SparkSession.Builder:
    return SparkSession.builder.appName("stayscope").config(map=SPARK_CONFIG)
