"""Sharded datasets that tasks write and read directly, committed through a manifest.

Each task writes to a unique temporary file and then renames it. The final name and content depend
only on the input rows, so retried and speculative attempts are idempotent. Spark writes the file
metadata from successful tasks as the manifest, and a small commit file pointing to it commits the
dataset. Readers follow the commit file, so they never see output from failed tasks or jobs.

Tasks access the folder through PyArrow, so it can be on a shared mount, HDFS, S3 or GCS.
"""

import hashlib
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.operators.ranges import Ranges
from stayscope.sources import documents

COMMIT_FILE = "commit.json"
# At this limit, shards grow larger instead. Writes are streamed, so this needs no extra memory.
MAX_SHARDS = 65_536


class ShardFile:
    """An output stream wrapper that tracks the size and SHA-256 of the bytes written."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self.size = 0
        self.digest = hashlib.sha256()
        self._stream = stream

    def write(self, data: bytes) -> None:
        """Append bytes."""
        self._stream.write(data)
        self.digest.update(data)
        self.size += len(data)


@contextmanager
def new_file(folder: str, name: str) -> Iterator[ShardFile]:
    """Write to a temporary file and rename it to ``name`` on success."""
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/_{name}.{uuid.uuid4().hex}.pending"
    filesystem.create_dir(path)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield ShardFile(stream)
    filesystem.move(temp_path, f"{path}/{name}")


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random access."""
    filesystem, path = _resolve_filesystem(folder)
    return filesystem.open_input_file(f"{path}/{name}")


def compute_shard_ranges(
    sizes: DataFrame, keys: Sequence[str], shard_bytes: int
) -> Ranges:
    """Compute ranges over ``keys`` so that ``size`` sums to about ``shard_bytes`` in each."""
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
    num_shards = min(math.ceil(total_bytes / shard_bytes), MAX_SHARDS)
    return Ranges.sampled(sizes, keys, num_shards, total_bytes, F.col("size"))


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified output path, or raise if it holds a committed dataset."""
    if documents.read_json(spark, f"{folder}/{COMMIT_FILE}") is not None:
        raise FileExistsError(f"{folder} already holds a committed set of files")
    return documents.qualify_path(spark, folder)


def commit_shards(manifest: DataFrame, folder: str, properties: dict[str, Any]) -> None:
    """Write ``manifest``, which triggers the shard-writing tasks, then commit the dataset."""
    manifest_name = f"manifest-{uuid.uuid4().hex}"
    manifest.write.parquet(f"{folder}/{manifest_name}")
    documents.write_json(
        manifest.sparkSession,
        f"{folder}/{COMMIT_FILE}",
        {**properties, "manifest": manifest_name},
    )


def committed(spark: SparkSession, folder: str) -> tuple[DataFrame, dict[str, Any]]:
    """Return the manifest and properties of a committed dataset."""
    properties = documents.read_json(spark, f"{folder}/{COMMIT_FILE}")
    if properties is None:
        raise FileNotFoundError(f"{folder} holds no committed set of files")
    return spark.read.parquet(f"{folder}/{properties['manifest']}"), properties


def repartition_by_shard(manifest: DataFrame) -> DataFrame:
    """Repartition manifest rows by shard id, matching the partitioning used at write time."""
    num_shards = (manifest.agg(F.max("shard")).first()[0] or 0) + 1
    return manifest.repartitionById(num_shards, "shard")


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder)
