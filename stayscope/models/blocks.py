"""Cache encoded rows as columnar blocks for iterative training on large tables."""

import math
import pickle
from collections.abc import Callable, Iterator
from itertools import batched
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stayscope.features.preprocessor import CODES, FEATURES, NUMBERS
from stayscope.models.encoder import FeatureEncoder

# Arrays keyed by column name. The last axis of every array indexes the same rows.
Block = dict[str, np.ndarray]

CHUNK_ROWS = 10_000
BLOCK_ROWS = 13 * CHUNK_ROWS
MIN_TASK_ROWS = 50_000
MAX_TASK_ROWS = 4_000_000
# Maximum number of partial sums combined at one node of a tree reduction.
FAN_IN = 32


def build_cached_blocks(
    df: DataFrame,
    row_count: int,
    encoder: FeatureEncoder,
    convert: Callable[[Block], Block] = dict,
) -> RDD:
    """Encode, convert and evenly repartition assembled feature rows into cached blocks.

    Each block holds at most ``BLOCK_ROWS`` rows.
    """

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), CHUNK_ROWS):
                batch_slice = batch.slice(start, CHUNK_ROWS)
                passthrough_cols = batch_slice.drop_columns(FEATURES).schema.names
                chunk = {name: as_numpy(batch_slice[name]) for name in passthrough_cols}
                chunk |= encoder.encode(batch_slice[FEATURES])
                if not np.isfinite(chunk[NUMBERS]).all():
                    raise ValueError(
                        "A model cannot be fitted on infinite feature values"
                    )
                yield pa.record_batch({"piece": [pickle.dumps(convert(chunk))]})

    def merge_chunks(partition: Iterator[Row]) -> Iterator[Block]:
        for chunks in batched(
            (pickle.loads(row.piece) for row in partition), BLOCK_ROWS // CHUNK_ROWS
        ):
            yield {
                name: np.concatenate([chunk[name] for chunk in chunks], -1)
                for name in chunks[0]
            }

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(parallelism, row_count // MIN_TASK_ROWS),
        math.ceil(row_count / MAX_TASK_ROWS),
        2,
    )
    chunks_df = df.mapInArrow(encode_chunks, "piece binary").repartition(num_partitions)
    return chunks_df.rdd.mapPartitions(merge_chunks).persist(
        StorageLevel.MEMORY_AND_DISK
    )


def sum_arrays(arrays: RDD) -> np.ndarray:
    """Sum arrays element-wise with a tree reduction whose depth grows with the partition count."""
    return arrays.treeReduce(
        add, max(math.ceil(math.log(arrays.getNumPartitions(), FAN_IN)), 1)
    )


def map_features(
    func: Callable[[np.ndarray, np.ndarray], np.ndarray], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to the numeric features and category codes of compact rows."""

    @F.arrow_udf(return_type)
    def apply_func(numeric: pa.Array, codes: pa.Array) -> pa.Array:
        return pa.array(func(as_numpy(numeric), as_numpy(codes)))

    return apply_func(NUMBERS, CODES)


def as_numpy(column: pa.Array) -> np.ndarray:
    """Convert an Arrow array to NumPy. Equal-length lists yield shape ``(list_size, num_rows)``."""
    if not pa.types.is_nested(column.type):
        return column.to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(
        values.reshape(len(column), len(values) // max(len(column), 1)).T
    )
