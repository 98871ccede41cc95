"""Executor-side helpers that limit Arrow batches by byte size, regardless of Spark's batch size."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 4 * 2**20

_ROW_OVERHEAD_BYTES = 256


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string (``name type, ...``) to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each holds about ``BATCH_BYTES`` of a non-null text ``column``."""
    for batch in filter(len, batches):
        chunk_ids = np.cumsum(pc.binary_length(batch[column]).to_numpy()) // BATCH_BYTES
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(batch)]
        ):
            yield batch.slice(start, end - start)


def iter_rows(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple]:
    """Yield rows as tuples, converting the large ``column`` in chunks to limit memory use."""
    for batch in split_batches(batches, column):
        yield from zip(*(values.to_pylist() for values in batch.columns))


def rows_to_batches(
    rows: Iterable[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into Arrow record batches of about ``BATCH_BYTES``."""
    buffer, size_bytes = [], 0
    for row in rows:
        buffer.append(row)
        size_bytes += _ROW_OVERHEAD_BYTES + sum(
            len(val) for val in row if isinstance(val, bytes)
        )
        if size_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, size_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
