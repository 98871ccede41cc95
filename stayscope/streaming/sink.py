"""Streaming sinks that write to an incremental table with exactly-once semantics."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayscope.sources.increments import IncrementalTable

# There is no watermark, so state is never evicted. RocksDB keeps it off-heap, and changelog
# checkpointing makes the cost of a commit proportional to what the batch changed.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


def start_incremental_sink(
    stream: DataFrame,
    table: IncrementalTable,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    every: str | None = None,
) -> StreamingQuery:
    """Start writing each batch's new or updated rows as an increment, after applying ``transform``.

    The batch ID is used as the increment ID, so replaying a batch after a restart is idempotent.
    ``every`` is the trigger interval; without it, the query processes available data and stops.
    """
    return _start_query(stream, table, lambda batch_df, _: transform(batch_df), every)


def start_running_totals_sink(
    stream: DataFrame,
    table: IncrementalTable,
    keys: Sequence[str],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains running totals of all non-key columns, grouped by ``keys``.

    Intended for low-cardinality keys such as dates. Each increment is a full snapshot: the
    previous increment plus one batch. A replayed batch therefore starts from the same totals and
    is not double-counted.
    """
    sum_exprs = [F.sum(name).alias(name) for name in stream.columns if name not in keys]

    def update_totals(batch_df: DataFrame, batch_id: int) -> DataFrame:
        combined_df = (
            batch_df.unionByName(table.increment(batch_id - 1))
            if batch_id
            else batch_df
        )
        return combined_df.groupBy(*keys).agg(*sum_exprs)

    return _start_query(stream, table, update_totals, every)


def _start_query(
    stream: DataFrame,
    table: IncrementalTable,
    build_increment: Callable[[DataFrame, int], DataFrame],
    every: str | None,
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(build_increment(batch_df, batch_id), batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with _query_start_lock, _temporary_config_defaults(
        stream.sparkSession, STATE_STORE_CONFIG
    ):
        return writer.option("checkpointLocation", f"{table.path}/_checkpoint").start()


@contextmanager
def _temporary_config_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to unset session configs so a query copies them on start."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
