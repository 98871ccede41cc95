"""Incrementally merge newly labelled bookings into a stored modelling table."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.concurrency import run_concurrently
from stayscope.operators.cleaning import (
    COPY_COUNT,
    FINGERPRINT,
    clean_with_fingerprint,
    deduplicate_history,
    drop_exact_duplicates,
    select_labelled_bookings,
)
from stayscope.schema import ID
from stayscope.sources.increments import IncrementalTable

ORIGIN = "origin"


@dataclass(frozen=True)
class ModellingStore:
    """The modelling table at ``path``, with the keys needed to deduplicate incoming bookings.

    Deduplication depends on raw values and on ids that preparation removes. Each stored row
    therefore keeps the fingerprint of its raw values, and a ledger table holds all ids from
    the raw history. A merge shuffles only those keys and the feed, appends the new rows,
    and never rewrites the history.
    """

    spark: SparkSession
    path: str

    def start(self, history: DataFrame) -> None:
        """Write the prepared history and its id ledger, skipping any table already committed."""
        initial_loads = {
            self._ledger: history.select(ID),
            self._table: _to_stored_rows(deduplicate_history(history), "history"),
        }
        pending = [table for table in initial_loads if not table.committed()]
        run_concurrently(
            self.spark,
            [partial(table.add, initial_loads[table], 0) for table in pending],
        )

    def merge(self, feed: DataFrame) -> None:
        """Append the feed's labelled bookings whose id and fingerprint are both new.

        The append is atomic, so a merge is safe to retry after any interruption.
        """
        existing_df = self._table.rows()
        known_ids = self._ledger.rows().union(
            existing_df.filter(F.col(ORIGIN) == "feed").select(ID)
        )
        unmatched_df = (
            select_labelled_bookings(feed).distinct().join(known_ids, ID, "left_anti")
        )
        candidates_df = _to_stored_rows(drop_exact_duplicates(unmatched_df), "feed")
        new_df = candidates_df.join(
            existing_df.select(FINGERPRINT), FINGERPRINT, "left_anti"
        )
        self._table.add(new_df, self._table.committed()[-1] + 1)

    def rows(self) -> DataFrame:
        """Read the modelling table, with each row's ``origin``: 'history' or 'feed'."""
        return self._table.rows().drop(FINGERPRINT)

    @property
    def _table(self) -> IncrementalTable:
        return IncrementalTable(self.spark, f"{self.path}/bookings")

    @property
    def _ledger(self) -> IncrementalTable:
        return IncrementalTable(self.spark, f"{self.path}/history_ids")


def _to_stored_rows(deduped_df: DataFrame, origin: str) -> DataFrame:
    return clean_with_fingerprint(deduped_df.drop(COPY_COUNT)).withColumn(
        ORIGIN, F.lit(origin)
    )
