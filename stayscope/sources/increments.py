"""A Parquet table written in numbered increments, for resumable merges and streams."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stayscope.sources import documents
from stayscope.sources.sinks import write_table

COMMIT_MARKER = "_COMMITTED"
# Number of consecutive increments or segments that are compacted into one larger segment.
FAN_IN = 8


@dataclass(frozen=True)
class IncrementalTable:
    """A table with one subdirectory per increment, each committed by a marker file.

    Increment IDs are consecutive and start at 0. An interrupted write leaves no commit marker, so
    readers never see its rows and the next attempt overwrites it.

    If ``merge`` is set, it is applied on read and the table is compacted automatically: merged
    segments of 8, 64, 512, ... increments are also stored, so a read opens at most seven
    directories per segment size. ``merge`` must return the same result whether or not parts of
    its input have already been merged.
    """

    spark: SparkSession
    path: str
    merge: Callable[[DataFrame], DataFrame] | None = None

    def committed(self) -> range:
        """Return the committed increment IDs, using binary search to avoid a directory listing."""
        step = 1
        while self._is_stored(step - 1):
            step *= 2
        count = 0
        while step := step // 2:
            count += step if self._is_stored(count + step - 1) else 0
        return range(count)

    def add(self, rows: DataFrame, increment_id: int) -> None:
        """Commit ``rows`` under ``increment_id``, overwriting any increment with that ID."""
        self._store(rows, increment_id, 1)
        end, size = increment_id + 1, FAN_IN
        while self.merge and end % size == 0:
            self._store(
                self._read(self._cover(end - size, end, size // FAN_IN)),
                end - size,
                size,
            )
            size *= FAN_IN

    def rows(self) -> DataFrame:
        """Read all committed increments, applying ``merge`` if it is set."""
        count, size = len(self._stored()), 1
        while self.merge and size * FAN_IN <= count:
            size *= FAN_IN
        return self._read(self._cover(0, count, size))

    def increment(self, increment_id: int | None = None) -> DataFrame:
        """Read a single increment, defaulting to the latest committed one."""
        resolved_id = self._stored()[-1] if increment_id is None else increment_id
        return self.spark.read.parquet(self._folder(resolved_id, 1))

    def _folder(self, start: int, size: int) -> str:
        subdir = (
            f"increment={start}" if size == 1 else f"_merged/{start}-{start + size - 1}"
        )
        return f"{self.path}/{subdir}"

    def _is_stored(self, start: int, size: int = 1) -> bool:
        return documents.exists(
            self.spark, f"{self._folder(start, size)}/{COMMIT_MARKER}"
        )

    def _store(self, rows: DataFrame, start: int, size: int) -> None:
        write_table(rows, self._folder(start, size))
        documents.write_text(
            self.spark, f"{self._folder(start, size)}/{COMMIT_MARKER}", ""
        )

    def _stored(self) -> range:
        increment_ids = self.committed()
        if not increment_ids:
            raise FileNotFoundError(f"Nothing has been stored in {self.path} yet")
        return increment_ids

    def _cover(self, start: int, end: int, size: int) -> list[str]:
        """Return paths of the fewest segments, up to ``size`` each, covering ``[start, end)``."""
        paths = []
        for segment_start in range(start, end, size):
            if size == 1 or (
                segment_start + size <= end and self._is_stored(segment_start, size)
            ):
                paths.append(self._folder(segment_start, size))
            else:
                paths += self._cover(
                    segment_start, min(segment_start + size, end), size // FAN_IN
                )
        return paths

    def _read(self, paths: list[str]) -> DataFrame:
        df = self.spark.read.parquet(*paths)
        return self.merge(df) if self.merge else df
