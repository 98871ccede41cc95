"""Streaming jobs. Each stores its tables and checkpoints under a single ``output`` directory.

Restarting a job with the same directory resumes it. No job uses a watermark: late data is never
dropped, so results do not depend on arrival order, batch sizes or restarts.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayscope.functions.booking import guest_total
from stayscope.functions.labels import binary_label, label_status
from stayscope.functions.metrics import confusion_metrics, confusion_total
from stayscope.functions.values import count_row_nulls, nan_to_null, utc_date
from stayscope.models.classifier import Classifier
from stayscope.operators.cleaning import (
    FINGERPRINT,
    clean_with_fingerprint,
    clean_new_bookings,
    lowest_id_per_fingerprint,
    select_labelled_bookings,
)
from stayscope.operators.confusion import confusion_cases
from stayscope.operators.scores import MODEL, SCORE, TRUTH, is_valid_score
from stayscope.schema import DATA_COLUMNS, ID
from stayscope.sources.exports import (
    accepted_records,
    parse_records,
    rejections,
    split_records,
)
from stayscope.sources.folders import listed_records
from stayscope.sources.increments import IncrementalTable
from stayscope.sources.scratch import materialize
from stayscope.streaming.sink import start_incremental_sink, start_running_totals_sink

# To limit skew, the first deduplication pass spreads each booking over up to this many tasks.
DEDUP_SALT_BUCKETS = 64


@dataclass(frozen=True)
class StreamingJob(ABC):
    """Base class for jobs that write a stream to a table."""

    spark: SparkSession
    output: str

    @abstractmethod
    def start(
        self, stream: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start processing ``stream`` with the trigger interval ``every``, e.g. '1 minute'.

        Without an interval, the queries process all available data and then stop.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output table as of the last committed batch."""

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the output table."""
        queries = self.start(stream)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def _table(self, name: str) -> IncrementalTable:
        return IncrementalTable(self.spark, f"{self.output}/{name}")


class ExportLoadJob(StreamingJob):
    """Load CSV exports as they arrive.

    The stream contains either file contents as ``(file_id, file_name, content)``, or file paths
    as produced by :func:`stayscope.sources.folders.watch_folder`.
    """

    def start(
        self, stream: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        extract_records = (
            split_records if "content" in stream.columns else listed_records
        )

        def parse_batch(files_df: DataFrame) -> DataFrame:
            return parse_records(extract_records(files_df))

        return [
            start_incremental_sink(stream, self._table("records"), parse_batch, every)
        ]

    def result(self) -> DataFrame:
        return accepted_records(self._table("records").rows()).drop("record_number")

    def set_aside(self) -> DataFrame:
        """Return the rejected files and records with their source and rejection reason."""
        return rejections(self._table("records").rows())


class ModellingTableJob(StreamingJob):
    """Maintain a deduplicated modelling table from the feed's labelled bookings.

    The stream is stateless. Each batch writes its distinct bookings with a fingerprint of their
    raw values, and the table keeps the lowest ID per fingerprint, even if that row arrives last.
    """

    def start(
        self, stream: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        labelled_df = clean_with_fingerprint(select_labelled_bookings(stream))
        unknown_labels_df = stream.filter(label_status(stream) == "unknown")
        return [
            start_incremental_sink(
                labelled_df, self._bookings, lowest_id_per_fingerprint, every
            ),
            start_incremental_sink(
                unknown_labels_df, self._unknown_labels, every=every
            ),
        ]

    def result(self) -> DataFrame:
        return self._bookings.rows().drop(FINGERPRINT)

    def set_aside(self) -> DataFrame:
        """Return the bookings with unrecognized labels, deduplicated by ID."""
        return self._unknown_labels.rows()

    @property
    def _bookings(self) -> IncrementalTable:
        return replace(self._table("bookings"), merge=lowest_id_per_fingerprint)

    @property
    def _unknown_labels(self) -> IncrementalTable:
        return replace(
            self._table("unknown_labels"), merge=lambda df: df.dropDuplicates([ID])
        )


@dataclass(frozen=True)
class RiskScoringJob(StreamingJob):
    """Score each incoming booking once, using the model saved in ``bundle``."""

    bundle: str

    def start(
        self, stream: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        classifier = Classifier.load(self.spark, self.bundle)

        def score_batch(batch_df: DataFrame) -> DataFrame:
            # Materialize first: a stateful batch must be computed only once, but feature
            # encoding may read its input twice.
            return classifier.score(clean_new_bookings(materialize(batch_df)))

        return [
            start_incremental_sink(
                _deduplicate_bookings(stream),
                self._table("predictions"),
                score_batch,
                every,
            )
        ]

    def result(self) -> DataFrame:
        return self._table("predictions").rows()


class DailyAnomaliesJob(StreamingJob):
    """Count missing values, invalid rows and labels by the UTC date of ``recorded_at``."""

    def start(
        self, stream: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        label = binary_label(stream)
        status = label_status(stream)
        metrics = {
            "bookings": F.lit(1),
            "missing_cells": count_row_nulls(DATA_COLUMNS),
            "zero_total_guests": guest_total() == 0,
            "negative_adr": F.col("adr") < 0,
            "canceled": label == 1,
            "not_canceled": label == 0,
            "missing_labels": status == "missing",
            "unknown_labels": status == "unknown",
        }
        metrics_df = nan_to_null(stream).select(
            ID,
            utc_date(F.col("recorded_at")).alias("day"),
            *(
                F.coalesce(expr.cast("int"), F.lit(0)).alias(name)
                for name, expr in metrics.items()
            ),
        )
        return [
            start_running_totals_sink(
                _deduplicate_narrow_rows(metrics_df).drop(ID),
                self._totals,
                ["day"],
                every,
            )
        ]

    def result(self) -> DataFrame:
        return self._totals.increment()

    @property
    def _totals(self) -> IncrementalTable:
        return self._table("daily_anomalies")


class DailyConfusionMatrixJob(StreamingJob):
    """Maintain each model's confusion matrix, accuracy and Brier score by UTC scoring date."""

    def start(
        self, stream: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        scores_df = stream.filter(is_valid_score()).select(
            MODEL, ID, TRUTH, SCORE, utc_date(F.col("scored_at")).alias("day")
        )
        outcomes_df = _deduplicate_narrow_rows(scores_df).select(
            MODEL,
            "day",
            *(
                condition.cast("int").alias(name)
                for name, condition in confusion_cases().items()
            ),
            ((F.col(SCORE) - F.col(TRUTH)) ** 2).alias("squared_error"),
        )
        return [
            start_running_totals_sink(outcomes_df, self._totals, [MODEL, "day"], every)
        ]

    def result(self) -> DataFrame:
        brier_score = F.col("squared_error") / confusion_total()
        metrics = confusion_metrics("accuracy") | {"brier_score": brier_score}
        return self._totals.increment().withColumns(metrics).drop("squared_error")

    @property
    def _totals(self) -> IncrementalTable:
        return self._table("daily_confusion")


def _deduplicate_narrow_rows(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream of narrow rows, emitting each in the batch where it first appears.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle. In a stream,
    ``current_timestamp`` is the batch timestamp, which stays the same if the batch is replayed.
    """
    batch_time = F.col("_batch_time")
    is_new = F.min(batch_time) == F.max(batch_time)
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg(is_new.alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def _deduplicate_bookings(bookings_df: DataFrame) -> DataFrame:
    """Deduplicate wide rows by ID. Redeliveries are exact copies, so the state only needs IDs."""
    salted_df = bookings_df.withColumn(
        "_salt", F.spark_partition_id() % DEDUP_SALT_BUCKETS
    )
    return salted_df.dropDuplicates([ID, "_salt"]).dropDuplicates([ID]).drop("_salt")
