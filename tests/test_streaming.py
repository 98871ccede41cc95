"""Test that streaming output is independent of arrival order, batch boundaries and restarts."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stayscope.plans.score import score_feed
from stayscope.queries import inputs, streams
from stayscope.schema import ID, LABEL
from stayscope.sources import increments
from stayscope.sources.increments import IncrementalTable
from stayscope.sources.tables import create_local_dataframe
from stayscope.streaming import jobs
from stayscope.streaming.replay import replay_as_stream, read_parquet_stream
from tests.support import NAN, make_bookings, collect_rows_by_key


def make_booking_feed(spark, *overrides, recorded_at="2025-03-01 12:00:00Z"):
    df = make_bookings(spark, *overrides, label_type="string")
    return df.withColumn("recorded_at", F.lit(recorded_at).cast("timestamp"))


def deliver_and_process_batch(job, batch_df):
    """Append one file to the landing directory, then restart the job to process available data."""
    batch_df.coalesce(1).write.mode("append").parquet(f"{job.output}/landing")
    return job.catch_up(
        read_parquet_stream(job.spark, f"{job.output}/landing", batch_df.schema)
    )


def test_deduplication_keeps_lowest_id_regardless_of_arrival_order(spark, tmp_path):
    job = jobs.ModellingTableJob(spark, str(tmp_path))
    invalid_booking = {ID: 7, LABEL: "perhaps"}
    first_batch_df = make_booking_feed(
        spark, {ID: 9, LABEL: "yes", "adr": NAN}, {ID: 5, LABEL: "no"}, invalid_booking
    )
    assert set(
        collect_rows_by_key(deliver_and_process_batch(job, first_batch_df), ID)
    ) == {5, 9}
    second_batch_df = make_booking_feed(
        spark, {ID: 2, LABEL: "1", "adr": None}, {ID: 6, LABEL: "0"}, invalid_booking
    )
    assert sorted(
        deliver_and_process_batch(job, second_batch_df).select(ID, LABEL).collect()
    ) == [(2, 1), (5, 0)]
    assert set(collect_rows_by_key(job.set_aside(), ID)) == {7}


def test_incremental_table_reads_committed_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(increments, "FAN_IN", 3)
    table = IncrementalTable(spark, str(tmp_path), merge=lambda df: df.distinct())
    for batch_id in range(13):
        table.add(spark.range(batch_id, batch_id + 2, numPartitions=1), batch_id)

    def get_input_dirs():
        assert set(collect_rows_by_key(table.rows(), "id")) == set(range(14))
        return {path.split("/")[-2] for path in table.rows().inputFiles()}

    assert get_input_dirs() == {"0-8", "9-11", "increment=12"}
    # A compaction without a commit marker is treated as incomplete.
    (tmp_path / "_merged" / "0-8" / increments.COMMIT_MARKER).unlink()
    assert get_input_dirs() == {"0-2", "3-5", "6-8", "9-11", "increment=12"}


def test_batch_replay_after_failure_is_idempotent(spark, tmp_path, monkeypatch):
    job = jobs.DailyAnomaliesJob(spark, str(tmp_path))
    original_add = IncrementalTable.add

    def add_then_fail(table, df, batch_id):
        original_add(table, df, batch_id)
        raise InterruptedError

    first_batch_df = make_booking_feed(
        spark, {ID: 1, LABEL: "yes", "adr": -1.0}, {ID: 2, LABEL: None}
    )
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(IncrementalTable, "add", add_then_fail)
        deliver_and_process_batch(job, first_batch_df)
    late_df = make_booking_feed(
        spark, {ID: 3, LABEL: "?"}, recorded_at="2001-01-01 23:59:59Z"
    )
    null_timestamp_df = make_booking_feed(
        spark, {ID: 4, LABEL: "no", "adults": 0}, recorded_at=None
    )
    daily_counts = collect_rows_by_key(
        deliver_and_process_batch(
            job, first_batch_df.union(late_df).union(null_timestamp_df)
        ),
        "day",
    )
    assert {day: row[1:] for day, row in daily_counts.items()} == {
        date(2025, 3, 1): (2, 3, 0, 1, 1, 0, 1, 0),
        date(2001, 1, 1): (1, 1, 0, 0, 0, 0, 0, 1),
        None: (1, 1, 1, 0, 0, 1, 0, 0),
    }


def test_daily_confusion_matrix_accumulates_across_restarts(spark, tmp_path):
    def make_score_log(*rows):
        schema = "booking_id bigint, y_true bigint, y_probability double"
        return create_local_dataframe(spark, rows, schema).selectExpr(
            "*", "'m' AS model_name", "timestamp'2025-04-01 00:00:00Z' AS scored_at"
        )

    job = jobs.DailyConfusionMatrixJob(spark, str(tmp_path))
    deliver_and_process_batch(
        job, make_score_log((1, 1, 0.5), (2, 0, NAN), (3, None, 0.2))
    )
    (daily_metrics,) = deliver_and_process_batch(
        job, make_score_log((1, 1, 0.5), (4, 0, 1.0))
    ).collect()
    assert daily_metrics == ("m", date(2025, 4, 1), 0, 1, 0, 1, 0.5, 0.625)


def test_loader_quarantines_malformed_input_and_loads_duplicate_files(spark, tmp_path):
    def make_files_df(*rows):
        return create_local_dataframe(
            spark, rows, "file_id bigint, file_name string, content string"
        )

    # Synthetic exports, deliberately malformed.
    job = jobs.ExportLoadJob(spark, str(tmp_path))
    content = "is_canceled\n1\nperhaps\n"
    deliver_and_process_batch(
        job, make_files_df((1, "a.csv", content), (2, "b.csv", "a,A\n1,2"))
    )
    loaded_df = deliver_and_process_batch(
        job, make_files_df((3, "a.csv", content), (4, "c.csv", None))
    )
    assert set(collect_rows_by_key(loaded_df, "file_id")) == {1, 3}
    reasons = {
        key: row.reason
        for key, row in collect_rows_by_key(job.set_aside(), "file_id").items()
    }
    assert reasons == {1: "bad_label", 2: "collision", 3: "bad_label", 4: "empty"}


def test_stream_scoring_matches_batch_and_is_idempotent(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path)
    stream_scores = collect_rows_by_key(
        streams.stream_score_bookings(spark, awkward_dir, output_dir), ID
    )
    batch_scores_df = score_feed(
        inputs.read_feed(spark, awkward_dir),
        f"{output_dir}/model",
        f"{output_dir}/batch",
    )
    assert stream_scores == collect_rows_by_key(batch_scores_df, ID)
    assert stream_scores == collect_rows_by_key(
        streams.stream_score_bookings(spark, awkward_dir, output_dir), ID
    )
    assert IncrementalTable(spark, f"{output_dir}/predictions").committed() == range(3)


def test_scoring_fails_fast_without_saved_model(spark, tmp_path):
    job = jobs.RiskScoringJob(spark, str(tmp_path), bundle=str(tmp_path / "absent"))
    with pytest.raises(FileNotFoundError, match="No complete model bundle"):
        deliver_and_process_batch(job, make_booking_feed(spark, {LABEL: None}))


def test_multi_file_table_is_replayed_without_staging_copy(spark, tmp_path):
    feed_df = make_booking_feed(spark, *[{LABEL: "no"}] * 8)
    feed_df.repartition(4).write.parquet(str(tmp_path / "feed"))
    stream_df = replay_as_stream(
        spark, str(tmp_path / "feed"), str(tmp_path / "staging"), batches=2
    )
    assert (
        jobs.DailyAnomaliesJob(spark, str(tmp_path))
        .catch_up(stream_df)
        .first()
        .bookings
        == 8
    )
    assert not (tmp_path / "staging").exists()
