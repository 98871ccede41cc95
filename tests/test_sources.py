"""Tests for reading exports and other CSV files, and for writing tables."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F
from stayscope.sources import documents, scratch
from stayscope.sources.sinks import read_csv_output, write_csv
from stayscope.sources.tables import collect_bounded, create_local_dataframe
from tests.support import collect_column

COLUMNS = ["hotel", "is_canceled", "lead_time", "adr"]
FILES_SCHEMA = "file_id bigint, file_name string, content string"


@pytest.fixture(scope="module")
def random_exports():
    """Return synthetic CSVs with embedded quotes, commas and newlines, plus the expected records."""
    rng, contents, records = random.Random(7), {}, []
    for file_index in range(12):
        file_name, column_order = f"export [{file_index}] é+%.csv", rng.sample(
            COLUMNS, len(COLUMNS)
        )
        buffer = io.StringIO(newline="")
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        buffer.write(rng.choice(["", chr(0xFEFF), "\n\n"]))
        writer.writerow(
            f" {column.replace('_', ' ').title()}" for column in column_order
        )
        for row_number in range(1, rng.randrange(40)):
            hotel = "".join(
                rng.choices(['"', ",", "\n", "\r\n", " ", "é", "x"], k=row_number)
            )
            record = dict(
                zip(COLUMNS, [hotel, row_number % 2, -row_number, rng.random()])
            )
            writer.writerow(record[column] for column in column_order)
            buffer.write(rng.choice(["", "", "\n"]))
            records.append((file_name, row_number, *record.values()))
        contents[file_name] = buffer.getvalue()
    return contents, records


def write_files(output_dir, contents):
    output_dir.mkdir()
    for file_name, text in contents.items():
        (output_dir / file_name).write_bytes(text.encode())
    return str(output_dir)


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rows = [(' a "b",\nc ', 0.1 + 0.2), ("", 5e-324), (None, 1 - 2**-53)]
    df = create_local_dataframe(spark, rows, "name string, value double")
    write_csv(df, str(tmp_path / "out"))
    assert set(
        read_csv_output(spark, str(tmp_path / "out"), df.schema).collect()
    ) == set(rows)


def test_read_json_returns_none_for_truncated_or_missing_file(spark, tmp_path):
    (tmp_path / "half.json").write_text('{"rules": {"lead')
    assert documents.read_json(spark, str(tmp_path / "half.json")) is None
    assert documents.read_json(spark, str(tmp_path / "absent.json")) is None


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 10 labels"):
        collect_bounded(spark.range(11), "labels", 10)


def test_materialize_to_parquet_uses_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(scratch.CHECKPOINT_SETTING, str(tmp_path))
    materialized_df = scratch.materialize_to_parquet(session.range(3))
    assert all(
        str(tmp_path) in path
        for path in collect_column(materialized_df, F.input_file_name())
    )


def test_cluster_requires_shared_scratch_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.unset.checkpoint.dir")
    with pytest.raises(RuntimeError, match="folder that all executors share"):
        scratch.ensure_scratch_dir(spark)
