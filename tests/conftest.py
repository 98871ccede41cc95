"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from stayscope.queries import inputs
from stayscope.session import create_local_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import force_large_input_paths


def find_sample_dir(name: str) -> str:
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_local_session(
        cores=4, checkpoints=str(tmp_path_factory.mktemp("checkpoints"))
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the directory of the sample dataset with 2,000 bookings."""
    return find_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the directory of the sample with 20,000 bookings, enough for model evaluation."""
    return find_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a variant of the small sample with hot keys, all-null columns and boundary values."""
    output_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(small_dir, output_dir)
    return output_dir


@pytest.fixture(scope="session")
def prepared_rows(spark: SparkSession, small_dir: str) -> DataFrame:
    """Return the materialized modelling table for the small sample."""
    return inputs.materialize_prepared(spark, small_dir)


@pytest.fixture
def as_if_huge(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force the large-input code paths for the duration of one test."""
    force_large_input_paths(monkeypatch)
