"""Helpers for building test DataFrames and comparing results."""

import json
import math
from collections.abc import Iterable, Sequence
from operator import itemgetter
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from stayscope.features import categories
from stayscope.operators import joins, ordering, ranking
from stayscope.schema import BOOKING_TYPES, ID, LABEL
from stayscope.sources.tables import create_local_dataframe

NAN = float("nan")

# Hyperparameters that keep training fast for each model family.
FAST_MODEL_PARAMS = {
    "logistic_regression": {"C": 0.1},
    "decision_tree": {"criterion": "entropy", "max_depth": 3},
    "random_forest": {"n_estimators": 5, "max_depth": 3, "max_features": 0.5},
    "gradient_boosting": {"max_iter": 3, "max_depth": 2},
}

# A synthetic booking with typical values.
DEFAULT_BOOKING = {
    "hotel": "Harbour",
    "is_canceled": 0,
    "lead_time": 30,
    "arrival_date_year": 2023,
    "arrival_date_month": "May",
    "arrival_date_week_number": 20,
    "arrival_date_day_of_month": 15,
    "stays_in_weekend_nights": 1,
    "stays_in_week_nights": 2,
    "adults": 2,
    "children": 0.0,
    "babies": 0,
    "meal": "Morning",
    "country": "XAA",
    "market_segment": "Web",
    "distribution_channel": "Own Site",
    "is_repeated_guest": 0,
    "previous_cancellations": 0,
    "previous_bookings_not_canceled": 0,
    "reserved_room_type": "STD",
    "assigned_room_type": "STD",
    "booking_changes": 0,
    "deposit_type": "Pay Later",
    "agent": 9.0,
    "company": None,
    "days_in_waiting_list": 0,
    "customer_type": "Single",
    "adr": 100.0,
    "required_car_parking_spaces": 0,
    "total_of_special_requests": 0,
    "reservation_status": "Departed",
    "reservation_status_date": "2023-05-18",
}


def force_large_input_paths(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower size thresholds so that operators use their large-input code paths."""
    monkeypatch.setattr(ordering, "ONE_TASK_ROWS", 5)
    monkeypatch.setattr(ordering, "SMALL_RANGE_ROWS", 5)
    monkeypatch.setattr(ranking, "BLOCK_RUNGS", 3)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(categories, "MAX_INLINED_BYTES", 12_000)


def make_bookings(
    spark: SparkSession, *overrides: dict, label_type: str = "bigint"
) -> DataFrame:
    """Build one booking per dict of overrides to ``DEFAULT_BOOKING``, with IDs starting at 1."""
    types = {ID: "bigint", **BOOKING_TYPES, LABEL: label_type}
    rows = [
        {ID: booking_id, **DEFAULT_BOOKING, **override}
        for booking_id, override in enumerate(overrides, 1)
    ]
    schema = ", ".join(f"{name} {dtype}" for name, dtype in types.items())
    return create_local_dataframe(
        spark, [[row[name] for name in types] for row in rows], schema
    )


def collect_rows_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict by unique key, using tuples for composite keys."""
    rows = df.collect()
    rows_by_key = {itemgetter(*keys)(row): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def collect_column(df: DataFrame, column: Column | str) -> list:
    """Collect one column in row order."""
    return [row[0] for row in df.select(column).collect()]


def read_json_file(path: Path) -> object:
    """Read and parse a JSON file."""
    return json.loads(path.read_text())


def read_csv_folder(directory: Path | str) -> pd.DataFrame:
    """Read all Spark CSV part files under ``directory`` into one pandas DataFrame."""
    parts = [pd.read_csv(path) for path in sorted(Path(directory).rglob("*.csv"))]
    return pd.concat(parts, ignore_index=True)


def pairwise_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute ROC-AUC by brute force over all positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1, None] - scores[None, labels == 0]
    return float((score_diffs > 0).mean() + (score_diffs == 0).mean() / 2)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match a DuckDB query over ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        expected = conn.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        f.type.id for f in expected.schema
    ]
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | None)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return actual == wanted
