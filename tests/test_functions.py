"""Edge-case tests for column expressions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stayscope.functions import booking, labels, values
from stayscope.functions.metrics import confusion_metrics
from stayscope.sources.tables import create_local_dataframe
from tests.support import NAN, collect_column


def column(spark, data_type, *column_values):
    return create_local_dataframe(
        spark, [[value] for value in column_values], f"x {data_type}"
    )


def test_label_parsing_ignores_case_and_surrounding_whitespace(spark):
    expected_labels = {
        " Yes ": 1,
        "\tNot Cancelled\xa0": 0,
        "TRUE": 1,
        "0": 0,
        "canceled\n": 1,
        "not  canceled": None,
        "1.0": None,
        "": None,
        None: None,
    }
    df = column(spark, "string", *expected_labels)
    assert collect_column(df, labels.binary_label(df, "x")) == list(
        expected_labels.values()
    )
    assert collect_column(df, labels.label_status(df, "x")) == ["ok"] * 5 + [
        "unknown"
    ] * 3 + ["missing"]


@pytest.mark.parametrize(
    ("kind", "cells", "expected"),
    [
        ("boolean", [True, False, None], [1, 0, None]),
        ("int", [1, 0, 2], [1, 0, None]),
        ("double", [1.0, 0.0, 0.5, NAN], [1, 0, None, None]),
    ],
)
def test_label_parsing_accepts_boolean_and_numeric_types(spark, kind, cells, expected):
    assert (
        collect_column(labels.with_binary_label(column(spark, kind, *cells), "x"), "x")
        == expected
    )


@pytest.mark.parametrize(("cell", "shown"), [("maybe", "maybe"), (None, "null")])
def test_strict_label_parsing_reports_invalid_value(spark, cell, shown):
    df = labels.with_binary_label(
        column(spark, "string", "yes", cell), "x", strict=True
    )
    with pytest.raises(PySparkException, match=f"Unusable x: {shown}"):
        df.collect()


def test_missing_label_column_raises(spark):
    with pytest.raises(ValueError, match="lacks is_canceled"):
        labels.with_binary_label(column(spark, "int", 1))


def test_month_number_and_season_require_full_month_name(spark):
    df = column(spark, "string", *booking.MONTHS, " december ", "Dec", None)
    month_number = booking.month_number(F.col("x"))
    seasons = (
        ["Winter"] * 2
        + ["Spring"] * 3
        + ["Summer"] * 3
        + ["Autumn"] * 3
        + ["Winter"] * 2
    )
    assert collect_column(df, month_number) == [*range(1, 13), 12, None, None]
    assert collect_column(df, booking.season(month_number)) == [*seasons, None, None]


def test_code_to_string_formats_integers_and_rejects_fractions(spark):
    assert collect_column(
        column(spark, "double", 9.0, None), values.code_to_string("x")
    ) == ["9", None]
    with pytest.raises(PySparkException, match="x must be a whole number, not 9.5"):
        collect_column(column(spark, "double", 9.5), values.code_to_string("x"))


def test_clipping_and_log_scaling_preserve_nulls(spark):
    df = column(spark, "double", -0.5, 0.0, 10.0, None)
    assert collect_column(df, values.clip(F.col("x"), 0.0, 9.25)) == [
        0.0,
        0.0,
        9.25,
        None,
    ]
    assert collect_column(df, booking.log_scaled(F.col("x"))) == [
        None,
        0,
        pytest.approx(2.397895),
        None,
    ]


def test_percentages_round_half_to_even(spark):
    df = column(spark, "bigint", 1, 3)
    assert collect_column(df, values.rounded_percent(F.col("x"), F.lit(800))) == [
        0.12,
        0.38,
    ]


def test_row_hashes_match_only_for_equal_rows(spark):
    rows = [
        ("a", None, 0.0),
        ("a", None, -0.0),
        (None, "a", 0.0),
        ("a", "", 0.0),
        ("", "a", 0.0),
    ]
    df = create_local_dataframe(spark, rows, "first string, second string, rate double")
    digests = collect_column(df, F.hex(values.hash_row(df, df.columns)))
    assert digests[0] == digests[1]
    assert len(set(digests)) == 4


def test_utc_date_ignores_session_time_zone(spark):
    auckland_session = spark.newSession()
    auckland_session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    instants = [
        datetime(2025, 3, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    df = column(
        auckland_session, "bigint", *(int(instant.timestamp()) for instant in instants)
    )
    dates = collect_column(df, values.utc_date(F.timestamp_seconds("x")))
    assert dates == [date(2025, 3, 1), date(1969, 12, 31)]


def compute_metrics(spark, *counts):
    confusion_df = create_local_dataframe(
        spark, [counts], "tn bigint, fp bigint, fn bigint, tp bigint"
    )
    return confusion_df.withColumns(confusion_metrics()).first()


@pytest.mark.parametrize("scale", [1, 10**12])
@pytest.mark.parametrize(
    ("cells", "expected"),
    [
        ((11271, 1373, 1371, 3431), (0.714345, 0.605827, 0.605827)),
        ((9516, 3128, 956, 3846), (0.653193, 0.504703, 0.485436)),
    ],
)
def test_confusion_metrics_are_scale_invariant(spark, cells, expected, scale):
    metrics = compute_metrics(spark, *(count * scale for count in cells))
    assert (metrics.f1, metrics.mcc, metrics.cohen_kappa) == pytest.approx(
        expected, abs=1e-6
    )


def test_confusion_metrics_handle_single_class(spark):
    metrics = compute_metrics(spark, 7, 0, 0, 0)
    assert (metrics.accuracy, metrics.balanced_accuracy, metrics.specificity) == (
        1,
        1,
        1,
    )
    assert (metrics.precision, metrics.recall, metrics.f2, metrics.mcc) == (0, 0, 0, 0)
    assert metrics.cohen_kappa is None
