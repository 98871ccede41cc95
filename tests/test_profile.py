"""Tests for data profiling, approximate statistics and the reports written by `describe`."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stayscope.operators import explore, profile, sketches
from stayscope.operators.distributions import QUARTILES, histograms
from stayscope.operators.frequencies import COLUMN, Frequencies
from stayscope.plans.describe import BREAKDOWNS, describe
from stayscope.queries import exploration, inputs, preprocessing, profiling
from stayscope.schema import ID, LABEL
from stayscope.sources.tables import create_local_dataframe
from tests.support import (
    NAN,
    make_bookings,
    read_csv_folder,
    read_json_file,
    collect_rows_by_key,
)


def test_numeric_summary_matches_hand_computed_values(spark):
    rows = [
        (1, 1, 4, None),
        (2, 1, None, None),
        (3, 1, None, None),
        (10, 1, None, None),
    ]
    df = create_local_dataframe(
        spark, [*rows, (NAN, 1, None, None)], "a double, b int, one int, none int"
    )
    summary = collect_rows_by_key(
        profile.numeric_summary(Frequencies.of(df).numbers), COLUMN
    )
    expected = (4, 4, 4.082483, 1, 1.75, 2.5, 4.75, 10, 1, 20, 1.763633)
    assert summary["a"][1:] == pytest.approx(expected)
    assert (summary["b"].std, summary["b"].skew) == (0, 0)
    assert (summary["one"].median, summary["one"].std, summary["one"].skew) == (
        4,
        None,
        None,
    )
    assert summary["none"][1:] == (0, *[None] * 7, 5, 100, None)


def test_column_stats_use_native_types_and_break_mode_ties_lexicographically(spark):
    rows = [(2**60 + n, text, n < 4, None) for n, text in enumerate("babac")]
    df = create_local_dataframe(
        spark, rows, "big bigint, text string, flag boolean, none string"
    )
    stats = collect_rows_by_key(
        profile.compute_column_stats(Frequencies.of(df)), COLUMN
    )
    assert stats["big"].unique_count == 5
    modes = {name: (row.top_value, row.top_frequency) for name, row in stats.items()}
    assert (modes["text"], modes["flag"], modes["none"]) == (
        ("a", 2),
        ("True", 4),
        ("nan", 0),
    )


def test_histograms_skip_infinity_include_last_edge_and_pad_constant_range(spark):
    df = create_local_dataframe(
        spark, [(0, 7), (3, 7), (math.inf, 7)], "a double, b int"
    )
    bins = collect_rows_by_key(
        histograms(Frequencies.of(df).numbers, [COLUMN], bins=3), COLUMN, "bin"
    )
    assert [bins["a", bin_index].bin_count for bin_index in range(3)] == [1, 0, 1]
    assert [bins["b", bin_index].bin_count for bin_index in range(3)] == [0, 3, 0]
    assert (bins["b", 0].lower_edge, bins["b", 2].upper_edge) == (6.5, 7.5)


def test_retained_features_are_not_highly_correlated(spark, small_dir, prepared_rows):
    selection_rows = preprocessing.drop_correlated_features(spark, small_dir).collect()
    correlations = prepared_rows.toPandas().corr(numeric_only=True)
    retained_features = [row.feature for row in selection_rows if not row.dropped]
    assert not (
        np.triu(correlations.loc[retained_features, retained_features].abs(), 1) > 0.9
    ).any()
    for row in filter(lambda row: row.dropped, selection_rows):
        assert row.kept_instead in retained_features
        assert abs(row.correlation) > 0.9
        assert row.correlation == pytest.approx(
            correlations[row.feature][row.kept_instead]
        )


def test_months_sort_lexicographically_when_no_name_matches_exactly(spark):
    df = make_bookings(
        spark, *({"arrival_date_month": name} for name in ("may", "Jan", None))
    )
    counts = collect_rows_by_key(
        explore.monthly_counts(df, "arrival_date_month"), "arrival_date_month"
    )
    assert {name: row.month_order for name, row in counts.items()} == {
        "Jan": 1,
        "may": 2,
    }


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approximate_stats_are_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pdf = inputs.read_booking_values(spark, data_dir).toPandas()
    distinct_counts = {**pdf.nunique(), sketches.WHOLE_ROW: len(pdf.drop_duplicates())}
    missing_counts = {**pdf.isna().sum(), sketches.WHOLE_ROW: pdf.isna().sum().sum()}
    estimates = collect_rows_by_key(
        profiling.approx_column_profile(spark, data_dir), COLUMN
    )
    assert {
        name: row.missing_count for name, row in estimates.items()
    } == missing_counts
    for name, row in estimates.items():
        assert row.approx_unique_count == pytest.approx(distinct_counts[name], rel=0.03)

    for row in profiling.approx_quartile_fences(spark, data_dir).collect():
        sorted_values = np.sort(pdf[row[COLUMN]].dropna())
        assert row.value_count == len(sorted_values)
        if not row.value_count:
            assert set(row[2:]) == {None}
            continue
        for name, quantile in QUARTILES.items():
            low, high = (
                int((quantile + rank_error) * len(sorted_values))
                for rank_error in (-0.001, 0.001)
            )
            assert sorted_values[low - 1] <= row[name] <= sorted_values[high + 1]
        assert row.upper_bound == row.q3 + 1.5 * (row.q3 - row.q1)


def test_describe_reports_match_overview_and_are_overwritten_on_rerun(spark, tmp_path):
    df = make_bookings(
        spark, {}, {}, {"adults": 0, LABEL: 1}, {"adr": -1.0, "lead_time": 2}
    )
    overview = describe(df.drop(ID), str(tmp_path)).first()
    anomalies = read_json_file(tmp_path / "anomalies_report.json")
    assert read_json_file(tmp_path / "overview.json") == overview.asDict()
    assert anomalies["duplicate_rows"] == overview.duplicate_rows == 1
    assert anomalies["potential_impossible_rows"] == {
        "zero_total_guests": 1,
        "negative_adr": 1,
    }
    assert anomalies["target_distribution"] == {"0": 3, "1": 1}
    tables = read_json_file(tmp_path / "tables.json")
    assert set(BREAKDOWNS) < set(tables)
    assert all(len(read_csv_folder(tmp_path / name)) for name in tables)

    describe(df.select("hotel", "adr").where(F.lit(False)), str(tmp_path), full=False)
    assert read_json_file(tmp_path / "overview.json")["row_count"] == 0
    assert sorted(read_csv_folder(tmp_path / "column_summary")[COLUMN]) == [
        "adr",
        "hotel",
    ]
    skipped_tables = set(tables) - set(read_json_file(tmp_path / "tables.json"))
    assert skipped_tables == {*BREAKDOWNS, "label_distribution"}
    assert all(read_csv_folder(tmp_path / name).empty for name in skipped_tables)


def test_breakdown_uses_column_pruning_and_predicate_pushdown(spark, small_dir, capsys):
    exploration.segment_cancellation_rates(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<is_canceled:bigint,market_segment:string>" in plan
    assert "IsNotNull(market_segment)" in plan
