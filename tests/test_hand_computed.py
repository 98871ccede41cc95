"""Test queries against hand-computed results on synthetic data, including boundaries and ties."""

import math

import pytest
from pytest import approx

from stayscope.queries import evaluation, exploration, profiling
from stayscope.schema import LABEL
from stayscope.sources.tables import create_local_dataframe, table_path
from tests.support import NAN, make_bookings, collect_rows_by_key

BOOKING_COLUMNS = ("hotel", LABEL, "lead_time", "adr", "agent")
# The sixth booking duplicates the fifth. Non-canceled bookings have ADR quartiles 10, 14 and 20,
# so -5 lies on the lower IQR fence and 36 just above the upper fence.
BOOKINGS = [
    ("A", 0, 5, -5.0, 9.0),
    ("A", 0, 5, 10.0, 9.0),
    ("A", 1, 0, NAN, 9.0),
    ("a", 0, 5, 36.0, None),
    (None, 1, 3, None, 7.0),
    (None, 1, 3, None, 7.0),
    ("A", 0, 5, 14.0, NAN),
    ("a", 0, None, 20.0, 7.0),
]
SCORE_LOG_SCHEMA = (
    "model_name string, booking_id long, y_true long, y_probability double, "
    "margin double, vote long"
)
LABELS = (0, 0, 1, 1)
PROBABILITIES = {
    "linear_v1": (0.0, 0.5, 0.5, 1.0),
    "tree_v1": (0.5, 0.5, 0.5, 0.5),
    "forest_v1": (0.1, 0.2, 0.8, 0.9),
    "boosted_v1": (0.1, 0.2, 0.3, 0.9),
}
SCORE_LOG_ROWS = [
    *(
        (model, booking_id, label, probability, None, None)
        for model, probabilities in PROBABILITIES.items()
        for booking_id, (label, probability) in enumerate(zip(LABELS, probabilities), 1)
    ),
    ("linear_v1", 4, 1, 1.0, None, None),
    ("linear_v1", 5, 1, 1.5, None, None),
    ("one_class", 1, 0, 0.1, None, None),
    ("one_class", 99, 0, 0.3, None, None),
    *(
        ("margins", n, None, None, margin, 1)
        for n, margin in enumerate([-2.0, 0.0, 6.0, NAN])
    ),
    *(("votes", n, 1, None, None, vote) for n, vote in enumerate([0, 1, 2])),
]


@pytest.fixture(scope="module")
def answer(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("by-hand"))
    bookings_df = make_bookings(
        spark, *(dict(zip(BOOKING_COLUMNS, row)) for row in BOOKINGS)
    )
    bookings_df.write.parquet(table_path(data_dir, "bookings"))
    create_local_dataframe(spark, SCORE_LOG_ROWS, SCORE_LOG_SCHEMA).write.parquet(
        table_path(data_dir, "score_log")
    )

    def collect_results_by_key(query, *keys):
        return {
            key: row[len(keys) :]
            for key, row in collect_rows_by_key(query(spark, data_dir), *keys).items()
        }

    return collect_results_by_key


def test_cancellation_share_includes_zero_count_groups(answer):
    assert answer(exploration.hotel_cancellation_share, "hotel", LABEL) == {
        ("A", 0): (3, 0.75),
        ("A", 1): (1, 0.25),
        ("a", 0): (2, 1.0),
        ("a", 1): (0, 0.0),
    }


def test_lead_time_density_skips_zero_variance_class(answer):
    curve = answer(exploration.lead_time_density_by_class, LABEL, "point")
    assert set(curve) == {(1, point) for point in range(200)}
    bandwidth = math.sqrt(3) * 3**-0.2
    near_kernel = math.exp(-4.5)
    far_kernel = math.exp(-((3 + 3 / bandwidth) ** 2) / 2)
    normalizer = 3 * bandwidth * math.sqrt(2 * math.pi)
    assert curve[1, 0] == approx(
        (-3 * bandwidth, (near_kernel + 2 * far_kernel) / normalizer, bandwidth, 3)
    )
    assert curve[1, 199] == approx(
        (3 + 3 * bandwidth, (2 * near_kernel + far_kernel) / normalizer, bandwidth, 3)
    )


def test_value_on_iqr_fence_is_not_an_outlier(answer):
    expected_adr_stats = (5, 10, 14, 20, -5, 20, 0, 1)
    assert answer(exploration.adr_box_stats_by_class, LABEL) == {0: expected_adr_stats}
    box_stats = answer(profiling.numeric_box_stats, "column_name")
    assert box_stats["adr"] == expected_adr_stats and box_stats["lead_time"] == (
        7,
        3,
        5,
        5,
        0,
        5,
        0,
        0,
    )
    assert (
        box_stats["adults"] == (8, 2, 2, 2, 2, 2, 0, 0) and "company" not in box_stats
    )


def test_category_cancellation_rates_deduplicate_bookings(answer):
    rates = answer(exploration.category_cancellation_rates, "feature", "category")
    assert rates["hotel", "A"] == approx((4, 1, 1 / 4, 4 / 6, 1))
    assert rates["hotel", "a"] == approx((2, 0, 0, 2 / 6, 2))
    assert rates["agent", "7"] == approx((2, 1, 1 / 2, 2 / 5, 1))
    assert rates["arrival_season", "Spring"] == approx((7, 2, 2 / 7, 1, 1))


def test_cleaning_summary_reports_adr_and_label_changes(answer):
    effects = answer(profiling.cleaning_effect_summary, "column_name")
    assert effects["adr"] == approx((5, 1, 15, 14, 4, 0, 20, 17))
    assert effects[LABEL] == approx((8, 0, 3 / 8, 0, 7, 0, 2 / 7, 0))


def test_calibration_assigns_boundary_probability_to_lower_bin(answer):
    bins = answer(evaluation.calibration_curves, "model_name", "bin")
    linear_bins = {
        bin_index: row
        for (model, bin_index), row in bins.items()
        if model == "linear_v1"
    }
    assert linear_bins == {0: (1, 0, 0), 4: (2, 0.5, 0.5), 9: (1, 1, 1)}
    assert (bins["one_class", 0], bins["one_class", 2]) == ((1, 0.1, 0), (1, 0.3, 0))


def test_threshold_sweep_is_inclusive_and_breaks_ties_by_lowest_threshold(answer):
    sweep = answer(evaluation.threshold_sweep, "model_name", "threshold_percent")
    assert sweep["linear_v1", 50][:-1] == approx((1, 1, 0, 2, 2 / 3, 1, 0.8, 3**-0.5))
    assert sweep["linear_v1", 51][:-1] == approx((2, 0, 1, 1, 1, 0.5, 2 / 3, 3**-0.5))
    assert sweep["tree_v1", 51][:-1] == (2, 0, 2, 0, 0, 0, 0, 0)
    best_thresholds = dict(key for key, row in sweep.items() if row[-1])
    assert best_thresholds == {
        "linear_v1": 1,
        "tree_v1": 0,
        "forest_v1": 21,
        "boosted_v1": 21,
        "one_class": 0,
    }


def test_precision_recall_curves_handle_ties_and_no_positives(answer):
    curves = answer(evaluation.precision_recall_curves, "model_name", "point")
    expected_linear_curve = [(None, 1, 0), (1, 1, 0.5), (0.5, 2 / 3, 1), (0, 0.5, 1)]
    assert [curves["linear_v1", point] for point in range(4)] == expected_linear_curve
    assert [curves["one_class", point] for point in (1, 2)] == [
        (0.3, 0, 1),
        (0.1, 0, 1),
    ]


def test_histograms_handle_boundary_values_constant_scores_and_single_class(answer):
    bins = answer(evaluation.probability_histograms, "model_name", "y_true", "bin")
    nonempty_bins = {
        key[1:] for key, row in bins.items() if key[0] == "linear_v1" and row[2]
    }
    assert nonempty_bins == {(0, 0), (0, 15), (1, 15), (1, 29)}
    assert bins["linear_v1", 1, 29] == approx((29 / 30, 1, 1, 15))
    assert bins["tree_v1", 0, 15] == approx((0.5, 16 / 30, 2, 30))
    assert ("one_class", 1, 0) not in bins


def test_each_score_type_converts_to_probability(answer):
    scores = answer(evaluation.scores_to_probabilities, "model_name", "booking_id")
    assert [scores["margins", n][-1] for n in range(4)] == approx([0, 0.25, 1, None])
    assert [scores["votes", n][1:] for n in range(3)] == [
        ("vote", 0),
        ("vote", 1),
        ("vote", None),
    ]
    assert scores["linear_v1", 5] == (1, "probability", None)


def test_agent_metrics_omit_single_class_auc_and_unmatched_bookings(answer):
    metrics = answer(evaluation.metrics_by_agent, "model_name", "agent")
    assert metrics["linear_v1", "9"] == approx((3, 1, 2 / 3, 1 / 6, 0.75))
    assert metrics["linear_v1", "Missing"] == (1, 1, 1, 0, None)
    assert [agent for model, agent in metrics if model == "one_class"] == ["9"]


def test_model_comparison_gives_tied_metrics_equal_rank(answer):
    comparison = answer(evaluation.comparison_metrics_long, "model_name", "metric")
    assert len(comparison) == 4 * 7
    aucs = [comparison[model, "roc_auc"] for model in PROBABILITIES]
    assert aucs == [(0.875, 3, 3), (0.5, 4, 4), (1, 1, 1), (1, 2, 1)]
    assert comparison["boosted_v1", "recall"] == (0.5, 2, 4)
