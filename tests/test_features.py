"""Tests for the preprocessing pipeline against a pandas reference implementation."""

import numpy as np
import pandas as pd
import pytest

from stayscope.features import steps
from stayscope.features.categories import Vocabulary
from stayscope.features.preprocessor import FEATURES, Preprocessor
from stayscope.features.recipe import (
    BOOSTING_ENCODING,
    LINEAR_ENCODING,
    DEFAULT_PREPROCESSING_CONFIG,
    TREE_ENCODING,
    Recipe,
)
from stayscope.queries import inputs, preprocessing
from stayscope.schema import ID
from stayscope.sources.tables import create_local_dataframe
from tests.support import NAN, collect_rows_by_key, collect_column


def reference_preprocessing_stats(values: pd.Series) -> tuple:
    values = values.astype(float)
    median = values.median() if values.count() else 0.0
    imputed = values.fillna(median)
    q1, q3 = imputed.quantile([0.25, 0.75])
    lower = q1 - 1.5 * (q3 - q1)
    upper = q3 + 1.5 * (q3 - q1)
    clipped = imputed.clip(lower, upper)
    scale = clipped.std(ddof=0) if clipped.nunique() > 1 else 1.0
    return median, lower, upper, clipped.mean(), scale


@pytest.fixture(scope="module")
def history(spark):
    rows = [
        (1, 1, 0, "9"),
        (2, 2, 0, "10"),
        (3, 3, 0, None),
        (4, 10, 0, "9"),
        (5, NAN, 1, "9"),
    ]
    return create_local_dataframe(
        spark, rows, f"{ID} bigint, x double, flag int, agent string"
    )


@pytest.mark.parametrize(
    ("fit", "expected"),
    [
        (steps.fit_median_imputer, [1, 2, 3, 10, 2.5]),
        (steps.fit_iqr_clipper, [1, 2, 3, 9.25, None]),
        (
            steps.fit_standard_scaler,
            [*((x - 4) / 3.5355339 for x in (1, 2, 3, 10)), None],
        ),
    ],
)
def test_individual_preprocessing_steps(history, fit, expected):
    assert collect_column(fit(history, ["x"]).apply(history), "x") == pytest.approx(
        expected
    )
    fitted_on_missing = fit(history.where(f"{ID} = 5"), ["x"])
    assert collect_column(fitted_on_missing.apply(history), "x") == [None] * 5


def test_vocabulary_uses_code_point_order_and_handles_unseen_values(spark, history):
    vocabulary = Vocabulary.fit(history, ["agent"])
    agents = ["10", "9", None, "Missing", "zz"]
    new_df = create_local_dataframe(spark, enumerate(agents), f"{ID} int, agent string")
    encoded = vocabulary.encode(new_df).orderBy(ID)
    assert collect_column(encoded, "agent") == [0, 1, 2, 2, -1]
    assert collect_column(encoded, vocabulary.hot_slots(24)) == [
        [24],
        [25],
        [26],
        [26],
        [],
    ]


def test_fitted_stats_match_reference_for_any_missing_value_count(spark):
    rng = np.random.default_rng(11)
    pdf = pd.DataFrame(
        {
            f"x{num_missing}": rng.lognormal(0, 2, 14).round(1)
            for num_missing in range(15)
        }
    )
    for num_missing, name in enumerate(pdf):
        pdf.loc[: num_missing - 1, name] = np.nan
    stats_by_column = Preprocessor.fit(spark.createDataFrame(pdf)).rules
    assert list(stats_by_column) == list(pdf)
    for name, stats in stats_by_column.items():
        assert tuple(stats) == pytest.approx(
            reference_preprocessing_stats(pdf[name])
        ), name


def test_preprocessing_config_options(history):
    default_preprocessor = Preprocessor.fit(history)
    assert set(
        collect_column(default_preprocessor.matrix(history, TREE_ENCODING), "flag")
    ) == {0}
    config = Recipe(
        clipped=["flag"], skip_zero_iqr=True, log_scaled=["x"], min_category_rows=2
    )
    rows_by_id = collect_rows_by_key(
        Preprocessor.fit(history, config).matrix(history, BOOSTING_ENCODING), ID
    )
    assert rows_by_id[5].flag == 1
    assert rows_by_id[4].x == pytest.approx(np.log(11))
    assert [rows_by_id[key].agent for key in (1, 2, 3)] == [0, -1, -1]
    assert list(Preprocessor.fit(history, Recipe(dropped=["x", "agent"])).rules) == [
        "flag"
    ]


def test_vectors_match_feature_matrix_after_save_and_load(
    spark, small_dir, prepared_rows, tmp_path
):
    fitted = Preprocessor.fit(prepared_rows)
    feed = inputs.read_prepared_feed(spark, small_dir)
    fitted.save(str(tmp_path))
    reloaded = Preprocessor.load(spark, str(tmp_path))
    vectors = collect_rows_by_key(reloaded.vectors(feed, LINEAR_ENCODING), ID)
    matrix = collect_rows_by_key(fitted.matrix(feed, LINEAR_ENCODING), ID)
    assert vectors.keys() == matrix.keys()
    assert any(len(row.hot_slots) < 12 for row in matrix.values())
    for key, (_, *numeric, one_hot_indices, num_features) in matrix.items():
        expected = np.zeros(num_features)
        expected[: len(numeric)], expected[one_hot_indices] = numeric, 1
        assert (vectors[key][FEATURES].toArray() == expected).all()


def test_out_of_fold_preprocessing_fits_on_training_folds_only(
    spark, awkward_dir, as_if_huge
):
    df = inputs.read_prepared(spark, awkward_dir)
    result = (
        preprocessing.out_of_fold_preprocessing(spark, awkward_dir)
        .toPandas()
        .set_index(ID)
    )
    pdf = df.toPandas().set_index(ID)
    assert sorted(result.index) == sorted(pdf.index)
    for _, processed in result.groupby("fold"):
        holdout, train = pdf.loc[processed.index], pdf.drop(processed.index)
        for name in DEFAULT_PREPROCESSING_CONFIG.numeric_features(df):
            median, lower, upper, mean, scale = reference_preprocessing_stats(
                train[name]
            )
            expected = (
                holdout[name].astype(float).fillna(median).clip(lower, upper) - mean
            ) / scale
            np.testing.assert_allclose(processed[name], expected, atol=1e-9)
        unseen_counts = sum(
            ~holdout[name].fillna("Missing").isin(train[name].fillna("Missing"))
            for name in DEFAULT_PREPROCESSING_CONFIG.categorical_features(df)
        )
        assert list(processed.unseen_categories) == list(unseen_counts)
