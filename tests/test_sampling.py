"""Test that samples, splits and folds are exactly sized, unbiased and independent of partitioning."""

import json
from dataclasses import asdict

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stayscope.operators import sampling
from stayscope.queries import sampling as queries
from stayscope.schema import ID, LABEL
from tests.support import collect_column


def make_labelled_bookings(spark, num_negative, num_positive):
    return spark.range(num_negative + num_positive).selectExpr(
        f"id AS {ID}", f"bigint(id >= {num_negative}) {LABEL}"
    )


def reorder_rows(df):
    return df.repartition(7).sortWithinPartitions(F.desc(ID))


@pytest.mark.parametrize(
    ("sizes", "expected"), [((700, 303), (140, 61)), ((63221, 24009), (12644, 4802))]
)
def test_allocate_test_counts_uses_largest_remainder(sizes, expected):
    assert (
        tuple(sampling.allocate_test_counts(dict(enumerate(sizes)), 0.2).values())
        == expected
    )


@given(st.lists(st.integers(1, 10**15), min_size=1, max_size=5))
def test_allocated_counts_are_proportional_and_sum_to_test_size(sizes):
    test_counts = sampling.allocate_test_counts(dict(enumerate(sizes)), 0.2)
    total_rows = sum(sizes)
    test_size = -(-total_rows // 5)
    assert sum(test_counts.values()) == test_size
    assert all(
        0 <= test_counts[label] - test_size * size // total_rows <= 1
        for label, size in enumerate(sizes)
    )


@pytest.mark.parametrize("size", [0, 1, 12_345, 50_000, 60_000])
def test_sample_matches_first_rows_by_random_sort_key(spark, size):
    df = make_labelled_bookings(spark, 30_000, 20_000)
    shuffled_df = df.orderBy(sampling.random_sort_key(ID, "sample:42"))
    sample_df = sampling.sample_rows(reorder_rows(df), size)
    assert sorted(collect_column(sample_df, ID)) == sorted(
        collect_column(shuffled_df.limit(size), ID)
    )


def test_booking_sample_is_unbiased_and_depends_on_seed(spark, medium_dir):
    sample_pdf = queries.sample_bookings(spark, medium_dir, size=5000).toPandas()
    bookings_df = spark.read.parquet(f"{medium_dir}/bookings.parquet")
    median_id, cancellation_rate = bookings_df.agg(F.median(ID), F.avg(LABEL)).first()
    assert sample_pdf[ID].nunique() == len(sample_pdf) == 5000
    assert sample_pdf[LABEL].mean() == pytest.approx(cancellation_rate, abs=0.02)
    assert (sample_pdf[ID] < median_id).mean() == pytest.approx(0.5, abs=0.02)
    assert set(
        collect_column(sampling.sample_rows(bookings_df, 5000, seed=1), ID)
    ) != set(sample_pdf[ID])


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [((700, 303), {0: 140, 1: 61}), ((3, 1), {0: 1}), ((0, 11), {1: 3})],
)
def test_stratified_split_is_exact_deterministic_and_serialisable(
    spark, sizes, expected
):
    df = make_labelled_bookings(spark, *sizes)
    split = sampling.stratified_split(df)
    reloaded = sampling.HashSplit(**json.loads(json.dumps(asdict(split))))
    assert sampling.class_sizes(df.where(reloaded.in_first_part())) == expected
    assert sampling.stratified_split(reorder_rows(df)) == split


@pytest.mark.parametrize("sizes", [(20_003, 9_004), (4, 4), (2, 1)])
def test_folds_differ_by_at_most_one_row_per_class_and_in_total(spark, sizes):
    df = make_labelled_bookings(spark, *sizes)
    folds_df = sampling.with_stratified_folds(df)
    folds_pdf = folds_df.toPandas()
    counts = pd.crosstab(folds_pdf.fold, folds_pdf[LABEL]).reindex(
        range(5), fill_value=0
    )
    counts["total"] = counts.sum(axis=1)
    assert counts["total"].sum() == sum(sizes)
    assert (counts.max() - counts.min() <= 1).all()
    assert (
        sampling.with_stratified_folds(reorder_rows(df)).exceptAll(folds_df).isEmpty()
    )


def test_folds_are_uncorrelated_with_ids_and_split(spark, medium_dir):
    folds_pdf = queries.assign_stratified_folds(spark, medium_dir).toPandas()
    joined_pdf = folds_pdf.merge(
        queries.stratified_split(spark, medium_dir).toPandas()
    ).sort_values(ID)
    assert (joined_pdf.split == "test").sum() == -(-len(folds_pdf) // 5)
    for grouping in (
        joined_pdf.split,
        joined_pdf[ID] % 5,
        joined_pdf[ID] > joined_pdf[ID].median(),
        joined_pdf.fold.shift(),
    ):
        proportions = pd.crosstab(
            grouping, joined_pdf.fold, normalize="index", rownames=["pattern"]
        )
        assert proportions.to_numpy() == pytest.approx(0.2, abs=0.03)


def test_stratified_folds_handle_empty_input(spark):
    assert sampling.with_stratified_folds(make_labelled_bookings(spark, 0, 0)).isEmpty()


def test_invalid_sampling_inputs_are_rejected(spark):
    df = make_labelled_bookings(spark, 10, 10)
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.stratified_split(df, test_share=1)
    with pytest.raises(ValueError, match="at least two folds"):
        sampling.with_stratified_folds(df, folds=1)
    with pytest.raises(ValueError, match="values of booking_id repeat"):
        sampling.sample_rows(df.withColumn(ID, F.lit(1)), 5)
