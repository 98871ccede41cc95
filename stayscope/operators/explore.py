"""Aggregations for exploratory charts of the label against booking attributes."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.functions.booking import MONTHS
from stayscope.functions.values import nan_to_null
from stayscope.operators.distributions import box_stats
from stayscope.operators.frequencies import Frequencies, count_rows_where
from stayscope.operators.joins import join_lookup
from stayscope.operators.ordering import with_row_number, running_totals, top_ranked
from stayscope.schema import LABEL, MAX_CLASSES
from stayscope.sources.scratch import materialize
from stayscope.sources.tables import collect_bounded


def crosstab_share(df: DataFrame, key: str, label: str = LABEL) -> DataFrame:
    """Compute label counts and shares per ``key``, filling absent combinations with zero."""
    counts = materialize(_counts_by_label(df, key, label))
    labels = collect_bounded(
        counts.select(label).distinct(), "label values", MAX_CLASSES
    )
    label_type = df.schema[label].dataType
    cells = [
        F.struct(
            F.lit(value).cast(label_type).alias(label),
            count_rows_where(F.col(label) == value).alias("bookings"),
        )
        for value in [row[0] for row in labels] or [None]
    ]
    return (
        counts.groupBy(key)
        .agg(F.sum("n").alias("key_rows"), F.array(*cells).alias("cells"))
        .select(key, "key_rows", F.inline("cells"))
        .select(
            key,
            label,
            "bookings",
            (F.col("bookings") / F.col("key_rows")).alias("share"),
        )
    )


def monthly_counts(df: DataFrame, month: str, label: str = LABEL) -> DataFrame:
    """Count rows per month and label, numbering the months in calendar order.

    Only exact month names are counted. If there are none, all non-null values are treated as
    months and ordered lexicographically.
    """
    counts = materialize(_counts_by_label(df, month, label))
    valid_df = counts.filter(F.col(month).cast("string").isin(*MONTHS))
    months = [
        row[0]
        for row in collect_bounded(
            valid_df.select(month).distinct(), "months", len(MONTHS)
        )
    ]
    if months:
        position = F.array_position(
            F.lit(sorted(months, key=MONTHS.index)), F.col(month)
        )
        ordered_df = valid_df.withColumn("month_order", position)
    else:
        positions_df = with_row_number(
            counts.select(month).distinct(), [], [month], "month_order"
        )
        ordered_df = counts.join(positions_df, month)
    return ordered_df.select(
        month, label, F.col("month_order").cast("int"), F.col("n").alias("bookings")
    )


def class_density(
    df: DataFrame, column: str, label: str = LABEL, num_points: int = 200
) -> DataFrame:
    """Estimate the density of ``column`` per class with a Gaussian kernel and Scott's bandwidth.

    The kernel is evaluated once per distinct value and grid point, not once per row.
    """
    value = F.col("value")
    bandwidth = F.col("bandwidth")
    observed = nan_to_null(
        df.select(label, F.col(column).cast("double").alias("value"))
    ).dropna()
    class_stats = (
        observed.groupBy(label)
        .agg(
            F.count("*").alias("class_rows"),
            (F.stddev_samp(value) * F.pow(F.count("*"), -0.2)).alias("bandwidth"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
        )
        .filter(F.col("lowest") < F.col("highest"))
    )
    start = F.col("lowest") - 3 * bandwidth
    end = F.col("highest") + 3 * bandwidth
    distance = (F.col("place") - value) / bandwidth
    kernel_sum = F.sum(F.col("n") * F.exp(-distance * distance / 2))
    return (
        join_lookup(
            observed.groupBy(label, "value").agg(F.count("*").alias("n")),
            class_stats,
            [label],
        )
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1))))
        .withColumn("place", start + F.col("point") * (end - start) / (num_points - 1))
        .groupBy(label, "point", "place", "bandwidth", "class_rows")
        .agg(
            (
                kernel_sum / (F.col("class_rows") * bandwidth * math.sqrt(2 * math.pi))
            ).alias("density")
        )
        .select(
            label,
            "point",
            F.col("place").alias(column),
            "density",
            bandwidth,
            "class_rows",
        )
    )


def box_stats_by_class(df: DataFrame, column: str, label: str = LABEL) -> DataFrame:
    """Compute box-plot statistics of ``column`` for each class."""
    return box_stats(
        Frequencies.of(df.select(label, column), by=[label]).numbers, [label]
    )


def top_rates(
    df: DataFrame, key: str, label: str = LABEL, count: int = 12
) -> DataFrame:
    """Return the top ``count`` values of ``key``, ranked by cancellation rate."""
    rates = _cancellation_rates(df.filter(F.isnotnull(key)), [key], label)
    return top_ranked(rates, [-F.col("rate"), key], count)


def category_rates(
    df: DataFrame, columns: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Compute booking volume, cancellation rate and rank by rate for each column's categories."""
    melted = df.unpivot([label], list(columns), "feature", "category").dropna(
        subset="category"
    )
    rates = materialize(_cancellation_rates(melted, ["feature", "category"], label))
    ranked = running_totals(
        rates.withColumns({"falling_rate": -F.col("rate"), "categories": F.lit(1)}),
        groups=["feature"],
        order=["falling_rate", "category"],
        amounts=["categories", "bookings"],
    )
    return ranked.select(
        *rates.columns,
        (F.col("bookings") / F.col("bookings_total")).alias("share"),
        F.col("categories_through").cast("int").alias("rank"),
    )


def _counts_by_label(df: DataFrame, key: str, label: str) -> DataFrame:
    return (
        df.dropna(subset=[key, label]).groupBy(key, label).agg(F.count("*").alias("n"))
    )


def _cancellation_rates(df: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    return (
        df.filter(F.isnotnull(label))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("bookings"),
            F.count_if(F.col(label) == 1).alias("canceled"),
        )
        .withColumn("rate", F.col("canceled") / F.col("bookings"))
    )
