"""Exact quantiles, box plot statistics and histograms from numeric frequency tables.

Spark's exact ``percentile`` collects all distinct values of a column in one task's memory.
Here the values stay distributed, and quantiles are looked up by cumulative count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.functions.values import is_finite
from stayscope.operators.frequencies import count_rows_where
from stayscope.operators.joins import join_lookup
from stayscope.operators.ordering import running_totals

IQR_MULTIPLIER = 1.5
HISTOGRAM_BINS = 30
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def cumulative_frequencies(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Sort numeric frequencies and add running totals of ``present``, ``missing`` and ``mass``."""
    measures_df = counts.selectExpr(
        "*",
        "if(value IS NULL, 0, n) AS present",
        "if(value IS NULL, n, 0) AS missing",
        "value * n AS mass",
    )
    return running_totals(
        measures_df, groups, ["value"], ["present", "missing", "mass"]
    )


def value_at(position: str) -> str:
    """Build a SQL aggregate over cumulative frequencies for the value at 0-based ``position``."""
    return f"min(if(present_through > {position}, value, NULL))"


def interpolate(lower: str, upper: str, fraction: str) -> Column:
    """Interpolate linearly between two values by ``fraction``, preserving equal infinities."""
    return F.expr(
        f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * {fraction})"
    )


def quantile(probability: float) -> Column:
    """Aggregate cumulative frequencies to the value at position ``probability * (n - 1)``."""
    position = f"{probability}D * (present_total - 1)"
    lower = value_at(f"floor({position})")
    upper = value_at(f"ceil({position})")
    return interpolate(lower, upper, f"max({position} % 1)")


def quartile_columns() -> list[Column]:
    """Return the ``q1``, ``median`` and ``q3`` aggregates over cumulative frequencies."""
    return [
        quantile(probability).alias(name) for name, probability in QUARTILES.items()
    ]


def iqr_bounds(multiplier: float = IQR_MULTIPLIER) -> dict[str, Column]:
    """Return outlier bounds ``multiplier`` interquartile ranges below q1 and above q3."""
    margin = f"{multiplier}D * (q3 - q1)"
    return {
        "lower_bound": F.expr(f"q1 - {margin}"),
        "upper_bound": F.expr(f"q3 + {margin}"),
    }


def compute_quartiles(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return ``value_count`` and exact quartiles for each group with non-null values."""
    return (
        cumulative_frequencies(counts.filter("value IS NOT NULL"), groups)
        .groupBy(*groups)
        .agg(F.sum("n").alias("value_count"), *quartile_columns())
    )


def box_stats(
    counts: DataFrame,
    groups: Sequence[str],
    precomputed_quartiles: DataFrame | None = None,
) -> DataFrame:
    """Return quartiles, whiskers and outlier counts for each group with non-null values.

    Whiskers are the most extreme observed values within the outlier bounds, inclusive.
    """
    quartiles = (
        compute_quartiles(counts, groups)
        if precomputed_quartiles is None
        else precomputed_quartiles
    )
    quartiles = quartiles.select(*groups, "value_count", *QUARTILES)
    value = F.col("value")
    lower = F.col("lower_bound")
    upper = F.col("upper_bound")
    inlier = F.when(value.between(lower, upper), value)
    return (
        join_lookup(
            counts.filter(value.isNotNull()),
            quartiles.withColumns(iqr_bounds()),
            groups,
        )
        .groupBy(*quartiles.columns)
        .agg(
            F.min(inlier).alias("lower_whisker"),
            F.max(inlier).alias("upper_whisker"),
            count_rows_where(value < lower).alias("low_outliers"),
            count_rows_where(value > upper).alias("high_outliers"),
        )
    )


def histograms(
    counts: DataFrame,
    groups: Sequence[str],
    series: Sequence[str] = (),
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Count each group's finite values in equal-width bins from its minimum to its maximum.

    All ``series`` in a group share the same bins. Empty bins are kept, and the last bin includes
    its upper edge. A group with one distinct value uses a range of width 1 centred on that value.
    """
    finite_df = counts.filter(is_finite(F.col("value")))
    padding = "if(min(value) = max(value), 0.5D, 0D)"
    ranges_df = finite_df.groupBy(*groups).agg(
        F.expr(f"min(value) - {padding} AS low"),
        F.expr(f"max(value) + {padding} AS high"),
    )
    bin_expr = (
        f"least(floor(try_divide({bins} * (value - low), high - low)), {bins - 1})"
    )
    count_exprs = ", ".join(
        f"sum(if(bin = {bin_idx}, n, 0))" for bin_idx in range(bins)
    )
    return (
        join_lookup(finite_df, ranges_df, groups)
        .withColumn("bin", F.expr(bin_expr))
        .groupBy(*groups, *series, "low", "high")
        .agg(
            F.expr(f"array({count_exprs}) AS per_bin"), F.sum("n").alias("value_count")
        )
        .selectExpr("*", "posexplode(per_bin) AS (bin, bin_count)")
        .selectExpr(
            *groups,
            *series,
            "bin",
            f"low + bin * (high - low) / {bins} AS lower_edge",
            f"low + (bin + 1) * (high - low) / {bins} AS upper_edge",
            f"(high - low) / {bins} AS bin_width",
            "bin_count",
            "value_count",
        )
    )
