"""Column profiles and data-quality reports for a table of any width.

The table is aggregated once into :class:`Frequencies`, which :func:`compute_column_stats`
reduces to one row per column. Reports use these aggregates without rescanning the source.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.functions.booking import guest_total
from stayscope.functions.labels import binary_label
from stayscope.functions.values import (
    count_row_nulls,
    nan_to_null,
    quoted,
    rounded_percent,
)
from stayscope.operators.distributions import (
    QUARTILES,
    cumulative_frequencies,
    quantile,
    quartile_columns,
)
from stayscope.operators.frequencies import (
    COLUMN,
    Frequencies,
    most_frequent,
    count_rows_where,
)
from stayscope.operators.ordering import top_ranked
from stayscope.schema import GUEST_COLUMNS, LABEL, get_numeric_columns

HIGH_MISSING_PERCENT = 20
HIGH_CARDINALITY = 15

_IS_HIGH_MISSING = f"missing_count * 100 > row_count * {HIGH_MISSING_PERCENT}"
_IS_HIGH_CARDINALITY = f"NOT is_number AND unique_count > {HIGH_CARDINALITY}"


def compute_overview(
    df: DataFrame, label: str = LABEL, duplicates: int | None = None
) -> DataFrame:
    """Compute one row of table-level metrics. A metric is null if its input columns are absent.

    Counting duplicates shuffles entire rows; pass a known count as ``duplicates`` to avoid this.
    """
    numeric_columns = get_numeric_columns(df)
    occurrences = F.col("_copies")

    def sum_or_zero(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    checks = dict.fromkeys(
        ("zero_total_guests", "negative_adr", "canceled_rows"), F.lit(None)
    )
    if any(name in numeric_columns for name in GUEST_COLUMNS):
        checks["zero_total_guests"] = sum_or_zero(
            F.when(guest_total(numeric_columns) == 0, occurrences)
        )
    if "adr" in numeric_columns:
        checks["negative_adr"] = sum_or_zero(F.when(F.col("adr") < 0, occurrences))
    if label in df.columns:
        checks["canceled_rows"] = sum_or_zero(
            F.when(binary_label(df, label) == 1, occurrences)
        )
    metrics = {
        "row_count": sum_or_zero(occurrences),
        "column_count": F.lit(len(df.columns)),
        "duplicate_rows": (
            sum_or_zero(occurrences - 1) if duplicates is None else F.lit(duplicates)
        ),
        "total_missing_cells": sum_or_zero(occurrences * count_row_nulls(df.columns)),
        "numeric_columns": F.lit(len(numeric_columns)),
        "categorical_columns": F.lit(len(df.columns) - len(numeric_columns)),
        **checks,
    }
    if duplicates is None:
        counts = nan_to_null(df).groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    else:
        counts = nan_to_null(df).withColumn("_copies", F.lit(1))
    return counts.agg(
        *(value.cast("bigint").alias(name) for name, value in metrics.items())
    )


def compute_column_stats(frequencies: Frequencies) -> DataFrame:
    """Return each column's data type, mode, and missing, distinct and negative value counts."""
    missing_count = count_rows_where(F.expr("number IS NULL AND text IS NULL"))
    row_count = F.sum("n")
    position = _column_position(list(frequencies.types)).cast("int")
    has_boolean_mode = "data_type = 'boolean' AND top_frequency > 0"
    return (
        frequencies.table.groupBy(COLUMN, "is_number")
        .agg(
            row_count.alias("row_count"),
            missing_count.alias("missing_count"),
            rounded_percent(missing_count, row_count).alias("missing_percent"),
            F.expr("count(number) + count(text) AS unique_count"),
            count_rows_where(F.col("number") < 0).alias("negative_count"),
            F.coalesce(most_frequent("text"), F.lit("nan")).alias("top_value"),
            F.expr("max(if(text IS NULL, 0, n)) AS top_frequency"),
        )
        .withColumn(
            "data_type", F.element_at(F.lit(list(frequencies.types.values())), position)
        )
        .withColumn(
            "top_value",
            F.expr(f"if({has_boolean_mode}, initcap(top_value), top_value)"),
        )
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Count missing values per column in a single scan, without shuffling the input rows."""
    count_exprs = ", ".join(f"count({quoted(name)})" for name in df.columns)
    return (
        nan_to_null(df)
        .selectExpr("count(*) AS row_count", f"array({count_exprs}) AS present")
        .selectExpr("row_count", "posexplode(present)")
        .withColumn(COLUMN, F.get(F.lit(df.columns), "pos"))
        .selectExpr(COLUMN, "row_count", "row_count - col AS missing_count")
    )


def column_profile(column_stats: DataFrame, column_order: Sequence[str]) -> DataFrame:
    """Report each column's type, missing values and cardinality, ranked by missing percentage."""
    profile = column_stats.select(
        COLUMN, "data_type", "missing_count", "missing_percent", "unique_count"
    )
    return _rank_by_missing(profile, column_order)


def categorical_summary(
    column_stats: DataFrame, column_order: Sequence[str]
) -> DataFrame:
    """Report each categorical column's missing values, cardinality and mode."""
    summary = column_stats.filter("NOT is_number").select(
        COLUMN,
        "missing_count",
        "missing_percent",
        "unique_count",
        "top_value",
        "top_frequency",
    )
    return _rank_by_missing(summary, column_order)


def missing_ranking(column_stats: DataFrame, column_order: Sequence[str]) -> DataFrame:
    """Rank the columns that have missing values by their unrounded missing percentage."""
    missing_df = column_stats.filter("missing_count > 0").selectExpr(
        COLUMN,
        "missing_count",
        "missing_count * 100 / row_count AS missing_percent",
        f"{_IS_HIGH_MISSING} AS is_high",
    )
    return top_ranked(
        missing_df,
        [-F.col("missing_count"), _column_position(column_order)],
        len(column_order),
    )


def top_cardinality(column_stats: DataFrame, count: int = 15) -> DataFrame:
    """Return the top ``count`` categorical columns, ranked by cardinality."""
    cardinality_df = column_stats.filter("NOT is_number").selectExpr(
        COLUMN, "unique_count", f"{_IS_HIGH_CARDINALITY} AS is_high"
    )
    return top_ranked(cardinality_df, [-F.col("unique_count"), COLUMN], count)


def type_distribution(
    column_stats: DataFrame, column_order: Sequence[str]
) -> DataFrame:
    """Count the table's columns per data type."""
    counts = column_stats.groupBy("data_type").agg(F.count("*").alias("column_count"))
    return counts.withColumn("share", F.col("column_count") / len(column_order))


def label_distribution(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Count rows per label value, treating missing labels as a separate group."""
    return (
        nan_to_null(df.select(label)).groupBy(label).agg(F.count("*").alias("bookings"))
    )


def numeric_summary(value_counts: DataFrame) -> DataFrame:
    """Compute moments, exact quartiles, missing rate and sample skewness per numeric column."""
    stats = (
        cumulative_frequencies(value_counts, [COLUMN])
        .selectExpr("*", "value - try_divide(mass_total, present_total) AS deviation")
        .groupBy(COLUMN)
        .agg(
            F.expr("sum(present) AS value_count"),
            F.expr("sum(missing) AS missing_count"),
            F.expr("try_divide(sum(mass), sum(present)) AS mean"),
            F.expr("sum(n * deviation * deviation) AS squares"),
            F.expr("sum(n * deviation * deviation * deviation) AS cubes"),
            F.expr("min(value) AS min"),
            F.expr("max(value) AS max"),
            *quartile_columns(),
        )
    )
    std = "sqrt(squares / (value_count - 1))"
    skew = (
        "try_divide(value_count * sqrt(value_count - 1) * cubes, "
        "(value_count - 2) * pow(squares, 1.5))"
    )
    missing_count = F.col("missing_count")
    return stats.select(
        COLUMN,
        "value_count",
        "mean",
        F.expr(
            f"CASE WHEN value_count < 2 THEN NULL WHEN min = max THEN 0 ELSE {std} END AS std"
        ),
        "min",
        *QUARTILES,
        "max",
        missing_count,
        rounded_percent(missing_count, missing_count + F.col("value_count")).alias(
            "missing_percent"
        ),
        F.expr(
            f"CASE WHEN value_count < 3 THEN NULL WHEN min = max THEN 0 ELSE {skew} END skew"
        ),
    )


def anomaly_report(
    overview_df: DataFrame,
    column_stats: DataFrame,
    frequencies: Frequencies,
    label: str = LABEL,
) -> DataFrame:
    """Return data-quality findings as ``(issue, name, value)`` rows.

    ``overview_df`` is the output of :func:`compute_overview`.
    """
    table_findings = _evaluate_findings(
        overview_df,
        ("row_count", "'all'", "row_count"),
        ("column_count", "'all'", "column_count"),
        ("duplicate_rows", "'all'", "duplicate_rows"),
        ("missing_values_total", "'all'", "total_missing_cells"),
        ("potential_impossible_rows", "'zero_total_guests'", "zero_total_guests"),
        ("potential_impossible_rows", "'negative_adr'", "negative_adr"),
    )
    column_findings = _evaluate_findings(
        column_stats,
        (
            "high_missing_columns",
            COLUMN,
            f"if({_IS_HIGH_MISSING}, missing_percent, NULL)",
        ),
        ("negative_numeric_counts", COLUMN, "if(is_number, negative_count, NULL)"),
        (
            "high_cardinality_columns",
            COLUMN,
            f"if({_IS_HIGH_CARDINALITY}, unique_count, NULL)",
        ),
    )
    integer_text = "if(number % 1 = 0, string(try_cast(number AS BIGINT)), NULL)"
    label_text = f"coalesce(text, {integer_text}, string(number), 'nan')"
    label_counts = frequencies.table.filter((F.col(COLUMN) == label) & (F.col("n") > 0))
    label_findings = _evaluate_findings(
        label_counts, ("target_distribution", label_text, "n")
    )
    return table_findings.union(column_findings).union(label_findings)


def compare_stages(
    stages: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Compute each column's count, negative count, mean and median, pivoted by stage."""
    stage_dfs = (
        df.select(F.lit(stage).alias("stage"), *columns) for stage, df in stages.items()
    )
    counts = Frequencies.of(reduce(DataFrame.union, stage_dfs), by=["stage"]).numbers
    metrics = {
        "count": F.sum("present"),
        "negatives": count_rows_where(F.col("value") < 0),
        "mean": F.try_divide(F.sum("mass"), F.sum("present")),
        "median": quantile(0.5),
    }
    stage_stats = (
        cumulative_frequencies(counts, ["stage", COLUMN])
        .groupBy("stage", COLUMN)
        .agg(*(value.alias(name) for name, value in metrics.items()))
    )
    pivoted = stage_stats.groupBy(COLUMN).pivot("stage", list(stages))
    count_columns = [
        f"{stage}_{name}" for stage in stages for name in ("count", "negatives")
    ]
    return pivoted.agg(*(F.max(name).alias(name) for name in metrics)).fillna(
        0, count_columns
    )


def _column_position(column_order: Sequence[str]) -> Column:
    return F.array_position(F.lit(list(column_order)), F.col(COLUMN))


def _rank_by_missing(column_stats: DataFrame, column_order: Sequence[str]) -> DataFrame:
    sort_keys = [
        -F.col("missing_percent"),
        -F.col("unique_count"),
        _column_position(column_order),
    ]
    return top_ranked(column_stats, sort_keys, len(column_order))


def _evaluate_findings(df: DataFrame, *checks: tuple[str, str, str]) -> DataFrame:
    """Evaluate each check's name and value SQL expressions per row, dropping null values."""
    struct_exprs = ", ".join(
        f"struct('{issue}' AS issue, {name_expr} AS name, double({value_expr}) AS value)"
        for issue, name_expr, value_expr in checks
    )
    return df.selectExpr(f"inline(array({struct_exprs}))").filter("value IS NOT NULL")
