"""Standalone preprocessing steps that are fitted on one DataFrame and applied to any other.

A numeric column that is all null in the training data cannot be fitted, so its output is all null.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stayscope.functions.values import clip, nan_to_null, total
from stayscope.operators.distributions import (
    IQR_MULTIPLIER,
    iqr_bounds,
    compute_quartiles,
)
from stayscope.operators.frequencies import (
    COLUMN,
    Frequencies,
    aggregate_columns,
    most_frequent,
)
from stayscope.sources.tables import collect_bounded


@dataclass(frozen=True)
class FittedStep:
    """One expression per column, with the fitted parameters embedded as literals."""

    replacements: dict[str, Column]

    def apply(self, df: DataFrame) -> DataFrame:
        """Transform the step's columns. Each row is processed independently."""
        return nan_to_null(df).withColumns(self.replacements)

    def changed_values(self) -> Column:
        """Count the values in each row that the step would change."""
        unchanged_flags = (
            expr.eqNullSafe(F.col(name)) for name, expr in self.replacements.items()
        )
        return total((~unchanged).cast("int") for unchanged in unchanged_flags)


def fit_median_imputer(history: DataFrame, columns: Sequence[str]) -> FittedStep:
    """Fit a step that imputes missing numeric values with the exact training median."""
    impute_exprs = {
        row[COLUMN]: F.coalesce(row[COLUMN], F.lit(row.median))
        for row in _fit_quartiles(history, columns)
    }
    return _build_numeric_step(columns, impute_exprs)


def fit_iqr_clipper(
    history: DataFrame, columns: Sequence[str], factor: float = IQR_MULTIPLIER
) -> FittedStep:
    """Fit a step that clips values to ``factor`` IQRs beyond the training quartiles."""
    clip_exprs = {
        row[COLUMN]: clip(F.col(row[COLUMN]), row.lower_bound, row.upper_bound)
        for row in _fit_quartiles(history, columns, factor)
    }
    return _build_numeric_step(columns, clip_exprs)


def fit_standard_scaler(history: DataFrame, columns: Sequence[str]) -> FittedStep:
    """Fit a step that centres values and divides by the population stddev, or by 1 if it is 0."""
    moments_df = aggregate_columns(
        history,
        columns,
        F.expr("if(min(value) = max(value), min(value), avg(value)) AS mean"),
        F.expr("if(min(value) = max(value), 1, stddev_pop(value)) AS scale"),
    )
    moments = collect_bounded(moments_df, "columns", len(columns))
    scale_exprs = {name: (F.col(name) - mean) / scale for name, mean, scale in moments}
    return _build_numeric_step(columns, scale_exprs)


def fit_mode_imputer(history: DataFrame, columns: Sequence[str]) -> FittedStep:
    """Fit a step that imputes missing strings with the training mode (the first value on ties)."""
    modes_df = (
        Frequencies.of(history.select(*columns))
        .texts.groupBy(COLUMN)
        .agg(most_frequent())
    )
    modes = collect_bounded(modes_df, "columns", len(columns))
    return FittedStep({name: F.coalesce(name, F.lit(mode)) for name, mode in modes})


def _fit_quartiles(
    history: DataFrame, columns: Sequence[str], factor: float = IQR_MULTIPLIER
) -> list[Row]:
    quartiles_df = compute_quartiles(
        Frequencies.of(history.select(*columns)).numbers, [COLUMN]
    )
    return collect_bounded(
        quartiles_df.withColumns(iqr_bounds(factor)), "columns", len(columns)
    )


def _build_numeric_step(columns: Sequence[str], exprs: dict[str, Column]) -> FittedStep:
    return FittedStep(
        {name: exprs.get(name, F.lit(None)).cast("double") for name in columns}
    )
