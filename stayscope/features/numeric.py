"""Numeric preprocessing: median imputation, then clipping, then scaling.

Each stage depends on the previous stage's output, but all three are fitted from one frequency
table, so the training data is scanned once regardless of the number of features and folds.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stayscope.functions.values import quoted
from stayscope.operators.distributions import (
    QUARTILES,
    cumulative_frequencies,
    interpolate,
    quantile,
    value_at,
)
from stayscope.operators.frequencies import COLUMN
from stayscope.operators.joins import join_lookup

# greatest and least skip nulls, so a null bound leaves that side unclipped.
_IMPUTE_AND_CLIP_SQL = (
    "least(greatest(coalesce(value, {median}), {lower_bound}), {upper_bound})"
)


class NumericRule(NamedTuple):
    """Fitted imputation, clipping and scaling parameters for one feature."""

    median: float
    lower_bound: float | None
    upper_bound: float | None
    mean: float
    scale: float

    @classmethod
    def from_row(cls, row: Row) -> "NumericRule":
        """Build a rule from a row returned by :func:`fit_numeric_rules`."""
        return cls(*(row[field] for field in cls._fields))


ALL_ZERO_RULE = NumericRule(
    median=0.0, lower_bound=0.0, upper_bound=0.0, mean=0.0, scale=1.0
)


def transform_numeric_features(
    columns: Iterable[str], rule_arrays: Mapping[str, str], scale: bool
) -> Column:
    """Impute and clip ``columns`` into one array, standardizing the values if ``scale`` is set.

    ``rule_arrays`` maps each :class:`NumericRule` field to a SQL array with one entry per column.
    A single loop over the features keeps the generated code small enough for the JVM to compile.
    """
    template = (
        "(" + _IMPUTE_AND_CLIP_SQL + " - {mean}) / {scale}"
        if scale
        else _IMPUTE_AND_CLIP_SQL
    )
    body = template.format_map(
        {field: f"{array}[slot]" for field, array in rule_arrays.items()}
    )
    values = ", ".join(f"double({quoted(name)})" for name in columns)
    return F.expr(
        f"transform(CAST(array({values}) AS ARRAY<DOUBLE>), (value, slot) -> {body})"
    )


def rules_to_sql_arrays(rules: Collection[NumericRule]) -> dict[str, str]:
    """Convert rules to the SQL arrays expected by :func:`transform_numeric_features`."""

    def to_sql_literal(value: float | None) -> str:
        return "double(NULL)" if value is None else f"double('{value!r}')"

    return {
        field: f"array({', '.join(to_sql_literal(getattr(rule, field)) for rule in rules)})"
        for field in NumericRule._fields
    }


def array_to_columns(array: str, names: Iterable[str]) -> list[Column]:
    """Expand an array column into separate columns with the given names."""
    return [
        F.expr(f"get({array}, {slot}) AS {quoted(name)}")
        for slot, name in enumerate(names)
    ]


def fit_numeric_rules(
    counts_df: DataFrame, bounds: dict[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the :class:`NumericRule` fields and ``is_constant`` from numeric frequencies.

    ``bounds`` defines the lower and upper bounds in terms of ``column_name``, ``q1`` and ``q3``.
    An all-null feature is treated as all zeros.
    """
    group_keys = [*by, COLUMN]
    bounds_df = (
        _compute_imputed_quartiles(counts_df, group_keys)
        .withColumns(bounds)
        .drop("q1", "q3")
    )
    clipped_sql = _IMPUTE_AND_CLIP_SQL.format_map(
        {field: field for field in NumericRule._fields}
    )
    # Centre on the median for numerical stability: it is within one standard deviation of the mean.
    return (
        join_lookup(counts_df, bounds_df, group_keys)
        .selectExpr("*", f"{clipped_sql} - median AS gap")
        .groupBy(*bounds_df.columns)
        .agg(
            F.expr("try_divide(sum(n * gap), sum(n)) AS shift"),
            F.expr("try_divide(sum(n * gap * gap), sum(n)) AS mean_square"),
            F.expr("min(gap) = max(gap) AS is_constant"),
        )
        .selectExpr(
            *bounds_df.columns,
            "if(is_constant, median, median + shift) AS mean",
            "if(is_constant, 1, sqrt(mean_square - shift * shift)) AS scale",
            "is_constant",
        )
    )


def _compute_imputed_quartiles(
    counts_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compute the median, and the first and third quartiles after median imputation.

    Imputation inserts copies of the median in the middle of the sorted values. Positions before
    or after those copies hold observed values, and all other positions hold the median.
    """

    def observed_value_at(position: str) -> str:
        middle = "present_total DIV 2"
        shifted = f"{position} - missing_total"
        return value_at(
            f"CASE WHEN {position} < {middle} THEN {position} "
            f"WHEN {shifted} >= {middle} THEN {shifted} END"
        )

    interpolation_inputs, quartiles = [], []
    for name in ("q1", "q3"):
        position = f"{QUARTILES[name]}D * (present_total + missing_total - 1)"
        lower = observed_value_at(f"floor({position})")
        upper = observed_value_at(f"ceil({position})")
        interpolation_inputs.append(
            F.expr(f"array({lower}, {upper}, max({position} % 1)) AS {name}")
        )
        endpoints = [f"coalesce({name}[{index}], median)" for index in (0, 1)]
        quartiles.append(interpolate(*endpoints, fraction=f"{name}[2]").alias(name))
    return (
        cumulative_frequencies(counts_df, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.coalesce(quantile(0.5), F.lit(0.0)).alias("median"), *interpolation_inputs
        )
        .select(*group_keys, "median", *quartiles)
    )
