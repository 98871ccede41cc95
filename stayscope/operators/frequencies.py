"""Frequency tables: one row per column and distinct ``value``, with its row count ``n``.

Counts use map-side aggregation, so a hot value is shuffled only once per task. Profiles,
quantiles, histograms and vocabularies then work on distinct values only, and the number of scans
depends neither on the number of columns nor on the number of statistics.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.functions.values import nan_to_null, quoted
from stayscope.schema import get_numeric_columns
from stayscope.sources.scratch import materialize

COLUMN = "column_name"


@dataclass(frozen=True)
class Frequencies:
    """Materialized value counts with schema ``(*by, column_name, is_number, number, text, n)``.

    ``types`` maps the counted columns to their data types, in schema order. Missing values are
    counted under null.
    """

    table: DataFrame
    types: dict[str, str]

    @classmethod
    def of(cls, df: DataFrame, by: Sequence[str] = ()) -> "Frequencies":
        """Group on ``by`` and compute value counts for all other columns in one job.

        Values are compared in their original data type. Without ``by``, every column gets a row
        even if the input is empty.
        """
        types = {name: dtype for name, dtype in df.dtypes if name not in by}
        if not types:
            raise ValueError("The table has no column whose values could be counted")
        columns_by_type = defaultdict(list)
        for name, dtype in types.items():
            columns_by_type[dtype].append(name)
        clean_df = nan_to_null(df)
        count_dfs = [
            _count_same_type_values(clean_df, names, by)
            for names in columns_by_type.values()
        ]
        return cls(materialize(reduce(DataFrame.union, count_dfs)), types)

    @property
    def numbers(self) -> DataFrame:
        """Return ``(*by, column_name, value, n)`` for numeric columns, with double values."""
        numeric_df = self.table.filter("is_number").drop("is_number", "text")
        return numeric_df.withColumnRenamed("number", "value")

    @property
    def texts(self) -> DataFrame:
        """Return ``(*by, column_name, value, n)`` for categorical columns, with string values."""
        categorical_df = self.table.filter("NOT is_number").drop("is_number", "number")
        return categorical_df.withColumnRenamed("text", "value")


def aggregate_columns(
    df: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Apply ``aggregates`` over ``value`` to each numeric column that has non-null values.

    Unpivoting and grouping by column keeps the generated code small, even for wide tables.
    """
    melted = _unpivot(nan_to_null(df), [f"double({quoted(name)})" for name in columns])
    stats = melted.filter("value IS NOT NULL").groupBy("_place").agg(*aggregates)
    return stats.select(_column_name(columns), *stats.columns[1:])


def count_rows_where(condition: Column) -> Column:
    """Sum the row counts of the frequency table entries that match ``condition``."""
    return F.sum(F.when(condition, F.col("n")).otherwise(0))


def most_frequent(column: str = "value") -> Column:
    """Compute the non-null mode from a frequency table, breaking ties by the smallest value."""
    return F.expr(f"min(if({column} IS NULL, NULL, struct(-n, {column}))).{column}")


def _unpivot(
    df: DataFrame, value_exprs: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    explode_expr = f"posexplode(array({', '.join(value_exprs)})) AS (_place, value)"
    return df.selectExpr(*map(quoted, by), explode_expr)


def _column_name(columns: Sequence[str]) -> Column:
    return F.get(F.lit(list(columns)), "_place").alias(COLUMN)


def _count_same_type_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute value counts for columns of the same data type."""
    counts = _unpivot(df, [quoted(name) for name in columns], by).groupBy(
        *by, "_place", "value"
    )
    counts = counts.agg(F.count("*").alias("n"))
    if not by:
        positions_df = df.sparkSession.range(len(columns), numPartitions=1)
        counts = counts.union(positions_df.selectExpr("int(id)", "NULL", "0"))
    is_numeric = columns[0] in get_numeric_columns(df)
    number_expr, text_expr = ("value", "NULL") if is_numeric else ("NULL", "value")
    return counts.select(
        *by,
        _column_name(columns),
        F.lit(is_numeric).alias("is_number"),
        F.expr(f"double({number_expr}) AS number"),
        F.expr(f"string({text_expr}) AS text"),
        "n",
    )
