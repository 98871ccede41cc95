"""Running totals and ranks that avoid processing a large group in a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stayscope.operators.ranges import RANGE, Ranges
from stayscope.sources.scratch import materialize

# A group up to this size is sorted by one task, which takes well under a second.
ONE_TASK_ROWS = 100_000
SMALL_RANGE_ROWS = 10_000
LARGE_RANGE_ROWS = 2_000_000
MAX_RANGES = 16_384

_IS_CARRY = "_is_carry"


def running_totals(
    df: DataFrame, groups: Sequence[str], order: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """Add each group's cumulative sum ``<amount>_through`` and total ``<amount>_total``.

    A plain window sorts each group in a single task, so the data is range-partitioned if any
    group is large. ``order`` is ascending and should be unique within a group, which
    pre-aggregation ensures. ``df`` is read several times, so pass a materialized table.
    """
    row_count = df.count()
    if row_count > ONE_TASK_ROWS and _max_group_size(df, groups) > ONE_TASK_ROWS:
        num_ranges = _range_count(
            row_count, df.sparkSession.sparkContext.defaultParallelism
        )
        ranged_df = Ranges.sampled(df, [*groups, *order], num_ranges, row_count).assign(
            df
        )
        return running_totals_by_range(ranged_df, groups, order, amounts)
    window = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumns(
        {
            f"{name}_through": F.sum(name).over(_cumulative_frame(window, 0))
            for name in amounts
        }
        | {
            f"{name}_total": F.sum(name).over(_unbounded_frame(window))
            for name in amounts
        }
    )


def with_row_number(
    df: DataFrame, groups: Sequence[str], order: Sequence[str], output_column: str
) -> DataFrame:
    """Add a 1-based row number per group by ascending ``order``, for groups of any size."""
    ones_df = materialize(df).withColumn(output_column, F.lit(1))
    numbered_df = running_totals(ones_df, groups, order, [output_column])
    return numbered_df.select(
        *df.columns, F.col(f"{output_column}_through").alias(output_column)
    )


def top_ranked(df: DataFrame, order: Sequence[Column | str], count: int) -> DataFrame:
    """Return the first ``count`` rows by ascending ``order``, with a 1-based ``rank``."""
    keyed_df = df.select(F.struct(*order).alias("key"), F.expr("struct(*) AS row"))
    return (
        keyed_df.orderBy("key")
        .limit(count)
        .selectExpr("sort_array(collect_list(struct(key, row))) AS leaders")
        .selectExpr("posexplode(leaders.row)")
        .selectExpr("col.*", "pos + 1 AS rank")
    )


def running_totals_by_range(
    ranged_df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    amounts: Sequence[str],
) -> DataFrame:
    """Compute :func:`running_totals` for rows whose range IDs are non-decreasing in sort order.

    Each range is summed independently, with a prepended carry row holding the sum of all
    preceding ranges.
    """
    subtotals = ranged_df.groupBy(*groups, RANGE).agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    group_window = Window.partitionBy(*groups).orderBy(RANGE)
    carry_df = subtotals.select(
        *groups,
        RANGE,
        F.lit(True).alias(_IS_CARRY),
        *(
            F.sum(name).over(_unbounded_frame(group_window)).alias(f"{name}_total")
            for name in amounts
        ),
        *(
            F.sum(name).over(_cumulative_frame(group_window, -1)).alias(name)
            for name in amounts
        ),
    )
    range_window = _cumulative_frame(
        Window.partitionBy(*groups, RANGE).orderBy(F.asc_nulls_last(_IS_CARRY), *order),
        0,
    )
    sums = {f"{name}_through": F.sum(name).over(range_window) for name in amounts}
    sums |= {
        f"{name}_total": F.first(f"{name}_total").over(range_window) for name in amounts
    }
    return (
        ranged_df.unionByName(carry_df, allowMissingColumns=True)
        .withColumns(sums)
        .filter(F.isnull(_IS_CARRY))
        .select(*ranged_df.drop(RANGE).columns, *sums)
    )


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _max_group_size(df: DataFrame, groups: Sequence[str]) -> int:
    return (
        df.groupBy(*groups)
        .agg(F.count("*").alias("_rows"))
        .agg(F.max("_rows"))
        .first()[0]
    )


def _range_count(rows: int, cores: int) -> int:
    """Choose enough ranges to use the available cores and limit the size of each sort."""
    parallelism = min(math.ceil(rows / SMALL_RANGE_ROWS), 4 * cores)
    return min(max(parallelism, math.ceil(rows / LARGE_RANGE_ROWS)), MAX_RANGES)
