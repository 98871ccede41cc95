"""Single-pass approximate statistics for tables that are too expensive to profile exactly.

Each task keeps a fixed-size sketch per column, and only the sketches are shuffled. They are
merged in two stages, since a single reducer could not handle sketches from a million tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.functions.values import nan_to_null, quoted
from stayscope.operators.distributions import QUARTILES, iqr_bounds
from stayscope.operators.frequencies import COLUMN

# 2^15 HyperLogLog registers give a relative standard error of about 0.6%.
DISTINCT_SKETCH_BITS = 15
# A KLL sketch of this size has a rank error below 0.02% with 99% confidence.
QUANTILE_SKETCH_SIZE = 16_384
MERGE_GROUPS = 1024
WHOLE_ROW = "*"


def approx_column_profile(df: DataFrame) -> DataFrame:
    """Compute exact missing and approximate distinct counts, per column and for whole rows."""
    quoted_names = [quoted(name) for name in df.columns]
    hashed_df = nan_to_null(df).selectExpr(
        *(
            f"if({name} IS NULL, NULL, xxhash64({name})) AS {name}"
            for name in quoted_names
        )
    )
    # A multi-column hash skips nulls, so (1, null) and (null, 1) would collide without coalesce.
    row_hash = f"xxhash64({', '.join(f'coalesce({name}, 0)' for name in quoted_names)}) AS _row"
    null_counts = [f"count(*) - count({name})" for name in quoted_names]
    partial_aggs = [
        f"count(*) AS row_count, {null_count} AS missing_count, "
        f"hll_sketch_agg({hash_column}, {DISTINCT_SKETCH_BITS}) AS sketch"
        for hash_column, null_count in zip(
            [*quoted_names, "_row"], [*null_counts, " + ".join(null_counts)]
        )
    ]
    return _summarise_and_merge(
        hashed_df.selectExpr("*", row_hash),
        dict(zip([*df.columns, WHOLE_ROW], partial_aggs)),
        "coalesce(sum(row_count), 0) AS row_count",
        "coalesce(sum(missing_count), 0) AS missing_count",
        "hll_sketch_estimate(hll_union_agg(sketch)) AS approx_unique_count",
    )


def approx_quartile_fences(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's quartiles and IQR outlier bounds."""
    partial_aggs = {
        name: f"count({quoted(name)}) AS value_count, "
        f"kll_sketch_agg_double(double({quoted(name)}), {QUANTILE_SKETCH_SIZE}) AS sketch"
        for name in columns
    }
    merged_df = _summarise_and_merge(
        nan_to_null(df),
        partial_aggs,
        "coalesce(sum(value_count), 0) AS value_count",
        f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE}) AS sketch",
    )
    quartile_exprs = (
        f"if(value_count > 0, kll_sketch_get_quantile_double(sketch, {quantile}D), NULL) AS {name}"
        for name, quantile in QUARTILES.items()
    )
    return merged_df.selectExpr(COLUMN, "value_count", *quartile_exprs).withColumns(
        iqr_bounds()
    )


def _summarise_and_merge(
    df: DataFrame, partial_aggs: dict[str, str], *merge_aggs: str
) -> DataFrame:
    """Compute partial aggregates per partition group, then merge them into one row per key.

    An all-null placeholder ensures that each key of ``partial_aggs`` has a row for empty input.
    """
    structs_sql = ", ".join(f"struct({agg})" for agg in partial_aggs.values())
    partials_df = (
        df.groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(F.expr(f"array({structs_sql}) AS summaries"))
        .selectExpr("posexplode(summaries)")
    )
    placeholders_df = df.sparkSession.range(
        len(partial_aggs), numPartitions=1
    ).selectExpr("int(id)", "NULL")
    return (
        partials_df.union(placeholders_df)
        .select(F.get(F.lit(list(partial_aggs)), "pos").alias(COLUMN), "col.*")
        .groupBy(COLUMN)
        .agg(*map(F.expr, merge_aggs))
    )
