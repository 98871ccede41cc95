"""Lookup joins that handle skewed join keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.functions.values import total
from stayscope.sources.scratch import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
SALT_BUCKETS = 1024

_SALT = "_salt"


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory broadcast size in bytes, assuming arrays are numeric."""
    string_sizes = [
        F.octet_length(name)
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    array_sizes = [
        8 * F.array_size(name) for name, dtype in df.dtypes if dtype.startswith("array")
    ]
    sizes = (
        F.coalesce(size, F.lit(0)).cast("bigint") for size in string_sizes + array_sizes
    )
    return total(sizes) + 16 * (len(df.columns) + 2)


def fits_broadcast(size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the broadcast threshold."""
    return size_bytes <= MAX_BROADCAST_BYTES


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join distinct ``rows`` to ``lookup_df`` (one row per key) using null-safe equality.

    The lookup table is broadcast if its estimated size allows. Otherwise ``rows`` is salted and
    each lookup row is replicated only to the salt buckets in which its key occurs. This spreads
    hot keys across many tasks while keeping replication minimal for rare keys.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(
        lookup_df.agg(F.sum(estimate_row_bytes(lookup_df))).first()[0] or 0
    ):
        return _null_safe_join(rows, F.broadcast(lookup_df), keys, how)
    salted = rows.withColumn(
        _SALT, F.pmod(F.xxhash64(*rows.columns), F.lit(SALT_BUCKETS))
    )
    replicated = _null_safe_join(
        salted.select(*keys, _SALT).distinct(), lookup_df.hint("merge"), keys, "inner"
    )
    return _null_safe_join(salted, replicated.hint("merge"), [*keys, _SALT], how).drop(
        _SALT
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
