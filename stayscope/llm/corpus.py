"""Shared helpers for corpus operators: row keys, skew handling and staging intermediate results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.operators.joins import join_lookup
from stayscope.operators.ordering import with_row_number
from stayscope.sources.scratch import materialize, new_scratch_path

DOC_ID = "doc_id"
TEXT = "text"
# Columns returned by :func:`to_keyed_rows`.
DOC_KEY = "doc"
ROW = "row"
# Column added by :func:`with_copy_index`.
COPY_INDEX = "copy"
# A key with more rows than this is considered skewed.
MAX_ROWS_PER_KEY = 1000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def to_keyed_rows(docs: DataFrame, *derived_columns: Column) -> DataFrame:
    """Add a key to each row and nest the original columns in a struct to avoid name collisions.

    The key combines the ID and a hash of the text, so IDs may be null or duplicated. Skewed keys
    are salted with the copy index, so shuffles on the key stay balanced for any input.

    Null struct fields compare equal, so a plain join on the key is null-safe. The key is cast to
    the type it has when read back from storage; otherwise a join would add a cast and a shuffle.
    """
    key_fields = {
        DOC_ID: F.col(DOC_ID).cast("long"),
        "text_hash": F.xxhash64(to_utf8_bytes(TEXT)),
    }
    key_columns = (column.alias(name) for name, column in key_fields.items())
    rows = docs.select(*key_columns, F.struct("*").alias(ROW), *derived_columns)
    salted_key = F.struct(DOC_ID, F.col("text_hash").bitwiseXOR(F.col(COPY_INDEX)))
    return with_copy_index(rows, list(key_fields), other_columns_hash()).select(
        salted_key.cast(f"struct<{DOC_ID}: bigint, text_hash: bigint>").alias(DOC_KEY),
        *rows.drop(*key_fields).columns,
    )


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return each row's text with a key built as in :func:`to_keyed_rows`."""
    return to_keyed_rows(docs.select(DOC_ID, TEXT)).select(DOC_KEY, f"{ROW}.{TEXT}")


def is_skewed(rows: DataFrame, key: str) -> bool:
    """Check whether any value of ``key``, including null, has over ``MAX_ROWS_PER_KEY`` rows."""
    return _find_skewed_keys(rows, [key]).count() > 0


def with_copy_index(
    rows: DataFrame, keys: Sequence[str], order: Column | None = None
) -> DataFrame:
    """Add a 0-based row index within each skewed key, sorted by ``order``; other rows get 0.

    The first key column should be cheap to read: checking it alone usually rules out skew, in
    which case the rows are neither staged nor shuffled. Indices do not depend on partitioning.
    """
    with_default_index = rows.withColumn(COPY_INDEX, F.lit(0).cast("long"))
    if not is_skewed(rows, keys[0]):
        return with_default_index
    skewed_keys = materialize(_find_skewed_keys(rows, keys))
    if skewed_keys.isEmpty():
        return with_default_index
    # Generated IDs can change when a task is retried, so stage them before use.
    with_ids = staged(rows.withColumn("serial", F.monotonically_increasing_id()))
    projected = with_ids.select(
        *keys, (F.lit(0) if order is None else order).alias("turn"), "serial"
    )
    ranked = with_row_number(
        join_lookup(projected, skewed_keys, keys), keys, ["turn", "serial"], "place"
    )
    joined = with_ids.join(ranked.select("serial", "place"), "serial", "left")
    copy_index = F.coalesce(F.col("place") - 1, F.lit(0)).alias(COPY_INDEX)
    return staged(joined.select(*rows.columns, copy_index))


def other_columns_hash() -> Column:
    """Hash the row struct's non-text fields as a deterministic tiebreaker for duplicate keys."""
    return F.xxhash64(F.to_json(F.col(ROW).dropFields(TEXT)))


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage, clean up its shuffle files, and read it back.

    The staged data survives executor loss. By default Spark keeps shuffle files until the next
    garbage collection, so files from every step of an operator would accumulate on disk.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def _find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts = rows.groupBy(*keys).agg(F.count("*").alias("rows"))
    return counts.filter(F.col("rows") > MAX_ROWS_PER_KEY).drop("rows")
