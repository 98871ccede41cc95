"""Cleaning rules that prepare raw bookings for modelling. Rules for absent columns are skipped.

Only deduplication requires a shuffle. All other rules are row-wise, so historical data, batches
of new bookings and streams share the same code.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.functions.booking import derived_features
from stayscope.functions.labels import with_binary_label
from stayscope.functions.values import code_to_string, hash_row, nan_to_null, quoted
from stayscope.schema import (
    CODE_COLUMNS,
    DATA_COLUMNS,
    DELIVERY_COLUMNS,
    ID,
    LABEL,
    LEAKAGE_COLUMNS,
    NON_NEGATIVE_COLUMNS,
    SPARSE_CANDIDATE_COLUMNS,
    get_numeric_columns,
    get_existing_columns,
    require_columns,
)

COPY_COUNT = "copies"
FINGERPRINT = "fingerprint"

# Business defaults for missing values, by column.
DOMAIN_DEFAULTS = {
    "children": 0,
    "country": "Unknown",
    "agent": "No_Agent",
    "company": "No_Company",
}


def drop_exact_duplicates(df: DataFrame, id_column: str = ID) -> DataFrame:
    """Deduplicate on all non-id columns, keeping the lowest id and adding a ``copies`` count.

    Null and NaN are treated as equal. Partial aggregation collapses duplicates before the
    shuffle, regardless of how many there are.
    """
    require_columns(df, [id_column])
    value_columns = [name for name in df.columns if name != id_column]
    return (
        nan_to_null(df)
        .groupBy(*value_columns)
        .agg(F.min(id_column).alias(id_column), F.count("*").alias(COPY_COUNT))
        .selectExpr(*map(quoted, [id_column, *value_columns, COPY_COUNT]))
    )


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a ``booking_id`` hashed from each row's values if the column is absent.

    Duplicate rows get the same id, and deduplication later keeps one of them.
    """
    if ID in df.columns:
        return df
    normalized_df = nan_to_null(df)
    return normalized_df.select(
        F.xxhash64(hash_row(normalized_df, normalized_df.columns)).alias(ID), "*"
    )


def clean_rows(bookings: DataFrame) -> DataFrame:
    """Drop leakage columns, derive features, remove zero-guest bookings and null invalid values.

    Features are derived before negatives are nulled, so derived totals include negative counts.
    The agent code is cast to a string so that it is treated as categorical.
    """
    df = nan_to_null(bookings).drop(*LEAKAGE_COLUMNS)
    df = df.withColumns(derived_features(df.columns))
    if "total_guests" in df.columns:
        df = df.filter(F.col("total_guests") > 0)
    numeric_columns = get_numeric_columns(df)
    replacements = {
        name: F.expr(f"if({name} < 0, null, {name})")
        for name in NON_NEGATIVE_COLUMNS
        if name in numeric_columns
    }
    if "agent" in numeric_columns:
        replacements["agent"] = code_to_string("agent")
    return df.withColumns(replacements)


def clean_with_fingerprint(raw_df: DataFrame) -> DataFrame:
    """Add a fingerprint of the raw values, then clean the bookings into the standard columns."""
    fingerprint = hash_row(raw_df, DATA_COLUMNS).alias(FINGERPRINT)
    return clean_rows(
        raw_df.select(fingerprint, ID, *DATA_COLUMNS).drop(*SPARSE_CANDIDATE_COLUMNS)
    )


def lowest_id_per_fingerprint(rows: DataFrame) -> DataFrame:
    """Keep the lowest id per fingerprint. Rows with the same fingerprint differ only by id."""
    deduplicated_df = rows.groupBy(*rows.drop(ID).columns).agg(F.min(ID).alias(ID))
    return deduplicated_df.select(*rows.columns)


def deduplicate_history(raw_df: DataFrame) -> DataFrame:
    """Deduplicate historical bookings, all of which must have a valid label."""
    return with_binary_label(drop_exact_duplicates(raw_df), strict=True)


def clean_history(raw_df: DataFrame) -> DataFrame:
    """Deduplicate and clean historical bookings for training."""
    return clean_rows(deduplicate_history(raw_df).drop(COPY_COUNT))


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Drop delivery metadata columns and deduplicate redelivered bookings."""
    return nan_to_null(feed.drop(*DELIVERY_COLUMNS)).distinct()


def clean_new_bookings(bookings: DataFrame) -> DataFrame:
    """Clean bookings for scoring. An absent, missing or unknown label becomes null."""
    if LABEL not in bookings.columns:
        bookings = bookings.withColumn(LABEL, F.lit(None).cast("bigint"))
    return clean_rows(with_binary_label(bookings))


def select_labelled_bookings(feed: DataFrame) -> DataFrame:
    """Return the feed's labelled rows in the schema of the historical bookings."""
    df = nan_to_null(with_binary_label(feed.selectExpr(ID, *DATA_COLUMNS)))
    return df.filter(F.isnotnull(LABEL))


def fill_domain_defaults(bookings: DataFrame) -> DataFrame:
    """Fill missing values with business defaults and add agent and company presence flags."""
    df = nan_to_null(bookings)
    code_columns = get_existing_columns(df, CODE_COLUMNS)
    flags = {f"has_{name}": F.isnotnull(name).cast("bigint") for name in code_columns}
    codes = {
        name: code_to_string(name)
        for name in get_numeric_columns(df)
        if name in code_columns
    }
    fill_exprs = {
        name: F.coalesce(name, F.lit(DOMAIN_DEFAULTS[name]))
        for name in get_existing_columns(df, DOMAIN_DEFAULTS)
    }
    return df.withColumns(flags | codes).withColumns(fill_exprs)
