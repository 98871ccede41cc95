"""Parse the cancellation label from string, numeric or boolean columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from stayscope.functions.values import find_word_index
from stayscope.schema import LABEL, require_columns

# Accepted string values for each class.
NOT_CANCELED_VALUES = ("0", "no", "false", "not canceled", "not cancelled")
CANCELED_VALUES = ("1", "yes", "true", "canceled", "cancelled")


def parse_label(text: Column) -> Column:
    """Parse a label as 0 or 1, ignoring case and surrounding whitespace; null if unknown."""
    return (
        find_word_index(text, NOT_CANCELED_VALUES + CANCELED_VALUES)
        > len(NOT_CANCELED_VALUES)
    ).cast("bigint")


def binary_label(df: DataFrame, label_col: str = LABEL) -> Column:
    """Return the label column of ``df`` as 0 or 1, or null where it is missing or unknown."""
    require_columns(df, [label_col])
    raw_label = F.col(label_col)
    if isinstance(df.schema[label_col].dataType, NumericType):
        return F.when(raw_label.isin(0, 1), raw_label.cast("bigint"))
    return parse_label(raw_label.cast("string"))


def label_status(df: DataFrame, label_col: str = LABEL) -> Column:
    """Classify each row's label as 'ok', 'missing' or 'unknown'."""
    is_valid = binary_label(df, label_col).isNotNull()
    is_missing = F.isnull(label_col)
    if isinstance(df.schema[label_col].dataType, NumericType):
        is_missing = is_missing | F.isnan(label_col)
    return F.when(is_missing, "missing").when(is_valid, "ok").otherwise("unknown")


def with_binary_label(
    df: DataFrame, label_col: str = LABEL, strict: bool = False
) -> DataFrame:
    """Convert labels to 0 or 1. ``strict`` mode, for training, fails on missing or unknown ones."""
    parsed_label = binary_label(df, label_col)
    if strict:
        raw_text = F.coalesce(F.col(label_col).cast("string"), F.lit("null"))
        parsed_label = F.coalesce(
            parsed_label,
            F.raise_error(F.concat(F.lit(f"Unusable {label_col}: "), raw_text)),
        )
    return df.withColumn(label_col, parsed_label)
