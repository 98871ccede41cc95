"""General-purpose column expressions for missing values, text, codes and dates."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The code points that have the Unicode White_Space property.
WHITE_SPACE_CODES = (
    *(0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, WHITE_SPACE_CODES))
FLOATING_TYPES = ("float", "double")


def quoted(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`{}`".format(name.replace("`", "``"))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns; Spark treats NaN as the largest number."""
    replacements = {
        name: F.expr(f"nanvl({quoted(name)}, CAST(NULL AS {dtype}))")
        for name, dtype in df.dtypes
        if dtype in FLOATING_TYPES
    }
    return df.withColumns(replacements) if replacements else df


def is_finite(number: Column) -> Column:
    """Check whether a number is neither NaN nor infinite."""
    return F.abs(number) < float("inf")


def total(terms: Iterable[Column]) -> Column:
    """Sum expressions from left to right, returning 0 if there are none."""
    return reduce(add, terms, F.lit(0))


def count_row_nulls(columns: Iterable[str]) -> Column:
    """Count the nulls across ``columns`` in each row."""
    return F.expr(" + ".join(f"int({quoted(name)} IS NULL)" for name in columns) or "0")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return a ratio as a percentage, rounded half to even to two decimal places."""
    return F.bround(F.try_divide(numerator * 100, denominator), 2)


def clip(number: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clip a number to the given bounds, preserving nulls (``greatest`` alone skips them)."""
    return F.when(
        number.isNotNull(), F.least(F.greatest(number, F.lit(lower)), F.lit(upper))
    )


def find_word_index(text: Column, words: Sequence[str]) -> Column:
    """Look up free-form text in ``words``, ignoring ASCII case and surrounding whitespace.

    Returns the 1-based index, or null if there is no match. Most rows match exactly, so trimming
    and lowercasing run only as a fallback.
    """

    def index_of(value: Column, candidates: Iterable[str]) -> Column:
        candidate_array = F.expr(f"array({', '.join(map(repr, candidates))})")
        return F.nullifzero(F.array_position(candidate_array, value))

    normalized = F.translate(
        F.btrim(text, F.lit(WHITE_SPACE)), ascii_uppercase, ascii_lowercase
    )
    return F.coalesce(
        index_of(text, words), index_of(normalized, map(str.lower, words))
    )


def to_snake_case(name: Column) -> Column:
    """Convert a header to snake case, e.g. ``' Lead Time '`` to ``lead_time``."""
    return F.btrim(F.regexp_replace(F.lower(name), "[^a-z0-9]+", "_"), F.lit("_"))


def code_to_string(name: str) -> Column:
    """Cast the numeric code in column ``name`` to a string (9.0 to '9'); fail on non-integers."""
    code = F.col(name)
    int_code = code.try_cast("bigint")
    error_message = F.concat(
        F.lit(f"{name} must be a whole number, not "), code.cast("string")
    )
    return F.when(
        code.isNull() | (int_code == code), int_code.cast("string")
    ).otherwise(F.raise_error(error_message))


def hash_row(df: DataFrame, columns: Iterable[str]) -> Column:
    """Hash a row's values with SHA-256, so that rows can be matched without being stored.

    Adding 0 normalizes -0.0 to 0.0, matching ``groupBy``. NaN must already be replaced with null.
    """
    float_columns = {name for name, dtype in df.dtypes if dtype in FLOATING_TYPES}
    fields_sql = ", ".join(
        f"'{index}', {quoted(name)}{' + 0' if name in float_columns else ''}"
        for index, name in enumerate(columns)
    )
    return F.expr(f"unhex(sha2(to_json(named_struct({fields_sql})), 256))")


def record_id(file_id: Column, record_number: Column) -> Column:
    """Build a deterministic record ID from only the file ID and the record's position in the file.

    IDs are sequential within a file, starting from a hash of the file ID. They collide only if
    two files' ID ranges overlap, which is far less likely than a collision of per-record hashes.
    """
    return F.shiftright(F.xxhash64(file_id), 1) + record_number


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))
