"""Shared DuckDB SQL fragments and input CTEs."""

from collections.abc import Iterable

from stayscope.functions.booking import MONTHS
from stayscope.functions.labels import CANCELED_VALUES, NOT_CANCELED_VALUES
from stayscope.schema import (
    BOOKING_TYPES,
    CODE_COLUMNS,
    DATA_COLUMNS,
    LABEL,
    LEAKAGE_COLUMNS,
    NON_NEGATIVE_COLUMNS,
)

NUMERIC_COLUMNS = [
    name for name, data_type in BOOKING_TYPES.items() if data_type != "string"
]
STRING_COLUMNS = [
    name for name, data_type in BOOKING_TYPES.items() if data_type == "string"
]
MEASURES = [name for name in NUMERIC_COLUMNS if name not in (LABEL, *CODE_COLUMNS)]
CATEGORIES = [name for name in STRING_COLUMNS if name not in LEAKAGE_COLUMNS]
NUMERIC_FEATURES = [
    *MEASURES,
    "arrival_month_num",
    "total_nights",
    "total_guests",
    "is_family",
    "room_type_changed",
    "previous_total_bookings",
    "lead_time_per_night",
]
CATEGORICAL_FEATURES = [
    *(name for name in DATA_COLUMNS if name in (*CATEGORIES, "agent")),
    "arrival_season",
]
TOTAL_GUESTS = "(coalesce(adults, 0) + coalesce(children, 0) + coalesce(babies, 0))"


def format_each(template: str, values: Iterable[object], separator: str = ", ") -> str:
    """Format ``template`` with each value as ``{0}`` and join the results."""
    return separator.join(template.format(value) for value in values)


def string_literals(values: Iterable[str]) -> str:
    """Format values as comma-separated SQL string literals."""
    return format_each("'{0}'", values)


def normalize_text(expr: str) -> str:
    """Trim Unicode whitespace from a string expression and lowercase it."""
    whitespace = r"[\pZ\t-\r\x{85}]+"
    return f"lower(regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g'))"


def label(expr: str) -> str:
    """Parse a free-text cancellation label as 0, 1 or null."""
    return f"""CASE WHEN {normalize_text(expr)} IN ({string_literals(NOT_CANCELED_VALUES)}) THEN 0
        WHEN {normalize_text(expr)} IN ({string_literals(CANCELED_VALUES)}) THEN 1 END::BIGINT"""


def percent(numerator: str, denominator: str) -> str:
    """Compute a percentage, rounded half to even to two decimal places."""
    return f"round_even(10000 * ({numerator}) / nullif({denominator}, 0), 0) / 100"


def cells(
    table: str, columns: Iterable[str], data_type: str, keep: str = "booking_id"
) -> str:
    """Unpivot columns into ``(keep, column_name, place, value)`` rows, including nulls."""
    selects = (
        f"SELECT {keep}, '{name}' AS column_name, {index} AS place, {name}::{data_type} AS value "
        f"FROM {table}"
        for index, name in enumerate(columns)
    )
    return f"({' UNION ALL '.join(selects)})"


def nan_to_null(table: str) -> str:
    """Replace NaN with null in the double columns of a booking table."""
    double_columns = [
        name for name, data_type in BOOKING_TYPES.items() if data_type == "double"
    ]
    return f"SELECT * REPLACE ({format_each('if(isnan({0}), NULL, {0}) AS {0}', double_columns)}) FROM {table}"


def deduplicate(table: str) -> str:
    """Deduplicate on all data columns, keeping the lowest booking ID."""
    columns = format_each("{0}", DATA_COLUMNS)
    return f"SELECT min(booking_id) AS booking_id, {columns} FROM {table} GROUP BY ALL"


def with_features(table: str) -> str:
    """Filter to bookings with guests and add the eight derived features."""
    month_number = f"list_position([{string_literals(m.lower() for m in MONTHS)}], {normalize_text('arrival_date_month')})"
    return f"""
    SELECT * EXCLUDE (company, reservation_status, reservation_status_date),
        {month_number}::BIGINT AS arrival_month_num,
        CASE WHEN arrival_month_num IN (12, 1, 2) THEN 'Winter'
             WHEN arrival_month_num <= 5 THEN 'Spring'
             WHEN arrival_month_num <= 8 THEN 'Summer'
             WHEN arrival_month_num <= 11 THEN 'Autumn' END AS arrival_season,
        coalesce(stays_in_weekend_nights, 0) + coalesce(stays_in_week_nights, 0) AS total_nights,
        {TOTAL_GUESTS} AS total_guests,
        (coalesce(children, 0) + coalesce(babies, 0) > 0)::BIGINT AS is_family,
        (reserved_room_type IS DISTINCT FROM assigned_room_type)::BIGINT AS room_type_changed,
        coalesce(previous_cancellations, 0) + coalesce(previous_bookings_not_canceled, 0)
            AS previous_total_bookings,
        lead_time / nullif(total_nights, 0) AS lead_time_per_night
    FROM {table} WHERE {TOTAL_GUESTS} > 0"""


def apply_cleaning(table: str) -> str:
    """Apply all row-wise cleaning rules."""
    negatives_to_null = format_each(
        "if({0} < 0, NULL, {0}) AS {0}", NON_NEGATIVE_COLUMNS
    )
    agent_cast = "agent::BIGINT::VARCHAR AS agent"
    return f"SELECT * REPLACE ({negatives_to_null}, {agent_cast}) FROM ({with_features(table)})"


def overview(table: str, numeric_columns: list[str], string_columns: list[str]) -> str:
    """Compute a single row of summary counts over a table's numeric and string columns."""
    columns = [*numeric_columns, *string_columns]
    distinct_count_sql = f"SELECT count(*) FROM (SELECT DISTINCT {format_each('{0}', columns)} FROM {table})"
    return f"""
    SELECT count(*) AS row_count, {len(columns)}::BIGINT AS column_count,
        count(*) - ({distinct_count_sql}) AS duplicate_rows,
        {format_each("count(*) - count({0})", columns, " + ")} AS total_missing_cells,
        {len(numeric_columns)}::BIGINT AS numeric_columns, {len(string_columns)}::BIGINT AS categorical_columns,
        count(*) FILTER ({TOTAL_GUESTS} = 0) AS zero_total_guests,
        count(*) FILTER (adr < 0) AS negative_adr,
        count(*) FILTER (is_canceled = 1) AS canceled_rows
    FROM {table}"""


def quartiles(unpivoted: str, group_key: str = "column_name") -> str:
    """Compute exact quartiles and IQR outlier bounds for each group."""
    return f"""(
    SELECT {group_key}, count(value) AS value_count, quantile_cont(value, 0.25) AS q1,
        quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM {unpivoted} GROUP BY {group_key})"""


def box_stats(unpivoted: str, group_key: str) -> str:
    """Compute box-plot statistics for each group."""
    return f"""
    SELECT {group_key}, value_count, q1, median, q3,
        min(value) FILTER (value >= lower_bound) AS lower_whisker,
        max(value) FILTER (value <= upper_bound) AS upper_whisker,
        count(*) FILTER (value < lower_bound) AS low_outliers,
        count(*) FILTER (value > upper_bound) AS high_outliers
    FROM {unpivoted} JOIN {quartiles(unpivoted, group_key)} USING ({group_key})
    WHERE value IS NOT NULL GROUP BY ALL"""


RAW = f"raw AS ({nan_to_null('bookings')})"
PREPARED = f"""{RAW},
    distinct_rows AS ({deduplicate('raw')}),
    prepared AS ({apply_cleaning('distinct_rows')})"""
FEED = f"feed AS (SELECT DISTINCT * FROM ({nan_to_null('booking_feed')}))"
LABELLED_FEED = f"""{FEED},
    labelled AS (
        SELECT * EXCLUDE (recorded_at, received_at) REPLACE ({label(LABEL)} AS {LABEL})
        FROM feed)"""
VALID_SCORES = """scores AS (
    SELECT DISTINCT model_name, booking_id, y_true AS y, y_probability AS p, scored_at
    FROM score_log
    WHERE y_true IN (0, 1) AND y_probability BETWEEN 0 AND 1 AND NOT isnan(y_probability))"""
