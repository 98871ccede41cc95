"""The booking table schema and the column groups used by business rules."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

ID = "booking_id"
LABEL = "is_canceled"
SEED = 42

# Maximum number of distinct values allowed in a class label column.
MAX_CLASSES = 100

# The data columns of a booking export and their Spark types, in schema order.
BOOKING_TYPES = {
    "hotel": "string",
    "is_canceled": "bigint",
    "lead_time": "bigint",
    "arrival_date_year": "bigint",
    "arrival_date_month": "string",
    "arrival_date_week_number": "bigint",
    "arrival_date_day_of_month": "bigint",
    "stays_in_weekend_nights": "bigint",
    "stays_in_week_nights": "bigint",
    "adults": "bigint",
    "children": "double",
    "babies": "bigint",
    "meal": "string",
    "country": "string",
    "market_segment": "string",
    "distribution_channel": "string",
    "is_repeated_guest": "bigint",
    "previous_cancellations": "bigint",
    "previous_bookings_not_canceled": "bigint",
    "reserved_room_type": "string",
    "assigned_room_type": "string",
    "booking_changes": "bigint",
    "deposit_type": "string",
    "agent": "double",
    "company": "double",
    "days_in_waiting_list": "bigint",
    "customer_type": "string",
    "adr": "double",
    "required_car_parking_spaces": "bigint",
    "total_of_special_requests": "bigint",
    "reservation_status": "string",
    "reservation_status_date": "string",
}
DATA_COLUMNS = tuple(BOOKING_TYPES)

# Event and ingestion timestamps of a feed row; neither is part of the booking data.
DELIVERY_COLUMNS = ("recorded_at", "received_at")

# Columns populated after the outcome is known, which would cause target leakage.
LEAKAGE_COLUMNS = ("reservation_status", "reservation_status_date")

# Columns that are dropped when nearly all of their values are missing.
SPARSE_CANDIDATE_COLUMNS = ("company",)

# Columns that sum to the total guest count.
GUEST_COLUMNS = ("adults", "children", "babies")

# Numeric columns that hold identifiers rather than measures.
CODE_COLUMNS = ("agent", "company")

# Right-skewed measures.
SKEWED_COLUMNS = ("lead_time", "adr", "days_in_waiting_list")

# Counts and amounts for which a negative value is a data entry error.
NON_NEGATIVE_COLUMNS = (
    "lead_time",
    "stays_in_weekend_nights",
    "stays_in_week_nights",
    "adults",
    "children",
    "babies",
    "booking_changes",
    "days_in_waiting_list",
    "adr",
    "required_car_parking_spaces",
    "total_of_special_requests",
    "total_nights",
    "total_guests",
    "previous_total_bookings",
    "lead_time_per_night",
)


def get_numeric_columns(df: DataFrame, without: Collection[str] = ()) -> list[str]:
    """Return the numeric column names of ``df`` in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in without
    ]


def get_categorical_columns(df: DataFrame, without: Collection[str] = ()) -> list[str]:
    """Return the non-numeric (string, boolean, date) column names of ``df`` in schema order."""
    return [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, NumericType) and field.name not in without
    ]


def get_existing_columns(df: DataFrame, columns: Collection[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``, so that rules can skip missing ones."""
    available = set(df.columns)
    return [name for name in columns if name in available]


def require_columns(df: DataFrame, columns: Collection[str]) -> None:
    """Raise a single ``ValueError`` listing any ``columns`` missing from ``df``."""
    available = df.columns
    missing = [name for name in columns if name not in available]
    if missing:
        raise ValueError(
            f"The table lacks {', '.join(missing)}; it has {', '.join(available)}"
        )
