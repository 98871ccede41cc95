"""Row-level features derived from booking columns."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayscope.functions.values import quoted, find_word_index
from stayscope.schema import GUEST_COLUMNS

# English month and season names in calendar order, starting from January.
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
SEASONS = ("Winter", "Spring", "Summer", "Autumn")


def month_number(month_name: Column) -> Column:
    """Map a full month name to 1-12, ignoring case and surrounding whitespace; null if invalid."""
    return find_word_index(month_name, MONTHS)


def season(month: Column) -> Column:
    """Return the season for a month number. Winter runs from December to February."""
    return F.get(F.lit(list(SEASONS)), (month % 12 / 3).cast("int"))


def sum_of_counts(*columns: str) -> Column:
    """Sum count columns, treating nulls as 0."""
    return F.expr(" + ".join(f"coalesce({quoted(name)}, 0)" for name in columns) or "0")


def guest_total(columns: Collection[str] = GUEST_COLUMNS) -> Column:
    """Sum the guest count columns present in ``columns``."""
    return sum_of_counts(*(name for name in GUEST_COLUMNS if name in columns))


def log_scaled(value: Column) -> Column:
    """Apply ln(1 + x) to reduce right skew. Negative values are invalid and become null."""
    return F.when(value >= 0, F.log1p(value))


def derived_features(columns: Collection[str]) -> dict[str, Column]:
    """Return the derived features whose inputs are all in ``columns``, in output order."""

    def has_columns(*required: str) -> bool:
        return all(name in columns for name in required)

    stay_cols = ("stays_in_weekend_nights", "stays_in_week_nights")
    history_cols = ("previous_cancellations", "previous_bookings_not_canceled")
    month = month_number(F.col("arrival_date_month"))
    nights = sum_of_counts(*stay_cols)
    has_minors = sum_of_counts("children", "babies") > 0
    same_room_type = F.col("reserved_room_type").eqNullSafe(F.col("assigned_room_type"))
    features = [
        ("arrival_month_num", has_columns("arrival_date_month"), month),
        ("arrival_season", has_columns("arrival_date_month"), season(month)),
        ("total_nights", has_columns(*stay_cols), nights),
        ("total_guests", any(map(has_columns, GUEST_COLUMNS)), guest_total(columns)),
        ("is_family", has_columns(*GUEST_COLUMNS), has_minors.cast("bigint")),
        (
            "room_type_changed",
            has_columns("reserved_room_type", "assigned_room_type"),
            (~same_room_type).cast("bigint"),
        ),
        (
            "previous_total_bookings",
            has_columns(*history_cols),
            sum_of_counts(*history_cols),
        ),
        (
            "lead_time_per_night",
            has_columns("lead_time", *stay_cols),
            F.try_divide("lead_time", nights),
        ),
    ]
    return {name: expr for name, available, expr in features if available}
