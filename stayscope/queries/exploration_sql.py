"""DuckDB SQL reference queries for :mod:`stayscope.queries.exploration`."""

from stayscope.functions.booking import MONTHS
from stayscope.queries.inputs_sql import (
    CATEGORICAL_FEATURES,
    PREPARED,
    RAW,
    box_stats,
    cells,
    string_literals,
)

_RATE_AGGREGATES = """count(*) AS bookings, count(*) FILTER (is_canceled = 1) AS canceled,
    count(*) FILTER (is_canceled = 1) / count(*) AS rate"""


def _top_segments(table: str) -> str:
    return f"""
    SELECT market_segment, {_RATE_AGGREGATES},
        (row_number() OVER (ORDER BY rate DESC, market_segment))::INT AS rank
    FROM {table} WHERE market_segment IS NOT NULL GROUP BY market_segment QUALIFY rank <= 12"""


LABEL_DISTRIBUTION_SQL = (
    "SELECT is_canceled, count(*) AS bookings FROM bookings GROUP BY ALL"
)

HOTEL_SHARES_SQL = """
WITH known AS (FROM bookings WHERE hotel IS NOT NULL),
    hotels AS (SELECT hotel, count(*) AS hotel_rows FROM known GROUP BY hotel),
    grid AS (SELECT *, unnest((SELECT list(DISTINCT is_canceled) FROM known)) AS is_canceled
        FROM hotels),
    counts AS (SELECT hotel, is_canceled, count(*) AS n FROM known GROUP BY ALL)
SELECT hotel, is_canceled, coalesce(n, 0) AS bookings, coalesce(n, 0) / hotel_rows AS share
FROM grid LEFT JOIN counts USING (hotel, is_canceled)
"""

MONTHLY_COUNTS_SQL = f"""
WITH counts AS (
    SELECT arrival_date_month, is_canceled, count(*) AS n,
        list_position([{string_literals(MONTHS)}], arrival_date_month) AS month_number
    FROM bookings WHERE arrival_date_month IS NOT NULL GROUP BY ALL)
SELECT arrival_date_month, is_canceled,
    (dense_rank() OVER (ORDER BY month_number, arrival_date_month))::INT AS month_order,
    n AS bookings
FROM counts WHERE month_number IS NOT NULL OR (SELECT count(month_number) FROM counts) = 0
"""

LEAD_TIME_DENSITY_SQL = """
WITH classes AS (
        SELECT is_canceled, count(lead_time) AS n, stddev_samp(lead_time) * pow(n, -0.2) AS h,
            min(lead_time) - 3 * h AS lo, max(lead_time) + 3 * h AS hi
        FROM bookings GROUP BY is_canceled HAVING count(DISTINCT lead_time) >= 2),
    grid AS (
        SELECT *, lo + point * (hi - lo) / 199 AS x
        FROM (SELECT *, unnest(range(200)) AS point FROM classes))
SELECT is_canceled, point::INT AS point, x AS lead_time,
    sum(exp(-pow((x - bookings.lead_time) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density,
    h AS bandwidth, n AS class_rows
FROM grid JOIN bookings USING (is_canceled) GROUP BY is_canceled, point, x, h, n
"""

ADR_BOX_STATS_SQL = f"""
WITH {RAW}, rates AS (SELECT is_canceled, adr AS value FROM raw)
{box_stats("rates", "is_canceled")}
"""

RAW_SEGMENT_RATES_SQL = f"WITH {RAW} {_top_segments('raw')}"

CLEANED_SEGMENT_RATES_SQL = f"WITH {PREPARED} {_top_segments('prepared')}"

CATEGORY_RATES_SQL = f"""
WITH {PREPARED}
SELECT column_name AS feature, value AS category, {_RATE_AGGREGATES},
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
    (row_number() OVER (PARTITION BY column_name ORDER BY rate DESC, value))::INT AS rank
FROM {cells("prepared", CATEGORICAL_FEATURES, "VARCHAR", keep="is_canceled")}
WHERE value IS NOT NULL GROUP BY column_name, value
"""
