"""Generate edge-case tables that preserve the sample schemas and keys but distort the data."""

import duckdb

# Synthetic CSV exports, deliberately malformed for testing.
EDGE_CASE_FILES = {
    "only header.csv": "is_canceled,adr",
    "blank.csv": "\r\n\n\r\n",
    "mark only.csv": "\ufeff",
    "upper.CSV": "is_canceled\n1\n",
    "clash.csv": "Lead Time,lead-time,is_canceled\n1,2,0\n",
    "nameless.csv": "is_canceled,,€\n1,2,3\n",
    "quotes.csv": (
        '\ufeff\n"is\ncanceled",hotel,adr\r\n\r\n" Yes ","a ""b"",\r\nc", 1e3 \n0,"",""\n0'
    ),
    "numbers.csv": (
        "is_canceled,lead_time,adr,flag\n1,+7,.5,TRUE\n1,9223372036854775808,1.,false\n"
        "0,1.0,1,true\n0,1,Infinity,true\n0,1,1d,true\n2,1,1,true\n1,1,1,true,\n"
    ),
}

# One booking makes up a third of all rows, one numeric and one string column are always null, and
# IDs are negative or beyond the precision of a double.
BOOKINGS_SQL = """
WITH changed AS (
    SELECT * REPLACE (
        if(booking_id % 2 = 0, -booking_id, 4611686018427387904 + booking_id) AS booking_id,
        NULL::BIGINT AS booking_changes,
        NULL::VARCHAR AS distribution_channel,
        2023::BIGINT AS arrival_date_year,
        if(booking_id % 5 < 3, NULL, stays_in_week_nights) AS stays_in_week_nights,
        CASE booking_id % 7 WHEN 0 THEN 'NaN'::DOUBLE WHEN 1 THEN NULL ELSE adr END AS adr,
        if(children = 0 AND booking_id % 3 = 0, '-0.0'::DOUBLE, children) AS children,
        CASE booking_id % 11 WHEN 0 THEN 'note ' || booking_id WHEN 1 THEN '' WHEN 2 THEN '0=ｚ'
            WHEN 3 THEN '😀' ELSE customer_type END AS customer_type)
    FROM source)
FROM changed
UNION ALL
SELECT * EXCLUDE (copy) REPLACE (1000000 + copy AS booking_id)
FROM (FROM changed WHERE adults > 0 ORDER BY booking_id LIMIT 1), range(1000) AS copies(copy)
"""

BOOKING_FEED_SQL = """
WITH changed AS (
    SELECT * REPLACE (
        if(booking_id % 9 = 0, NULL, hotel) AS hotel,
        if(booking_id % 9 = 1, 'NaN'::DOUBLE, adr) AS adr,
        if(booking_id % 9 = 2, NULL, lead_time) AS lead_time,
        if(booking_id % 9 = 3, recorded_at - INTERVAL 60 YEARS, recorded_at) AS recorded_at)
    FROM source)
FROM changed
UNION ALL
SELECT * EXCLUDE (copy)
FROM (FROM changed WHERE is_canceled = '1' ORDER BY booking_id LIMIT 1), range(200) AS copies(copy)
"""

# IDs are remapped to match the bookings. An extra model has only cancellations, with probabilities
# on the bin edges.
SCORE_LOG_SQL = """
SELECT * REPLACE (
    if(booking_id % 2 = 0, -booking_id, 4611686018427387904 + booking_id) AS booking_id,
    if(booking_id % 13 = 0 AND margin IS NOT NULL, 'Infinity'::DOUBLE, margin) AS margin,
    if(booking_id % 17 = 0, 2, y_true) AS y_true)
FROM source
UNION ALL BY NAME
SELECT step AS booking_id, 'a/b=c é' AS model_name, 1::BIGINT AS y_true, step / 100 AS y_probability
FROM range(101) AS steps(step)
"""

# Most candidates belong to one search, and some trials reference a nonexistent fold.
SEARCH_TRIALS_SQL = """
FROM source
UNION ALL
SELECT * REPLACE (
    -1::BIGINT AS search_id,
    (100 * dense_rank() OVER (ORDER BY search_id) + candidate)::INT AS candidate,
    if(candidate = 3, fold + 1, fold)::INT AS fold)
FROM source
"""

BOOKING_FILES_SQL = """
FROM source
UNION ALL BY NAME
SELECT -generate_subscripts($names, 1) AS file_id, unnest($names) AS file_name,
    (SELECT min(modified_at) FROM source) AS modified_at, unnest($contents) AS content
"""


def write_edge_case_tables(source_dir: str, target_dir: str) -> None:
    """Write edge-case versions of the five sample tables to ``target_dir`` as Parquet."""
    table_queries = {
        "bookings": (BOOKINGS_SQL, None),
        "booking_feed": (BOOKING_FEED_SQL, None),
        "score_log": (SCORE_LOG_SQL, None),
        "search_trials": (SEARCH_TRIALS_SQL, None),
        "booking_files": (
            BOOKING_FILES_SQL,
            {
                "names": list(EDGE_CASE_FILES),
                "contents": list(EDGE_CASE_FILES.values()),
            },
        ),
    }
    with duckdb.connect() as conn:
        for name, (query, params) in table_queries.items():
            conn.read_parquet(f"{source_dir}/{name}.parquet").create_view("source")
            conn.sql(query, params=params).write_parquet(f"{target_dir}/{name}.parquet")
