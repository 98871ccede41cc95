"""DuckDB SQL equivalents of the queries in :mod:`stayscope.queries.preparation`."""

from stayscope.queries.inputs_sql import (
    CATEGORICAL_FEATURES,
    TOTAL_GUESTS,
    LABELLED_FEED,
    NUMERIC_FEATURES,
    PREPARED,
    RAW,
    cells,
    apply_cleaning,
    format_each,
    deduplicate,
    label,
    percent,
    string_literals,
    with_features,
)
from stayscope.schema import (
    DATA_COLUMNS,
    LEAKAGE_COLUMNS,
    NON_NEGATIVE_COLUMNS,
    SKEWED_COLUMNS,
)

_DERIVED = [
    name for name in NUMERIC_FEATURES + CATEGORICAL_FEATURES if name not in DATA_COLUMNS
]
_COMPANY_IS_SPARSE = "(SELECT 5 * count(company) < count(*) FROM distinct_rows)"

PREPARED_BOOKINGS_SQL = f"WITH {PREPARED} SELECT * FROM prepared"

PREPARED_FEED_SQL = f"WITH {LABELLED_FEED} {apply_cleaning('labelled')}"

MERGED_TABLE_SQL = f"""
WITH {PREPARED}, {LABELLED_FEED},
    fresh AS (
        SELECT * FROM labelled
        WHERE is_canceled IS NOT NULL
            AND booking_id NOT IN (SELECT booking_id FROM raw)
            AND NOT EXISTS (
                FROM distinct_rows AS known
                WHERE {format_each("known.{0} IS NOT DISTINCT FROM labelled.{0}", DATA_COLUMNS, " AND ")}
            )),
    added AS ({deduplicate("fresh")})
SELECT *, 'history' AS origin FROM prepared
UNION ALL
SELECT *, 'feed' FROM ({apply_cleaning("added")})
"""

FEED_LABELS_SQL = f"""
SELECT booking_id, raw_label, {label("raw_label")} AS is_canceled,
    CASE WHEN raw_label IS NULL THEN 'missing' WHEN is_canceled IS NULL THEN 'unknown'
         ELSE 'ok' END AS status
FROM (SELECT DISTINCT booking_id, is_canceled AS raw_label FROM booking_feed)
"""

DISTINCT_BOOKINGS_SQL = f"""
WITH {RAW}
SELECT min(booking_id) AS booking_id, {format_each("{0}", DATA_COLUMNS)}, count(*) AS copies
FROM raw GROUP BY ALL
"""

PREPARATION_NOTES_SQL = f"""
WITH {PREPARED}, kept AS ({with_features("distinct_rows")})
SELECT item, name, value::DOUBLE AS value FROM (
    SELECT 'initial_shape' AS item, 'rows' AS name, count(*) AS value FROM raw
    UNION ALL SELECT 'initial_shape', 'columns', 32
    UNION ALL SELECT 'final_shape', 'rows', count(*) FROM prepared
    UNION ALL SELECT 'final_shape', 'columns', if({_COMPANY_IS_SPARSE}, 37, 38)
    UNION ALL SELECT 'duplicate_rows_removed', 'rows', (SELECT count(*) FROM raw) - count(*)
        FROM distinct_rows
    UNION ALL SELECT 'removed_rows', 'zero_total_guests', count(*)
        FROM distinct_rows WHERE {TOTAL_GUESTS} = 0 HAVING count(*) > 0
    UNION ALL SELECT 'removed_rows', 'negative_values_set_to_nan_' || column_name, count(*)
        FROM {cells("kept", NON_NEGATIVE_COLUMNS, "DOUBLE")} WHERE value < 0 GROUP BY column_name
    UNION ALL SELECT 'high_missing_columns', column_name,
            {percent("count(*) - count(value)", "count(*)")}
        FROM {cells("distinct_rows", DATA_COLUMNS, "VARCHAR")}
        WHERE column_name NOT IN ({string_literals(LEAKAGE_COLUMNS)})
        GROUP BY column_name HAVING 5 * count(value) < 4 * count(*)
    UNION ALL SELECT 'leakage_columns_removed', unnest([{string_literals(LEAKAGE_COLUMNS)}]), NULL
    UNION ALL SELECT 'dropped_columns', unnest([{string_literals(LEAKAGE_COLUMNS)}]), NULL
    UNION ALL SELECT 'dropped_columns', 'company', NULL WHERE {_COMPANY_IS_SPARSE}
    UNION ALL SELECT 'engineered_features', unnest([{string_literals(_DERIVED)}]), NULL)
"""

COLUMN_ROLES_SQL = f"""
WITH {PREPARED},
    listed AS (SELECT [{string_literals(["booking_id", *DATA_COLUMNS, *_DERIVED])}] AS names),
    roles AS (
        SELECT column_name, place,
            CASE WHEN column_name = 'booking_id' THEN 'id'
                 WHEN column_name = 'is_canceled' THEN 'label'
                 WHEN column_name IN ({string_literals(LEAKAGE_COLUMNS)}) THEN 'leakage'
                 WHEN column_name = 'company' AND {_COMPANY_IS_SPARSE} THEN 'sparse'
                 WHEN column_name IN ({string_literals(CATEGORICAL_FEATURES)}) THEN 'categorical'
                 ELSE 'numeric' END AS role
        FROM (
            SELECT unnest(names) AS column_name, generate_subscripts(names, 1) AS place
            FROM listed))
SELECT column_name, role, (row_number() OVER (PARTITION BY role ORDER BY place))::INT AS position
FROM roles
"""

DOMAIN_DEFAULTS_SQL = f"""
WITH {RAW}
SELECT booking_id, coalesce(children, 0) AS children, coalesce(country, 'Unknown') AS country,
    coalesce(agent::BIGINT::VARCHAR, 'No_Agent') AS agent,
    coalesce(company::BIGINT::VARCHAR, 'No_Company') AS company,
    (raw.agent IS NOT NULL)::BIGINT AS has_agent, (raw.company IS NOT NULL)::BIGINT AS has_company
FROM raw
"""

LOG_FEATURES_SQL = f"""
WITH {RAW}
SELECT booking_id, {format_each("ln(1 + if({0} < 0, NULL, {0})) AS log_{0}", SKEWED_COLUMNS)} FROM raw
"""
