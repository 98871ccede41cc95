"""DuckDB SQL equivalents of the queries in :mod:`stayscope.queries.files`."""

from stayscope.functions.csv import MISSING_TOKENS
from stayscope.queries.inputs_sql import (
    NUMERIC_COLUMNS,
    STRING_COLUMNS,
    format_each,
    label,
    overview,
    string_literals,
)
from stayscope.schema import BOOKING_TYPES, DATA_COLUMNS, LABEL

_NUMBER_PATTERNS = {
    "bigint": r" *[+-]?\d+ *",
    "double": r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *",
}


def _try_cast(expr: str, data_type: str) -> str:
    if data_type == "string":
        return expr
    matches = f"regexp_full_match({expr}, '{_NUMBER_PATTERNS[data_type]}')"
    return f"if({matches}, try_cast(trim({expr}) AS {data_type}), NULL)"


_TYPED_COLUMNS = ", ".join(
    f"{label(f'raw_{name}') if name == LABEL else _try_cast(f'raw_{name}', data_type)} AS {name}"
    for name, data_type in BOOKING_TYPES.items()
)
_RECORDS = rf"""
    texts AS (
        SELECT file_id,
            regexp_extract_all(regexp_replace(content, '^\x{{FEFF}}', ''), '("[^"]*"|[^"\r\n])+')
                AS lines
        FROM booking_files WHERE ends_with(file_name, '.csv')),
    lines AS (
        SELECT file_id, generate_subscripts(lines, 1) - 1 AS record_number, unnest(lines) AS record
        FROM texts),
    records AS (
        SELECT *, [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
        FROM lines),
    headers AS (
        SELECT file_id, position::INT AS position, raw_name,
            trim(regexp_replace(lower(raw_name), '[^a-z0-9]+', '_', 'g'), '_') AS column_name
        FROM (
            SELECT file_id, generate_subscripts(fields, 1) AS position, unnest(fields) AS raw_name
            FROM records WHERE record_number = 0)),
    files AS (
        SELECT file_id, file_name, count(position) AS width,
            list(column_name ORDER BY position) AS names,
            CASE WHEN NOT ends_with(file_name, '.csv') THEN 'ignored'
                 WHEN count(position) = 0 THEN 'empty'
                 WHEN count(DISTINCT column_name) < count(position) THEN 'collision'
                 ELSE 'read' END AS status
        FROM booking_files LEFT JOIN headers USING (file_id) GROUP BY file_id, file_name),
    body AS (
        SELECT *,
            [if(field IN ({string_literals(MISSING_TOKENS)}), NULL, field) FOR field IN fields] AS cells
        FROM records JOIN files USING (file_id) WHERE status = 'read' AND record_number > 0)"""
_VALIDATED_RECORDS = f"""{_RECORDS},
    named AS (
        SELECT *, {format_each("cells[list_position(names, '{0}')] AS raw_{0}", DATA_COLUMNS)} FROM body),
    judged AS (
        SELECT *,
            CASE WHEN len(fields) > width THEN 'surplus_fields'
                 WHEN is_canceled IS NULL THEN 'bad_label'
                 WHEN {format_each("raw_{0} IS NOT NULL AND {0} IS NULL", NUMERIC_COLUMNS, " OR ")}
                     THEN 'bad_number'
                 ELSE 'accepted' END AS outcome
        FROM (SELECT *, {_TYPED_COLUMNS} FROM named))"""

ACCEPTED_RECORDS_SQL = f"""
WITH {_VALIDATED_RECORDS}
SELECT file_id, {format_each("{0}", DATA_COLUMNS)} FROM judged WHERE outcome = 'accepted'
"""

REJECTED_RECORDS_SQL = f"""
WITH {_VALIDATED_RECORDS}
SELECT file_id, file_name, record_number, outcome AS reason, record
FROM judged WHERE outcome <> 'accepted'
UNION ALL
SELECT file_id, file_name, NULL, status, NULL FROM files WHERE status <> 'read'
"""

FILE_AUDIT_SQL = f"""
WITH {_VALIDATED_RECORDS}
SELECT file_id, file_name, status,
    if(status = 'read', width, NULL) AS column_count,
    if(status = 'read', count(outcome), NULL) AS records,
    {format_each(
        "if(status = 'read', count(*) FILTER (outcome = '{0}'), NULL) AS {0}",
        ["surplus_fields", "bad_label", "bad_number", "accepted"],
    )}
FROM files LEFT JOIN (SELECT file_id, outcome FROM judged) USING (file_id)
GROUP BY file_id, file_name, status, width
"""

HEADER_FIELDS_SQL = f"""
WITH {_RECORDS}
SELECT *, count(*) OVER (PARTITION BY file_id, column_name) > 1 AS collides FROM headers
"""

FILE_SCHEMAS_SQL = f"""
WITH {_RECORDS},
    observed AS (
        SELECT file_id, column_name, position, record_number, cells[position] AS value
        FROM headers
        SEMI JOIN (FROM files WHERE status = 'read') USING (file_id)
        LEFT JOIN (FROM body WHERE len(fields) <= width) USING (file_id))
SELECT file_id, column_name, position,
    CASE WHEN count(record_number) = 0 THEN 'string'
         WHEN count({_try_cast("value", "bigint")}) = count(*) THEN 'bigint'
         WHEN count({_try_cast("value", "double")}) = count(value) THEN 'double'
         WHEN count(*) FILTER (lower(value) IN ('true', 'false')) = count(*) THEN 'boolean'
         ELSE 'string' END AS data_type,
    count(value) AS value_count, count(record_number) - count(value) AS missing_count
FROM observed GROUP BY ALL
"""

FILE_TYPE_SHARES_SQL = f"""
SELECT file_id, data_type, count(*) AS column_count,
    count(*) / sum(count(*)) OVER (PARTITION BY file_id) AS share
FROM ({FILE_SCHEMAS_SQL}) GROUP BY file_id, data_type
"""

EXPORT_OVERVIEW_SQL = f"""
WITH loaded AS ({ACCEPTED_RECORDS_SQL})
{overview("loaded", NUMERIC_COLUMNS, STRING_COLUMNS)}
"""
