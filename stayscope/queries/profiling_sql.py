"""DuckDB SQL equivalents of the queries in :mod:`stayscope.queries.profiling`."""

from stayscope.queries.inputs_sql import (
    CATEGORICAL_FEATURES,
    MEASURES,
    NUMERIC_COLUMNS,
    NUMERIC_FEATURES,
    PREPARED,
    RAW,
    STRING_COLUMNS,
    box_stats,
    cells,
    overview,
    percent,
    string_literals,
)
from stayscope.schema import BOOKING_TYPES, DATA_COLUMNS, LABEL

_MISSING_COUNT = "count(*) - count(value)"
_MISSING_PERCENT = percent(_MISSING_COUNT, "count(*)")
_UNPIVOTED = f"""{RAW},
    numbers AS {cells("raw", NUMERIC_COLUMNS, "DOUBLE")},
    texts AS {cells("raw", STRING_COLUMNS, "VARCHAR")},
    measures AS (FROM numbers WHERE column_name <> 'is_canceled')"""
_COLUMN_STATS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,
        {_MISSING_COUNT} AS missing_count, {_MISSING_PERCENT} AS missing_percent,
        count(DISTINCT value) AS unique_count
    FROM (SELECT {name} AS value FROM raw)"""
    for name, data_type in BOOKING_TYPES.items()
)
_RANK_BY_MISSING = f"""(row_number() OVER (ORDER BY missing_percent DESC, unique_count DESC,
    list_position([{string_literals(DATA_COLUMNS)}], column_name)))::INT AS rank"""


def _stage_stats(stage: str) -> str:
    return f"""(
    SELECT column_name, count(value) AS {stage}_count,
        count(*) FILTER (value < 0) AS {stage}_negatives,
        avg(value) AS {stage}_mean, median(value) AS {stage}_median
    FROM {cells(stage, [LABEL, *MEASURES], "DOUBLE")} GROUP BY column_name)"""


OVERVIEW_SQL = f"WITH {RAW} {overview('raw', NUMERIC_COLUMNS, STRING_COLUMNS)}"

STAGE_OVERVIEWS_SQL = f"""
WITH {PREPARED}
SELECT 'raw' AS stage, * FROM ({overview("raw", NUMERIC_COLUMNS, STRING_COLUMNS)})
UNION ALL
SELECT 'prepared', * FROM ({overview("prepared", [LABEL, *NUMERIC_FEATURES], CATEGORICAL_FEATURES)})
"""

COLUMN_PROFILE_SQL = f"WITH {RAW} SELECT * EXCLUDE (row_count), {_RANK_BY_MISSING} FROM ({_COLUMN_STATS})"

NUMERIC_SUMMARY_SQL = f"""
WITH {_UNPIVOTED}
SELECT column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max,
    {_MISSING_COUNT} AS missing_count, {_MISSING_PERCENT} AS missing_percent,
    CASE WHEN count(value) < 3 THEN NULL WHEN min(value) = max(value) THEN 0
         ELSE skewness(centred) END AS skew
FROM (SELECT *, value - avg(value) OVER (PARTITION BY column_name) AS centred FROM numbers)
GROUP BY column_name
"""

CATEGORICAL_SUMMARY_SQL = f"""
WITH {_UNPIVOTED},
    commonest AS (
        SELECT column_name, value, count(*) AS n FROM texts WHERE value IS NOT NULL
        GROUP BY column_name, value
        QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) = 1)
SELECT column_name, missing_count, missing_percent, unique_count,
    coalesce(value, 'nan') AS top_value, coalesce(n, 0) AS top_frequency, {_RANK_BY_MISSING}
FROM ({_COLUMN_STATS}) LEFT JOIN commonest USING (column_name) WHERE data_type = 'string'
"""

ANOMALY_REPORT_SQL = f"""
WITH {_UNPIVOTED}, totals AS ({overview("raw", NUMERIC_COLUMNS, STRING_COLUMNS)}), facts AS ({_COLUMN_STATS})
SELECT issue, name, value::DOUBLE AS value FROM (
    SELECT 'row_count' AS issue, 'all' AS name, row_count AS value FROM totals
    UNION ALL SELECT 'column_count', 'all', column_count FROM totals
    UNION ALL SELECT 'duplicate_rows', 'all', duplicate_rows FROM totals
    UNION ALL SELECT 'missing_values_total', 'all', total_missing_cells FROM totals
    UNION ALL SELECT 'potential_impossible_rows', 'zero_total_guests', zero_total_guests FROM totals
    UNION ALL SELECT 'potential_impossible_rows', 'negative_adr', negative_adr FROM totals
    UNION ALL SELECT 'high_missing_columns', column_name, missing_percent
        FROM facts WHERE 5 * missing_count > row_count
    UNION ALL SELECT 'high_cardinality_columns', column_name, unique_count
        FROM facts WHERE data_type = 'string' AND unique_count > 15
    UNION ALL SELECT 'negative_numeric_counts', column_name, count(*) FILTER (value < 0)
        FROM numbers GROUP BY column_name
    UNION ALL SELECT 'target_distribution', is_canceled::VARCHAR, count(*)
        FROM raw GROUP BY is_canceled)
"""

MISSING_RANKING_SQL = f"""
WITH {RAW}
SELECT column_name, {_MISSING_COUNT} AS missing_count, 100 * missing_count / count(*) AS missing_percent,
    5 * missing_count > count(*) AS is_high,
    (row_number() OVER (ORDER BY missing_count DESC, place))::INT AS rank
FROM {cells("raw", DATA_COLUMNS, "VARCHAR")} GROUP BY column_name, place HAVING missing_count > 0
"""

CARDINALITY_RANKING_SQL = f"""
WITH {PREPARED}
SELECT column_name, count(DISTINCT value) AS unique_count, unique_count > 15 AS is_high,
    (row_number() OVER (ORDER BY unique_count DESC, column_name))::INT AS rank
FROM {cells("prepared", CATEGORICAL_FEATURES, "VARCHAR")} GROUP BY column_name QUALIFY rank <= 15
"""

NUMERIC_HISTOGRAMS_SQL = f"""
WITH {_UNPIVOTED},
    finite AS (FROM measures WHERE isfinite(value)),
    spans AS (
        SELECT column_name, count(*) AS value_count, if(min(value) = max(value), 0.5, 0) AS padding,
            min(value) - padding AS lo, max(value) + padding AS hi
        FROM finite GROUP BY column_name),
    binned AS (
        SELECT column_name, least(29, floor(30 * (value - lo) / (hi - lo)))::BIGINT AS bin,
            count(*) AS n
        FROM finite JOIN spans USING (column_name) GROUP BY ALL)
SELECT column_name, bin::INT AS bin, lo + bin * (hi - lo) / 30 AS lower_edge,
    lo + (bin + 1) * (hi - lo) / 30 AS upper_edge, coalesce(n, 0) AS bin_count, value_count
FROM (SELECT *, unnest(range(30)) AS bin FROM spans) LEFT JOIN binned USING (column_name, bin)
"""

NUMERIC_BOXPLOT_STATS_SQL = f"WITH {_UNPIVOTED} {box_stats('measures', 'column_name')}"

CORRELATION_MATRIX_SQL = f"""
WITH {RAW},
    left_side AS {cells("raw", NUMERIC_COLUMNS, "DOUBLE", keep=", ".join(NUMERIC_COLUMNS))},
    pairs AS {cells("left_side", NUMERIC_COLUMNS, "DOUBLE", keep="column_name AS column_a, value AS x")}
SELECT column_a, column_name AS column_b, count(x + value) AS pair_count,
    CASE WHEN min(x + 0 * value) < max(x + 0 * value) AND min(value + 0 * x) < max(value + 0 * x)
         THEN corr(x, value) END AS correlation
FROM pairs GROUP BY ALL
"""

CLEANING_IMPACT_SQL = f"""
WITH {PREPARED}
SELECT * FROM {_stage_stats("raw")} JOIN {_stage_stats("prepared")} USING (column_name)
"""
