"""DuckDB SQL equivalents of the queries in :mod:`stayscope.queries.preprocessing`."""

from collections.abc import Iterable

from stayscope.queries.inputs_sql import (
    CATEGORICAL_FEATURES,
    CATEGORIES,
    FEED,
    LABELLED_FEED,
    MEASURES,
    NUMERIC_FEATURES,
    PREPARED,
    RAW,
    cells,
    apply_cleaning,
    format_each,
    quartiles,
)
from stayscope.schema import SKEWED_COLUMNS

_CLIPPED = """CASE WHEN value < lower_bound THEN lower_bound
    WHEN value > upper_bound THEN upper_bound ELSE value END"""
_IMPUTED_AND_CLIPPED = (
    "least(greatest(coalesce(value, median), lower_bound), upper_bound)"
)
_HOT_SLOTS = (
    "coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot_slots"
)


def _pivot(
    value_expr: str, columns: Iterable[str], unpivoted: str, more: str = ""
) -> str:
    """Pivot to one row per booking, using ``value_expr`` as each column's value."""
    aggregations = format_each(
        "max(result) FILTER (column_name = '{0}') AS {0}", columns
    )
    return f"""
    SELECT booking_id, {aggregations}{more}
    FROM (SELECT *, {value_expr} AS result FROM {unpivoted}) GROUP BY booking_id"""


def _encoding_ctes(
    train_table: str, input_table: str, columns: Iterable[str], slot_offset: int
) -> str:
    """Build CTEs that fit ``vocabulary`` on the training table and encode the input as ``coded``."""
    category_expr = "coalesce(value, 'Missing') AS category"
    return f"""
    vocabulary AS (
        SELECT column_name, category, count(*) AS row_count,
            (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code,
            (row_number() OVER (ORDER BY place, category) - 1 + {slot_offset})::INT AS slot
        FROM (SELECT *, {category_expr} FROM {cells(train_table, columns, "VARCHAR")})
        GROUP BY column_name, place, category),
    coded AS (
        FROM (SELECT *, {category_expr} FROM {cells(input_table, columns, "VARCHAR")})
        LEFT JOIN vocabulary USING (column_name, category))"""


_MEASURES = f"""{RAW}, {FEED},
    history AS {cells("raw", MEASURES, "DOUBLE")},
    incoming AS {cells("feed", MEASURES, "DOUBLE")}"""
_WITH_QUARTILES = f"incoming JOIN {quartiles('history')} USING (column_name)"
_FITTED = f"""{PREPARED}, {LABELLED_FEED},
    new_rows AS ({apply_cleaning("labelled")}),
    filled AS (
        SELECT column_name, place, fill, coalesce(value, fill) AS value
        FROM (
            SELECT *, coalesce(median(value) OVER (PARTITION BY column_name), 0) AS fill
            FROM {cells("prepared", NUMERIC_FEATURES, "DOUBLE")})),
    rules AS (
        SELECT column_name, place AS slot, fill AS median, lower_bound, upper_bound,
            if(min(clipped) = max(clipped), min(clipped), avg(clipped)) AS mean,
            if(min(clipped) = max(clipped), 1, stddev_pop(clipped)) AS scale,
            min(clipped) = max(clipped) AS is_constant
        FROM (
            SELECT *, {_CLIPPED} AS clipped
            FROM filled JOIN {quartiles("filled")} USING (column_name))
        GROUP BY column_name, place, fill, lower_bound, upper_bound),
    ruled AS (FROM {cells("new_rows", NUMERIC_FEATURES, "DOUBLE")} JOIN rules USING (column_name)),
    {_encoding_ctes("prepared", "new_rows", CATEGORICAL_FEATURES, 24)},
    indicators AS (
        SELECT booking_id, {_HOT_SLOTS}, (SELECT 24 + count(*) FROM vocabulary)::INT AS width
        FROM coded GROUP BY booking_id)"""

MEDIAN_FILLED_SQL = f"""
WITH {_MEASURES}
{_pivot("if(value_count > 0, coalesce(value, median), NULL)", MEASURES, _WITH_QUARTILES)}
"""

IQR_CLIPPED_SQL = f"""
WITH {_MEASURES}
{_pivot(f"if(value_count > 0, {_CLIPPED}, NULL)", MEASURES, _WITH_QUARTILES)}
"""

STANDARD_SCALED_SQL = f"""
WITH {_MEASURES},
    moments AS (
        SELECT column_name, avg(value) AS mean,
            if(min(value) = max(value), 1, stddev_pop(value)) AS scale
        FROM history GROUP BY column_name)
{_pivot("(value - mean) / scale", MEASURES, "incoming JOIN moments USING (column_name)")}
"""

MODE_FILLED_SQL = f"""
WITH {RAW}, {FEED},
    incoming AS {cells("feed", CATEGORIES, "VARCHAR")},
    modes AS (
        SELECT column_name, value AS commonest FROM {cells("raw", CATEGORIES, "VARCHAR")}
        WHERE value IS NOT NULL GROUP BY column_name, value
        QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) = 1)
{_pivot("coalesce(value, commonest)", CATEGORIES, "incoming LEFT JOIN modes USING (column_name)")}
"""

ORDINAL_CODES_SQL = f"""
WITH {RAW}, {FEED}, {_encoding_ctes("raw", "feed", CATEGORIES, 0)}
{_pivot("coalesce(code, -1)", CATEGORIES, "coded")}
"""

HOT_SLOTS_SQL = f"""
WITH {RAW}, {FEED}, {_encoding_ctes("raw", "feed", CATEGORIES, 0)}
SELECT booking_id, (SELECT count(*) FROM vocabulary)::INT AS width, {_HOT_SLOTS}
FROM coded GROUP BY booking_id
"""

NUMERIC_RULES_SQL = (
    f"WITH {_FITTED} SELECT * RENAME (column_name AS feature) FROM rules"
)

VOCABULARY_SQL = (
    f"WITH {_FITTED} SELECT * RENAME (column_name AS feature) FROM vocabulary"
)

LINEAR_MATRIX_SQL = f"""
WITH {_FITTED}
SELECT * FROM ({_pivot(f"({_IMPUTED_AND_CLIPPED} - mean) / scale", NUMERIC_FEATURES, "ruled")})
JOIN indicators USING (booking_id)
"""

TREE_MATRIX_SQL = f"""
WITH {_FITTED}
SELECT * FROM ({_pivot(_IMPUTED_AND_CLIPPED, NUMERIC_FEATURES, "ruled")}) JOIN indicators USING (booking_id)
"""

BOOSTING_MATRIX_SQL = f"""
WITH {_FITTED}
SELECT * FROM ({_pivot(_IMPUTED_AND_CLIPPED, NUMERIC_FEATURES, "ruled")})
JOIN ({_pivot("coalesce(code, -1)", CATEGORICAL_FEATURES, "coded")}) USING (booking_id)
"""

CLIPPED_SKEWED_SQL = f"""
WITH {PREPARED},
    skewed AS {cells("prepared", SKEWED_COLUMNS, "DOUBLE")},
    bounded AS (FROM skewed JOIN {quartiles("skewed")} USING (column_name))
{_pivot(
    _CLIPPED,
    SKEWED_COLUMNS,
    "bounded",
    more=", (count(*) FILTER (result <> value))::INT AS clipped_values",
)}
"""
