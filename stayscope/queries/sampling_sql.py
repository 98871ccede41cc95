"""DuckDB SQL equivalent of the only non-random query in :mod:`stayscope.queries.sampling`."""

from stayscope.queries.inputs_sql import PREPARED

CLASS_WEIGHTS_SQL = f"""
WITH {PREPARED}
SELECT booking_id, is_canceled, count(*) OVER (PARTITION BY is_canceled) AS class_rows,
    count(*) OVER () / (count(DISTINCT is_canceled) OVER () * class_rows) AS weight
FROM prepared
"""
