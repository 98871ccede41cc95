"""DuckDB SQL equivalents of the final results of :mod:`stayscope.queries.streams`."""

from stayscope.queries.evaluation_sql import confusion_counts
from stayscope.queries.inputs_sql import (
    FEED,
    TOTAL_GUESTS,
    LABELLED_FEED,
    VALID_SCORES,
    apply_cleaning,
    format_each,
    deduplicate,
    label,
)
from stayscope.schema import DATA_COLUMNS

FINALIZED_BOOKINGS_SQL = f"""
WITH {LABELLED_FEED},
    settled AS ({deduplicate("labelled WHERE is_canceled IS NOT NULL")})
{apply_cleaning("settled")}
"""

DAILY_ANOMALIES_SQL = f"""
WITH {FEED}
SELECT make_timestamp(epoch_us(recorded_at))::DATE AS day, count(*) AS bookings,
    {format_each("count(*) - count({0})", DATA_COLUMNS, " + ")} AS missing_cells,
    count(*) FILTER ({TOTAL_GUESTS} = 0) AS zero_total_guests,
    count(*) FILTER (adr < 0) AS negative_adr,
    count(*) FILTER (outcome = 1) AS canceled, count(*) FILTER (outcome = 0) AS not_canceled,
    count(*) - count(is_canceled) AS missing_labels,
    count(is_canceled) - count(outcome) AS unknown_labels
FROM (SELECT *, {label("is_canceled")} AS outcome FROM feed) GROUP BY 1
"""

DAILY_CONFUSION_SQL = f"""
WITH {VALID_SCORES}
SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE AS day, {confusion_counts()},
    (tn + tp) / count(*) AS accuracy, avg(pow(p - y, 2)) AS brier_score
FROM scores GROUP BY 1, 2
"""
