"""DuckDB SQL equivalents of the log summary queries in :mod:`stayscope.queries.tuning`."""

from stayscope.queries.evaluation_sql import all_metrics
from stayscope.queries.inputs_sql import PREPARED, VALID_SCORES, format_each

_TIMING_COLUMNS = ("fit_time", "score_time")
_CANDIDATES_CTE = f"""
    trials AS (
        SELECT DISTINCT * REPLACE ({format_each("if(isnan({0}), NULL, {0}) AS {0}", ["score", *_TIMING_COLUMNS])})
        FROM search_trials WHERE fold BETWEEN 0 AND 4),
    candidates AS (
        SELECT search_id, candidate, arg_min(model_name, fold) AS model_name,
            arg_min(params, fold) AS params,
            {format_each("max(score) FILTER (fold = {0}) AS split{0}_test_score", range(5))},
            if(count(score) = 5, list_avg(list_sort(list(score))), NULL) AS mean_test_score,
            if(count(score) = 5, stddev_pop(score), NULL) AS std_test_score,
            (rank() OVER (PARTITION BY search_id ORDER BY mean_test_score DESC NULLS LAST))::INT
                AS rank_test_score,
            {format_each("avg({0}) AS mean_{0}, stddev_pop({0}) AS std_{0}", _TIMING_COLUMNS)}
        FROM trials GROUP BY search_id, candidate)"""

RANKED_CANDIDATES_SQL = f"WITH {_CANDIDATES_CTE} SELECT * FROM candidates"

TOP_CANDIDATES_SQL = f"""
WITH {_CANDIDATES_CTE}
SELECT search_id,
    (row_number() OVER (PARTITION BY search_id ORDER BY mean_test_score DESC, candidate))::INT
        AS position,
    candidate, model_name, params, mean_test_score, position = 1 AS is_best
FROM candidates WHERE mean_test_score IS NOT NULL QUALIFY position <= 15
"""

RUN_SUMMARY_SQL = f"""
WITH {PREPARED}, {VALID_SCORES},
    winners AS (
        FROM ({TOP_CANDIDATES_SQL}) WHERE is_best
        QUALIFY search_id = max(search_id) OVER (PARTITION BY model_name))
SELECT model_name, (SELECT count(*) FROM raw) AS raw_rows,
    (SELECT count(*) FROM prepared) AS prepared_rows, search_id, params AS best_params,
    mean_test_score AS best_cv_score, test_rows, accuracy, precision, recall, f1, roc_auc, mcc,
    mean_test_score - roc_auc AS overfit_gap
FROM winners JOIN {all_metrics("scores")} USING (model_name)
"""
