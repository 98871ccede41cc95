"""DuckDB SQL reference queries for :mod:`stayscope.queries.evaluation`."""

from stayscope.operators.comparison import HEADLINE_METRICS
from stayscope.operators.ranking import METRICS
from stayscope.queries.evaluation import COMPARED_MODELS
from stayscope.queries.inputs_sql import (
    RAW,
    VALID_SCORES,
    cells,
    format_each,
    string_literals,
)


def confusion_counts(threshold: str = "0.5") -> str:
    """Build SQL for the confusion matrix counts of label ``y`` and probability ``p``."""
    return f"""
    count(*) FILTER (y = 0 AND p < {threshold}) AS tn,
    count(*) FILTER (y = 0 AND p >= {threshold}) AS fp,
    count(*) FILTER (y = 1 AND p < {threshold}) AS fn,
    count(*) FILTER (y = 1 AND p >= {threshold}) AS tp"""


_METRIC_FORMULAS = """
    (tp + tn) / (tn + fp + fn + tp) AS accuracy,
    coalesce((tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2, accuracy)
        AS balanced_accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(tn / nullif(tn + fp, 0), 0) AS specificity,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    coalesce(5 * tp / nullif(5 * tp + 4 * fn + fp, 0), 0) AS f2,
    coalesce((tp::HUGEINT * tn - fp::HUGEINT * fn)
        / nullif(sqrt((tp + fp)::HUGEINT * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0) AS mcc,
    2 * (tp * tn - fp * fn) / nullif((tp + fp) * (fp + tn) + (tp + fn) * (fn + tn), 0)
        AS cohen_kappa"""


def all_metrics(table: str, group_keys: str = "model_name") -> str:
    """Build a subquery for all metrics per group; ROC-AUC uses the positives' mid-ranks."""
    return f"""(
    SELECT {group_keys}, count(*) AS test_rows, {confusion_counts()}, {_METRIC_FORMULAS},
        tp + fn AS positives, tn + fp AS negatives,
        (sum(y * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
            AS roc_auc,
        coalesce(avg(share_at_or_above) FILTER (y = 1), 0) AS average_precision_pr_auc,
        avg(pow(p - y, 2)) AS brier_score, -avg(ln(if(y = 1, safe, 1 - safe))) AS log_loss
    FROM (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
            avg(y) OVER (PARTITION BY {group_keys} ORDER BY p DESC) AS share_at_or_above,
            least(greatest(p, pow(2, -52)), 1 - pow(2, -52)) AS safe
        FROM {table} WINDOW rising AS (PARTITION BY {group_keys} ORDER BY p))
    GROUP BY {group_keys})"""


def _cumulative_counts_cte(table: str) -> str:
    return f"""
    ladder AS (
        SELECT model_name, p, row_number() OVER falling AS point,
            (sum(sum(y)) OVER falling)::BIGINT AS tp, (sum(sum(1 - y)) OVER falling)::BIGINT AS fp,
            sum(sum(y)) OVER (PARTITION BY model_name) AS positives,
            sum(sum(1 - y)) OVER (PARTITION BY model_name) AS negatives
        FROM {table} GROUP BY model_name, p
        WINDOW falling AS (PARTITION BY model_name ORDER BY p DESC))"""


def _roc_curves(table: str) -> str:
    return f"""{_cumulative_counts_cte(table)},
    corners AS (
        FROM ladder WHERE positives > 0 AND negatives > 0
        WINDOW falling AS (PARTITION BY model_name ORDER BY p DESC)
        QUALIFY (lag(tp) OVER falling + lead(tp) OVER falling = 2 * tp
            AND lag(fp) OVER falling + lead(fp) OVER falling = 2 * fp) IS NOT TRUE)
    SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY p DESC) AS point,
        p AS threshold, tp, fp, fp / negatives AS fpr, tp / positives AS tpr
    FROM corners
    UNION ALL
    SELECT DISTINCT model_name, 0, NULL, 0, 0, 0, 0 FROM corners"""


_COMMON_SCORES = f"""{VALID_SCORES},
    common AS (
        FROM scores WHERE model_name IN ({string_literals(COMPARED_MODELS)})
        QUALIFY count(*) OVER (PARTITION BY booking_id) = {len(COMPARED_MODELS)})"""

PROBABILITIES_SQL = """
WITH answers AS (
        SELECT DISTINCT model_name, booking_id, y_true,
            if(y_probability BETWEEN 0 AND 1, y_probability, NULL) AS p,
            if(isfinite(margin), margin, NULL) AS m, if(vote IN (0, 1), vote, NULL) AS v
        FROM score_log),
    models AS (
        SELECT model_name, min(m) AS lo, max(m) AS hi,
            CASE WHEN count(p) > 0 THEN 'probability' WHEN count(m) > 0 THEN 'margin'
                 ELSE 'vote' END AS source
        FROM answers GROUP BY model_name)
SELECT model_name, booking_id, y_true, source,
    CASE source WHEN 'probability' THEN p WHEN 'margin' THEN (m - lo) / (hi - lo + 1e-9)
        ELSE v END AS y_probability
FROM answers JOIN models USING (model_name)
"""

MODEL_METRICS_SQL = f"""
WITH scores AS (
    SELECT model_name, y_true AS y, y_probability AS p FROM ({PROBABILITIES_SQL})
    WHERE y_true IN (0, 1) AND y_probability IS NOT NULL)
SELECT model_name, {format_each("{0}", METRICS)}, 0.5::DOUBLE AS threshold, test_rows
FROM {all_metrics("scores")}
"""

PREDICTIONS_SQL = f"""
WITH {VALID_SCORES}
SELECT model_name, booking_id, y AS y_true, (p >= 0.5)::BIGINT AS y_pred, p AS y_probability
FROM scores
"""

THRESHOLD_METRICS_SQL = f"""
WITH {VALID_SCORES}
SELECT model_name, count(*) AS test_rows, {confusion_counts()}, {_METRIC_FORMULAS}
FROM scores GROUP BY model_name
"""

CLASS_REPORT_SQL = f"""
WITH {VALID_SCORES},
    judged AS (SELECT model_name, y, (p >= 0.5)::INT AS guess, unnest([0, 1]) AS class FROM scores),
    classes AS (
        SELECT model_name, class::VARCHAR AS line,
            coalesce(avg((y = class)::INT) FILTER (guess = class), 0) AS precision,
            coalesce(avg((guess = class)::INT) FILTER (y = class), 0) AS recall,
            coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
            count(*) FILTER (y = class) AS support
        FROM judged WHERE class IN (y, guess) GROUP BY model_name, class)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, avg(((p >= 0.5)::INT = y)::INT), count(*)
FROM scores GROUP BY model_name
UNION ALL
SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg',
    {format_each("sum({0} * support) / sum(support)", ["precision", "recall", "f1"])}, sum(support)::BIGINT
FROM classes GROUP BY model_name
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {VALID_SCORES},
    swept AS (
        SELECT model_name, step, {confusion_counts("step / 100")}, {_METRIC_FORMULAS}
        FROM (SELECT *, unnest(range(101)) AS step FROM scores) GROUP BY model_name, step)
SELECT model_name, step::INT AS threshold_percent, tn, fp, fn, tp, precision, recall, f1, mcc,
    row_number() OVER (PARTITION BY model_name ORDER BY mcc DESC, step) = 1 AS is_best
FROM swept
"""

CALIBRATION_SQL = f"""
WITH {VALID_SCORES}
SELECT model_name, len([edge FOR edge IN range(1, 10) IF edge / 10 < p])::INT AS bin,
    count(*) AS bin_count, avg(p) AS mean_probability, avg(y) AS positive_share
FROM scores GROUP BY 1, 2
"""

RANKING_METRICS_SQL = f"""
WITH {VALID_SCORES}
SELECT model_name, positives, negatives, roc_auc, average_precision_pr_auc
FROM {all_metrics("scores")}
"""

ROC_CURVES_SQL = f"WITH {VALID_SCORES}, {_roc_curves('scores')}"

COMMON_ROC_CURVES_SQL = f"WITH {_COMMON_SCORES}, {_roc_curves('common')}"

PRECISION_RECALL_SQL = f"""
WITH {VALID_SCORES}, {_cumulative_counts_cte("scores")}
SELECT model_name, point, p AS threshold, tp / (tp + fp) AS precision,
    if(positives = 0, 1, tp / positives) AS recall
FROM ladder
UNION ALL
SELECT DISTINCT model_name, 0, NULL, 1, 0 FROM ladder
"""

PROBABILITY_HISTOGRAMS_SQL = f"""
WITH {VALID_SCORES},
    spans AS (
        SELECT model_name, if(min(p) = max(p), 0.5, 0) AS padding, min(p) - padding AS lo,
            max(p) + padding AS hi, (hi - lo) / 30 AS width
        FROM scores GROUP BY model_name),
    binned AS (
        SELECT *, least(29, floor(30 * (p - lo) / (hi - lo))) AS own_bin, unnest(range(30)) AS step
        FROM scores JOIN spans USING (model_name))
SELECT model_name, y AS y_true, step::INT AS bin, lo + step * width AS lower_edge,
    lower_edge + width AS upper_edge, count(*) FILTER (own_bin = step) AS bin_count,
    bin_count / (count(*) * width) AS density
FROM binned GROUP BY model_name, y, step, lo, width
"""

AGENT_METRICS_SQL = f"""
WITH {VALID_SCORES}, {RAW},
    by_agent AS (
        SELECT model_name, coalesce(agent::BIGINT::VARCHAR, 'Missing') AS agent, y, p
        FROM scores JOIN raw USING (booking_id))
SELECT model_name, agent, test_rows, positives, accuracy, brier_score, roc_auc
FROM {all_metrics("by_agent", "model_name, agent")}
"""

MODEL_RANKING_SQL = f"""
WITH {_COMMON_SCORES}
SELECT model_name,
    (row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, f1 DESC, mcc DESC, model_name))::INT
        AS rank,
    test_rows, {format_each("{0}", METRICS)}
FROM {all_metrics("common")}
"""

METRIC_BY_METRIC_SQL = f"""
WITH ranking AS ({MODEL_RANKING_SQL})
SELECT model_name, column_name AS metric, value, rank AS model_rank,
    if(value IS NULL, NULL, rank() OVER (PARTITION BY column_name ORDER BY value DESC))::INT
        AS metric_rank
FROM {cells("ranking", HEADLINE_METRICS, "DOUBLE", keep="model_name, rank")}
"""
