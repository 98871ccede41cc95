"""Classification metrics as expressions over the confusion matrix columns ``tn, fp, fn, tp``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CONFUSION_CELLS = ("tn", "fp", "fn", "tp")


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0)"


# Products of counts overflow 64-bit integers on large test sets. The determinant uses exact
# decimals to avoid catastrophic cancellation; all other products use doubles.
_DETERMINANT = "double(CAST(tp AS DECIMAL(19)) * tn - CAST(fp AS DECIMAL(19)) * fn)"
_ACCURACY = "try_divide(tp + tn, tn + fp + fn + tp)"
_RECALL = _safe_divide_sql("tp", "tp + fn")
_SPECIFICITY = _safe_divide_sql("tn", "tn + fp")
_METRIC_FORMULAS = {
    "accuracy": _ACCURACY,
    "balanced_accuracy": (
        f"if(tp + fn > 0 AND tn + fp > 0, ({_RECALL} + {_SPECIFICITY}) / 2, {_ACCURACY})"
    ),
    "precision": _safe_divide_sql("tp", "tp + fp"),
    "recall": _RECALL,
    "specificity": _SPECIFICITY,
    "f1": _safe_divide_sql("2 * tp", "2 * tp + fp + fn"),
    "f2": _safe_divide_sql("5 * tp", "5 * tp + 4 * fn + fp"),
    "mcc": _safe_divide_sql(
        _DETERMINANT, "sqrt(double(tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))"
    ),
    "cohen_kappa": (
        f"try_divide(2 * {_DETERMINANT}, double(tp + fp) * (fp + tn) + double(tp + fn) * (fn + tn))"
    ),
}


def confusion_total() -> Column:
    """Return the total sample count of a confusion matrix."""
    return F.expr(" + ".join(CONFUSION_CELLS))


def confusion_metrics(*names: str) -> dict[str, Column]:
    """Return expressions for the named confusion matrix metrics, or all nine by default.

    If a denominator is zero, accuracy and Cohen's kappa are null and the other metrics are 0.
    """
    return {name: F.expr(_METRIC_FORMULAS[name]) for name in names or _METRIC_FORMULAS}
