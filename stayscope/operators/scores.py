"""Normalize model outputs to the evaluation schema: ``y_true`` and ``y_probability``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.functions.values import is_finite
from stayscope.operators.joins import join_lookup
from stayscope.schema import ID

MODEL = "model_name"
TRUTH = "y_true"
SCORE = "y_probability"
PREDICTION = "y_pred"
THRESHOLD = 0.5

# Added to a model's margin range to avoid division by zero when all margins are equal.
MARGIN_EPSILON = 1e-9


def predicted_label(threshold: float = THRESHOLD) -> Column:
    """Predict 1 at or above the threshold, unlike MLlib, which predicts 0 at exactly 0.5."""
    return (F.col(SCORE) >= threshold).cast("bigint").alias(PREDICTION)


def is_valid_score() -> Column:
    """Check whether a row has a 0/1 label and a probability within [0, 1]."""
    return F.col(TRUTH).isin(0, 1) & F.col(SCORE).between(0, 1)


def select_valid_scores(score_log: DataFrame) -> DataFrame:
    """Return the valid rows of a score log, deduplicated."""
    return score_log.filter(is_valid_score()).select(MODEL, ID, TRUTH, SCORE).distinct()


def select_common_scores(score_log: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return the valid scores of bookings scored by all ``models``.

    A single aggregation by booking both deduplicates the log and aligns scores across models.
    """
    valid_df = score_log.filter(is_valid_score() & F.col(MODEL).isin(*models))

    def build_score_struct(model: str) -> Column:
        is_model = F.col(MODEL) == model
        values = [
            F.max(F.when(is_model, F.col(name))).alias(name) for name in (TRUTH, SCORE)
        ]
        return F.struct(F.lit(model).alias(MODEL), *values)

    return (
        valid_df.groupBy(ID)
        .agg(F.array(*map(build_score_struct, models)).alias("answers"))
        .filter(F.size(F.array_compact(f"answers.{SCORE}")) == len(models))
        .select(ID, F.inline("answers"))
    )


def to_probabilities(score_log: DataFrame) -> DataFrame:
    """Convert each logged output to a score in [0, 1] using its model's best available ``source``.

    In order of preference: probabilities are used as is, margins are min-max scaled per model,
    and hard votes map to 0 or 1. Rows with no valid value for their model's source score null.
    """
    probability = F.when(F.col(SCORE).between(0, 1), F.col(SCORE))
    margin = F.when(is_finite(F.col("margin")), F.col("margin"))
    vote = F.when(F.col("vote").isin(0, 1), F.col("vote").cast("double"))
    source = (
        F.when(F.count(probability) > 0, "probability")
        .when(F.count(margin) > 0, "margin")
        .otherwise("vote")
    )
    model_stats = score_log.groupBy(MODEL).agg(
        source.alias("source"),
        F.min(margin).alias("lowest"),
        F.max(margin).alias("highest"),
    )
    rescaled = (margin - F.col("lowest")) / (
        F.col("highest") - F.col("lowest") + MARGIN_EPSILON
    )
    score = (
        F.when(F.col("source") == "probability", probability)
        .when(F.col("source") == "margin", rescaled)
        .otherwise(vote)
    )
    deduped_df = score_log.select(MODEL, ID, TRUTH, SCORE, "margin", "vote").distinct()
    return join_lookup(deduped_df, model_stats, [MODEL]).select(
        MODEL, ID, TRUTH, "source", score.alias(SCORE)
    )
