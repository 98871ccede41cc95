"""Ranking-based model evaluation: exact ROC-AUC, average precision and curves."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayscope.functions.metrics import (
    CONFUSION_CELLS,
    confusion_metrics,
    confusion_total,
)
from stayscope.functions.values import clip, safe_divide
from stayscope.operators.distributions import HISTOGRAM_BINS, histograms
from stayscope.operators.joins import join_lookup
from stayscope.operators.ordering import running_totals
from stayscope.operators.scores import MODEL, SCORE, THRESHOLD, TRUTH
from stayscope.sources.scratch import materialize

# The thirteen metrics of a full evaluation, in report order.
METRICS = (
    "accuracy",
    "balanced_accuracy",
    "precision",
    "recall",
    "specificity",
    "f1",
    "f2",
    "roc_auc",
    "average_precision_pr_auc",
    "mcc",
    "cohen_kappa",
    "brier_score",
    "log_loss",
)
# Log loss clips probabilities this far from 0 and 1 to avoid log(0).
PROBABILITY_MARGIN = 2.0**-52
BLOCK_RUNGS = 100_000
SKETCH_POINTS = 2000
SKETCH_ACCURACY = 5000


def score_counts(scored_df: DataFrame, groups: Sequence[str] = (MODEL,)) -> DataFrame:
    """Count the ``positives`` and ``negatives`` at each distinct score of each group."""
    return scored_df.groupBy(*groups, SCORE).agg(
        F.count_if(F.col(TRUTH) == 1).alias("positives"),
        F.count_if(F.col(TRUTH) == 0).alias("negatives"),
    )


@dataclass(frozen=True)
class ScoreLadder:
    """Cumulative class counts at each group's distinct scores, in descending score order.

    Tied scores are aggregated before the shuffle and cumulative counts are range-partitioned, so
    neither a constant model nor one with billions of distinct scores overloads a task. All
    metrics and curves are cheap to derive from these counts.
    """

    rungs: DataFrame
    groups: tuple[str, ...]

    @classmethod
    def of(
        cls, scored_df: DataFrame, groups: Sequence[str] = (MODEL,)
    ) -> "ScoreLadder":
        """Build cumulative counts from scored rows."""
        return cls.of_counts(materialize(score_counts(scored_df, groups)), groups)

    @classmethod
    def of_counts(cls, counts: DataFrame, groups: Sequence[str]) -> "ScoreLadder":
        """Build cumulative counts from materialized :func:`score_counts`."""
        points = counts.withColumns({"falling_score": -F.col(SCORE), "point": F.lit(1)})
        cumulative_df = running_totals(
            points, groups, ["falling_score"], ["positives", "negatives", "point"]
        )
        threshold_counts = cumulative_df.select(
            *counts.columns,
            F.col("point_through").alias("point"),
            F.col("positives_through").alias("tp"),
            F.col("negatives_through").alias("fp"),
            "positives_total",
            "negatives_total",
        )
        return cls(threshold_counts, tuple(groups))

    def materialized(self) -> "ScoreLadder":
        """Materialize the cumulative counts for reuse across metrics and curves."""
        return ScoreLadder(materialize(self.rungs), self.groups)

    def ranking_metrics(self) -> DataFrame:
        """Compute each group's class sizes, ROC-AUC and average precision."""
        return self.rungs.groupBy(*self.groups).agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            _roc_auc(),
            _average_precision(),
        )

    def all_metrics(self, threshold: float = THRESHOLD) -> DataFrame:
        """Compute each group's ``test_rows``, confusion matrix and all thirteen metrics."""
        score = F.col(SCORE)
        positives = F.col("positives")
        negatives = F.col("negatives")
        prediction = (score >= threshold).cast("int")
        cells = [
            n * mask
            for n in (negatives, positives)
            for mask in (1 - prediction, prediction)
        ]
        clipped_score = clip(score, PROBABILITY_MARGIN, 1 - PROBABILITY_MARGIN)
        losses = {
            "brier_score": positives * (1 - score) ** 2 + negatives * score**2,
            "log_loss": -positives * F.log(clipped_score)
            - negatives * F.log(1 - clipped_score),
        }
        row_count = F.sum(positives + negatives)
        return (
            self.rungs.groupBy(*self.groups)
            .agg(
                _roc_auc(),
                _average_precision(),
                *(
                    (F.sum(loss) / row_count).alias(name)
                    for name, loss in losses.items()
                ),
                *(
                    F.sum(count).alias(cell)
                    for cell, count in zip(CONFUSION_CELLS, cells)
                ),
            )
            .withColumns({"test_rows": confusion_total(), **confusion_metrics()})
            .select(*self.groups, "test_rows", *CONFUSION_CELLS, *METRICS)
        )

    def roc_curves(self) -> DataFrame:
        """Compute the ROC curve of each group that has both classes, with point 0 at the origin.

        An intermediate threshold is dropped if the TP and FP increments before and after it are
        equal. Points are filtered and renumbered in blocks. The first row of each block is also
        copied to the previous block, solely to supply the ``lead`` value for its last row.
        """
        point = F.col("point")
        delta = F.struct("positives", "negatives")
        current_block, previous_block = (
            F.floor((point - lag) / BLOCK_RUNGS) for lag in (0, 1)
        )
        block_keys = [*self.groups, "block"]
        block_window = Window.partitionBy(*block_keys).orderBy(point)
        corners = materialize(
            self.rungs.filter("positives_total > 0 AND negatives_total > 0")
            .withColumn("block", F.explode(F.sequence(previous_block, current_block)))
            .withColumn(
                "is_corner",
                (point == 1) | ~delta.eqNullSafe(F.lead(delta).over(block_window)),
            )
            .filter(F.col("is_corner") & (F.col("block") == current_block))
            .select(
                *block_keys,
                F.row_number().over(block_window).alias("point"),
                F.col(SCORE).alias("threshold"),
                "tp",
                "fp",
                F.expr("fp / negatives_total AS fpr"),
                F.expr("tp / positives_total AS tpr"),
            )
        )
        running_count = F.sum("count").over(
            Window.partitionBy(*self.groups).orderBy("block")
        )
        offsets = (
            corners.groupBy(*block_keys)
            .count()
            .withColumn("before", running_count - F.col("count"))
        )
        points = join_lookup(corners, offsets, block_keys).withColumn(
            "point", F.col("before") + point
        )
        return self._with_start(points, tp=0, fp=0, fpr=0.0, tpr=0.0)

    def precision_recall_curves(self) -> DataFrame:
        """Compute precision and recall at every distinct score, with point 0 at recall 0."""
        points = self.rungs.withColumns(
            {
                "threshold": F.col(SCORE),
                "precision": _precision(),
                "recall": F.coalesce(F.try_divide("tp", "positives_total"), F.lit(1.0)),
            }
        )
        return self._with_start(points, precision=1.0, recall=0.0)

    def _with_start(self, points: DataFrame, **start: float) -> DataFrame:
        """Prepend point 0 to each curve, with the ``start`` values and a null threshold."""
        point = F.col("point")
        indices = F.when(point == 1, F.array(F.lit(0), point)).otherwise(F.array(point))
        values = [
            F.when(point == 0, F.lit(value)).otherwise(F.col(name)).alias(name)
            for name, value in {"threshold": None, **start}.items()
        ]
        return points.withColumn("point", F.explode(indices)).select(
            *self.groups, point, *values
        )


def probability_histograms(
    counts: DataFrame, groups: Sequence[str] = (MODEL,), bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute a density histogram per true class from materialized :func:`score_counts`.

    Classes within a group share the same bins.
    """
    class_counts = counts.select(
        *groups,
        F.col(SCORE).alias("value"),
        F.posexplode(F.array("negatives", "positives")).alias(TRUTH, "n"),
    )
    observed = class_counts.filter("n > 0").withColumn(
        TRUTH, F.col(TRUTH).cast("bigint")
    )
    density = F.try_divide("bin_count", F.col("value_count") * F.col("bin_width"))
    binned = histograms(observed, groups, [TRUTH], bins)
    return binned.withColumn("density", density).drop("value_count", "bin_width")


def approx_roc_auc(scored_df: DataFrame, groups: Sequence[str] = (MODEL,)) -> DataFrame:
    """Estimate ROC-AUC from one quantile sketch per class, without shuffling the scores.

    Each class is approximated by 2,000 evenly spaced quantiles. Its CDF error is at most 1/4,000
    plus the sketch's 1/5,000, so the AUC error is at most 0.0009, even for tightly clustered
    scores. The window holds only those 4,000 points per group.
    """
    quantile_levels = F.expr(
        f"array({', '.join(f'{(i + 0.5) / SKETCH_POINTS}D' for i in range(SKETCH_POINTS))})"
    )
    sketches = scored_df.groupBy(*groups, TRUTH).agg(
        F.count("*").alias("rows"),
        F.percentile_approx(SCORE, quantile_levels, SKETCH_ACCURACY).alias("quantiles"),
    )
    is_positive = F.col(TRUTH) == 1
    counts = (
        sketches.withColumn(SCORE, F.explode("quantiles"))
        .groupBy(*groups, SCORE)
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
            F.max(F.when(is_positive, F.col("rows")).otherwise(0)).alias(
                "all_positives"
            ),
            F.max(F.when(~is_positive, F.col("rows")).otherwise(0)).alias(
                "all_negatives"
            ),
        )
    )
    score_window = Window.partitionBy(*groups).orderBy(F.desc(SCORE))
    return (
        counts.withColumn("tp", F.sum("positives").over(score_window))
        .groupBy(*groups)
        .agg(
            F.max("all_positives").alias("positives"),
            F.max("all_negatives").alias("negatives"),
            _roc_auc(),
        )
    )


def _precision() -> Column:
    return F.col("tp") / (F.col("tp") + F.col("fp"))


def _roc_auc() -> Column:
    """Compute ROC-AUC as the fraction of concordant positive-negative pairs; ties count as half."""
    concordant_pairs = F.sum(
        F.col("negatives") * (F.col("tp") - F.col("positives") / 2)
    )
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return F.try_divide(concordant_pairs, total_pairs).alias("roc_auc")


def _average_precision() -> Column:
    mean = safe_divide(F.sum(F.col("positives") * _precision()), F.sum("positives"))
    return mean.alias("average_precision_pr_auc")
