"""Fit MLlib models on feature vectors, score rows and extract feature importances."""

import logging
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import (
    LogisticRegressionModel,
    ProbabilisticClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.concurrency import run_concurrently
from stayscope.features.preprocessor import FEATURES, Preprocessor
from stayscope.features.recipe import DEFAULT_PREPROCESSING_CONFIG, Recipe
from stayscope.functions.values import clip
from stayscope.models.blocks import map_features
from stayscope.models.ensemble import TreeEnsemble
from stayscope.models.families import (
    IS_VALIDATION,
    VALIDATION_MODULUS,
    ModelFamily,
    Hyperparameters,
)
from stayscope.models.newton import LinearModel
from stayscope.operators.sampling import (
    ClassCounts,
    balanced_weight,
    class_sizes,
    random_sort_key,
)
from stayscope.operators.scores import SCORE, TRUTH
from stayscope.schema import ID, LABEL, SEED
from stayscope.sources.scratch import materialize

# Models that use compact rows instead of feature vectors for training and scoring.
CompactModel = TreeEnsemble | LinearModel

WEIGHT = "_weight"

# Every training pass incurs per-task overhead, so small tables use at most FEW_TASKS partitions
# until each holds ROWS_PER_FULL_TASK rows. At MAX_TASKS, partitions grow in size instead of number.
FEW_TASKS = 8
ROWS_PER_FULL_TASK = 100_000
MAX_TASKS = 32_768

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSet:
    """Materialized training rows with the class counts, preprocessor and seed all models share."""

    rows: DataFrame
    class_sizes: ClassCounts
    preprocessor: Preprocessor
    seed: int = SEED

    @classmethod
    def of(
        cls, df: DataFrame, config: Recipe = DEFAULT_PREPROCESSING_CONFIG
    ) -> "TrainingSet":
        """Compute class counts and fit the preprocessor concurrently."""
        jobs = [partial(class_sizes, df), partial(Preprocessor.fit, df, config)]
        return cls(df, *run_concurrently(df.sparkSession, jobs))

    @property
    def row_count(self) -> int:
        """Return the number of training rows."""
        return sum(self.class_sizes.values())

    def checked_width(self, family: ModelFamily) -> int:
        """Return the feature vector size, raising ValueError if it exceeds the family's limit."""
        width = self.preprocessor.width(family.encoding)
        if width > family.max_width:
            raise ValueError(
                f"{family.title} can hold {family.max_width:,} features, not {width:,}; "
                "drop free-text columns or raise the recipe's min_category_rows"
            )
        return width

    def vectors(
        self, family: ModelFamily, max_base_partitions: int = FEW_TASKS
    ) -> DataFrame:
        """Materialize the family's feature vectors with deterministic partitioning and order.

        MLlib seeds bootstrap samples and split candidates per partition, so a fixed layout makes
        the model reproducible on any cluster. Hash partitioning by id also evens out input skew.
        """
        self.checked_width(family)
        base_partitions = min(
            math.ceil(self.row_count / family.rows_per_task), max_base_partitions
        )
        num_partitions = min(
            max(1, base_partitions, math.ceil(self.row_count / ROWS_PER_FULL_TASK)),
            MAX_TASKS,
        )
        vectors = self.preprocessor.vectors(self.rows, family.encoding)
        return materialize(
            vectors.repartition(num_partitions, ID).sortWithinPartitions(ID)
        )


def is_validation_row(seed: int) -> Column:
    """Return a boolean column that flags the validation rows used for early stopping."""
    return (
        F.pmod(random_sort_key(ID, f"early stopping:{seed}"), F.lit(VALIDATION_MODULUS))
        == 0
    )


def fit_model(
    vectors: DataFrame,
    family: ModelFamily,
    params: Hyperparameters,
    class_counts: ClassCounts,
    seed: int = SEED,
) -> Model:
    """Fit one hyperparameter configuration on ``vectors``, given its row count per class."""
    if not class_counts:
        raise ValueError(f"There are no rows to fit a {family.title} on")
    balanced = params.get("class_weight") == "balanced"
    train_df = vectors.withColumns(
        {
            WEIGHT: balanced_weight(class_counts) if balanced else F.lit(1.0),
            IS_VALIDATION: is_validation_row(seed),
        }
    )
    logger.info(
        "Fitting %s with %s on %d rows",
        family.title,
        params,
        sum(class_counts.values()),
    )
    estimator = family.estimator(params, sum(class_counts.values()))
    if estimator.hasParam("seed"):
        estimator.setSeed(seed)
    return (
        estimator.setFeaturesCol(FEATURES)
        .setLabelCol(LABEL)
        .setWeightCol(WEIGHT)
        .fit(train_df)
    )


def score_vectors(model: Model | CompactModel, vectors: DataFrame) -> DataFrame:
    """Add the predicted cancellation probability and rename the label column to ``y_true``."""
    if isinstance(model, CompactModel):
        scored_df = vectors.withColumn(
            SCORE, map_features(model.probabilities, "double")
        )
        return scored_df.withColumnRenamed(LABEL, TRUTH)
    if isinstance(model, ProbabilisticClassificationModel):
        probability = vector_to_array(F.col("probability"))[1]
    else:
        # Weighted leaf means come from subtracting sums, so rounding can push them outside [0, 1].
        probability = clip(F.col("prediction"), 0.0, 1.0)
    return (
        model.transform(vectors)
        .withColumn(SCORE, probability)
        .withColumnRenamed(LABEL, TRUTH)
    )


def slot_importances(model: Model | CompactModel) -> np.ndarray:
    """Return each feature slot's signed coefficient or normalized impurity-based importance."""
    if isinstance(model, CompactModel):
        return model.importances
    if isinstance(model, LogisticRegressionModel):
        return model.coefficients.toArray()
    return model.featureImportances.toArray()


def tree_count(model: Model | TreeEnsemble) -> int:
    """Return the number of trees in a forest, or the number of retained boosting rounds."""
    return len(model.trees) if isinstance(model, TreeEnsemble) else model.getNumTrees
