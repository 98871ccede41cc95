"""A quality classifier using gradient-boosted trees over document-level text statistics.

The model is trained on a bounded sample of labelled documents, then scores each document within
its existing partition. Text is never shuffled, and scores depend only on the text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.llm.boosted_trees import BoostedTrees, BoostingConfig
from stayscope.llm.corpus import DOC_ID, TEXT, to_utf8_bytes
from stayscope.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from stayscope.sources import documents
from stayscope.sources.scratch import materialize

MAX_TRAINING_ROWS = 50_000
QUALITY_THRESHOLD = 0.3

_MODEL_ARRAY_NAMES = ("features", "thresholds", "leaves")
_HASH_SPACE_SIZE = 2**40


@dataclass(frozen=True)
class QualityClassifier:
    """Predicts the probability that a text has label 1. Null text is treated as empty."""

    trees: BoostedTrees

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        max_training_rows: int = MAX_TRAINING_ROWS,
        config: BoostingConfig = BoostingConfig(),
    ) -> "QualityClassifier":
        """Train on at most ``max_training_rows`` labelled documents, sampled by id hash.

        Documents and labels are deduplicated by id. A document is excluded if its id is null or
        its non-null labels are not all 0 or all 1. If no labelled documents remain, the model
        scores every text as 0.5.
        """

        @F.arrow_udf("array<float>")
        def extract_features(texts: pa.Array) -> pa.Array:
            return pa.array(
                list(compute_text_statistics(texts)), pa.list_(pa.float32())
            )

        sample = _sample_labelled_documents(
            docs, labels, label_column, max_training_rows
        )
        examples = (
            docs.select(DOC_ID, TEXT)
            .join(F.broadcast(sample), DOC_ID)
            .select(
                DOC_ID,
                "label",
                extract_features(to_utf8_bytes(TEXT)).alias("statistics"),
            )
            .groupBy(DOC_ID, "label")
            .agg(F.min("statistics").alias("statistics"))
            .toArrow()
            .sort_by(DOC_ID)
        )
        features = examples["statistics"].combine_chunks().flatten().to_numpy()
        targets = examples["label"].to_numpy()
        return cls(
            BoostedTrees.fit(
                features.reshape(-1, len(STATISTIC_NAMES)), targets, config
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        """Load a classifier written by :meth:`save`."""
        saved = documents.read_json(spark, path)
        if saved is None or saved["statistics"] != list(STATISTIC_NAMES):
            raise ValueError(
                f"{path} holds no classifier over the present text statistics"
            )
        return cls(
            BoostedTrees(
                saved["bias"], *(np.array(saved[name]) for name in _MODEL_ARRAY_NAMES)
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier as one JSON file."""
        arrays = {
            name: np.nan_to_num(getattr(self.trees, name)).tolist()
            for name in _MODEL_ARRAY_NAMES
        }
        documents.write_json(
            spark,
            path,
            {"statistics": STATISTIC_NAMES, "bias": self.trees.bias, **arrays},
        )

    def score(self, text: Column | str = TEXT) -> Column:
        """Return the quality score for a text column. The score is never null."""
        trees = self.trees

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(trees.probabilities(compute_text_statistics(texts)))

        return quality(to_utf8_bytes(text))

    def keep_accepted(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, preserving duplicates and all columns."""
        return docs.filter(self.score() >= threshold)


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Return up to ``max_rows`` valid labels, choosing those with the lowest id hashes."""
    label_bounds = labels.groupBy(DOC_ID).agg(
        F.min(label_column).alias("label"), F.max(label_column).alias("top")
    )
    valid_labels = materialize(
        label_bounds.filter("label = top AND double(label) IN (0, 1)")
        .join(docs.select(DOC_ID).distinct(), DOC_ID, "left_semi")
        .select(DOC_ID, F.col("label").cast("double"))
    )
    id_hash = F.pmod(F.xxhash64(DOC_ID), F.lit(_HASH_SPACE_SIZE))
    # Downsample first to keep the final sort small, regardless of the number of partitions.
    fraction = (2 * max_rows + 100) / max(valid_labels.count(), 1)
    return (
        valid_labels.filter(id_hash < fraction * _HASH_SPACE_SIZE)
        .orderBy(id_hash, DOC_ID)
        .limit(max_rows)
    )
