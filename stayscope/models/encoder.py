"""Apply fitted preprocessing to columnar batches before they are cached as blocks.

A hyperparameter search encodes every row once per fold. Spark interprets the loop over a row's
features, so it is much cheaper to vectorize the same arithmetic here, where the data is already
columnar.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import compute

from stayscope.features.categories import UNSEEN_CODE
from stayscope.features.preprocessor import CODES, NUMBERS, Preprocessor
from stayscope.features.recipe import Encoding


@dataclass(frozen=True)
class FeatureEncoder:
    """Converts :meth:`Preprocessor.gathered` output to match :meth:`Preprocessor.compact`.

    It references only plain values, so executors do not need the library installed. A feature's
    ``codes`` entry is None if Spark has already looked up its codes with a join.
    """

    rules: list[tuple]
    codes: list[dict[str, int] | None]
    scale: bool
    one_hot: bool

    def encode(self, batch: pa.StructArray) -> dict[str, np.ndarray]:
        """Return the numeric values and one-hot category codes, one array row per feature."""
        columns, row_count = batch.flatten(), len(batch)
        numeric = np.empty((len(self.rules), row_count))
        for feature, column, (median, lower, upper, mean, scale) in zip(
            numeric, columns, self.rules
        ):
            feature[:] = column.to_numpy(zero_copy_only=False)
            feature[np.isnan(feature)] = median
            # Spark orders NaN above all numbers, so a NaN lower bound propagates and a NaN upper
            # bound is ignored.
            if lower is not None:
                np.maximum(feature, lower, out=feature)
            if upper is not None:
                np.fmin(feature, upper, out=feature)
            if self.scale:
                feature[:] = (feature - mean) / scale
        codes = np.empty((len(self.codes), row_count), np.int32)
        for feature, column, vocabulary in zip(
            codes, columns[len(self.rules) :], self.codes
        ):
            feature[:] = (
                column.to_numpy()
                if vocabulary is None
                else _lookup_codes(column, vocabulary)
            )
        if self.one_hot:
            return {NUMBERS: numeric, CODES: codes}
        return {NUMBERS: np.vstack([numeric, codes]), CODES: codes[:0]}


def build_encoder(preprocessor: Preprocessor, encoding: Encoding) -> FeatureEncoder:
    """Build an encoder from a preprocessor's numeric rules and small, inlined vocabularies."""
    rules = list(map(tuple, preprocessor.rules.values()))
    vocabulary = preprocessor.vocabulary
    codes = list(map(vocabulary.inlined.get, vocabulary.sizes))
    return FeatureEncoder(rules, codes, encoding.scale, encoding.one_hot)


def _lookup_codes(categories: pa.Array, vocabulary: dict[str, int]) -> np.ndarray:
    indices = compute.index_in(
        categories, pa.array(list(vocabulary), categories.type)
    ).fill_null(len(vocabulary))
    return np.array([*vocabulary.values(), UNSEEN_CODE]).take(indices.to_numpy())
