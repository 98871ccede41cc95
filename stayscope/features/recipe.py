"""Preprocessing configuration and the feature encodings used by each model family."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.features.categories import as_category
from stayscope.functions.booking import log_scaled
from stayscope.functions.values import nan_to_null, quoted
from stayscope.operators.distributions import IQR_MULTIPLIER, iqr_bounds
from stayscope.operators.frequencies import COLUMN, Frequencies
from stayscope.operators.sampling import FOLD
from stayscope.schema import ID, LABEL, get_categorical_columns, get_numeric_columns

NON_FEATURE_COLUMNS = (ID, LABEL, FOLD)


@dataclass(frozen=True)
class Recipe:
    """Preprocessing settings. The defaults clip all numeric features and keep all categories.

    Attributes:
        clipped: Numeric features to clip to outlier bounds, or None for all.
        clip_factor: Distance from the quartiles to the bounds, in interquartile ranges (IQRs).
        skip_zero_iqr: Skip clipping for features with an IQR of 0, such as most rare flags.
            Clipping would make them constant.
        log_scaled: Numeric features to transform with ln(1 + x) first.
        dropped: Columns to exclude from the features.
        min_category_rows: Categories with fewer rows are treated as unseen. Increase this for
            free-text columns, which would otherwise widen the feature vectors with every row.
    """

    clipped: Sequence[str] | None = None
    clip_factor: float = IQR_MULTIPLIER
    skip_zero_iqr: bool = False
    log_scaled: Sequence[str] = ()
    dropped: Sequence[str] = ()
    min_category_rows: int = 1

    def numeric_features(self, df: DataFrame) -> list[str]:
        """Return the numeric feature names of a prepared DataFrame."""
        return get_numeric_columns(df, without=(*NON_FEATURE_COLUMNS, *self.dropped))

    def categorical_features(self, df: DataFrame) -> list[str]:
        """Return the categorical feature names of a prepared DataFrame."""
        return get_categorical_columns(
            df, without=(*NON_FEATURE_COLUMNS, *self.dropped)
        )

    def reshape(self, df: DataFrame) -> DataFrame:
        """Apply the stateless transformations: NaN-to-null conversion and log scaling."""
        log_exprs = {name: log_scaled(F.col(name)) for name in self.log_scaled}
        return nan_to_null(df).withColumns(log_exprs)

    def count_features(self, df: DataFrame, by: Sequence[str] = ()) -> Frequencies:
        """Compute value counts for all features. Fitting needs nothing else from the data."""
        numeric_exprs = {
            name: F.expr(f"double({quoted(name)})")
            for name in self.numeric_features(df)
        }
        categorical_exprs = {
            name: as_category(name) for name in self.categorical_features(df)
        }
        unused_cols = [
            name for name in (*NON_FEATURE_COLUMNS, *self.dropped) if name not in by
        ]
        return Frequencies.of(
            self.reshape(df)
            .withColumns(numeric_exprs | categorical_exprs)
            .drop(*unused_cols),
            by,
        )

    def bounds(self) -> dict[str, Column]:
        """Build clip bounds from a feature's name and quartiles; null for unclipped features."""
        should_clip = (
            F.lit(True) if self.clipped is None else F.col(COLUMN).isin(*self.clipped)
        )
        if self.skip_zero_iqr:
            should_clip &= F.col("q1") < F.col("q3")
        return {
            name: F.when(should_clip, bound)
            for name, bound in iqr_bounds(self.clip_factor).items()
        }


@dataclass(frozen=True)
class Encoding:
    """Whether to scale numeric features, and whether to use one-hot or ordinal encoding."""

    scale: bool
    one_hot: bool


DEFAULT_PREPROCESSING_CONFIG = Recipe()
LINEAR_ENCODING = Encoding(scale=True, one_hot=True)
TREE_ENCODING = Encoding(scale=False, one_hot=True)
BOOSTING_ENCODING = Encoding(scale=False, one_hot=False)
