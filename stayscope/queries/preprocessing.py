"""Queries that fit preprocessing on historical bookings and apply it, mostly to the feed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.features import steps
from stayscope.features.categories import Vocabulary
from stayscope.features.out_of_fold import out_of_fold_features
from stayscope.features.preprocessor import Preprocessor, build_numeric_rule_table
from stayscope.features.recipe import (
    BOOSTING_ENCODING,
    LINEAR_ENCODING,
    DEFAULT_PREPROCESSING_CONFIG,
    TREE_ENCODING,
    Encoding,
)
from stayscope.operators.cleaning import deduplicate_feed
from stayscope.operators.correlation import redundant_features
from stayscope.operators.sampling import with_stratified_folds
from stayscope.queries import inputs
from stayscope.schema import (
    BOOKING_TYPES,
    CODE_COLUMNS,
    ID,
    LABEL,
    LEAKAGE_COLUMNS,
    SKEWED_COLUMNS,
)
from stayscope.sources.scratch import materialize
from stayscope.sources.sinks import write_table
from stayscope.sources.tables import create_local_dataframe

RAW_MEASURES = [
    name
    for name, data_type in BOOKING_TYPES.items()
    if data_type != "string" and name not in (LABEL, *CODE_COLUMNS)
]
RAW_CATEGORIES = [
    name
    for name, data_type in BOOKING_TYPES.items()
    if data_type == "string" and name not in LEAKAGE_COLUMNS
]


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in the feed with the historical medians."""
    return _fit_and_apply(spark, data_dir, steps.fit_median_imputer, RAW_MEASURES)


def iqr_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip outliers in the feed to the historical IQR bounds."""
    return _fit_and_apply(spark, data_dir, steps.fit_iqr_clipper, RAW_MEASURES)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise numeric values in the feed using the historical mean and standard deviation."""
    return _fit_and_apply(spark, data_dir, steps.fit_standard_scaler, RAW_MEASURES)


def mode_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical values in the feed with the historical modes."""
    return _fit_and_apply(spark, data_dir, steps.fit_mode_imputer, RAW_CATEGORIES)


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode feed categories using the historical vocabulary, with -1 for unseen values."""
    vocabulary = Vocabulary.fit(inputs.bookings(spark, data_dir), RAW_CATEGORIES)
    return vocabulary.encode(_read_feed_values(spark, data_dir, RAW_CATEGORIES))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode feed categories in sparse form using the historical vocabulary."""
    vocabulary = Vocabulary.fit(inputs.bookings(spark, data_dir), RAW_CATEGORIES)
    encoded_df = vocabulary.encode(_read_feed_values(spark, data_dir, RAW_CATEGORIES))
    return encoded_df.select(
        ID, F.lit(vocabulary.width).alias("width"), vocabulary.hot_slots()
    )


def fit_numeric_preprocessor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit numeric imputation, clipping and scaling in sequence and save their parameters."""
    rules_df = build_numeric_rule_table(inputs.read_prepared(spark, data_dir))
    output = inputs.resolve_output_folder(spark, output, "preprocessing")
    return write_table(rules_df, f"{output}/numeric_rules")


def fit_category_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save each categorical feature's vocabulary, ordinal codes and one-hot indices."""
    prepared_df = inputs.read_prepared(spark, data_dir)
    vocabulary = Vocabulary.fit(
        prepared_df, DEFAULT_PREPROCESSING_CONFIG.categorical_features(prepared_df)
    )
    vocabulary_df = vocabulary.with_slots(
        len(DEFAULT_PREPROCESSING_CONFIG.numeric_features(prepared_df))
    )
    output = inputs.resolve_output_folder(spark, output, "preprocessing")
    return write_table(vocabulary_df, f"{output}/vocabulary")


def linear_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build linear model features: imputed, clipped, scaled numerics, then one-hot categories."""
    return _build_feature_matrix(spark, data_dir, LINEAR_ENCODING)


def tree_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build tree and forest features: imputed and clipped numerics, then one-hot categories."""
    return _build_feature_matrix(spark, data_dir, TREE_ENCODING)


def boosting_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gradient boosting features: imputed and clipped numerics, then ordinal codes."""
    return _build_feature_matrix(spark, data_dir, BOOSTING_ENCODING)


def out_of_fold_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess each validation fold with parameters fitted only on the other folds."""
    return out_of_fold_features(
        with_stratified_folds(inputs.materialize_prepared(spark, data_dir))
    )


def drop_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which numeric feature to drop from each highly correlated pair for a linear model."""
    prepared_df = inputs.read_prepared(spark, data_dir)
    features = DEFAULT_PREPROCESSING_CONFIG.numeric_features(prepared_df)
    redundant = redundant_features(prepared_df, features)
    return create_local_dataframe(
        spark,
        [
            (name, name in redundant, *redundant.get(name, (None, None)))
            for name in features
        ],
        "feature string, dropped boolean, kept_instead string, correlation double",
    )


def clip_skewed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip only the three skewed features, a less aggressive option than clipping all numerics."""
    skewed_df = materialize(
        inputs.read_prepared(spark, data_dir).select(ID, *SKEWED_COLUMNS)
    )
    clipper = steps.fit_iqr_clipper(skewed_df, SKEWED_COLUMNS)
    return clipper.apply(
        skewed_df.withColumn("clipped_values", clipper.changed_values())
    )


def _read_feed_values(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return deduplicate_feed(inputs.read_feed(spark, data_dir).select(ID, *columns))


def _fit_and_apply(
    spark: SparkSession,
    data_dir: str,
    fit: Callable[[DataFrame, Sequence[str]], steps.FittedStep],
    columns: Sequence[str],
) -> DataFrame:
    step = fit(inputs.bookings(spark, data_dir), columns)
    return step.apply(_read_feed_values(spark, data_dir, columns))


def _build_feature_matrix(
    spark: SparkSession, data_dir: str, encoding: Encoding
) -> DataFrame:
    preprocessor = Preprocessor.fit(inputs.read_prepared(spark, data_dir))
    return preprocessor.matrix(inputs.read_prepared_feed(spark, data_dir), encoding)
