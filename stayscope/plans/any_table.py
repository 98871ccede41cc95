"""Train a classifier on any labelled CSV table, without the booking-specific cleaning rules."""

from collections.abc import Collection
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.features.preprocessor import FEATURES
from stayscope.features.recipe import NON_FEATURE_COLUMNS
from stayscope.functions.labels import binary_label
from stayscope.functions.values import record_id
from stayscope.models.families import Candidates, ModelFamily
from stayscope.operators.audit import PreparationNotes, high_missing, role_table
from stayscope.plans.model_run import (
    STANDARD_OPTIONS,
    Experiment,
    RunOptions,
    train_model,
)
from stayscope.plans.prepare import Prepared, write_notes
from stayscope.schema import (
    ID,
    LABEL,
    get_categorical_columns,
    get_numeric_columns,
    require_columns,
)
from stayscope.sources.inferred_csv import FILE_NAME, ORIGIN, RECORD_NUMBER
from stayscope.sources.scratch import materialize_to_parquet
from stayscope.sources.sinks import write_summary_csv, write_table

_COPY_COUNT = "_copies"


def classify_table(
    df: DataFrame,
    label: str,
    family: ModelFamily,
    source: str,
    output: str,
    ignored: Collection[str] = (),
    options: RunOptions = STANDARD_OPTIONS,
    candidates: Candidates = None,
) -> DataFrame:
    """Prepare and split a table with ``ORIGIN`` columns, then tune, evaluate and save a model.

    Returns one row per retained record: its ``ORIGIN`` columns and the :func:`train_model` output.
    """
    prepared = prepare_table(df, label, ignored, output)
    experiment = Experiment.of(source, prepared, options, not_features=ORIGIN)
    result = train_model(experiment, family, output, candidates)
    return prepared.rows.select(ID, *ORIGIN).join(result, ID).drop(ID)


def prepare_table(
    df: DataFrame, label: str, ignored: Collection[str], output: str
) -> Prepared:
    """Deduplicate rows, quarantine those without a valid label, and write the preparation notes.

    Deduplication compares all data columns, including ``ignored`` ones, and keeps the first row
    by file name and record number. The id and label columns get the names that models expect,
    and features that collide with a reserved name get a trailing underscore.
    """
    spark, data_df = df.sparkSession, df.drop(*ORIGIN)
    require_columns(data_df, [label])
    ignored = [name for name in data_df.columns if name in ignored and name != label]
    features_df = data_df.drop(label, *ignored)
    first_origin = F.min(F.struct(*ORIGIN)).alias("_first")
    copy_count = F.count("*").alias(_COPY_COUNT)
    grouped_df = df.groupBy(*data_df.columns).agg(first_origin, copy_count)
    deduped_df = materialize_to_parquet(
        grouped_df.select("_first.*", *data_df.columns, _COPY_COUNT)
    )

    parsed_label = binary_label(deduped_df, label)
    write_table(
        deduped_df.filter(parsed_label.isNull()).drop(_COPY_COUNT),
        f"{output}/without_valid_label",
    )
    valid_df = deduped_df.filter(parsed_label.isNotNull()).select(
        record_id(F.xxhash64(FILE_NAME), F.col(RECORD_NUMBER)).alias(ID),
        parsed_label.alias(LABEL),
        *ORIGIN,
        *(F.col(name).alias(_feature_name(name)) for name in features_df.columns),
    )
    notes = _build_preparation_notes(deduped_df, label, ignored)
    write_notes(spark, notes, output)
    roles = {
        "label": [label],
        "ignored": ignored,
        "numeric": get_numeric_columns(features_df),
        "categorical": get_categorical_columns(features_df),
    }
    write_summary_csv(role_table(spark, roles), f"{output}/column_roles")
    return Prepared(write_table(valid_df, f"{output}/prepared"), notes)


def _feature_name(name: str) -> str:
    return f"{name}_" if name in (*NON_FEATURE_COLUMNS, FEATURES) else name


def _build_preparation_notes(
    deduped_df: DataFrame, label: str, ignored: list[str]
) -> PreparationNotes:
    columns = deduped_df.drop(*ORIGIN, _COPY_COUNT).columns
    raw_count, distinct_count, labelled_count, *non_null_counts = deduped_df.agg(
        F.sum(_COPY_COUNT),
        F.count("*"),
        F.count(binary_label(deduped_df, label)),
        *map(F.count, columns),
    ).first()
    missing_pct = {
        name: Fraction(100 * (distinct_count - n), distinct_count or 1)
        for name, n in zip(columns, non_null_counts)
    }
    return PreparationNotes(
        initial_shape={"rows": raw_count or 0, "columns": len(columns)},
        duplicate_rows_removed=(raw_count or 0) - distinct_count,
        leakage_columns_removed=[],
        high_missing_columns=high_missing(missing_pct),
        dropped_columns=ignored,
        engineered_features=[],
        removed_rows={"without_valid_label": distinct_count - labelled_count},
        final_shape={"rows": labelled_count, "columns": len(columns) - len(ignored)},
    )
