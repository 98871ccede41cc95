"""Write a table's profiling bundle: summaries, anomaly report and chart tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.concurrency import run_concurrently
from stayscope.operators import explore, profile
from stayscope.operators.correlation import correlation_matrix
from stayscope.operators.distributions import box_stats, histograms
from stayscope.operators.frequencies import COLUMN, Frequencies
from stayscope.schema import LABEL, get_categorical_columns, get_numeric_columns
from stayscope.sources import documents
from stayscope.sources.scratch import materialize
from stayscope.sources.sinks import write_csv, write_summary_csv
from stayscope.sources.tables import collect_bounded, create_local_dataframe

TableBuilders = dict[str, Callable[[], DataFrame]]

# Anomaly report entries that have a single table-level value.
TABLE_WIDE_ISSUES = (
    "row_count",
    "column_count",
    "duplicate_rows",
    "missing_values_total",
)

# Maps each breakdown to its operator and the column it analyses against the label.
BREAKDOWNS = {
    "hotel_cancellation_share": (explore.crosstab_share, "hotel"),
    "monthly_booking_counts": (explore.monthly_counts, "arrival_date_month"),
    "lead_time_density_by_class": (explore.class_density, "lead_time"),
    "adr_box_stats_by_class": (explore.box_stats_by_class, "adr"),
    "segment_cancellation_rates": (explore.top_rates, "market_segment"),
}
# Tables that may be written by one run and skipped by the next.
OPTIONAL_TABLES = (
    "categorical_summary",
    "categorical_cardinality",
    "numeric_summary",
    "numeric_histograms",
    "numeric_box_stats",
    "correlation_matrix",
    "label_distribution",
    *BREAKDOWNS,
)


def describe(
    df: DataFrame,
    output: str,
    label: str = LABEL,
    full: bool = True,
    duplicates: int | None = None,
) -> DataFrame:
    """Profile all columns of ``df``, which should be materialized, and return its overview.

    Output tables whose input columns are missing are skipped. If ``full`` is false, so are the
    breakdowns by hotel, month, lead time, rate and segment. A rerun overwrites existing tables
    and truncates those it skips; ``tables.json`` lists the tables written. Passing a precomputed
    ``duplicates`` count avoids the only full-row shuffle.
    """
    return _write_bundle(df, output, label, full, duplicates).totals


def describe_columns(df: DataFrame, output: str, label: str) -> DataFrame:
    """Write the :func:`describe` bundle and return per-column statistics with table totals."""
    stats = _write_bundle(df, output, label)
    stat_names = ["mean", "std", "min", "q1", "median", "q3", "max", "skew"]
    summary = profile.numeric_summary(stats.frequencies.numbers).select(
        COLUMN, *stat_names
    )
    totals = stats.totals.first()
    is_number = F.col("is_number")
    return stats.facts.join(summary, COLUMN, "left").select(
        COLUMN,
        "data_type",
        (F.col(COLUMN) == label).alias("is_label"),
        "missing_count",
        "unique_count",
        *stat_names,
        F.when(is_number, F.col("negative_count")).alias("negative_count"),
        *(
            F.when(~is_number, F.col(name)).alias(name)
            for name in ("top_value", "top_frequency")
        ),
        *(
            F.lit(totals[name]).cast("long").alias(name)
            for name in ("row_count", "duplicate_rows")
        ),
    )


def describe_stages(
    stages: Mapping[str, DataFrame],
    output: str,
    full: bool = True,
    duplicates: Mapping[str, int] | None = None,
) -> DataFrame:
    """Write one bundle per pipeline stage of a table, and return the overviews by ``stage``."""
    spark = next(iter(stages.values())).sparkSession
    duplicate_counts = duplicates or {}
    jobs = [
        partial(
            describe,
            df,
            f"{output}/{stage}",
            full=full,
            duplicates=duplicate_counts.get(stage),
        )
        for stage, df in stages.items()
    ]
    overviews = [
        totals.select(F.lit(stage).alias("stage"), "*")
        for stage, totals in zip(stages, run_concurrently(spark, jobs))
    ]
    return reduce(DataFrame.union, overviews)


def report_anomalies(df: DataFrame, output: str, label: str = LABEL) -> DataFrame:
    """Write only the anomaly report of ``df``, as CSV and nested JSON, and return it."""
    return _Census.of(df, label).write_anomalies(output)


@dataclass(frozen=True)
class _Census:
    """Table totals plus per-column value frequencies and statistics, computed in two scans."""

    label: str
    totals: DataFrame
    frequencies: Frequencies
    facts: DataFrame

    @classmethod
    def of(cls, df: DataFrame, label: str, duplicates: int | None = None) -> "_Census":
        def profile_columns() -> tuple[Frequencies, DataFrame]:
            frequencies = Frequencies.of(df)
            return frequencies, materialize(profile.compute_column_stats(frequencies))

        compute_totals = partial(
            materialize, profile.compute_overview(df, label, duplicates)
        )
        totals, column_results = run_concurrently(
            df.sparkSession, [compute_totals, profile_columns]
        )
        return cls(label, totals, *column_results)

    def write_anomalies(self, output: str) -> DataFrame:
        report = profile.anomaly_report(
            self.totals, self.facts, self.frequencies, self.label
        )
        report = materialize(report)
        write_summary_csv(report, f"{output}/anomalies")
        json_report = {}
        for issue, name, value in collect_bounded(report, "findings"):
            json_value = int(value) if value.is_integer() else value
            if issue in TABLE_WIDE_ISSUES:
                json_report[issue] = json_value
            else:
                json_report.setdefault(issue, {})[name] = json_value
        documents.write_json(
            report.sparkSession, f"{output}/anomalies_report.json", json_report
        )
        return report


def _write_bundle(
    df: DataFrame,
    output: str,
    label: str,
    full: bool = True,
    duplicates: int | None = None,
) -> _Census:
    spark = df.sparkSession

    def write_tables(builders: TableBuilders) -> list[str]:
        def build_and_write(name: str) -> None:
            write_csv(builders[name](), f"{output}/{name}")

        run_concurrently(spark, [partial(build_and_write, name) for name in builders])
        return list(builders)

    def write_summaries() -> tuple[_Census, list[str]]:
        stats = _Census.of(df, label, duplicates)
        documents.write_json(
            spark, f"{output}/overview.json", stats.totals.first().asDict()
        )
        write_report = partial(stats.write_anomalies, output)
        _, names = run_concurrently(
            spark, [write_report, lambda: write_tables(_summary_tables(df, stats))]
        )
        return stats, names

    write_row_tables = partial(write_tables, _row_tables(df, label, full))
    (stats, summary_names), row_table_names = run_concurrently(
        spark, [write_summaries, write_row_tables]
    )
    for name in sorted({*OPTIONAL_TABLES} - {*summary_names, *row_table_names}):
        if documents.exists(spark, f"{output}/{name}"):
            write_csv(
                create_local_dataframe(spark, [], "skipped string"), f"{output}/{name}"
            )
    documents.write_json(
        spark, f"{output}/tables.json", ["anomalies", *summary_names, *row_table_names]
    )
    return stats


def _summary_tables(df: DataFrame, stats: _Census) -> TableBuilders:
    """Return builders for the tables derived from ``stats`` without rescanning ``df``."""
    column_stats = stats.facts
    numeric_frequencies = stats.frequencies.numbers
    builders = {
        "column_summary": partial(profile.column_profile, column_stats, df.columns),
        "missing_values": partial(profile.missing_ranking, column_stats, df.columns),
        "type_distribution": partial(
            profile.type_distribution, column_stats, df.columns
        ),
    }
    if get_categorical_columns(df):
        builders |= {
            "categorical_summary": partial(
                profile.categorical_summary, column_stats, df.columns
            ),
            "categorical_cardinality": partial(profile.top_cardinality, column_stats),
        }
    if get_numeric_columns(df):
        summary = materialize(profile.numeric_summary(numeric_frequencies))
        feature_frequencies = numeric_frequencies.filter(F.col(COLUMN) != stats.label)
        builders |= {
            "numeric_summary": lambda: summary,
            "numeric_histograms": lambda: histograms(
                feature_frequencies, [COLUMN]
            ).drop("bin_width"),
            "numeric_box_stats": partial(
                box_stats, feature_frequencies, [COLUMN], summary
            ),
        }
    return builders


def _row_tables(df: DataFrame, label: str, full: bool) -> TableBuilders:
    """Return builders for the tables that scan ``df``; each breakdown reads only two columns."""
    builders = {}
    if get_numeric_columns(df):
        builders["correlation_matrix"] = partial(
            correlation_matrix, df, get_numeric_columns(df)
        )
    if label in df.columns:
        builders["label_distribution"] = partial(profile.label_distribution, df, label)
        builders |= {
            name: partial(breakdown, df, column, label)
            for name, (breakdown, column) in BREAKDOWNS.items()
            if full and column in df.columns
        }
    return builders
