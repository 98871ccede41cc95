"""Run the library's jobs from the command line."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayscope.features.recipe import DEFAULT_PREPROCESSING_CONFIG, Recipe
from stayscope.models.families import FAMILIES, get_family
from stayscope.operators.cleaning import with_row_ids
from stayscope.operators.scores import PREDICTION
from stayscope.plans.any_table import classify_table
from stayscope.plans.compare import compare_models
from stayscope.plans.describe import describe
from stayscope.plans.load import identified_bookings, load_exports
from stayscope.plans.model_run import STANDARD_OPTIONS, RunOptions, run_model
from stayscope.plans.prepare import prepare
from stayscope.plans.score import score_feed
from stayscope.plans.study import run_study, saved_bundles
from stayscope.schema import ID, LABEL
from stayscope.session import get_cluster_session, create_local_session
from stayscope.sources.folders import ExportFolder, watch_folder
from stayscope.sources.inferred_csv import (
    normalize_columns,
    read_csv_with_origin,
    read_inferred_csv,
)
from stayscope.sources.scratch import new_scratch_path
from stayscope.streaming.jobs import ExportLoadJob

FORMATS = {
    "exports": "a folder of booking CSV files, each with its own header",
    "csv": "CSV files of any schema, whose columns match by name",
    "parquet": "a Parquet table",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its summary."""
    options = _build_parser().parse_args(argv)
    options.output = options.output.rstrip("/")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stayscope").setLevel(logging.INFO)
    spark = (
        create_local_session(options.local) if options.local else get_cluster_session()
    )
    options.job(spark, options).show(n=100, truncate=False)


def _load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load a folder of exports into one typed table."""
    loaded_df = load_exports(
        ExportFolder.on_disk(spark, options.input), f"{options.output}/loaded"
    )
    return loaded_df.groupBy("outcome").count()


def _watch(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally load new exports, once or continuously."""
    loader = ExportLoadJob(spark, options.output)
    for query in loader.start(watch_folder(spark, options.input), options.every):
        query.awaitTermination()
    return loader.set_aside().groupBy("reason").count()


def _describe(spark: SparkSession, options: Namespace) -> DataFrame:
    """Profile a table and report on its quality."""
    df = _read(spark, options).drop(ID)
    return describe(df, f"{options.output}/description", full=not options.brief)


def _prepare(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build the modelling table, with notes on what was changed."""
    return prepare(
        _read(spark, options), f"{options.output}/preparation"
    ).notes.to_table(spark)


def _train(spark: SparkSession, options: Namespace) -> DataFrame:
    """Tune, evaluate and save one model family."""
    family = FAMILIES[options.family]
    output_dir = f"{options.output}/{options.family}"
    candidates = family.candidates(options.search, options.draws, options.seed)
    raw_df = _read(spark, options)
    run_options = _build_run_options(options)
    result_df = run_model(
        raw_df, family, options.input, output_dir, candidates, run_options
    )
    return result_df.groupBy("split", "best_params", "best_cv_score").count()


def _classify(spark: SparkSession, options: Namespace) -> DataFrame:
    """Tune, evaluate and save a model for any labelled CSV, without booking-specific rules."""
    family = FAMILIES[options.family]
    result_df = classify_table(
        read_csv_with_origin(spark, options.input),
        options.label,
        family,
        source=options.input,
        output=f"{options.output}/{options.family}",
        ignored=options.ignore,
        options=_build_run_options(options),
        candidates=family.candidates(options.search, options.draws, options.seed),
    )
    return result_df.groupBy("split", "best_params", "best_cv_score").count()


def _compare(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rank the four trained models saved in the output folder."""
    prepared_df = prepare(
        _read(spark, options), new_scratch_path(spark, "preparation")
    ).rows
    bundles = saved_bundles(options.output)
    return compare_models(
        prepared_df, bundles, options.input, f"{options.output}/comparison"
    )


def _score(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score new bookings with a saved model."""
    predictions_df = score_feed(
        with_row_ids(_read(spark, options)), options.model, options.output
    )
    return predictions_df.groupBy(PREDICTION).count()


def _study(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train and rank four models from a folder of exports, resuming an interrupted run."""
    candidates_by_family = {
        key: get_family(key).candidates(
            options.search.get(key), options.draws, options.seed
        )
        for key in (*FAMILIES, *options.search)
    }
    exports = ExportFolder.on_disk(spark, options.input)
    return run_study(
        exports, options.output, candidates_by_family, _build_run_options(options)
    ).orderBy("rank")


def _build_run_options(options: Namespace) -> RunOptions:
    config = Recipe(
        clip_factor=options.clip_factor,
        skip_zero_iqr=options.skip_zero_iqr,
        dropped=tuple(options.ignore),
        min_category_rows=options.min_category_rows,
    )
    return RunOptions(
        options.test_share, options.seed, options.threshold, options.folds, config
    )


def _add_run_options(subparser: ArgumentParser, search_example: str) -> None:
    numeric_options = {
        "--test-share": (
            STANDARD_OPTIONS.test_share,
            "the share of rows set aside for testing",
        ),
        "--seed": (
            STANDARD_OPTIONS.seed,
            "the seed of the split, folds, draws and fits",
        ),
        "--threshold": (
            STANDARD_OPTIONS.threshold,
            "the probability from which 1 is predicted",
        ),
        "--folds": (STANDARD_OPTIONS.folds, "the number of cross-validation folds"),
        "--clip-factor": (
            DEFAULT_PREPROCESSING_CONFIG.clip_factor,
            "the clip bounds, in interquartile ranges",
        ),
        "--min-category-rows": (
            DEFAULT_PREPROCESSING_CONFIG.min_category_rows,
            "the rarest category kept",
        ),
    }
    for flag, (default, help_text) in numeric_options.items():
        subparser.add_argument(
            flag, type=type(default), default=default, help=help_text
        )
    subparser.add_argument(
        "--skip-zero-iqr", action="store_true", help="don't clip to a constant"
    )
    subparser.add_argument(
        "--ignore", nargs="+", default=[], help="columns that are no features"
    )
    subparser.add_argument(
        "--draws", type=int, help="search this many random candidates"
    )
    subparser.add_argument(
        "--search",
        type=json.loads,
        default={},
        help=f"values to try, as in {search_example}",
    )


def _read(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read the input as a materialized table, so no job parses CSV more than once."""
    if options.format == "exports":
        exports = ExportFolder.on_disk(spark, options.input)
        return identified_bookings(
            load_exports(exports, new_scratch_path(spark, "loaded"))
        )
    if options.format == "csv":
        df = read_inferred_csv(spark, options.input)
    else:
        df = normalize_columns(spark.read.parquet(options.input))
    return df.withColumnRenamed(options.label, LABEL)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="stayscope", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    job_parsers = {}
    for job in (
        _load,
        _watch,
        _describe,
        _prepare,
        _train,
        _classify,
        _compare,
        _score,
        _study,
    ):
        job_parsers[job] = subparser = subparsers.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("input", help="the folder or table to read")
        subparser.add_argument("output", help="the folder to write to")
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )

    format_help = "; ".join(
        f"{name}: {description}" for name, description in FORMATS.items()
    )
    for job in (_describe, _prepare, _train, _compare, _score):
        # The exports format requires labels, which scoring input rarely has.
        default = "parquet" if job is _score else "exports"
        job_parsers[job].add_argument(
            "--format", choices=FORMATS, default=default, help=format_help
        )
        job_parsers[job].add_argument(
            "--label", default=LABEL, help="the outcome's snake_case name"
        )
    for job in (_train, _classify):
        _add_run_options(job_parsers[job], '{"C": [0.5]}')
        job_parsers[job].add_argument("--family", choices=FAMILIES, required=True)
    _add_run_options(job_parsers[_study], '{"logistic_regression": {...}}')
    job_parsers[_classify].add_argument(
        "--label", required=True, help="the outcome's snake_case name"
    )
    job_parsers[_score].add_argument(
        "--model", required=True, help="the folder of a saved bundle"
    )
    job_parsers[_describe].add_argument(
        "--brief", action="store_true", help="skip the breakdowns"
    )
    job_parsers[_watch].add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    return parser
