"""Command-line interface for file-based prediction, delivery validation and dataset jobs."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ratecast.operators.blend import CF_WEIGHT
from ratecast.operators.model import BoostingSettings
from ratecast.operators.neighbours import NeighbourSettings
from ratecast.plans import (
    deliveries,
    diagnostics,
    evaluation,
    features,
    files,
    maintenance,
    models,
    neighbours,
    ratings,
    recommendations,
    stored,
    streams,
)
from ratecast.session import build_session
from ratecast.sources import delivery
from ratecast.sources.datasets import load, load_side_tables
from ratecast.sources.feeds import FEEDS
from ratecast.sources.tables import Table
from ratecast.workspace import scratch_scope

_JOB_MODULES = (
    deliveries,
    diagnostics,
    ratings,
    neighbours,
    features,
    models,
    evaluation,
    recommendations,
    maintenance,
    streams,
)

_PATH_ERROR_MESSAGES = {
    "PATH_NOT_FOUND": "does not exist",
    "PATH_ALREADY_EXISTS": "already exists",
}


def get_dataset_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in its own Spark session and return the exit code."""
    options = build_parser().parse_args(argv)
    with build_session() as spark:
        return execute(spark, options)


def execute(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a parsed command, reporting input errors on stderr with exit code 1."""
    try:
        with scratch_scope(spark):
            return options.command(spark, options) or 0
    except (ValueError, FileExistsError, FileNotFoundError) as exc:
        message = str(exc)
    except AnalysisException as exc:
        if exc.getCondition() not in _PATH_ERROR_MESSAGES:
            raise
        (path,) = exc.getMessageParameters().values()
        message = f"{path} {_PATH_ERROR_MESSAGES[exc.getCondition()]}"
    print(f"ratecast: {message}", file=sys.stderr)
    return 1


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``command`` to its handler."""
    parser = argparse.ArgumentParser(
        prog="ratecast", description="Predict the rating a user would give a business."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positional: str, **kwargs: object
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **kwargs
        )
        subparser.set_defaults(command=handler)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    predict = add_command("predict", _predict, "input_dir", "candidates_file", "output")
    predict_cf = add_command(
        "predict-cf", _predict_cf, "ratings_file", "candidates_file", "output"
    )
    validate = add_command("validate", _validate, "input_dir", "quarantine")
    ingest = add_command("ingest", _ingest, "input_dir", "store", "delivery_id")
    predict_ingested = add_command(
        "predict-ingested", _predict_ingested, "store", "delivery_id", "output"
    )
    add_command("score-cf", _score_cf, "data_dir", "output")
    add_command("score-model", _score_model, "data_dir", "model_dir", "output")
    blend = add_command(
        "blend", _blend, "data_dir", "cf_scores", "model_scores", "output"
    )
    blend.add_argument(
        "--fitted-weights",
        metavar="TABLE",
        help="weights by branch, from fit_blend_weights",
    )
    show = add_command("show", _show, "table")

    jobs = get_dataset_jobs()
    job_help = "\n".join(
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    run = add_command(
        "run",
        _run,
        epilog=f"jobs:\n{job_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    run.add_argument("job", choices=jobs, metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--output",
        help="where the job keeps the tables, models or files that it stores",
    )

    for subparser in (run, show):
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write all rows as Parquet instead of printing the first",
        )
    for subparser in (predict, validate, ingest):
        subparser.add_argument(
            "--file",
            type=_feed_file,
            action="append",
            default=[],
            metavar="FEED=NAME",
            help="a feed's file name",
        )
    for subparser in (predict, predict_cf):
        subparser.add_argument(
            "--strict", action="store_true", help="stop if any line is malformed"
        )
        subparser.add_argument(
            "--quarantine",
            help="folder for malformed lines (default: OUTPUT-quarantine)",
        )
    for subparser in (predict, predict_cf, predict_ingested):
        subparser.add_argument("--neighbours", type=int, default=NeighbourSettings.k)
        subparser.add_argument(
            "--min-common", type=int, default=NeighbourSettings.min_common
        )
    for subparser in (predict, predict_ingested, run):
        subparser.add_argument("--trees", type=int, default=BoostingSettings.n_trees)
        subparser.add_argument("--depth", type=int, default=BoostingSettings.max_depth)
        subparser.add_argument(
            "--learning-rate", type=float, default=BoostingSettings.learning_rate
        )
    for subparser in (predict, predict_ingested, blend, run):
        subparser.add_argument(
            "--cf-weight",
            type=_share,
            default=CF_WEIGHT,
            help="the neighbour score's share",
        )
    return parser


def _feed_file(argument: str) -> tuple[str, str]:
    feed, _, file_name = argument.partition("=")
    if feed not in FEEDS or not file_name:
        raise argparse.ArgumentTypeError(
            f"expected FEED=NAME, where FEED is one of {', '.join(FEEDS)}"
        )
    return feed, file_name


def _share(argument: str) -> float:
    if not 0 <= float(argument) <= 1:
        raise argparse.ArgumentTypeError("expected a number from 0 to 1")
    return float(argument)


def _boosting_settings(options: argparse.Namespace) -> BoostingSettings:
    return BoostingSettings(options.trees, options.depth, options.learning_rate)


def _neighbour_settings(options: argparse.Namespace) -> NeighbourSettings:
    return NeighbourSettings(options.neighbours, options.min_common)


def _blend_options(options: argparse.Namespace) -> dict[str, object]:
    return {
        "cf_weight": options.cf_weight,
        "boosting": _boosting_settings(options),
        "neighbours": _neighbour_settings(options),
    }


def _bad_line_options(options: argparse.Namespace) -> dict[str, object]:
    return {"quarantine": options.quarantine, "strict": options.strict}


def _write_or_show(df: DataFrame, output_dir: str | None = None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(60, truncate=40)


def _predict(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train on a delivery and write the blended prediction of each candidate as CSV."""
    paths = options.input_dir, options.candidates_file, options.output
    files.predict(
        spark,
        *paths,
        file_names=dict(options.file),
        **_blend_options(options),
        **_bad_line_options(options),
    )


def _predict_ingested(spark: SparkSession, options: argparse.Namespace) -> None:
    """As predict, for a delivery that has been ingested."""
    files.predict_ingested(
        spark,
        options.store,
        options.delivery_id,
        options.output,
        **_blend_options(options),
    )


def _predict_cf(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the neighbour score of each candidate as CSV, from a ratings file alone."""
    paths = options.ratings_file, options.candidates_file, options.output
    files.predict_by_neighbours(
        spark,
        *paths,
        neighbours=_neighbour_settings(options),
        **_bad_line_options(options),
    )


def _validate(spark: SparkSession, options: argparse.Namespace) -> int:
    """Quarantine the malformed lines of a delivery; exit with 1 if there are any."""
    malformed = delivery.validate(
        spark,
        delivery.resolve_feed_paths(options.input_dir, dict(options.file)),
        options.quarantine,
    )
    _write_or_show(
        malformed.groupBy("feed", "reason").count().orderBy("feed", "reason")
    )
    return 0 if malformed.isEmpty() else 1


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append a delivery to typed tables, once."""
    paths = delivery.resolve_feed_paths(options.input_dir, dict(options.file))
    _write_or_show(delivery.ingest(spark, paths, options.store, options.delivery_id))


def _score_cf(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the neighbour scores of a dataset's candidates."""
    training, candidates = (
        load(spark, options.data_dir, table) for table in ("ratings", "candidates")
    )
    stored.score_by_neighbours(training, candidates, options.output)


def _score_model(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store a saved model's scores of a dataset's candidates."""
    candidates = load(spark, options.data_dir, "candidates")
    side_tables = load_side_tables(spark, options.data_dir)
    stored.score_with_saved_model(
        options.model_dir, candidates, side_tables, options.output
    )


def _blend(spark: SparkSession, options: argparse.Namespace) -> None:
    """Blend two stored score tables and write the predictions as CSV."""
    candidates = load(spark, options.data_dir, "candidates")
    paths = options.cf_scores, options.model_scores, options.output
    stored.blend_tables(candidates, *paths, options.cf_weight, options.fitted_weights)


def _show(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print or export the current rows of a stored table."""
    _write_or_show(Table(spark, options.table).read(), options.save)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the jobs on a dataset, a folder of Parquet tables."""
    job = get_dataset_jobs()[options.job]
    defaults = {"output": None, "boosting": BoostingSettings(), "cf_weight": CF_WEIGHT}
    cli_values = {
        "output": options.output,
        "boosting": _boosting_settings(options),
        "cf_weight": options.cf_weight,
    }
    overrides = {
        name: value for name, value in cli_values.items() if value != defaults[name]
    }
    if unsupported := overrides.keys() - inspect.signature(job).parameters.keys():
        raise ValueError(
            f"{options.job} takes no {' or '.join(sorted(unsupported))} option"
        )
    _write_or_show(job(spark, options.data_dir, **overrides), options.save)
