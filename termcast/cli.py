"""Command-line interface with one subcommand per job, exposing the job's parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from termcast.plans import (
    cleaning,
    credit_models,
    evaluation,
    explanations,
    features,
    forecasts,
    history,
    maintenance,
    preparation,
    profiling,
    risk,
    streams,
    training,
    uploads,
)
from termcast.session import build_session
from termcast.sources.scratch import scratch_scope
from termcast.sources.tables import Inputs

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    cleaning,
    profiling,
    history,
    features,
    preparation,
    training,
    credit_models,
    forecasts,
    evaluation,
    explanations,
    risk,
    uploads,
    maintenance,
    streams,
)

_OPTION_HELP = {
    "output": "folder for the files that the job writes",
    "model": "name of a saved model in model_nodes",
    "snapshot_term": "term to take features from; the latest if the history lacks it",
    "valid_term": "term to hold out for validation",
    "next_term": "term to forecast where a request names none",
    "settings_file": "JSON file of tree settings; otherwise best_params.json in the output folder",
    "max_trees": "most trees in any boosted fit, to try a job out",
    "byte_order_mark": "start each answer with the mark that spreadsheets need",
    "replace_answers": "overwrite the answers in a file that is handed in again",
    "explanation_store": "folder in which attributions are kept for later runs",
    "patience": "trees in a row that may fail to improve before the fit stops",
    "every": "keep running, and look for new files at this interval",
}


def discover_jobs() -> dict[str, Job]:
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    """Return the job's parameters, excluding the leading session and source."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _add_job_subparser(subparsers, name: str, job: Job) -> None:
    docstring = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=docstring.splitlines()[0].replace("%", "%%"), description=docstring
    )
    parser.add_argument(
        "data", help="folder of the input tables, each <name>.parquet or <name>.csv"
    )
    parser.add_argument(
        "--save",
        help="new Parquet table for the returned rows; without it the first are shown",
    )
    parser.add_argument(
        "--input",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "PATH"),
        help="another place for a table",
    )
    parser.add_argument(
        "--feature-store",
        help="stored feature table to use instead of computing the features",
    )
    parser.add_argument(
        "--upload-files",
        help="CSV file, or folder of them, to use instead of the table uploads",
    )
    parser.add_argument(
        "--single-line-csv", action="store_true", help="no CSV value holds a line break"
    )
    parser.add_argument(
        "--master", help="Spark master, when not run through spark-submit"
    )
    add_job_options(parser, job)


def add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for option, parameter in _get_job_parameters(job).items():
        required = parameter.default is inspect.Parameter.empty
        hint = parameter.annotation
        value_kwargs = {
            "type": (get_args(hint) or [hint])[0],
            "nargs": "+" if get_origin(hint) is Sequence else None,
        }
        parser.add_argument(
            f"--{option.replace('_', '-')}",
            **({"action": "store_true"} if hint is bool else value_kwargs),
            required=required,
            default=argparse.SUPPRESS,
            help=_OPTION_HELP.get(option, "")
            + ("" if required else f" (default: {parameter.default})"),
        )


def run_job(
    spark: SparkSession, job: Job, source: Inputs | str, args: argparse.Namespace
) -> None:
    """Run the job with the supplied options, then save or show the result."""
    with scratch_scope(spark):
        result = job(
            spark,
            source,
            **{
                name: getattr(args, name)
                for name in _get_job_parameters(job)
                if name in args
            },
        )
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show()


def _run(job: Job, args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    inputs = Inputs(
        args.data,
        paths=dict(args.input),
        feature_store=args.feature_store,
        upload_files=args.upload_files,
        multiline_csv=not args.single_line_csv,
    )
    run_job(spark, job, inputs, args)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="termcast", description="Forecast and explain students' completed credits."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    jobs = discover_jobs()
    for name, job in jobs.items():
        _add_job_subparser(subparsers, name, job)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("termcast").setLevel(logging.INFO)
    try:
        _run(jobs[args.job], args)
    except (OSError, ValueError) as error:
        parser.exit(1, f"{args.job} failed: {error}\n")
