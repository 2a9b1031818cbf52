"""Command-line interface for the corpus jobs."""

import argparse
import inspect
from collections.abc import Sequence

from termcast.cli import add_job_options, run_job
from termcast.llm import jobs
from termcast.session import build_session

JOBS = (
    jobs.html_extraction,
    jobs.quality_scores,
    jobs.lm_scores,
    jobs.secret_scan,
    jobs.exact_dedup,
    jobs.simhash_dedup,
    jobs.document_sketches,
    jobs.source_mix,
    jobs.hilbert_shards,
    jobs.bpe_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="termcast.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument("data", help="folder of the input tables")
        subparser.add_argument(
            "--save",
            help="new Parquet table for the result; without it the first rows are shown",
        )
        subparser.add_argument(
            "--master", help="Spark master, when not run through spark-submit"
        )
        add_job_options(subparser, job)
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    run_job(build_session(args.master), args.job, args.data, args)


if __name__ == "__main__":
    main()
