"""Command-line interface that exposes each job as a subcommand and its parameters as arguments."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from gridtide.jobs import Job, get_all_jobs
from gridtide.session import build_session
from gridtide.sources import scratch
from gridtide.sources.csv_tables import write_csv


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one of ``jobs`` (the market jobs by default), then save or show its result."""
    args = vars(build_parser(jobs).parse_args(argv))
    job = args.pop("job")
    result_path = args.pop("result")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("gridtide").setLevel(logging.INFO)
    spark = build_session()
    try:
        result = job(spark, **args)
        if result_path is None:
            result.show(truncate=False)
        elif result_path.endswith(".csv"):
            write_csv(result, result_path, mode="error")
        else:
            result.write.parquet(result_path)
    finally:
        scratch.cleanup(spark)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser("gridtide", description="Runs a job on Spark.")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--result",
            metavar="PATH",
            help="save the result to this new Parquet or .csv path",
        )
    return parser


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    """Add directory parameters as positional arguments and keyword-only parameters as options."""
    hints = get_type_hints(job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        if parameter.kind is not parameter.KEYWORD_ONLY:
            subparser.add_argument(parameter.name)
            continue
        hint = hints[parameter.name]
        hint = get_args(hint)[0] if isinstance(hint, UnionType) else hint
        if hint is bool:
            option_kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            option_kwargs = (
                {"nargs": "+"} if get_origin(hint) is Sequence else {"type": hint}
            )
        option = "--" + parameter.name.replace("_", "-")
        subparser.add_argument(
            option,
            default=parameter.default,
            help="default: %(default)s",
            **option_kwargs
        )
