"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import SparkSession

from larder.errors import LarderError
from larder.jobs import JOBS, STREAMS, Job
from larder.runtime import build_session
from larder.streaming import Arrivals


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, parameter in inspect.signature(target).parameters.items():
        param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        option = "--" + name.replace("_", "-")
        if param_type is Arrivals:
            _add_options(parser, Arrivals)
        elif param_type is bool:
            action = argparse.BooleanOptionalAction
            parser.add_argument(option, action=action, default=parameter.default)
        elif param_type is not SparkSession:
            required = parameter.default is parameter.empty
            parser.add_argument(
                option,
                type=date.fromisoformat if param_type is date else param_type,
                required=required,
                default=None if required else parameter.default,
                help=(
                    None
                    if required or parameter.default is None
                    else "default: %(default)s"
                ),
            )


def _call_with_options(
    target: Callable, spark: SparkSession, options: argparse.Namespace
):
    def resolve_argument(parameter: inspect.Parameter) -> object:
        if parameter.annotation is SparkSession:
            return spark
        if parameter.annotation is Arrivals:
            return _call_with_options(Arrivals, spark, options)
        return getattr(options, parameter.name)

    return target(*map(resolve_argument, inspect.signature(target).parameters.values()))


def build_parser(jobs: Mapping[str, Job] = JOBS | STREAMS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("larder", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        _add_options(command, job)
        command.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        command.add_argument(
            "--save", help="a new folder to write the whole result to, as Parquet"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS | STREAMS
) -> int:
    """Run a job and return the exit code: 0 on success, 1 if the job raises ``LarderError``."""
    options = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"larder {options.job.__name__}"
    )
    try:
        result_df = _call_with_options(options.job, spark, options)
    except LarderError as error:
        print(f"larder: {error}", file=sys.stderr)
        return 1
    if options.save:
        result_df.write.parquet(options.save)
        result_df = spark.read.parquet(options.save)
    if options.show:
        result_df.show(options.show, truncate=40)
    return 0
