"""Run any report or job from the command line. A job's options are its keyword parameters."""

import argparse
import inspect
import re
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from replaylake.jobs import Job, all_jobs
from replaylake.session import build_session

_UNITS = {"d": "days", "h": "hours", "m": "minutes", "s": "seconds"}
# A scheduled run must never fall back to the library's default timestamps.
_REQUIRED = ("now", "last_run")


def duration(text: str) -> timedelta:
    """Parse a duration such as `14d`, `2h`, `10m` or `60s`."""
    if not (match := re.fullmatch(r"(\d+)([dhms])", text)):
        raise ValueError(text)
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


_ARGUMENT_OPTIONS_BY_TYPE = {
    bool: {"action": "store_true"},
    datetime: {"type": datetime.fromisoformat, "metavar": "TIME"},
    date: {"type": date.fromisoformat, "metavar": "DATE"},
    timedelta: {"type": duration, "metavar": "DURATION"},
    DataFrame: {"metavar": "PARQUET_PATH"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="replaylake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(all_jobs().items()):
        description = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_arguments(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and show or write its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result")
    result_format = options.pop("format")
    spark = SparkSession.getActiveSession() or build_session()
    for name in options.keys() & {"users", "videos"}:
        options[name] = spark.read.parquet(options[name])
    result = job(spark, **options)
    if result_dir:
        result.write.save(result_dir, result_format, header=True)
    else:
        result.show()


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    parser.add_argument(
        "source",
        help="folder of <table>.parquet entries, or another job's output folder",
    )
    parameters = inspect.signature(job).parameters
    if "output_dir" in parameters:
        parser.add_argument(
            "output_dir", help="folder in which the job publishes its tables"
        )
    for name, parameter in parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=name in _REQUIRED,
                default=argparse.SUPPRESS,
                help=None if name in _REQUIRED else f"default: {parameter.default}",
                **_ARGUMENT_OPTIONS_BY_TYPE.get(arg_type, {"type": arg_type}),
            )
    parser.add_argument(
        "--result",
        metavar="FOLDER",
        help="write the returned rows here, instead of showing a few",
    )
    parser.add_argument(
        "--format",
        choices=["parquet", "json", "csv"],
        default="parquet",
        help="format of --result",
    )
