"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from types import NoneType, UnionType
from typing import get_args, get_origin

from quaywatch.catalog import Job, all_jobs
from quaywatch.defaults import NOW
from quaywatch.session import get_session

# Option value converters by parameter type. Lists and mappings are passed as JSON.
_READERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Callable: pkgutil.resolve_name,
}


def _rebase_default(default: object, now: datetime) -> object:
    """Shift a date or datetime default so that it is relative to ``now`` instead of the fixed ``NOW``."""
    if isinstance(default, datetime):
        return default + (now - NOW)
    return default + (now.date() - NOW.date()) if isinstance(default, date) else default


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, now: datetime
) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        [param_type] = [
            member for member in get_args(param_type) if member is not NoneType
        ]
    flag = "--" + parameter.name.replace("_", "-")
    if param_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
        return
    converter = _READERS.get(get_origin(param_type) or param_type, json.loads)
    if parameter.default is parameter.empty:
        parser.add_argument(flag, type=converter, required=True)
    else:
        parser.add_argument(
            flag,
            type=converter,
            default=_rebase_default(parameter.default, now),
            help="default: %(default)s",
        )


def build_parser(
    now: datetime, jobs: Mapping[str, Job] | None = None
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, with date and datetime defaults relative to ``now``."""
    parser = argparse.ArgumentParser(
        prog="quaywatch", description="Run a job and show or save its result."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter, now)
        subparser.add_argument(
            "--output",
            help="a new folder for the whole result as Parquet; else some rows are shown",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse the arguments and run the selected job. ``jobs`` defaults to the job catalog."""
    options = vars(
        build_parser(datetime.now(UTC).replace(tzinfo=None), jobs).parse_args(argv)
    )
    job = (jobs or all_jobs())[options.pop("job")]
    output_path = options.pop("output")
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("quaywatch").setLevel(logging.INFO)
    result_df = job(get_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)
