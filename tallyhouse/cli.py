"""Command-line interface: `tallyhouse <job> <data_dir> [options]`.

Each public function in a `jobs` module becomes a subcommand, and its parameters of supported types
become options.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args

from pyspark.sql import DataFrame

from tallyhouse.plans.archive import jobs as archive
from tallyhouse.plans.filings import jobs as filings
from tallyhouse.plans.inventory import jobs as inventory
from tallyhouse.plans.mapping import jobs as mapping
from tallyhouse.plans.margin import jobs as margin
from tallyhouse.plans.operations import jobs as operations
from tallyhouse.plans.orders import jobs as orders
from tallyhouse.plans.quality import jobs as quality
from tallyhouse.plans.swaps import jobs as swaps
from tallyhouse.session import build_session
from tallyhouse.streaming import jobs as streaming

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    margin,
    archive,
    filings,
    swaps,
    quality,
    orders,
    mapping,
    inventory,
    operations,
)

JOBS: dict[str, Job] = {
    name: job
    for module in (*_JOB_MODULES, streaming)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

_OPTION_KWARGS_BY_TYPE = {
    str: {"type": str},
    int: {"type": int},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "+"},
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job, and write its result as Parquet or print its first rows."""
    options = vars(_build_parser().parse_args(arguments))
    job = JOBS[options.pop("job")]
    result_dir = options.pop("result_dir")
    result = job(build_session(), **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=main.__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument("--result-dir", help="a new folder for the result")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if param_type in _OPTION_KWARGS_BY_TYPE:
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            default=parameter.default,
            help=None if parameter.default is None else "default: %(default).60s",
            **_OPTION_KWARGS_BY_TYPE[param_type],
        )
