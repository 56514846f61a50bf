"""Command-line interface: `python -m flightstar JOB DATA_DIR [options]`. Options come from each job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args, get_origin, get_type_hints

from flightstar import (
    geo,
    models,
    network,
    plans,
    quality,
    reports,
    sources,
    star,
    streaming,
    warehouse,
)
from flightstar.session import build_session

PACKAGES = (
    plans,
    star,
    sources,
    warehouse,
    quality,
    reports,
    geo,
    network,
    models,
    streaming,
)


def discover_jobs(packages: Sequence[ModuleType] = PACKAGES) -> dict[str, Callable]:
    """Return the jobs exported by the packages, keyed by name. Each takes a SparkSession as its first argument."""
    return {
        name: getattr(package, name) for package in packages for name in package.__all__
    }


def build_parser(packages: Sequence[ModuleType] = PACKAGES) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="flightstar", description="Run one of the library's Spark jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(packages).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new Parquet folder, not the screen",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = PACKAGES
) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = vars(build_parser(packages).parse_args(argv))
    job = discover_jobs(packages)[args.pop("job")]
    output_path = args.pop("save")
    master = args.pop("master")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("flightstar").setLevel(logging.INFO)

    result = job(build_session(master), **args)
    if result is None:
        return
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show()


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        hint, option = hints[name], f"--{name.replace('_', '-')}"
        arg_type = next(
            (
                numeric_type
                for numeric_type in (int, float)
                if numeric_type in (hint, *get_args(hint))
            ),
            str,
        )
        if parameter.default is parameter.empty:
            parser.add_argument(name, type=arg_type)
        elif hint is bool:
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(
                option,
                type=arg_type,
                nargs="+" if get_origin(hint) is Sequence else None,
                default=parameter.default,
                help=None if parameter.default is None else "default: %(default)s",
            )
