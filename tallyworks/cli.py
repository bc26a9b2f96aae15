"""Command-line interface for listing and running queries and jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Collection, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame

from tallyworks.session import build_session
from tallyworks.sources.results import ResultFolder

_MODULES = (
    "plans.epidemic.queries",
    "plans.epidemic.jobs",
    "plans.housing.queries",
    "plans.housing.jobs",
    "plans.movies.queries",
    "plans.movies.jobs",
    "plans.sales.queries",
    "plans.sales.jobs",
    "plans.videos.queries",
    "plans.videos.jobs",
    "plans.quality.queries",
    "streaming.epidemic",
    "streaming.sales",
    "streaming.videos",
)
# CLI options forwarded to a query or job as keyword arguments of the same name.
_OPTIONS = ("refresh", "continent", "codes", "before", "start", "run_name")


def discover_commands(
    modules: Sequence[str] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions (queries and jobs) defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in (import_module(f"tallyworks.{path}") for path in modules)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _iso_date(text: str) -> str:
    return date.fromisoformat(text).isoformat()


def _build_parser(names: Collection[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="action", required=True)
    subparsers.add_parser("list", help="describe every query and job")
    run_parser = subparsers.add_parser(
        "run", help="run a query or job and show the start of its result"
    )
    run_parser.add_argument("name", choices=names, metavar="NAME")
    run_parser.add_argument(
        "--input",
        required=True,
        help="the data folder, or the CSV input of a job that loads CSV",
    )
    run_parser.add_argument("--output", help="the folder to store results in")
    run_parser.add_argument(
        "--refresh",
        action="store_true",
        default=None,
        help="rebuild the base tables that a job reuses",
    )
    run_parser.add_argument(
        "--continent", help="the continent that an epidemic question is about"
    )
    run_parser.add_argument(
        "--codes", nargs="+", metavar="CODE", help="the countries to compare"
    )
    run_parser.add_argument(
        "--before",
        type=_iso_date,
        metavar="DATE",
        help="the cut-off for a first vaccination",
    )
    run_parser.add_argument(
        "--start",
        type=_iso_date,
        metavar="DATE",
        help="the first day of a running total of doses",
    )
    run_parser.add_argument(
        "--run-name", help="the subfolder that a region's tables are stored in"
    )
    run_parser.add_argument(
        "--master", help="the Spark master, if not started through spark-submit"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to print"
    )
    return parser


def main(argv: Sequence[str] | None = None, modules: Sequence[str] = _MODULES) -> None:
    """Run the CLI with the queries and jobs defined in ``modules``."""
    commands = discover_commands(modules)
    parser = _build_parser(commands)
    args = parser.parse_args(argv)
    if args.action == "list":
        for name, command in commands.items():
            print(f"{name:32}{inspect.getdoc(command).splitlines()[0]}")
        return

    command = commands[args.name]
    parameters = inspect.signature(command).parameters
    options = {
        name: value for name in _OPTIONS if (value := getattr(args, name)) is not None
    }
    if unsupported_options := options.keys() - parameters.keys():
        parser.error(f"{args.name} takes no {', '.join(sorted(unsupported_options))}")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)

    spark = build_session(args.master)
    if "output_dir" in parameters:
        result = command(spark, args.input, args.output, **options)
    elif args.output:
        result = ResultFolder(spark, args.output).store(
            args.name, command(spark, args.input, **options)
        )
    else:
        result = command(spark, args.input, **options)
    result.show(args.show, truncate=60)
