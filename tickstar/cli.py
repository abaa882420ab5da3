"""Command-line interface. Each command's arguments, defaults and help are derived from the function it runs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickstar import catalog, jobs
from tickstar.session import build_session

_CONVERTERS = {str: str, str | None: str, int: int, float: float}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job or query. A streaming job runs until stopped, or until caught up with ``--trigger catch-up``."""
    arguments = vars(build_parser().parse_args(argv))
    function = arguments.pop("function")
    output = arguments.pop("output", None)
    result = function(
        spark or build_session(f"tickstar {function.__name__}"), **arguments
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and output:
        result.write.parquet(output)
    elif isinstance(result, DataFrame):
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one command per job and a ``query`` command with one subcommand per query."""
    parser = argparse.ArgumentParser(prog="tickstar", description=jobs.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in jobs.JOBS:
        _add_arguments(subparsers.add_parser(job.__name__, **_help(job)), job)

    query_parser = subparsers.add_parser(
        "query", help="Run a query on a folder of tables."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, query in catalog.queries().items():
        _add_arguments(query_subparsers.add_parser(name, **_help(query)), query)
    return parser


def _help(function: Callable[..., Any]) -> dict[str, str]:
    description = inspect.getdoc(function)
    return {"help": description.splitlines()[0], "description": description}


def _add_arguments(
    parser: argparse.ArgumentParser, function: Callable[..., Any]
) -> None:
    """Add a CLI argument for each parameter with a supported type. Others, such as the Spark session, are skipped."""
    parser.set_defaults(function=function)
    type_hints = get_type_hints(function)
    if type_hints["return"] is DataFrame:
        parser.add_argument(
            "--output",
            help="a new Parquet folder for the result; by default its head is printed",
        )
    for name, parameter in inspect.signature(function).parameters.items():
        if get_origin(type_hints[name]) is Literal:
            type_kwargs = {"choices": get_args(type_hints[name])}
        elif type_hints[name] in _CONVERTERS:
            type_kwargs = {"type": _CONVERTERS[type_hints[name]]}
        else:
            continue
        if parameter.default is parameter.empty:
            parser.add_argument(name, **type_kwargs)
        else:
            option = f"--{name.replace('_', '-')}"
            parser.add_argument(
                option,
                default=parameter.default,
                help="default: %(default)s",
                **type_kwargs,
            )
