"""Command-line interface: run `python -m cowatch COMMAND ...`, or the equivalent through `spark-submit`.

Every job and data folder query is exposed as a command. Required parameters become positional
arguments and the rest become options; keyword-only parameters are available only from Python.
"""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from cowatch.jobs import maintenance, nightly, publishing, stages, text_files, training
from cowatch.plans import (
    graphs,
    health,
    histories,
    learning,
    matrices,
    quality,
    similarity,
    users,
)
from cowatch.runtime import FAST_PLANNING_CONF, temporary_steps
from cowatch.sources.folders import require_absent
from cowatch.sources.tables import SchemaError, write_table
from cowatch.streaming import ingest, serving, state

JOB_MODULES = (
    text_files,
    stages,
    publishing,
    maintenance,
    nightly,
    training,
    ingest,
    state,
    serving,
)
QUERY_MODULES = (
    histories,
    users,
    matrices,
    similarity,
    quality,
    graphs,
    health,
    learning,
)

Command = Callable[..., DataFrame]


def discover_commands(
    modules: Sequence[ModuleType] = (*JOB_MODULES, *QUERY_MODULES)
) -> dict[str, Command]:
    """Return the public functions that take a SparkSession and return a DataFrame, keyed by command name."""
    return {
        name.replace("_", "-"): function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__.get("spark") is SparkSession
        and function.__annotations__.get("return") is DataFrame
    }


def _get_cli_parameters(function: Callable) -> Iterator[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return (
        param
        for param in parameters
        if param.name != "spark" and param.kind != param.KEYWORD_ONLY
    )


def _add_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add a CLI argument for each parameter, expanding dataclass parameters into one argument per field."""
    for parameter in _get_cli_parameters(function):
        param_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
        option = "--" + parameter.name.replace("_", "-")
        if dataclasses.is_dataclass(param_type):
            _add_arguments(
                parser.add_argument_group(parameter.name, inspect.getdoc(param_type)),
                param_type,
            )
        elif parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
        elif param_type is bool:
            parser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        else:
            converter = date.fromisoformat if param_type is date else param_type
            parser.add_argument(
                option,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )


def _build_kwargs(function: Callable, args: argparse.Namespace) -> dict[str, object]:
    return {
        parameter.name: (
            parameter.annotation(**_build_kwargs(parameter.annotation, args))
            if dataclasses.is_dataclass(parameter.annotation)
            else getattr(args, parameter.name)
        )
        for parameter in _get_cli_parameters(function)
    }


def build_parser(
    prog: str = "cowatch",
    description: str = "Item-to-item recommendations on Spark.",
    modules: Sequence[ModuleType] = (*JOB_MODULES, *QUERY_MODULES),
) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each command in the given modules."""
    parser = argparse.ArgumentParser(prog=prog, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in discover_commands(modules).items():
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        _add_arguments(subparser, function)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="store the result as a table instead of previewing it",
        )
        subparser.set_defaults(function=function)
    return parser


def _run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.save:
        require_absent(spark, args.save)
    with temporary_steps(spark):
        result = args.function(spark, **_build_kwargs(args.function, args))
        if args.save:
            write_table(result, args.save)
        else:
            result.show(truncate=60)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run one command. The master and all other Spark settings come from the environment."""
    parser = parser or build_parser()
    args = parser.parse_args(argv)
    try:
        _run_command(
            SparkSession.builder.config(map=FAST_PLANNING_CONF).getOrCreate(), args
        )
    except (
        FileExistsError,
        FileNotFoundError,
        SchemaError,
        publishing.UnsoundScores,
    ) as error:
        parser.exit(1, f"cowatch: {error}\n")
