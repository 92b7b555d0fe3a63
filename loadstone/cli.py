"""Command-line interface. Subcommands and options are generated from the function signatures in ``commands``."""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadstone.commands import COMMANDS
from loadstone.session import build_session

MAX_DISPLAY_ROWS = 100


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a function parameter to the parser as a positional argument, or as an option if it has a default."""
    origin = typing.get_origin(parameter.annotation)
    type_args = typing.get_args(parameter.annotation)
    value_type = type_args[0] if type_args else parameter.annotation
    if origin is typing.Literal:
        kwargs = {"choices": type_args}
    elif value_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {
            "type": datetime.fromisoformat if value_type is datetime else value_type
        }
    if origin is Sequence:
        kwargs["nargs"] = "+"
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        option = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            option, default=parameter.default, help="default: %(default)s", **kwargs
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="loadstone", description="Load, query and measure search collections."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--save",
        help=f"a new Parquet folder for the whole result; else {MAX_DISPLAY_ROWS} rows are shown",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, command in COMMANDS.items():
        help_text = inspect.getdoc(command).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=help_text.splitlines()[0], description=help_text
        )
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = vars(build_parser().parse_args(argv))
    command, master, save_path = (
        args.pop(name) for name in ("command", "master", "save")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loadstone").setLevel(logging.INFO)
    try:
        result = COMMANDS[command](
            SparkSession.getActiveSession() or build_session(master), **args
        )
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"loadstone {command}: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame) and save_path:
        result.write.parquet(save_path)
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    elif result is not None:
        print(result)
    return 0
