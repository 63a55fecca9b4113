"""Command-line interface. Exposes each function in `fareloom.commands.COMMANDS`, with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame

from fareloom.commands import COMMANDS
from fareloom.session import build_session, build_object_store_settings


def _add_cli_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    origin = get_origin(parameter.annotation)
    if param_type is bool:
        kwargs = {"action": "store_true"}
    elif origin is Literal:
        kwargs = {"choices": get_args(param_type)}
    elif origin is list:
        kwargs = {"nargs": "+", "type": get_args(param_type)[0]}
    else:
        param_type = get_args(param_type)[0] if origin is UnionType else param_type
        kwargs = {"type": date.fromisoformat if param_type is date else param_type}
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    else:
        kwargs.update(
            default=parameter.default,
            help="default: %(default)s" if parameter.default else None,
        )
    flags = dict.fromkeys(
        [f"--{parameter.name.replace('_', '-')}", f"--{parameter.name}"]
    )
    parser.add_argument(*flags, **kwargs)


def _add_subcommand(subparsers, command: Callable) -> None:
    description = inspect.getdoc(command)
    name = command.__name__.replace("_", "-")
    summary = description.splitlines()[0]
    parser = subparsers.add_parser(name, help=summary, description=description)
    parser.set_defaults(command=command)
    for parameter in list(inspect.signature(command).parameters.values())[1:]:
        _add_cli_option(parser, parameter)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fareloom", description="Taxi-trip analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the cluster to run on, unless spark-submit names it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--key-file", help="a service-account key that opens gs:// addresses"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how much of a report to print",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        _add_subcommand(subparsers, command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and, if it returns a DataFrame, show the first rows."""
    options = vars(_build_parser().parse_args(argv))
    command, master, key_file, num_rows = (
        options.pop(name) for name in ("command", "master", "key_file", "show")
    )
    spark_conf = build_object_store_settings(key_file) if key_file else {}
    spark_conf.update(entry.split("=", 1) for entry in options.pop("conf"))
    logging.basicConfig()
    logging.getLogger(__package__).setLevel(logging.INFO)
    report = command(
        build_session(f"fareloom {command.__name__}", master, spark_conf), **options
    )
    if isinstance(report, DataFrame):
        report.show(num_rows, truncate=False)
