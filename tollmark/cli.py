"""Runs any report, job, stream or model by name. A function's keyword parameters become its options.

Unless they are given, the run date and time are read from the clock, once.
"""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, time
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tollmark.catalog import ENTRY_POINTS, QUERIES
from tollmark.session import build_session
from tollmark.workspace import working_data

_COMMANDS = QUERIES | ENTRY_POINTS
_TYPE_PARSERS = {
    value_type: value_type.fromisoformat for value_type in (date, datetime, time)
} | {int: int, float: float, str: str}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Write a DataFrame result to ``--output`` as Parquet or preview it; print any other result."""
    args = _build_parser(datetime.now().replace(microsecond=0)).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tollmark").setLevel(logging.INFO)
    command = _COMMANDS[args.command]
    spark = build_session()
    with working_data():
        result = command(spark, args.source, **_build_kwargs(command, vars(args)))
        if not isinstance(result, DataFrame):
            print(result)
        elif args.output:
            result.write.parquet(args.output)
        else:
            result.show()


def _build_parser(now: datetime) -> argparse.ArgumentParser:
    run_defaults = {"run_date": now.date(), "run_time": now.time()}
    parser = argparse.ArgumentParser(prog="tollmark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, command in _COMMANDS.items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        subparser.add_argument("source", help="folder that holds the input")
        if inspect.signature(command).return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="new folder for the result, as Parquet"
            )
        for parameter in _get_keyword_parameters(command):
            if dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        getattr(parameter.default, field.name),
                    )
            else:
                _add_option(
                    subparser,
                    parameter.name,
                    parameter.annotation,
                    run_defaults.get(parameter.name, parameter.default),
                )
    return parser


def _add_option(
    parser: argparse.ArgumentParser, name: str, value_type: type, default: object
) -> None:
    flag = "--" + name.replace("_", "-")
    is_required = default is inspect.Parameter.empty
    kwargs = (
        {"required": True}
        if is_required
        else {"default": default, "help": "default: %(default)s"}
    )
    if get_origin(value_type) is tuple:
        kwargs["nargs"] = "+"
    if get_origin(value_type) in (tuple, UnionType):
        value_type = get_args(value_type)[0]
    if value_type is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
    elif value_type in _TYPE_PARSERS:
        parser.add_argument(flag, type=_TYPE_PARSERS[value_type], **kwargs)


def _build_kwargs(command: Callable, options: dict[str, object]) -> dict[str, object]:
    kwargs = {}
    for parameter in _get_keyword_parameters(command):
        if dataclasses.is_dataclass(parameter.default):
            fields = {
                field.name: options[field.name]
                for field in dataclasses.fields(parameter.default)
            }
            kwargs[parameter.name] = dataclasses.replace(parameter.default, **fields)
        elif parameter.name in options:
            kwargs[parameter.name] = options[parameter.name]
    return kwargs


def _get_keyword_parameters(command: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(command).parameters.values()
        if parameter.kind is parameter.KEYWORD_ONLY
    ]
