"""Command-line options, derived from the signatures and docstrings of the commands."""

import argparse
import inspect
import re
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugeline.cli.commands import SECTIONS, command_name
from gaugeline.cli.inputs import DATE_PARTITIONED_INPUTS, describe_input
from gaugeline.functions.times import DAY, HOUR, MINUTE, SECOND
from gaugeline.presets import Deployment

_DURATION_UNITS = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``15m``, ``6h`` or ``7d``."""
    match = re.fullmatch(r"(\d+(?:\.\d+)?)([smhd])", text)
    if match is None:
        raise argparse.ArgumentTypeError(
            f"{text!r} is no duration like 90s, 15m, 6h or 7d"
        )
    return float(match[1]) * _DURATION_UNITS[match[2]]


def setting(text: str) -> tuple[str, str]:
    """Parse a Spark config entry of the form ``key=value``."""
    key, value = text.split("=", 1)
    return key, value


# Maps each parameter type to its argparse converter and metavar.
_ARGUMENT_TYPES = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "NUMBER"),
    date: (date.fromisoformat, "DATE"),
    datetime: (datetime.fromisoformat, "TIME"),
    timedelta: (duration, "DURATION"),
    Deployment: (Deployment.named, "NAME"),
    DataFrame: (str, "PATH"),
}


def get_parameter_types(function: Callable) -> dict[str, type]:
    """Return each parameter's type in signature order, unwrapping optional types."""
    hints = typing.get_type_hints(function)
    hints.pop("return")
    return {name: (typing.get_args(hint) or [hint])[0] for name, hint in hints.items()}


def has_return_type(function: Callable, expected_type: type) -> bool:
    """Return whether the function's return annotation is ``expected_type``."""
    return typing.get_type_hints(function)["return"] is expected_type


def build_parser(
    sections: Mapping[str, Sequence[Callable]] = SECTIONS,
    program: str = "gaugeline",
    description: str = "Intake, loads, reports and monitoring for sensor telemetry.",
) -> argparse.ArgumentParser:
    """Build a parser for the commands in ``sections``, storing the selected one in ``function``."""
    parser = argparse.ArgumentParser(
        prog=program,
        description=description,
        epilog=_format_command_overview(sections),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(
        metavar="COMMAND", required=True, help="one of those below"
    )
    for functions in sections.values():
        for function in functions:
            subparser = subparsers.add_parser(
                command_name(function),
                description=_plain(inspect.getdoc(function)),
                formatter_class=argparse.RawDescriptionHelpFormatter,
                allow_abbrev=False,
            )
            _add_parameters(subparser, function)
            _add_common_options(subparser, function)
    return parser


def _add_parameters(parser: argparse.ArgumentParser, function: Callable) -> None:
    param_types = get_parameter_types(function)
    for name, parameter in inspect.signature(function).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        if param_types[name] is bool:
            parser.add_argument(flag, action="store_true")
        elif param_types[name] is not SparkSession:
            converter, metavar = _ARGUMENT_TYPES[param_types[name]]
            option = parser.add_argument(flag, type=converter, metavar=metavar)
            if typing.get_origin(parameter.annotation) is Sequence:
                option.nargs = "+"
            if param_types[name] is DataFrame:
                option.help = describe_input(name)
            if parameter.default is parameter.empty:
                option.required = True
            elif parameter.default is not None:
                option.default, option.help = parameter.default, "default: %(default)s"


def _add_common_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    if DATE_PARTITIONED_INPUTS & get_parameter_types(
        function
    ).keys() and not has_return_type(function, StreamingQuery):
        parser.add_argument(
            "--dates",
            nargs=2,
            type=date.fromisoformat,
            metavar=("FIRST", "LAST"),
            help="read only these partitions: arrival dates of raw files, event dates of readings",
        )
    if has_return_type(function, StreamingQuery):
        parser.add_argument(
            "--max-batch-bytes",
            type=int,
            default=16 << 30,
            metavar="N",
            help="input that one micro-batch takes; the rest waits its turn (default: 16 GiB)",
        )
    if has_return_type(function, DataFrame):
        output = parser.add_mutually_exclusive_group()
        output.add_argument(
            "--csv", metavar="PATH", help="save the result in a new folder"
        )
        output.add_argument(
            "--parquet", metavar="PATH", help="save the result in a new folder"
        )
        output.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.set_defaults(function=function, dates=(), conf=[])


def _format_command_overview(sections: Mapping[str, Sequence[Callable]]) -> str:
    lines = []
    for title, functions in sections.items():
        lines.append(f"\n{title}:")
        for function in functions:
            summary = _plain(inspect.getdoc(function)).splitlines()[0]
            lines.append(f"  {command_name(function):<27}{summary}")
    return "\n".join(lines).lstrip()


def _plain(docstring: str) -> str:
    return docstring.replace("``", "")
