"""CLI that exposes each query and scheduled job as a subcommand, with its parameters as arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from importlib import import_module

from pyspark.sql import DataFrame

from tallygrid.session import build_session
from tallygrid.sheets.settings import SheetSettings

QUERY_MODULES = tuple(
    f"tallygrid.{package}.queries"
    for package in (
        "reports",
        "sheets",
        "catalog",
        "plans",
        "audits",
        "analytics",
        "models",
    )
)
JOB_MODULES = ("tallygrid.plans.scheduled", "tallygrid.streaming.launch")
ALL_MODULES = QUERY_MODULES + JOB_MODULES

# CLI options, with their defaults, that a SheetSettings parameter expands into.
SHEET_OPTIONS = {"start_cell": "K2", "write_anchor": 11, "layout_range": "H:J"}


def discover_commands(
    modules: Sequence[str] = ALL_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the modules. Each takes a SparkSession first and returns a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(import_module(module)).items()
        if inspect.isfunction(function)
        and function.__module__ == module
        and not name.startswith("_")
    }


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = _to_cli_flag(parameter.name)
    converter = {date: date.fromisoformat, int: int}.get(parameter.annotation, str)
    if parameter.name == "report_date":
        parser.add_argument(
            flag,
            type=converter,
            default=datetime.now(UTC).date(),
            help="default: today in UTC",
        )
    elif parameter.annotation is SheetSettings:
        for name, default in SHEET_OPTIONS.items():
            parser.add_argument(
                _to_cli_flag(name),
                type=type(default),
                default=default,
                help="default: %(default)s",
            )
    elif parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=converter)
    elif parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    else:
        parser.add_argument(
            flag, type=converter, default=parameter.default, help="default: %(default)s"
        )


def build_parser(modules: Sequence[str] = ALL_MODULES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallygrid", description="Spark jobs over a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in discover_commands(modules).items():
        summary = inspect.getdoc(function).splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing its top",
        )
        subparser.set_defaults(function=function)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[str] = ALL_MODULES
) -> None:
    arguments = vars(build_parser(modules).parse_args(argv))
    function = arguments.pop("function")
    output_path = arguments.pop("save")
    if SHEET_OPTIONS.keys() <= arguments.keys():
        arguments["settings"] = SheetSettings.parse(*map(arguments.pop, SHEET_OPTIONS))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    result = function(build_session(), **arguments)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show()
