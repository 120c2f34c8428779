"""Command-line interface. Exposes each ``run_<name>`` function as a command, with its parameters as options."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from staywise.session import build_session
from staywise.sources.files import write_csv, write_table
from staywise.sources.snapshot import SchemaError

_COMMAND_PACKAGES = ("plans", "jobs", "streaming", "models")

_OPTION_HELP = {
    "data_dir": "the snapshot folder",
    "output_dir": "where the job keeps its tables, instead of a new scratch folder",
    "as_of": "the day on which the report is drawn up",
    "cutoff": "only facts from before this day are used as inputs",
    "model_dir": "a stored model to apply instead of training one",
    "every": "keep running and look for new files at this interval, such as '10 minutes'",
    "json_lines": "read data_dir as a folder of JSON-lines files",
    "namespace": "the database schema that holds the tables",
    "normalized_log": "the table that normalize_activity_logs stored, to read instead of the raw log",
    "percentiles": "the duration percentiles, as fractions",
    "stages": "the event types of the funnel, in order",
    "tier": "the plan tier written on the events",
    "length": "how many leaders to list",
    "feature": "the event type of the key feature",
    "alpha": "the significance level of the test",
}


def discover_commands(
    packages: Sequence[str] = _COMMAND_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the ``run_<name>`` functions in the given subpackages, keyed by command name."""
    commands = {}
    for name in packages:
        package = importlib.import_module(f"staywise.{name}")
        for info in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for function_name, function in inspect.getmembers(
                importlib.import_module(info.name), inspect.isfunction
            ):
                if function_name.startswith("run_"):
                    commands[function_name.removeprefix("run_")] = function
    return dict(sorted(commands.items()))


def build_parser(
    packages: Sequence[str] = _COMMAND_PACKAGES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="staywise", description="Subscription, usage and churn analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")
    for name, function in discover_commands(packages).items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_option(subparser, parameter)
        output = subparser.add_argument_group("result").add_mutually_exclusive_group()
        output.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="print this many rows (default: 20)",
        )
        output.add_argument(
            "--parquet", metavar="DIR", help=f"write all rows to DIR/{name}.parquet"
        )
        output.add_argument(
            "--csv", metavar="DIR", help=f"write all rows to DIR/{name}.csv"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    help_text = _OPTION_HELP.get(parameter.name, "")
    if parameter.default is inspect.Parameter.empty:
        parser.add_argument(parameter.name, help=help_text)
        return
    is_optional = isinstance(parameter.annotation, UnionType)
    param_type = (
        get_args(parameter.annotation)[0] if is_optional else parameter.annotation
    )
    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(param_type) is Sequence:
        kwargs = {
            "type": lambda text: list(map(get_args(param_type)[0], text.split(","))),
            "metavar": "A,B",
        }
    elif param_type is date:
        kwargs = {"type": _day, "metavar": "YYYY-MM-DD|today"}
    else:
        kwargs = {"type": param_type}
    if is_optional and "metavar" in kwargs:
        kwargs = {
            "type": _make_filter_parser(kwargs["type"]),
            "metavar": kwargs["metavar"] + "|all",
        }
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(
        flag,
        default=parameter.default,
        help=f"{help_text} (default: %(default)s)",
        **kwargs,
    )


def _day(text: str) -> date:
    return datetime.now(UTC).date() if text == "today" else date.fromisoformat(text)


def _make_filter_parser(
    parse_value: Callable[[str], object],
) -> Callable[[str], object]:
    def filter_value(text: str) -> object:
        return None if text == "all" else parse_value(text)

    return filter_value


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = _COMMAND_PACKAGES
) -> None:
    """Parse the arguments and run the selected command."""
    parser = build_parser(packages)
    args = vars(parser.parse_args(argv))
    name, function, num_rows, parquet, csv = (
        args.pop(key) for key in ("name", "function", "show", "parquet", "csv")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("staywise").setLevel(logging.INFO)
    try:
        result_df = function(SparkSession.getActiveSession() or build_session(), **args)
    except SchemaError as error:
        parser.exit(1, f"staywise: {error}\n")
    if parquet:
        write_table(result_df, f"{parquet}/{name}.parquet")
    elif csv:
        write_csv(result_df, f"{csv}/{name}.csv")
    else:
        result_df.show(num_rows, truncate=60)
