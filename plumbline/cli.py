"""Run a report, a batch job or a stream from the command line."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from plumbline.catalog import catalog
from plumbline.jobs.files import check_csv_files, ingest_service_files, monitor_files
from plumbline.jobs.training import model_status
from plumbline.session import get_session
from plumbline.sources.files import FORMAT_OPTIONS, write_files

_FILE_COMMANDS = (check_csv_files, ingest_service_files, model_status, monitor_files)
_PARSERS = {
    int: int,
    date | None: date.fromisoformat,
    Sequence[date]
    | None: lambda days: [date.fromisoformat(day) for day in days.split(",")],
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="plumbline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in (*catalog().values(), *_FILE_COMMANDS):
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(
                function.__name__, help=summary, description=description
            ),
            function,
        )

    options = vars(parser.parse_args(argv))
    function, save_to, format, n_rows = (
        options.pop(name) for name in ("function", "save_to", "format", "rows")
    )
    result = function(get_session(), **options)
    if save_to:
        write_files(result, save_to, format)
    else:
        result.show(n_rows, truncate=False)


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add an option for each function parameter after ``spark``, plus the common output options."""
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        required = parameter.default is inspect.Parameter.empty
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            type=_PARSERS.get(parameter.annotation, str),
            required=required,
            default=None if required else parameter.default,
        )
    parser.add_argument(
        "--save-to", help="write the result to this new location instead of showing it"
    )
    parser.add_argument(
        "--format",
        choices=FORMAT_OPTIONS,
        default="parquet",
        help="the format for --save-to",
    )
    parser.add_argument("--rows", type=int, default=50, help="how many rows to show")
    parser.set_defaults(function=function)
