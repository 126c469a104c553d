"""Command-line interface with one subcommand per job and the job's parameters as options."""

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path
from typing import get_origin

from inboxframe.catalog import jobs
from inboxframe.distributed.ranking import validate_limit
from inboxframe.schemas import SchemaError
from inboxframe.session import build_session
from inboxframe.sources.database import Connection
from inboxframe.sources.source_files import ChangedFilesError
from inboxframe.streaming.runner import StreamOptions

ROWS_SHOWN = 50

_MAX_SHOW_ROWS = 2**31 - 2
_OUTPUT_OPTIONS = ("output", "log")
_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    datetime | None: datetime.fromisoformat,
    Sequence[datetime]: datetime.fromisoformat,
}
_HELP = {
    "data_dir": "folder of the input tables, each named <table>.parquet",
    "output": "folder to write to",
    "log": "folder of the stored log; other jobs find it at <data-dir>/message_log",
    "now": "UTC time such as 2024-04-01T09:30; the current time if omitted",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, then save or show its result unless the job writes its own output."""
    parser = build_parser()
    args = parser.parse_args(argv)
    _, *parameters = inspect.signature(args.job).parameters.values()
    job_kwargs = {
        parameter.name: _resolve_argument(parameter, args) for parameter in parameters
    }
    try:
        result = args.job(build_session(), **job_kwargs)
    except (SchemaError, ChangedFilesError) as error:
        parser.exit(1, f"{error}\n")
    if "save_to" not in args:
        return
    if args.save_to:
        result.write.parquet(args.save_to)
    else:
        requested_rows = min(job_kwargs.get("limit", 0), _MAX_SHOW_ROWS)
        result.show(max(ROWS_SHOWN, requested_rows), truncate=False)


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets ``job`` to the function to run."""
    parser = ArgumentParser(
        prog="inboxframe", description="Inbox analytics for text message logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_options(subparser, parameter)
        if not any(parameter.name in _OUTPUT_OPTIONS for parameter in parameters):
            subparser.add_argument(
                "--save-to", help="new Parquet folder; else rows are shown"
            )
    return parser


def whole_number(text: str) -> int:
    """Parse a non-negative integer, rejecting negative and fractional values."""
    return validate_limit(int(text))


def _add_options(parser: ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.annotation is StreamOptions:
        parser.add_argument("--files-per-batch", type=whole_number)
        parser.add_argument(
            "--every", help='keep running, with a batch every e.g. "1 minute"'
        )
        parser.add_argument(
            "--compact", action="store_true", help="first fold earlier changes"
        )
    elif parameter.annotation is bool:
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"), action="store_true"
        )
    elif parameter.annotation is Connection:
        parser.add_argument("--url", required=True, help="JDBC URL")
        parser.add_argument(
            "--properties", type=Path, help="JSON file with user, password etc."
        )
    else:
        name = parameter.name
        parser.add_argument(
            "--" + name.replace("_", "-"),
            type=(
                whole_number
                if name == "limit"
                else _PARSERS.get(parameter.annotation, str)
            ),
            nargs="+" if get_origin(parameter.annotation) is Sequence else None,
            required=parameter.default is parameter.empty or name in _OUTPUT_OPTIONS,
            default=parameter.default,
            help=_HELP.get(name),
        )


def _resolve_argument(parameter: inspect.Parameter, args: Namespace) -> object:
    if parameter.annotation is StreamOptions:
        return StreamOptions(args.files_per_batch, args.every, args.compact)
    if parameter.annotation is Connection:
        properties = json.loads(args.properties.read_text()) if args.properties else {}
        return Connection(args.url, properties)
    return getattr(args, parameter.name)
