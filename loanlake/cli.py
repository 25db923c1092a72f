"""Run a job from the command line: ``python -m loanlake JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from loanlake.catalog import discover_jobs
from loanlake.clock import Clock, wall_clock
from loanlake.session import build_session
from loanlake.sources.database import Database

# argparse settings for a job's keyword-only parameters, keyed by type annotation.
_ARGPARSE_KWARGS_BY_TYPE = {
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "str | None": {},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[str] | None": {"nargs": "+"},
}


def _clock(text: str) -> Clock:
    try:
        return Clock.end_of(date.fromisoformat(text))
    except ValueError:
        return Clock(datetime.fromisoformat(text))


def _database(path: str) -> Database:
    """Load connection settings from a JSON file, keeping passwords out of the process list."""
    return Database(**json.loads(Path(path).read_text(encoding="utf-8")))


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "clock":
            subparser.add_argument(
                "--as-of",
                dest="clock",
                type=_clock,
                default=wall_clock(),
                help="an ISO time, or a date for the end of that day (default: now)",
            )
        elif name == "database":
            subparser.add_argument(
                "--database",
                type=_database,
                required=parameter.default is parameter.empty,
                help="a JSON file with the JDBC url and, optionally, properties and connections",
            )
        elif (
            parameter.kind is parameter.KEYWORD_ONLY
            and parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE
        ):
            kwargs = _ARGPARSE_KWARGS_BY_TYPE[parameter.annotation] | {
                "help": "default: %(default)s"
            }
            subparser.add_argument(
                f"--{name.replace('_', '-')}", default=parameter.default, **kwargs
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loanlake", description="Loan-collections data jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="otherwise, rows to print"
        )
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    num_rows = options.pop("show")
    result_df = job(build_session(f"loanlake {job.__name__}"), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=False)
