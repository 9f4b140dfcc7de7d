"""CLI: `python -m tillhouse JOB DATA_DIR [options]`. Each job's keyword-only parameters are exposed as options."""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import UnionType

from tillhouse.catalog import COMMANDS, Job, is_required, options
from tillhouse.functions.dates import DateRange
from tillhouse.runtime import build_session
from tillhouse.sources.store import FORMAT_OPTIONS


def date_range(text: str) -> DateRange:
    """Parse a date range in FIRST..LAST format, such as 2020-01-01..2026-12-31."""
    return DateRange(*map(date.fromisoformat, text.split("..")))


_CONVERTERS: dict[type, tuple[Callable, str]] = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "X"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    DateRange: (date_range, "FIRST..LAST"),
}


def build_parser(jobs: Mapping[str, Job] = COMMANDS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Run one job of the sales warehouse."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument("data_dir", help="the folder with the input tables")
        command.add_argument(
            "--output", metavar="FOLDER", help="write the result to this new folder"
        )
        command.add_argument(
            "--format",
            choices=FORMAT_OPTIONS,
            default="parquet",
            help="the format of --output",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows to print if there is no --output",
        )
        for option in options(job):
            _add_option(command, option)
    return parser


def _add_option(command: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    option_type = option.annotation
    if isinstance(option_type, UnionType):
        option_type = typing.get_args(option_type)[0]
    converter, metavar = _CONVERTERS.get(option_type, (json.loads, "JSON"))
    flag = f"--{option.name.replace('_', '-')}"
    kwargs = (
        {"required": True}
        if is_required(option)
        else {"default": option.default, "help": "default: %(default)s"}
    )
    command.add_argument(flag, type=converter, metavar=metavar, **kwargs)


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = COMMANDS) -> None:
    """Run the job specified on the command line and print or save its result."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    job = jobs[args.job]
    job_kwargs = {option.name: getattr(args, option.name) for option in options(job)}
    result_df = job(build_session(), args.data_dir, **job_kwargs)
    if args.output:
        result_df.write.save(args.output, args.format, **FORMAT_OPTIONS[args.format])
    else:
        result_df.show(args.show, truncate=False)
