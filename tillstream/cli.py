"""Command-line interface: ``tillstream GROUP COMMAND --option value ...``."""

import argparse
import inspect
import logging
import shlex
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstream.commands.registry import COMMANDS
from tillstream.operators.search import SearchResult
from tillstream.plans.ranges import Days
from tillstream.session import build_session
from tillstream.sources.topics import open_topics
from tillstream.streaming.chains import run_chain
from tillstream.streaming.monitoring import batches_logged
from tillstream.streaming.runner import (
    BATCH_SECONDS,
    AVAILABLE_NOW_TRIGGER,
    every,
    await_termination,
)
from tillstream.streaming.spread import Spread

_COMMAND_GROUPS = {
    "chain": "run all jobs from a raw topic to its serving table",
    "stream": "run one streaming job",
    "ask": "answer a dashboard request from the stored tables",
    "documents": "change and search a document collection",
    "backfill": "rebuild a stored table from history",
    "admin": "look after routing lists, jobs and tables",
    "query": "run a ready-made query on a folder of input tables, or a report on a warehouse",
}
_STREAMING_GROUPS = ("chain", "stream")
_OPTION_TYPES = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    datetime: {"type": datetime.fromisoformat},
    datetime | None: {"type": datetime.fromisoformat},
    timedelta: {
        "type": lambda minutes: timedelta(minutes=float(minutes)),
        "metavar": "MINUTES",
    },
    Spread: {"type": lambda slots: Spread(int(slots)), "metavar": "SLOTS"},
    Days: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
}


class _ArgFileParser(argparse.ArgumentParser):
    """Argument parser that supports shell-style quoting and ``#`` comments in ``@file`` arguments."""

    def convert_arg_line_to_args(self, arg_line: str) -> list[str]:
        return shlex.split(arg_line, comments=True)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry in ``COMMANDS``."""
    parser = _ArgFileParser(
        "tillstream",
        description="A real-time warehouse for an online shop.",
        fromfile_prefix_chars="@",
    )
    group_parsers = parser.add_subparsers(dest="group", required=True)
    for group, group_help in _COMMAND_GROUPS.items():
        command_parsers = group_parsers.add_parser(
            group, help=group_help
        ).add_subparsers(dest="name", required=True, metavar="COMMAND")
        for name, handler in COMMANDS[group].items():
            description = inspect.getdoc(handler)
            subparser = command_parsers.add_parser(
                name,
                help=description.splitlines()[0].replace("%", "%%"),
                description=description,
            )
            _add_options(subparser, handler)
            if group in _STREAMING_GROUPS:
                subparser.add_argument(
                    "--every",
                    type=float,
                    default=BATCH_SECONDS,
                    help="seconds between batches",
                )
                subparser.add_argument(
                    "--catch-up",
                    action="store_true",
                    help="stop once the input is worked off",
                )
            else:
                subparser.add_argument(
                    "--out", help="write the whole result to this new Parquet folder"
                )
                subparser.add_argument(
                    "--show", type=int, default=100, help="rows to print otherwise"
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a Spark session if none is provided."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    try:
        with nullcontext(spark) if spark else build_session() as session:
            _run_command(session, args)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(2, f"tillstream: {error}\n")


def _get_cli_parameters(handler: Callable) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(handler).parameters.values()
        if p.name not in ("spark", "trigger")
    ]


def _add_options(parser: argparse.ArgumentParser, handler: Callable) -> None:
    for parameter in _get_cli_parameters(handler):
        required = parameter.default is inspect.Parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=required,
            default=argparse.SUPPRESS,
            help=(
                None
                if required or not parameter.default
                else f"default: {parameter.default}"
            ),
            **_OPTION_TYPES.get(parameter.annotation, {}),
        )


def _run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    handler = COMMANDS[args.group][args.name]
    options = {
        p.name: getattr(args, p.name)
        for p in _get_cli_parameters(handler)
        if hasattr(args, p.name)
    }
    if "topics" in options:
        options["topics"] = open_topics(spark, options["topics"])
    if "schema" in options:
        options["schema"] = StructType.fromDDL(options["schema"])

    if args.group not in _STREAMING_GROUPS:
        _output_result(handler(spark, **options), args.out, args.show)
        return
    trigger = AVAILABLE_NOW_TRIGGER if args.catch_up else every(args.every)
    with batches_logged(spark):
        if args.group == "chain":
            run_chain(handler(spark, **options), trigger)
        else:
            await_termination(handler(spark, **options, trigger=trigger))


def _output_result(
    result: DataFrame | SearchResult | list[str] | None,
    output_path: str | None,
    max_rows: int,
) -> None:
    if isinstance(result, SearchResult):
        print(f"total: {result.total}")
        result = result.rows
    if isinstance(result, list):
        print(*result, sep="\n")
    elif result is not None and output_path:
        result.write.parquet(output_path)
    elif result is not None:
        result.show(max_rows, truncate=False)
