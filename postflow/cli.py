"""CLI that exposes each function in ``commands`` as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from postflow import commands
from postflow.catalog import discover_snapshot_jobs
from postflow.session import build_session
from postflow.streaming.progress import logged_progress

POSITIONAL_ARGS = ("job", "data_dir", "board", "stream", "statement", "hashtag")

# Alternative flags, keyed by parameter name.
OPTION_ALIASES = {"posts": ["--posts-folder"]}

PARAMETERS = {
    "job": {
        "help": "the name of the job",
        "choices": discover_snapshot_jobs(),
        "metavar": "job",
    },
    "data_dir": {"help": "a folder with one Parquet table per stage of the feed"},
    "board": {"choices": commands.BOARDS},
    "stream": {"choices": commands.STREAMS},
    "statement": {"help": "a Spark SQL query"},
    "hashtag": {"help": "a tag without its #"},
    "pages": {"help": "the folder in which feed pages land, one JSON file each"},
    "raw_topic": {"help": "the cleaned posts: kafka://host:port/name, or a folder"},
    "tagged_topic": {
        "help": "the posts with hashtags: kafka://host:port/name, or a folder"
    },
    "target_topic": {
        "help": "the topic to publish to: kafka://host:port/name, or a folder"
    },
    "archive": {"help": "the folder of tab-separated files"},
    "posts": {"help": "the posts table: a JDBC URL, or a folder"},
    "posts_folder": {"help": "a posts table that is kept in a folder"},
    "table": {"help": "the name of the table in the database (default: %(default)s)"},
    "columns": {
        "help": "the database's names for the eight columns",
        "nargs": 8,
        "metavar": "C",
    },
    "folder": {
        "help": "where the job keeps its progress, its rejects and its own results"
    },
    "path": {"help": "the folder of the table"},
    "keys": {"help": "the columns that identify a row", "nargs": "+"},
    "offsets": {
        "help": "a Parquet table of consumer offsets, to take over from an earlier tagger"
    },
    "every": {
        "help": "keep running, with a batch at this interval, such as '10 minutes'"
    },
    "year": {"help": "the Persian year (default: %(default)s)"},
    "window": {
        "help": "the length of a window of the hashtag board (default: %(default)s)"
    },
    "slide": {
        "help": "the time from one window's start to the next (default: %(default)s)"
    },
    "min_uses": {
        "help": "the least uses of a line (default: %(default)s)",
        "type": int,
    },
    "board_lines": {
        "help": "the lines of the hashtag board (default: %(default)s)",
        "type": int,
    },
    "usernames": {"help": "a text file with one username per line"},
    "days": {
        "help": "replace only these days",
        "nargs": "+",
        "type": date.fromisoformat,
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="postflow",
        description="Ingest, store and analyse a feed of short social posts.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    jobs_parser = subparsers.add_parser(
        "jobs", help="List the jobs that run on a snapshot folder."
    )
    jobs_parser.set_defaults(command=None)
    for name, command in vars(commands).items():
        if inspect.isfunction(command) and command.__module__ == commands.__name__:
            doc = _get_docstring_summary(command)
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=doc, description=doc
            )
            _add_parameters(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command, output, lines = (
        options.pop(name, None) for name in ("command", "output", "lines")
    )
    if command is None:
        for name, job in discover_snapshot_jobs().items():
            print(f"{name:34}{_get_docstring_summary(job)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("postflow").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"postflow-{command.__name__}"
    )
    with logged_progress(spark):
        result = command(spark, **options)
    if output:
        result.write.parquet(output)
    elif isinstance(result, DataFrame):
        result.show(lines, truncate=False)
    elif result:
        print(result)


def _add_parameters(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    signature = inspect.signature(command)
    for name, parameter in list(signature.parameters.items())[1:]:
        flags = ["--" + name.replace("_", "-"), *OPTION_ALIASES.get(name, [])]
        if name in POSITIONAL_ARGS:
            parser.add_argument(name, **PARAMETERS[name])
        elif parameter.default is parameter.empty:
            parser.add_argument(*flags, required=True, **PARAMETERS[name])
        else:
            parser.add_argument(*flags, default=parameter.default, **PARAMETERS[name])
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output", help="write all rows to this new folder, as Parquet"
        )
        parser.add_argument(
            "--lines", type=int, default=20, help="otherwise, the rows to show"
        )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]
