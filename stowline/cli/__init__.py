"""Command-line interface: ``stowline COMMAND --option value ...``.

Each command maps to a library function whose parameters become its options. Parameters without a
default are required. If a job fails, the process exits with an error.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stowline.cli.commands import COMMANDS, Command
from stowline.cli.options import OPTIONS
from stowline.session import get_job_session
from stowline.sources.parquet import write_parquet
from stowline.sources.storage import require_disjoint_paths
from stowline.streaming.runner import stream_files

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a dedicated Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stowline").setLevel(logging.INFO)
    with get_job_session(args.job_name) as spark:
        run(spark, args)


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a parsed command and return its result, saving and displaying it if requested."""
    command = COMMANDS[args.command]
    kwargs = {
        name: value for name, value in vars(args).items() if name in command.parameters
    }
    if command.feed:
        require_disjoint_paths(spark, args.input, args.output)
        stream = stream_files(spark, args.input, command.feed, args.input_format)
        result_df = command.job(stream, **kwargs)
    else:
        result_df = command.job(spark, **kwargs)
    if args.save_to:
        result_df = write_parquet(result_df, args.save_to)
    if args.show:
        result_df.show(args.show, truncate=100)
    log.info("%s succeeded", args.job_name)
    return result_df


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(prog="stowline", description="Data jobs on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command.job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=command.summary, description=description
        )
        _add_job_options(subparser, command)
        _add_shared_options(subparser, name)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, command: Command) -> None:
    if command.feed:
        parser.add_argument(
            "--input", required=True, help="the folder in which the feed lands"
        )
        parser.add_argument(
            "--input_format", default="parquet", choices=("parquet", "json")
        )
    for name, parameter in command.parameters.items():
        option = dict(OPTIONS[name])
        required = parameter.default is parameter.empty
        if not required and parameter.default:
            option["help"] += f" (default: {parameter.default})"
        parser.add_argument(
            f"--{name}", required=required, default=argparse.SUPPRESS, **option
        )


def _add_shared_options(parser: argparse.ArgumentParser, name: str) -> None:
    parser.add_argument(
        "--job_name", "--JOB_NAME", default=name, help="the application's name"
    )
    parser.add_argument(
        "--save_to", help="a new folder that gets the whole result as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="result rows to print (default: 20)"
    )
