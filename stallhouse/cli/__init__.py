"""Command-line interface with one subcommand per job, for use with any scheduler."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from stallhouse.cli.commands import COMMANDS
from stallhouse.queries.directory import named_queries
from stallhouse.session import build_session


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stallhouse", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    parser.add_argument("--quiet", action="store_true", help="log only warnings")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.summary, description=command.summary
        )
        for add_option in command.options:
            add_option(subparser)
    queries_parser = subparsers.add_parser(
        "queries", help="List the named queries, or describe one."
    )
    queries_parser.add_argument(
        "name", nargs="?", choices=named_queries(), metavar="NAME"
    )
    return parser


def _describe_queries(name: str | None) -> str:
    if name:
        return inspect.getdoc(named_queries()[name])
    summaries = {
        name: query.__doc__.splitlines()[0] for name, query in named_queries().items()
    }
    return "\n".join(f"{name:30}{summary}" for name, summary in summaries.items())


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, then show the first rows of its result or write all rows to ``--output``."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        print(_describe_queries(args.name))
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stallhouse").setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    spark = spark or build_session(
        args.master, dict(item.split("=", 1) for item in args.conf)
    )
    result_df = COMMANDS[args.command].run(spark, args)
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)
