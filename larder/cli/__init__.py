"""Command-line interface for `python -m larder` and `spark-submit larder/__main__.py`."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from larder.cli import mart, models, streams
from larder.errors import MartError
from larder.settings import load_settings

_LOG_LEVELS = ("DEBUG", "INFO", "WARN", "WARNING", "ERROR")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in its own Spark session and return the exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)
    with SparkSession.builder.appName(
        f"larder {options.command}"
    ).getOrCreate() as spark:
        # Default to WARN so that Spark's verbose logging doesn't obscure the job's output.
        spark.sparkContext.setLogLevel(
            (options.log_level or "WARN").removesuffix("ING")
        )
        try:
            _execute(spark, options)
        except MartError as error:
            print(f"error: {error}", file=sys.stderr)
            return 1
    return 0


def run(spark: SparkSession, argv: Sequence[str]) -> None:
    """Run a command in an existing Spark session, propagating any exceptions."""
    _execute(spark, build_parser().parse_args(argv))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with each subcommand's specific and shared options."""
    parser = argparse.ArgumentParser(
        prog="larder", description="Run a job of the cluster mart."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for command in (*mart.COMMANDS, *models.COMMANDS, *streams.COMMANDS):
        help_text = command.action.__doc__
        subparser = subparsers.add_parser(
            command.name, help=help_text, description=help_text
        )
        subparser.set_defaults(action=command.action)
        for option in command.options:
            subparser.add_argument(option.flag, **option.details)
        subparser.add_argument(
            "--settings", metavar="FILE", help="the mart's settings, in TOML"
        )
        subparser.add_argument(
            "--root", metavar="PATH", help="base of the settings' relative paths"
        )
        subparser.add_argument("--log-level", type=str.upper, choices=_LOG_LEVELS)
    return parser


def _execute(spark: SparkSession, options: argparse.Namespace) -> None:
    log = logging.getLogger("larder")
    original_level = log.level
    log.setLevel(options.log_level or original_level)
    try:
        options.action(spark, load_settings(options.settings, options.root), options)
    finally:
        log.setLevel(original_level)
