"""Runs a corpus plan: `python -m larder.llm PLAN --data FOLDER --output FOLDER`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from larder.llm.plans import PLANS
from larder.llm.support.staging import use_small_batches
from larder.sources.files import replace_snapshot, require_disjoint_paths

_PLANS_BY_NAME = {plan.__name__: plan for plan in PLANS}


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command-line arguments."""
    parser = argparse.ArgumentParser(prog="larder.llm", description=run.__doc__)
    parser.add_argument("plan", choices=_PLANS_BY_NAME)
    parser.add_argument("--data", required=True, help="folder of the tables")
    parser.add_argument(
        "--output", required=True, help="folder to replace with the result"
    )
    return parser.parse_args(argv)


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply a plan to a folder of tables and store its result as Parquet."""
    require_disjoint_paths(spark, options.data, options.output)
    with use_small_batches(spark):
        row_count = replace_snapshot(
            _PLANS_BY_NAME[options.plan](spark, options.data), options.output
        )
    print(f"wrote {row_count} rows to {options.output}")


def main() -> None:
    """Run the CLI in its own Spark session."""
    options = parse_args()
    with SparkSession.builder.appName(f"larder {options.plan}").getOrCreate() as spark:
        spark.sparkContext.setLogLevel("WARN")
        run(spark, options)


if __name__ == "__main__":
    main()
