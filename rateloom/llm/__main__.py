"""Run a corpus plan over a data folder."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rateloom.llm import plans
from rateloom.session import build_session

PLANS = {
    name: plan
    for name, plan in inspect.getmembers(plans, inspect.isfunction)
    if plan.__module__ == plans.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a plan and show its first rows, or write the full result to Parquet."""
    parser = argparse.ArgumentParser(prog="rateloom.llm", description=__doc__)
    parser.add_argument("plan", choices=PLANS)
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--save",
        help="new folder for the whole result; without it the first rows are shown",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"rateloom {args.plan}")
    result = PLANS[args.plan](spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
