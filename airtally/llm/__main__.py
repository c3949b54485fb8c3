"""Apply one operator to a data folder and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from airtally.llm import reports
from airtally.session import build_session

REPORTS = (
    reports.quality_scores,
    reports.toxicity_scores,
    reports.simhash_classes,
    reports.repeated_passages,
    reports.source_mix,
    reports.token_round_trip,
    reports.shard_assignments,
    reports.rendered_chats,
    reports.exact_neighbours,
    reports.approximate_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report specified in ``argv``."""
    parser = argparse.ArgumentParser(prog="airtally.llm", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.add_argument(
            "--data", required=True, metavar="FOLDER", help="the input tables"
        )
        subparser.add_argument(
            "--output", required=True, metavar="FOLDER", help="must not exist yet"
        )
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        args.report.__name__, args.local
    )
    args.report(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
