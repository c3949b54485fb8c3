"""Command-line interface with one subcommand per job."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from airtally.cli.options import build_parser
from airtally.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airtally").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"airtally {args.job}", args.local
    )
    args.run(spark, args)
