"""Backfill stored metrics from the log files."""

from pyspark.sql import DataFrame

from airtally.operators import counters, events, sifting
from airtally.sinks import tables
from airtally.sinks.store import Store

# Province totals are excluded: they have no date column, so they cannot be overwritten by day.
BACKFILLED_TABLES = (tables.COUNTERS, tables.FAILURES, tables.HOURLY_MONEY)


def backfill(lines: DataFrame, province_lookup: DataFrame, store: Store) -> list[str]:
    """Overwrite the metrics for each day with a notification in ``lines`` and return those days.

    Other days are unchanged, and partitions of other months are neither read nor written. All
    tables are committed atomically, so an interrupted run has no effect and is safe to retry.
    """
    with store.change() as txn:
        summary = txn.cache(
            sifting.sift(events.classify(lines), province_lookup, events.NOTIFY)
        )
        days = sifting.contents(summary).days
        aggregates = sifting.tallies(summary)
        txn.replace_days(tables.COUNTERS, counters.all_counters(aggregates), days)
        txn.replace_days(tables.FAILURES, tables.failure_rows(aggregates), days)
        txn.replace_days(tables.HOURLY_MONEY, tables.money_rows(aggregates), days)
        txn.replace(tables.REJECTED_LINES, sifting.rejected(summary))
    return days
