"""Compact the tables that batches append to, leaving one row per key."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from airtally.sinks.store import Change, Store
from airtally.sinks.table import Table
from airtally.sinks.tables import PARTIAL_SUM_TABLES, unpivot_totals

COMPACTION_REPORT = Table(
    "compaction_report",
    "target string, entry string, field string, total double, source_rows bigint",
)


class TotalsMismatchError(RuntimeError):
    """Raised when the compacted totals differ from the source totals."""


def compact(
    store: Store, sources: Mapping[Table, DataFrame] | None = None
) -> DataFrame:
    """Compact the store's partial-sum tables, or overwrite them with compacted ``sources``.

    The new files are read back and reconciled with the source rows by key before being committed
    atomically. Returns each total with its source row count.
    """
    with store.change() as txn:
        sources = sources or {table: txn.before(table) for table in PARTIAL_SUM_TABLES}
        compacted = {
            table: txn.cache(table.merge(df.withColumn("source_rows", lit(1))))
            for table, df in sources.items()
        }
        for table, df in compacted.items():
            txn.replace(table, df)
        txn.replace(COMPACTION_REPORT, unpivot_totals(compacted, "source_rows"))
        _verify_totals(txn, sources)
    return store.read(COMPACTION_REPORT)


def compact_daily_partitions(
    store: Store, merge_on_read_tables: Iterable[Table]
) -> None:
    """Rewrite daily partitions written by multiple batches, so they need no merge on read."""
    with store.change() as txn:
        for table in merge_on_read_tables:
            if days := {
                day
                for day, folders in store.state_of(table).items()
                if len(folders) > 1
            }:
                txn.replace(table, txn.before(table, days), days)


def _verify_totals(txn: Change, sources: Mapping[Table, DataFrame]) -> None:
    expected = unpivot_totals({table: table.merge(df) for table, df in sources.items()})
    actual = unpivot_totals({table: txn.after(table) for table in sources})
    combined = expected.withColumn("side", lit(-1)).unionByName(
        actual.withColumn("side", lit(1))
    )
    mismatches = (
        combined.groupBy(*expected.columns)
        .agg(F.sum("side").alias("side"))
        .filter("side != 0")
    )
    if mismatch := mismatches.first():
        raise TotalsMismatchError(
            f"compaction was not applied; first difference: {mismatch.asDict()}"
        )
