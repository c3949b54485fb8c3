"""Reprocess notifications quarantined for an unknown province code once the lookup resolves it.

The network-wide metrics already include them, so only the two province tables are backfilled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from airtally.functions.times import day_of, minute_of
from airtally.operators import figures, provinces
from airtally.sinks import tables
from airtally.sinks.store import Store
from airtally.sinks.table import Table
from airtally.streaming.live import UNKNOWN_RECORDS

# The aggregates added by each replay.
RECOVERED = Table(
    "recovered", f"minute string, province string, {tables.MEASURES_SCHEMA}"
)

_PROVINCE_TABLES = (tables.FAILURES, tables.PROVINCES)


def replay(store: Store, lookup_df: DataFrame) -> int:
    """Backfill the quarantined notifications that ``lookup_df`` resolves and return their count.

    The topics are not read. Metrics are appended and rows are removed from the quarantine table in
    one transaction, so a replay is safe to interrupt or rerun. Unresolved rows stay quarantined for
    a later replay, as do rows that were quarantined without their outcome.
    """
    with store.change() as txn:
        joined_df = provinces.left_join_province(txn.before(UNKNOWN_RECORDS), lookup_df)
        is_ready = isnotnull("province") & isnotnull("order_count")
        ready_df = joined_df.filter(is_ready)
        metrics_df = txn.cache(
            figures.sum_by(ready_df, minute_of("request_id"), "province")
        )
        recovered_count = metrics_df.agg(F.sum("order_count")).first()[0] or 0
        if recovered_count:
            txn.append(tables.FAILURES, tables.failure_rows(metrics_df))
            txn.append(tables.PROVINCES, tables.province_rows(metrics_df))
            txn.append(RECOVERED, metrics_df)
            txn.replace(UNKNOWN_RECORDS, joined_df.filter(~is_ready))
    return recovered_count


def recovery_totals(store: Store) -> DataFrame:
    """Return both province tables' totals, their ``recovered`` part, and the quarantine backlog.

    The backlog is reported under the target ``parked``, with a ``count`` for each request day.
    """
    store = store.pinned()
    join_keys = ["target", "entry", "field"]
    recovered_df = tables.compute_totals(store.read(RECOVERED), _PROVINCE_TABLES)
    by_day = store.read(UNKNOWN_RECORDS).groupBy(day_of("request_id").alias("entry"))
    backlog_df = by_day.agg(F.sum("order_count").alias("total")).selectExpr(
        "'parked' AS target", "entry", "'count' AS field", "total", "0L AS recovered"
    )
    return (
        tables.stored_totals(store, _PROVINCE_TABLES)
        .join(recovered_df.withColumnRenamed("total", "recovered"), join_keys, "left")
        .selectExpr(
            *join_keys,
            "bigint(total) AS total",
            "bigint(coalesce(recovered, 0)) AS recovered",
        )
        .unionByName(backlog_df)
    )
