"""Archive notifications beyond the topics' retention period."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.streaming import StreamingQuery

from airtally.files import FileSystem
from airtally.functions.numbers import MONEY
from airtally.operators import events, provinces
from airtally.sinks.store import Store
from airtally.sinks.table import Table
from airtally.sources.topics import LIVE, POSITION_SCHEMA, RECORD_POSITION, Pace
from airtally.streaming import runner

_NAME = "archive"
_VALID_COLUMNS = {
    "request_id": "string",
    "province_code": "string",
    "province": "string",
    "ok": "boolean",
    "money": MONEY,
    "duration_ms": "bigint",
    "day": "string",
}
_REJECTED_COLUMNS = {"reason": "string", "record_value": "string"}


def keep_archive(
    records: DataFrame, province_path: str, store: Store, pace: Pace = LIVE
) -> StreamingQuery:
    """Archive valid notifications, partitioned by request day, and quarantine invalid records.

    The output is append-only, so Spark's file sink alone guarantees exactly-once writes. Records
    are parsed once: notifications go to ``archive/outcome=notification/day=<yyyyMMdd>`` and
    invalid records to ``archive/outcome=quarantine``.
    """
    is_valid = isnull("reason")
    classified = events.classify(records, "record_value").filter(
        events.is_notification() | ~is_valid
    )
    enriched = provinces.left_join_province(
        classified, runner.snapshot_lookup(store, province_path)
    ).select(
        *RECORD_POSITION,
        *(when(is_valid, col(name)).alias(name) for name in _VALID_COLUMNS),
        *(when(~is_valid, col(name)).alias(name) for name in _REJECTED_COLUMNS),
        when(is_valid, "notification").otherwise("quarantine").alias("outcome"),
    )
    # Coalesce a day's few late records into one file and split the current day across many tasks.
    rebalanced = enriched.hint("rebalance", "outcome", "day")
    return runner.build_stream_writer(_NAME, rebalanced, store, pace).start(
        _archive_path(store), format="parquet", partitionBy=["outcome", "day"]
    )


def archived_notifications(store: Store) -> DataFrame:
    """Read the archived notifications. Filtering on ``day`` enables partition pruning."""
    return _read_archive(store, "notification", _VALID_COLUMNS)


def quarantined_records(store: Store) -> DataFrame:
    """Read the quarantined records with their topic, partition, offset and rejection reason."""
    return _read_archive(store, "quarantine", _REJECTED_COLUMNS)


def _archive_path(store: Store) -> str:
    return f"{store.root}/{_NAME}"


def _read_archive(store: Store, outcome: str, columns: dict[str, str]) -> DataFrame:
    ddl = ", ".join(
        f"{name} {dtype}"
        for name, dtype in (_VALID_COLUMNS | _REJECTED_COLUMNS).items()
    )
    table = Table(_NAME, f"{POSITION_SCHEMA}, {ddl}, outcome string")
    path = _archive_path(store)
    archive_exists = FileSystem(store.spark, path).exists(path)
    reader = store.spark.read.schema(table.schema)
    df = reader.parquet(path) if archive_exists else table.empty(store.spark)
    return df.filter(col("outcome") == outcome).select(*RECORD_POSITION, *columns)
