"""Drain the topic backlog directly into the dashboard database, rate limited to avoid overload.

Each batch inserts its partial sums into the three tables. Each table needs an extra ``batch_no``
column, used on restart to determine which inserts of the last batch succeeded.

Rate limiting produces many small batches, so Spark job overhead dominates the run time. Each batch
is therefore aggregated without a shuffle and, apart from its inserts, writes only to the journal.
"""

from concurrent.futures import Future, ThreadPoolExecutor, wait

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from airtally.functions.text import topic_partition
from airtally.jobs.dashboard_sync import DATABASE_TABLES, database_totals
from airtally.operators import sifting
from airtally.servers import Database
from airtally.session import release_unused_broadcasts, settings
from airtally.sinks import tables
from airtally.sinks.store import Change, Store
from airtally.sinks.table import Table
from airtally.sources.backlog import Backlog
from airtally.sources.topics import LIVE, Pace, Topics
from airtally.streaming import live, runner

BATCH_READS = Table(
    "batch_reads", "batch_no bigint, topic_partition string, record_count bigint"
)

_STREAM = "paced_inserts"
_BATCHES_BETWEEN_RELEASES = 20
_SMALL_BATCH_CONF = {
    # AQE loses track of a cached batch being a single partition and shuffles for every aggregation.
    "spark.sql.adaptive.enabled": "false",
    # Inferring filters and formatting plans for every batch costs more time than it saves.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Rename files as the store does. On a mounted disk, the default manager spawns several
    # processes per rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    # The store tracks completed writes itself, so _SUCCESS markers are not needed.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def process_backlog(
    topics: Topics,
    province_path: str,
    store: Store,
    database: Database,
    pacing: Pace = LIVE,
    group_id: str = live.MAIN_GROUP,
) -> None:
    """Insert per-batch sums for all records that ``group_id`` has not consumed, then return.

    Each batch reads the lowest unread offsets of every partition, up to the per-partition limit in
    ``pacing``. Once its inserts succeed, its offsets and quarantined records are committed to the
    journal in ``store``. When the stream ends, the journal is flushed to the offset ledger and side
    tables. Pending batches from an interrupted run are finished first, with their original bounds.
    """
    partition_limit = pacing.records_per_batch(partitions=1)
    if partition_limit is None:
        raise ValueError(
            "paced inserts need a rate limit; the live job runs without one"
        )
    backlog = Backlog(store.spark, f"{store.root}/backlog")
    last_inserted = _get_last_inserted_batches(
        store, database, may_have_stopped=not backlog.is_empty()
    )
    lookup = runner.CachedLookup(store.spark, province_path)

    def process_batch(batch: DataFrame, txn: Change) -> None:
        batch_no = _completed_batch_count(store) + 1
        if batch_no % _BATCHES_BETWEEN_RELEASES == 0:
            release_unused_broadcasts(store.spark)
        summary = txn.cache(live.sift(batch, lookup.current(batch)))
        thread_target = inheritable_thread_target(store.spark)
        # The inserts are planned while the batch is being read, and run once the read completes.
        contents_future = pool.submit(thread_target(sifting.contents), summary)
        sums = live.partial_sums(sifting.tallies(summary))
        insert = thread_target(_insert_batch)
        pending_tables = (table for table in sums if last_inserted[table] < batch_no)
        insert_futures = [
            pool.submit(insert, database, t, sums[t], contents_future, batch_no)
            for t in pending_tables
        ]
        try:
            journal_entries = _with_batch_no(summary, batch_no).withColumn(
                "group_id", lit(group_id)
            )
            if contents_future.result().has_lines:
                txn.append(live.JOURNAL, journal_entries)
        finally:
            wait(insert_futures)
        for future in insert_futures:
            future.result()

    def drain_backlog() -> None:
        records = live.classified(backlog.stream())
        conf_overrides = {}
        if backlog.has_only_small_batches():
            records = records.coalesce(1)
            conf_overrides = _SMALL_BATCH_CONF
        with settings(store.spark, conf_overrides):
            query = runner.start(_STREAM, records, store, pacing, process_batch)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
            _flush_journal(store)

    with ThreadPoolExecutor(1 + len(last_inserted)) as pool:
        if not backlog.is_empty():
            drain_backlog()
        saved_offsets = live.saved_offsets(store).filter(col("group_id") == group_id)
        if backlog.add(topics.read(store.spark, saved_offsets), partition_limit):
            drain_backlog()


def batch_totals(store: Store, database: Database) -> DataFrame:
    """Return inserted sums and read counts per batch as (batch_no, target, entry, field, total)."""
    store = store.pinned()
    read_counts = (
        store.read(BATCH_READS)
        .unionByName(_count_records_read(store.read(live.JOURNAL)))
        .selectExpr(
            "batch_no",
            "'reads' AS target",
            "topic_partition AS entry",
            "'records' AS field",
            "double(record_count) AS total",
        )
    )
    inserted_totals = database_totals(store.spark, database, "batch_no")
    return read_counts.unionByName(inserted_totals.filter("batch_no IS NOT NULL"))


def _flush_journal(store: Store) -> None:
    """Atomically flush the journal to the offset ledger, the side tables and ``BATCH_READS``."""
    if not store.state_of(live.JOURNAL):
        return
    with store.change() as txn:
        journal = txn.before(live.JOURNAL)
        live.keep_books(txn, journal, sifting.contents(journal), col("group_id"))
        txn.append(BATCH_READS, _count_records_read(journal))
        txn.replace(live.JOURNAL, live.JOURNAL.empty(store.spark))


def _count_records_read(journal: DataFrame) -> DataFrame:
    by_partition = journal.groupBy("batch_no", topic_partition())
    return by_partition.agg(F.sum("line_count").alias("record_count"))


def _completed_batch_count(store: Store) -> int:
    return store.last_batch(_STREAM) + 1


def _get_last_inserted_batches(
    store: Store, database: Database, may_have_stopped: bool
) -> dict[Table, int]:
    """Return each table's last batch number. Only an interrupted batch can be ahead of the store."""
    last_inserted = {}
    for table in tables.PARTIAL_SUM_TABLES:
        name = DATABASE_TABLES[table].name
        last_inserted[table] = (
            database.read(store.spark, name).agg(F.max("batch_no")).first()[0] or 0
        )
        if last_inserted[table] > _completed_batch_count(store) + may_have_stopped:
            raise runner.CheckpointMismatchError(
                f"{name} has batches that are not from {store.root}"
            )
    return last_inserted


def _insert_batch(
    database: Database,
    table: Table,
    sums: DataFrame,
    found: Future[sifting.Contents],
    number: int,
) -> None:
    """Insert a batch's partial sums into ``table``, skipping the write if there are none."""
    name, key_cols, value_cols = DATABASE_TABLES[table]
    df = _with_batch_no(table.conform(sums).toDF(*key_cols, *value_cols), number)
    if table in live.gaining_tables(found.result()):
        database.append_rows(name, df)


def _with_batch_no(df: DataFrame, number: int) -> DataFrame:
    """Add ``batch_no``. Codegen would inline a scalar literal, forcing a recompile per batch."""
    return df.selectExpr("*", f"explode(array({number}L)) AS batch_no")
