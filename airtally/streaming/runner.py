"""Run streaming queries that commit each micro-batch to a store exactly once."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airtally.files import FileSystem
from airtally.operators import events, figures, provinces
from airtally.session import settings
from airtally.sinks.store import Change, Store
from airtally.sinks.table import Table
from airtally.sizing import broadcast_if_small
from airtally.sources.text import read_province_lines
from airtally.sources.topics import Pace

logger = logging.getLogger(__name__)

# No watermark evicts state, so keep it on disk and checkpoint only each batch's changelog.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LOOKUP_SNAPSHOT = Table("lookup_at_start", "province_code string, province string")


class CheckpointMismatchError(RuntimeError):
    """Raised when a stream's checkpoint is missing or out of sync with its output tables."""


def start(
    name: str,
    df: DataFrame,
    store: Store,
    pace: Pace,
    apply_batch: Callable[[DataFrame, Change], None],
    shuffle_partitions: int | None = None,
) -> StreamingQuery:
    """Start or resume the stream ``name``, passing each micro-batch of ``df`` to ``apply_batch``.

    If ``df`` is an aggregation, each batch contains only the updated groups. Spark cannot prune
    columns across ``foreachBatch``, so ``df`` should select only the required ones. It also keeps
    one state store per shuffle partition, so use few ``shuffle_partitions`` for small state.

    Spark commits offsets after the batch is committed to the store. If the job stops in between,
    Spark replays the batch. The store records the batch ID together with the output, so the batch
    is not applied twice.
    """
    checkpoint = _checkpoint_path(name, store)
    if store.last_batch(name) >= 0 and not FileSystem(store.spark, checkpoint).exists(
        checkpoint
    ):
        raise CheckpointMismatchError(
            f"{checkpoint} is missing, so all records would count again"
        )

    def apply_batch_once(batch: DataFrame, batch_id: int) -> None:
        last_batch_id = store.last_batch(name)
        if batch_id == last_batch_id + 1:
            with store.change(name, batch_id) as change:
                apply_batch(batch, change)
            logger.info("%s: stored batch %d", name, batch_id)
        elif batch_id == last_batch_id:
            # Already committed, but Spark's state store only advances if the batch is executed.
            batch.write.save(format="noop", mode="append")
            logger.info("%s: batch %d was stored before the last stop", name, batch_id)
        else:
            raise CheckpointMismatchError(
                f"{checkpoint} does not fit tables that end at batch {last_batch_id}"
            )

    spark_conf = dict(_ROCKSDB_STATE_CONFIG)
    if shuffle_partitions:
        spark_conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    with settings(df.sparkSession, spark_conf):
        return (
            build_stream_writer(name, df, store, pace)
            .outputMode("update")
            .foreachBatch(apply_batch_once)
            .start()
        )


def build_stream_writer(
    name: str, df: DataFrame, store: Store, pace: Pace
) -> DataStreamWriter:
    """Build a stream writer with the trigger from ``pace``.

    The checkpoint is kept inside the store, because neither is valid without the other.
    """
    checkpoint = _checkpoint_path(name, store)
    return df.writeStream.option("checkpointLocation", checkpoint).trigger(
        **pace.trigger()
    )


def parse_notifications(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Parse valid notifications from topic records and select ``columns``."""
    return events.notifications(records, "record_value").select(*columns)


def parse_measures(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse valid notifications from topic records into additive measures."""
    measures = figures.to_measures(events.notifications(records, "record_value"))
    return measures.select(
        "minute", "province_code", *figures.MEASURES, *passthrough_columns
    )


def read_current_lookup(batch: DataFrame, province_path: str) -> DataFrame:
    """Read the current province lookup file using the Spark session of ``batch``."""
    return provinces.lookup(read_province_lines(batch.sparkSession, province_path))


class CachedLookup:
    """Caches ``read_current_lookup`` across micro-batches, reloading only when the file changes."""

    def __init__(self, spark: SparkSession, province_path: str):
        self._files = FileSystem(spark, province_path)
        self._path = province_path
        self._stamps = self._names = None

    def current(self, batch: DataFrame) -> Column | DataFrame:
        """Return the current province lookup for use with ``provinces.left_join_province``."""
        file_stamps = self._files.stamps(self._path)
        if file_stamps != self._stamps:
            self._names = provinces.inline_lookup_if_small(
                read_current_lookup(batch, self._path)
            )
            self._stamps = file_stamps
        return self._names


def snapshot_lookup(store: Store, province_path: str) -> DataFrame:
    """Snapshot the lookup to the store for a stream-static join. Edits take effect on restart.

    A stream-static join caches the initial file sizes, so it must not read a mutable file.
    """
    lookup = provinces.lookup(read_province_lines(store.spark, province_path))
    snapshot = store.save(_LOOKUP_SNAPSHOT, lookup)
    return broadcast_if_small(snapshot, snapshot)


def _checkpoint_path(name: str, store: Store) -> str:
    return f"{store.root}/_checkpoints/{name}"
