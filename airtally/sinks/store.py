"""Parquet tables with atomic multi-table commits, so interrupted or rerun jobs never double count.

Plain Parquet has no upserts or multi-table transactions, and the jobs need both. Spark writes each
transaction to new folders, ``<table>/write=<id>/period=<month or day>``. Once all writes succeed,
a small manifest under ``_versions`` records the folders that now make up the tables and the stream
batch they include. Readers use the latest manifest, so they see all of a transaction or none of
it. Files are never overwritten. A store supports one writer at a time.
"""

import json
import time
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, field
from typing import NamedTuple, Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from airtally.files import FileSystem
from airtally.functions.times import MONTH_LENGTH, day_of
from airtally.session import cached, new_work_folder
from airtally.sinks.table import Table

# Tiered compaction: this many folders at the same level of a partition are compacted into one at
# the next level, so the file count grows logarithmically with the number of batches.
GATHER_AT = 16
# How long replaced files are retained for readers that started before the replacement.
GRACE_SECONDS = 15 * 60
_RETAINED_VERSIONS = 10
_PARALLEL_WRITES = 8


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits to the store during a transaction."""


@dataclass
class _Version:
    """A manifest of each table's folders and compaction levels, and each stream's last batch."""

    number: int = 0
    folders: dict[str, dict[str, int]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    def select(self, table: Table, periods: Collection[str] | None = None) -> list[str]:
        """Return the folders for ``periods``. A day may still be stored in a monthly partition."""
        folders = self.folders.get(table.name, {})
        partitions = {
            value
            for period in periods or ()
            for value in (period, period[:MONTH_LENGTH])
        }
        return [
            folder
            for folder in folders
            if periods is None or _get_period(folder) in partitions
        ]


class _WriteResult(NamedTuple):
    """The table folders added and replaced by a completed write."""

    added: dict[str, int]
    replaced: Collection[str]


def _get_period(folder: str) -> str:
    return folder.rpartition("/period=")[2]


def _get_write_dir(folder: str) -> str:
    return folder.rpartition("/period=")[0]


class Store:
    """A set of versioned Parquet tables under one root directory."""

    def __init__(
        self, spark: SparkSession, root: str, grace_seconds: float = GRACE_SECONDS
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark, self.root)
        self._grace_seconds = grace_seconds
        self._pinned: _Version | None = None
        self._own_writes: set[str] = set()
        self._own_versions: list[str] = []
        self._retired_at: dict[str, float] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Self:
        """Create an empty store in the session's shared directory."""
        return cls(spark, new_work_folder(spark, purpose))

    def read(self, table: Table, periods: Collection[str] | None = None) -> DataFrame:
        """Read the current table, or only the given partitions. An unwritten table is empty."""
        return self._read(table, self._newest().select(table, periods))

    def pinned(self) -> "Store":
        """Return a snapshot reader for the latest version, unaffected by concurrent commits."""
        snapshot = Store(self.spark, self.root)
        snapshot._pinned = self._newest()
        return snapshot

    def save(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result."""
        with self.change() as txn:
            txn.replace(table, rows)
        return self.read(table)

    def is_new(self) -> bool:
        """Return True if nothing has been committed yet."""
        return self._newest().number == 0

    def open_with(self, opening: Mapping[Table, DataFrame]) -> None:
        """Seed a new store with initial data. Do nothing if the store already has a commit."""
        if self.is_new():
            with self.change() as txn:
                for table, rows in opening.items():
                    txn.replace(table, rows)

    def state_of(self, table: Table) -> dict[str, set[str]]:
        """Map each partition to its folders. Comparing these sets detects changed partitions."""
        folders_by_period = {}
        for folder in self._newest().select(table):
            folders_by_period.setdefault(_get_period(folder), set()).add(folder)
        return folders_by_period

    def last_batch(self, stream: str) -> int:
        """Return the last committed batch ID for ``stream``, or -1 if there is none."""
        return self._newest().batches.get(stream, -1)

    @contextmanager
    def change(
        self, stream: str | None = None, batch_id: int | None = None
    ) -> Iterator["Change"]:
        """Open a transaction that commits atomically when the block exits without an error."""
        version = self._newest()
        with ExitStack() as cleanup, ThreadPoolExecutor(_PARALLEL_WRITES) as pool:
            txn = Change(self, version, pool, cleanup)
            yield txn
            folders = txn._settle()
        batches = (
            version.batches if stream is None else {**version.batches, stream: batch_id}
        )
        self._publish(_Version(version.number + 1, folders, batches))

    def _newest(self) -> _Version:
        if self._pinned:
            return self._pinned
        folder = f"{self.root}/_versions"
        manifests = [
            name for name in self._files.names(folder) if name.endswith(".json")
        ]
        if not manifests:
            return _Version()
        return _Version(
            **json.loads(self._files.read_text(f"{folder}/{manifests[-1]}"))
        )

    def _read(self, table: Table, folders: Collection[str]) -> DataFrame:
        """Read ``folders``, merging only multi-folder partitions, where a key can be duplicated."""
        folder_counts = Counter(map(_get_period, folders))
        overlapping = {
            folder for folder in folders if folder_counts[_get_period(folder)] > 1
        }
        if not (table.merge_on_read and overlapping):
            return self._scan(table, folders)
        merged_df = table.conform(table.merge(self._scan(table, overlapping)))
        return merged_df.union(self._scan(table, set(folders) - overlapping))

    def _scan(self, table: Table, folders: Collection[str]) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        paths = [f"{self.root}/{folder}" for folder in sorted(folders)]
        return self.spark.read.schema(table.schema).parquet(*paths)

    def _write(self, table: Table, rows: DataFrame) -> list[str]:
        write_dir = f"{table.name}/write={uuid.uuid4().hex}"
        output_df = table.conform(rows).withColumn("period", table.period())
        if table.daily:
            # Rebalancing gives each low-volume day one file and splits skewed days across tasks.
            # Sorting lets time filters skip most of a day's row groups.
            output_df = output_df.hint("rebalance", "period").sortWithinPartitions(
                "period", table.dated_by
            )
        output_df.write.partitionBy("period").parquet(f"{self.root}/{write_dir}")
        self._own_writes.add(write_dir)
        names = self._files.names(f"{self.root}/{write_dir}")
        return [f"{write_dir}/{name}" for name in names if name.startswith("period=")]

    def _publish(self, version: _Version) -> None:
        path = f"{self.root}/_versions/{version.number:012d}.json"
        is_next_version = self._newest().number + 1 == version.number
        if not (
            is_next_version
            and self._files.create_text(path, json.dumps(asdict(version)))
        ):
            raise ConcurrentWriteError(f"another writer changed {self.root} meanwhile")
        self._own_versions.append(path)
        self._sweep(version)

    def _sweep(self, version: _Version) -> None:
        """Delete old manifests and unreferenced data past the grace period.

        Only files written by this instance are deleted.
        """
        active_dirs = {
            _get_write_dir(folder)
            for folders in version.folders.values()
            for folder in folders
        }
        now = time.monotonic()
        for write_dir in self._own_writes - active_dirs:
            if now - self._retired_at.setdefault(write_dir, now) >= self._grace_seconds:
                self._files.remove(f"{self.root}/{write_dir}")
                self._own_writes.remove(write_dir)
                del self._retired_at[write_dir]
        while len(self._own_versions) > _RETAINED_VERSIONS:
            self._files.remove(self._own_versions.pop(0))


class Change:
    """A store transaction with at most one write per table. Writes run in parallel."""

    def __init__(
        self,
        store: Store,
        base_version: _Version,
        pool: ThreadPoolExecutor,
        cleanup: ExitStack,
    ):
        self._store = store
        self._before = base_version
        self._pool = pool
        self._cleanup = cleanup
        self._writes: dict[str, Future[_WriteResult]] = {}

    def cache(self, rows: DataFrame) -> DataFrame:
        """Cache ``rows`` for the duration of this transaction, for reuse across writes."""
        return self._cleanup.enter_context(cached(rows))

    def before(self, table: Table, periods: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions, as of the start of this transaction."""
        return self._store._read(table, self._before.select(table, periods))

    def after(self, table: Table) -> DataFrame:
        """Wait for pending writes and read the table back, including the uncommitted changes."""
        return self._store._read(table, self._settle().get(table.name, {}))

    def replace(
        self, table: Table, rows: DataFrame, periods: Collection[str] | None = None
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``rows``."""
        self._start(self._replace, table, rows, periods)

    def replace_days(
        self, table: Table, rows: DataFrame, days: Collection[str]
    ) -> None:
        """Overwrite the given days of a date-partitioned table with ``rows``."""
        periods = table.periods_with(days)
        other_days_df = self.before(table, periods).filter(
            ~day_of(table.dated_by).isin(list(days))
        )
        self.replace(table, table.conform(rows).unionByName(other_days_df), periods)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append ``rows`` without merging. For a merge-on-read table, their keys must be unique."""
        self._start(self._append, table, rows)

    def upsert(
        self, table: Table, rows: DataFrame, periods: Collection[str] | None = None
    ) -> None:
        """Merge ``rows`` into the table by key, without reading unaffected partitions.

        Pass ``periods``, if known, to skip the scan that finds the affected partitions.
        """
        self._start(self._upsert, table, rows, periods)

    def _start(
        self, write_fn: Callable[..., _WriteResult], table: Table, *args: object
    ) -> None:
        if table.name in self._writes:
            raise ValueError(f"{table.name} is already being written by this change")
        # The thread inherits the caller's job group, so stopping a stream cancels its writes.
        thread_target = inheritable_thread_target(self._store.spark)(write_fn)
        self._writes[table.name] = self._pool.submit(thread_target, table, *args)

    def _replace(
        self, table: Table, rows: DataFrame, periods: Collection[str] | None
    ) -> _WriteResult:
        added = dict.fromkeys(self._store._write(table, rows), 0)
        return _WriteResult(added, self._before.select(table, periods))

    def _upsert(
        self, table: Table, rows: DataFrame, periods: Collection[str] | None
    ) -> _WriteResult:
        rows = table.conform(rows)
        if table.merge_on_read or not self._before.select(table):
            return self._append(table, table.merge(rows))
        if table.dated_by and periods is None:
            rows = self.cache(rows)
            periods = table.periods_of(rows)
        merged_df = table.merge(rows.unionByName(self.before(table, periods)))
        return self._replace(table, merged_df, periods)

    def _append(self, table: Table, rows: DataFrame) -> _WriteResult:
        added = dict.fromkeys(self._store._write(table, rows), 0)
        replaced = []
        for level, folders in self._due_for_gathering(table).items():
            compacted_folders = self._store._write(
                table, self._store._read(table, folders)
            )
            added |= dict.fromkeys(compacted_folders, level + 1)
            replaced += folders
        return _WriteResult(added, replaced)

    def _due_for_gathering(self, table: Table) -> dict[int, list[str]]:
        by_level_and_period = defaultdict(list)
        to_compact = defaultdict(list)
        for folder, level in self._before.folders.get(table.name, {}).items():
            by_level_and_period[level, _get_period(folder)].append(folder)
        for (level, _), folders in by_level_and_period.items():
            if len(folders) >= GATHER_AT:
                to_compact[level] += folders
        return to_compact

    def _settle(self) -> dict[str, dict[str, int]]:
        """Wait for all writes and return every table's folders; a failed write raises here."""
        folders_by_table = dict(self._before.folders)
        for name, future in self._writes.items():
            added, replaced = future.result()
            existing = folders_by_table.get(name, {})
            folders_by_table[name] = {
                folder: existing[folder] for folder in existing.keys() - replaced
            } | added
        return folders_by_table
