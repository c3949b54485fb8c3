"""Assign records to shards of roughly equal byte size using fixed virtual slots.

Each record's text hashes to a stable slot. A small versioned map assigns slots to shards, so
rebalancing or changing the shard count updates the map and moves only the reassigned slots.
"""

import json
from dataclasses import asdict, dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from airtally.files import FileSystem
from airtally.llm.frames import unpack_row, pack_row
from airtally.llm.prefix_sums import with_running_totals, hash_range_partition


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards.

    Identical texts share a slot and therefore a shard. The exception is a skewed slot that exceeds
    the target shard size on its own: it is listed in ``scattered``, and its records are salted by
    id to spread them across all slots.
    """

    version: int
    shards: int
    shard_of_slot: list[int]
    scattered: list[int]

    @classmethod
    def initial(cls, num_shards: int, num_slots: int = 4096) -> Self:
        """Create version 0, with slots assigned to shards round-robin."""
        if not 0 < num_shards <= num_slots:
            raise ValueError("there must be at least one shard, and a slot for each")
        return cls(0, num_shards, [slot % num_shards for slot in range(num_slots)], [])

    @classmethod
    def load(
        cls, spark: SparkSession, directory: str, version: int | None = None
    ) -> Self:
        """Load a saved version from ``directory``, defaulting to the latest."""
        fs = FileSystem(spark, directory)
        version_files = [name for name in fs.names(directory) if name.endswith(".json")]
        if not version_files:
            raise FileNotFoundError(f"{directory} holds no slot map")
        name = version_files[-1] if version is None else _version_file_name(version)
        return cls(**json.loads(fs.read_text(f"{directory}/{name}")))

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save this version to ``directory``. Saved versions are immutable."""
        path = f"{directory}/{_version_file_name(self.version)}"
        if not FileSystem(spark, directory).create_text(path, json.dumps(asdict(self))):
            raise FileExistsError(f"{directory} already holds version {self.version}")

    def slot(self) -> Column:
        """Return the slot expression for records from ``with_hash_and_size``."""
        num_slots = lit(len(self.shard_of_slot))
        base_slot = pmod("text_hash", num_slots)
        salted_slot = pmod(xxhash64("text_hash", "doc_id"), num_slots)
        return (
            when(base_slot.isin(self.scattered), salted_slot)
            .otherwise(base_slot)
            .cast("int")
        )

    def shard(self) -> Column:
        """Return the shard expression for records from ``with_hash_and_size``."""
        return expr(f"array({', '.join(map(str, self.shard_of_slot))})")[self.slot()]


def with_hash_and_size(docs: DataFrame) -> DataFrame:
    """Add ``text_hash`` and ``size``, the text's byte length (0 if null) plus 1 for a separator."""
    size = coalesce(octet_length("text"), lit(0)).cast("long") + 1
    return docs.withColumns({"size": size, "text_hash": xxhash64("text")})


def rebalance(
    records: DataFrame,
    slot_map: SlotMap,
    num_shards: int | None = None,
    tolerance: float = 0.005,
) -> SlotMap:
    """Return the next version of the map, with ``records`` balanced across ``num_shards`` shards.

    ``records`` must come from ``with_hash_and_size``. Slots are reassigned until shard sizes differ
    by at most ``tolerance`` times the mean shard size, or no slot is small enough to improve the
    balance. Only one total per slot is collected to the driver.
    """
    num_shards = slot_map.shards if num_shards is None else num_shards
    if not 0 < num_shards <= len(slot_map.shard_of_slot):
        raise ValueError("there must be at least one shard, and a slot for each")
    slot_sizes = _slot_bytes(records, slot_map)
    target_size = slot_sizes.sum() / num_shards
    oversized = set(np.flatnonzero(slot_sizes > target_size).tolist()) - set(
        slot_map.scattered
    )
    if oversized:
        slot_map = replace(
            slot_map, scattered=sorted(oversized.union(slot_map.scattered))
        )
        slot_sizes = _slot_bytes(records, slot_map)
    shard_ids = _balance_slots(
        np.array(slot_map.shard_of_slot),
        slot_sizes,
        num_shards,
        tolerance * target_size,
    )
    return SlotMap(
        slot_map.version + 1, num_shards, shard_ids.tolist(), slot_map.scattered
    )


def assign(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` to ``with_hash_and_size`` output, without a shuffle."""
    return records.withColumns(
        {"virtual_slot": slot_map.slot(), "shard": slot_map.shard()}
    )


def with_shard_position(records: DataFrame) -> DataFrame:
    """Add a zero-based ``position`` within each shard, in a deterministic pseudorandom order.

    Duplicate rows get distinct positions.
    """
    sort_key = xxhash64("doc_id", "text_hash")
    keyed = records.select(
        pack_row(),
        col("shard").alias("group"),
        hash_range_partition(records.sparkSession, sort_key),
        sort_key.alias("key"),
        lit(1).alias("rows"),
    )
    return unpack_row(
        with_running_totals(keyed, ["key"], "rows"), position=col("running_rows") - 1
    )


def find_moved_records(
    records: DataFrame, old_map: SlotMap, new_map: SlotMap
) -> DataFrame:
    """Return the records that change shards between two map versions, adding ``old_shard``.

    ``records`` must come from ``with_hash_and_size``.
    """
    moved = records.filter(old_map.shard() != new_map.shard())
    return assign(moved.withColumn("old_shard", old_map.shard()), new_map)


def write_shards(records: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new ``output_dir``, partitioned by shard. Large shards span many files."""
    records.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)


def _version_file_name(version: int) -> str:
    return f"version-{version:08d}.json"


def _slot_bytes(records: DataFrame, slot_map: SlotMap) -> np.ndarray:
    slot_sizes = np.zeros(len(slot_map.shard_of_slot), np.int64)
    for slot, size in records.groupBy(slot_map.slot()).agg(F.sum("size")).collect():
        slot_sizes[slot] = size
    return slot_sizes


def _balance_slots(
    shard_ids: np.ndarray, slot_sizes: np.ndarray, num_shards: int, allowed_gap: float
) -> np.ndarray:
    """Greedily move slots to the smallest shard from the largest one that has a slot that fits."""
    shard_ids = np.where(
        shard_ids < num_shards, shard_ids, np.arange(len(shard_ids)) % num_shards
    )
    while True:
        shard_sizes = np.bincount(shard_ids, slot_sizes, num_shards)
        gaps = shard_sizes - shard_sizes.min()
        movable = (
            (slot_sizes > 0)
            & (slot_sizes < gaps[shard_ids])
            & (gaps[shard_ids] > allowed_gap)
        )
        if not movable.any():
            return shard_ids
        largest_gap = gaps[shard_ids[movable]].max()
        candidates = np.flatnonzero(movable & (gaps[shard_ids] == largest_gap))
        shard_ids[
            candidates[np.abs(slot_sizes[candidates] - largest_gap / 2).argmin()]
        ] = shard_sizes.argmin()
