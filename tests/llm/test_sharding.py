"""Tests for shard balance, shard numbering and data movement during rebalancing."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from airtally.llm import sharding
from airtally.llm.sharding import SlotMap
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    get_executed_plan,
    prose,
    collect_sorted,
    with_clashing_columns,
)


def make_skewed_rows(count):
    rng = random.Random(5)
    return [(n, prose(n, int(rng.lognormvariate(3, 1)))) for n in range(count)]


def bytes_per_shard(records, slot_map):
    return dict(
        sharding.assign(records, slot_map).groupBy("shard").sum("size").collect()
    )


def assert_balanced(sizes, num_shards):
    assert sorted(sizes) == list(range(num_shards))
    assert max(sizes.values()) <= 1.01 * min(sizes.values())


@pytest.fixture(scope="module")
def records(spark):
    return sharding.with_hash_and_size(documents(spark, make_skewed_rows(3000)))


def test_shards_are_balanced_and_colocate_duplicates_except_hot_keys(spark):
    rows = make_skewed_rows(2000) + [(n, prose("few", 30)) for n in range(2000, 2040)]
    rows += [(n, prose("a third", 30)) for n in range(3000, 4000)]
    records = sharding.with_hash_and_size(documents(spark, rows))
    slot_map = sharding.rebalance(records, SlotMap.initial(16))
    assigned_df = sharding.assign(records, slot_map)
    assert_balanced(bytes_per_shard(records, slot_map), 16)
    assert (
        assigned_df.filter("doc_id between 2000 and 2039")
        .select("shard")
        .distinct()
        .count()
        == 1
    )
    assert "Exchange" not in get_executed_plan(assigned_df)


@pytest.mark.parametrize("shards", [7, 9])
def test_adding_or_removing_a_shard_moves_about_one_shard_of_data(records, shards):
    old_map = sharding.rebalance(records, SlotMap.initial(8))
    new_map = sharding.rebalance(records, old_map, shards)
    sizes = bytes_per_shard(records, new_map)
    assert_balanced(sizes, shards)
    assert (
        sharding.find_moved_records(records, old_map, new_map)
        .agg(F.sum("size"))
        .first()[0]
        < 1.1 * sizes[0]
    )


def test_rebalance_preserves_already_balanced_assignments(records):
    old_map = sharding.rebalance(records, SlotMap.initial(8))
    new_map = sharding.rebalance(records, old_map)
    assert (new_map.version, new_map.shard_of_slot) == (2, old_map.shard_of_slot)


def test_saved_versions_stay_readable_and_cannot_be_overwritten(
    spark, records, tmp_path
):
    old_map = SlotMap.initial(4)
    map_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        SlotMap.load(spark, map_dir)
    new_map = sharding.rebalance(records, old_map, 5)
    old_map.save(spark, map_dir)
    new_map.save(spark, map_dir)
    assert (SlotMap.load(spark, map_dir), SlotMap.load(spark, map_dir, 0)) == (
        new_map,
        old_map,
    )
    with pytest.raises(FileExistsError):
        SlotMap.initial(9).save(spark, map_dir)


def test_edge_case_rows_get_unique_positions_and_are_written_once(spark, tmp_path):
    docs = with_clashing_columns(
        documents(spark, make_skewed_rows(300) + edge_case_rows())
    )
    records = sharding.with_hash_and_size(docs)
    assigned_df = sharding.assign(
        records, sharding.rebalance(records, SlotMap.initial(4))
    )
    actual = sharding.with_shard_position(assigned_df).collect()
    for shard, count in Counter(row.shard for row in actual).items():
        assert sorted(row.position for row in actual if row.shard == shard) == list(
            range(count)
        )
    assert all(row["size"] == len((row.text or "").encode()) + 1 for row in actual)
    sharding.write_shards(assigned_df, str(tmp_path / "shards"))
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "shards"))
    ) == collect_sorted(assigned_df)
    assert len(actual) == docs.count()


def test_empty_input_returns_no_shard_assignments(spark):
    records = sharding.with_hash_and_size(documents(spark, []))
    slot_map = sharding.rebalance(records, SlotMap.initial(4))
    assert sharding.with_shard_position(sharding.assign(records, slot_map)).isEmpty()
