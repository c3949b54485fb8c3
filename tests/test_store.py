"""Test the store's atomic multi-table transactions."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import count, expr

from airtally.jobs.compaction import compact_daily_partitions
from airtally.sinks import store as store_module
from airtally.sinks.store import Store, ConcurrentWriteError
from airtally.sinks.table import UNDATED, Table, summed_by
from tests.builders import collect_sorted

SUMS_TABLE = Table(
    "sums", "key string, total bigint", dated_by="key", merge=summed_by("key")
)
LARGE_SUMS_TABLE = replace(
    SUMS_TABLE, name="large_sums", daily=True, merge_on_read=True
)
NOTES_TABLE = Table("notes", "key string, total bigint")


def make_df(store, *rows):
    values = ", ".join(f"('{key}', {total}L)" for key, total in rows)
    return store.spark.sql(f"SELECT * FROM VALUES {values} AS given (key, total)")


def upsert(store, table, *rows):
    with store.change() as txn:
        txn.upsert(table, make_df(store, *rows))


def count_writes_on_disk(store, table):
    return len(list(Path(store.root, table.name).iterdir()))


def test_unwritten_table_is_empty_with_declared_schema(store):
    df = store.read(SUMS_TABLE)
    assert (df.dtypes, df.count()) == ([("key", "string"), ("total", "bigint")], 0)


def test_writes_are_invisible_to_readers_until_commit(store):
    with store.change() as txn:
        txn.append(NOTES_TABLE, make_df(store, ("a", 1)))
        assert collect_sorted(txn.after(NOTES_TABLE)) == [("a", 1)]
        assert store.read(NOTES_TABLE).isEmpty()
    assert collect_sorted(store.read(NOTES_TABLE)) == [("a", 1)]


def test_failed_write_rolls_back_transaction(store):
    upsert(store, SUMS_TABLE, ("20240301", 1))
    failing_df = store.spark.range(1).selectExpr(
        "raise_error('disk full') AS key", "id AS total"
    )
    with pytest.raises(PySparkException, match="disk full"), store.change(
        "job", 0
    ) as txn:
        txn.upsert(SUMS_TABLE, make_df(store, ("20240301", 5)))
        txn.append(NOTES_TABLE, failing_df)
    assert collect_sorted(store.read(SUMS_TABLE)) == [("20240301", 1)]
    assert store.last_batch("job") == -1


@pytest.mark.parametrize(
    "table", [SUMS_TABLE, LARGE_SUMS_TABLE], ids=lambda table: table.name
)
def test_upsert_keeps_one_row_per_key_including_malformed_keys(store, table):
    upsert(store, table, ("20240301", 1), ("20240301", 2), ("../x=%", 1), ("", 1))
    upsert(store, table, ("20240301", 4), ("20240302", 8), ("../x=%", 1))
    assert collect_sorted(store.read(table)) == [
        ("", 1),
        ("../x=%", 2),
        ("20240301", 7),
        ("20240302", 8),
    ]


def test_upsert_rewrites_only_affected_partitions(store):
    upsert(store, SUMS_TABLE, ("20240229", 1), ("20240301", 1), ("odd", 1))
    before = store.state_of(SUMS_TABLE)
    upsert(store, SUMS_TABLE, ("20240331", 1))
    after = store.state_of(SUMS_TABLE)
    assert {
        partition for partition in after if after[partition] == before[partition]
    } == {"202402", UNDATED}


def test_reading_one_day_prunes_other_partitions(store):
    upsert(store, LARGE_SUMS_TABLE, ("2024030112", 1), ("2024030212", 2))
    day_df = store.read(LARGE_SUMS_TABLE, ["20240302"])
    assert (collect_sorted(day_df), len(day_df.inputFiles())) == (
        [("2024030212", 2)],
        1,
    )


def test_merge_on_read_applies_only_to_multi_folder_partitions_until_compacted(store):
    def merge_spy(df):
        seen.extend(collect_sorted(df))
        return LARGE_SUMS_TABLE.merge(df)

    seen = []
    spied_table = replace(LARGE_SUMS_TABLE, merge=merge_spy)
    upsert(store, LARGE_SUMS_TABLE, ("20240301", 1), ("20240302", 2))
    upsert(store, LARGE_SUMS_TABLE, ("20240302", 4))
    totals = collect_sorted(store.read(spied_table))
    compact_daily_partitions(store, [LARGE_SUMS_TABLE])
    assert (
        collect_sorted(store.read(spied_table))
        == totals
        == [("20240301", 1), ("20240302", 6)]
    )
    assert seen == [("20240302", 2), ("20240302", 4)]


def test_table_can_switch_from_monthly_to_daily_partitions(store):
    upsert(store, SUMS_TABLE, ("20240301", 1), ("20240302", 2))
    upsert(store, replace(SUMS_TABLE, daily=True), ("20240302", 4))
    assert collect_sorted(store.read(SUMS_TABLE)) == [("20240301", 1), ("20240302", 6)]
    assert store.state_of(SUMS_TABLE).keys() == {"20240301", "20240302"}


def test_daily_table_files_are_sorted_by_time(store):
    rows = [(f"20240301{7 * n % 24:02d}", n) for n in range(24)]
    assert store.save(LARGE_SUMS_TABLE, make_df(store, *rows)).collect() == sorted(rows)


def test_small_appends_are_compacted_without_changing_totals(store, monkeypatch):
    monkeypatch.setattr(store_module, "GATHER_AT", 2)
    for _ in range(7):
        with store.change() as txn:
            txn.append(NOTES_TABLE, make_df(store, ("a", 1)))
            txn.upsert(LARGE_SUMS_TABLE, make_df(store, ("20240301", 1)))
    assert collect_sorted(store.read(NOTES_TABLE)) == [("a", 1)] * 7
    assert collect_sorted(store.read(LARGE_SUMS_TABLE)) == [("20240301", 7)]
    assert len(store.state_of(NOTES_TABLE)[UNDATED]) == 3


def test_small_cached_aggregate_is_written_as_one_file(store):
    summary_df = (
        store.spark.range(1000).groupBy(expr("string(id) AS key")).agg(count("*"))
    )
    with store.change() as txn:
        txn.append(NOTES_TABLE, txn.cache(summary_df.toDF("key", "total")))
    assert len(store.read(NOTES_TABLE).inputFiles()) == 1


def test_snapshot_remains_readable_after_overwrite(store):
    snapshot_df = store.save(NOTES_TABLE, make_df(store, ("a", 1)))
    store.save(NOTES_TABLE, make_df(store, ("b", 2)))
    assert collect_sorted(snapshot_df) == [("a", 1)]


def test_cleanup_removes_only_files_written_by_current_run(store):
    previous_run_df = store.save(NOTES_TABLE, make_df(store, ("a", 0)))
    no_grace_store = Store(store.spark, store.root, grace_seconds=0)
    for total in (1, 2, 3):
        no_grace_store.save(NOTES_TABLE, make_df(store, ("a", total)))
    assert count_writes_on_disk(store, NOTES_TABLE) == 2
    assert collect_sorted(previous_run_df) == [("a", 0)]


def test_later_commit_is_rejected_on_concurrent_write(store):
    with pytest.raises(ConcurrentWriteError), store.change() as txn:
        txn.append(NOTES_TABLE, make_df(store, ("slow", 1)))
        Store(store.spark, store.root).save(NOTES_TABLE, make_df(store, ("fast", 1)))
    assert collect_sorted(store.read(NOTES_TABLE)) == [("fast", 1)]


def test_transaction_rejects_second_write_to_same_table(store):
    with pytest.raises(ValueError, match="already"), store.change() as txn:
        txn.append(NOTES_TABLE, make_df(store, ("a", 1)))
        txn.replace(NOTES_TABLE, make_df(store, ("b", 1)))


def test_initial_rows_are_loaded_only_into_new_store(store):
    store.open_with({NOTES_TABLE: make_df(store, ("first", 1))})
    store.open_with({NOTES_TABLE: make_df(store, ("second", 1))})
    assert collect_sorted(store.read(NOTES_TABLE)) == [("first", 1)]
