"""Tests for the batch jobs, from text files to stored tables. Malformed lines are synthetic."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from airtally.jobs import compaction, feed
from airtally.jobs.backfill import backfill
from airtally.jobs.ingest import ingest
from airtally.operators import events, figures
from airtally.plans.dataset import Dataset
from airtally.sinks import tables
from airtally.sinks.store import Change
from airtally.sources.topics import RECORD_POSITION, FolderTopics
from tests.awkward import NOON
from tests.builders import (
    make_log_df,
    make_lookup_df,
    notify,
    collect_sorted,
    send,
    write_text,
)


def populate_store(store, **rows_by_table):
    tables_by_name = {table.name: table for table in tables.FIGURE_TABLES}
    dfs = {
        tables_by_name[n]: store.spark.createDataFrame(
            rows_by_table[n], tables_by_name[n].schema
        )
        for n in rows_by_table
    }
    store.open_with(dfs)


def test_ingest_quarantines_non_object_json_and_refuses_to_overwrite(spark, tmp_path):
    log_df = make_log_df(spark, [notify(NOON, requestId="odd"), "[1]", "{}"])
    output_dir = str(tmp_path / "out")
    ingested = ingest(log_df, output_dir)
    assert collect_sorted(ingested.objects().select("line_id", "request_id")) == [
        (0, "odd"),
        (20, None),
    ]
    assert collect_sorted(ingested.quarantine()) == [(10, "gateway1.json", "[1]")]
    with pytest.raises(AnalysisException, match="already exists"):
        ingest(log_df, output_dir)


def test_ingested_events_match_raw_log_events(spark, awkward_dir, tmp_path):
    log_df = Dataset(spark, awkward_dir).log()
    ingested_df = ingest(log_df, str(tmp_path / "out")).valid_events(
        events.SEND, events.NOTIFY
    )
    columns = ingested_df.drop("charge_fee", "should_fee").columns
    raw_df = events.sends_and_notifications(log_df)
    assert collect_sorted(ingested_df.select(columns)) == collect_sorted(
        raw_df.select(columns)
    )


def test_event_type_and_day_filters_use_partition_pruning_and_predicate_pushdown(
    spark, tmp_path
):
    log_df = make_log_df(spark, [notify("20240302120000"), notify(NOON), send(NOON)])
    filtered_df = ingest(log_df, str(tmp_path / "out")).valid_events(
        events.NOTIFY, period="20240301"
    )
    scan = (
        filtered_df._jdf.queryExecution().sparkPlan().collectLeaves().head().metadata()
    )
    assert collect_sorted(filtered_df.select("line_id")) == [(10,)]
    assert "= notify" in scan.apply("PartitionFilters")
    assert "StringStartsWith(request_id,20240301)" in scan.apply("PushedFilters")


def test_stored_summary_metrics_match_raw_log_metrics(store, awkward_dir):
    dataset = Dataset(store.spark, awkward_dir)
    summary_df = store.save(
        tables.MINUTE_SUMMARY,
        figures.summarize_by_minute_and_province(dataset.tallies()),
    )
    for metric in (
        figures.daily_totals,
        figures.minute_successes,
        figures.hourly_successes,
    ):
        assert collect_sorted(metric(summary_df)) == collect_sorted(
            metric(dataset.tallies())
        )
    lookup_df = dataset.lookup()
    for metric in (figures.hourly_outcomes, figures.province_totals):
        assert collect_sorted(metric(summary_df, lookup_df)) == collect_sorted(
            metric(dataset.tallies(), lookup_df)
        )


def test_published_lines_round_trip_with_new_offsets(spark, tmp_path):
    lines = [
        notify(NOON),
        notify(NOON),
        "",
        "  padded\t",
        "{cut",
        "线路 ß 𝐀",
        "x" * 100_000,
    ]
    log_path = write_text(tmp_path / "a.json", lines)
    topics = FolderTopics(str(tmp_path / "out"))
    for _ in range(2):
        feed.publish_files(spark, log_path, topics)
    records = topics.read(spark)
    published = collect_sorted(
        records.select("topic_name", "record_key", "record_value")
    )
    assert published == [("recharge_main", None, line) for line in sorted(lines * 2)]
    assert records.select(*RECORD_POSITION).distinct().count() == 2 * len(lines)


def test_publish_raises_on_write_failure(spark, tmp_path):
    log_path = write_text(tmp_path / "a.json", [notify(NOON)])
    with pytest.raises(Py4JJavaError):
        feed.publish_files(spark, log_path, FolderTopics(f"{log_path}/below-a-file"))


def test_replaying_files_updates_stored_counters(store, tmp_path, province_path):
    log_path = write_text(
        tmp_path / "a.json", [notify(NOON, fee="0.5"), notify(NOON, result="1")]
    )
    feed.replay_files(
        log_path, province_path, FolderTopics(str(tmp_path / "topics")), store
    )
    assert collect_sorted(tables.stored_counters(store)) == [
        ("20240301", "count", 2),
        ("20240301", "countMonry", 0.5),
        ("20240301", "countTime", 10_000),
        ("20240301", "successCount", 1),
        ("20240301:", "202403011200", 1),
    ]


def test_backfill_is_idempotent_and_overwrites_only_affected_days(spark, store):
    unaffected_rows = [
        ("2024020107", 1.0, 1.0),
        ("2024030207", 2.0, 2.0),
        ("soon", 3.0, 3.0),
    ]
    populate_store(store, money_inserts=[("2024030107", 9.0, 9.0), *unaffected_rows])
    february_state = store.state_of(tables.HOURLY_MONEY)["202402"]
    for _ in range(2):
        days = backfill(
            make_log_df(spark, [notify(NOON), "oops"]), make_lookup_df(spark), store
        )
    assert days == ["20240301"]
    assert collect_sorted(store.read(tables.HOURLY_MONEY)) == sorted(
        [("2024030112", 1, 10), *unaffected_rows]
    )
    assert store.state_of(tables.HOURLY_MONEY)["202402"] == february_state
    assert store.read(tables.REJECTED_LINES).count() == 1


def test_compaction_leaves_one_row_per_key_and_is_idempotent(store):
    populate_store(
        store,
        money_inserts=[("2024030107", 1.0, 0.1)] * 3,
        province_inserts=[("", 0.0, 0.0)] * 2,
    )
    for expected_counts in ({2, 3}, {1}):
        assert {
            row.source_rows for row in compaction.compact(store).collect()
        } == expected_counts
        assert collect_sorted(store.read(tables.HOURLY_MONEY)) == [
            ("2024030107", 3, 0.3)
        ]
        assert collect_sorted(store.read(tables.PROVINCES)) == [("", 0, 0)]


def test_compaction_is_not_committed_when_rows_are_lost(store, monkeypatch):
    rows = [
        ("2024030107", 1.0, 1.0),
        ("2024030107", 1.0, 1.0),
        ("2024030108", 1.0, 1.0),
    ]
    populate_store(store, money_inserts=rows)
    original_replace = Change.replace
    monkeypatch.setattr(
        Change,
        "replace",
        lambda self, table, df: original_replace(self, table, df.limit(1)),
    )
    with pytest.raises(compaction.TotalsMismatchError):
        compaction.compact(store)
    assert collect_sorted(store.read(tables.HOURLY_MONEY)) == rows
