"""Test topic and text sources, the broadcast size threshold, and the shared folder."""

import gzip
import json
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import spark_partition_id

from airtally import session, sizing
from airtally.operators import provinces
from airtally.sources.text import read_log, read_province_lines
from airtally.sources.topics import (
    CATCH_UP,
    LIVE,
    RECORDS,
    FolderTopics,
    KafkaTopics,
    Pace,
)
from tests.builders import (
    add_file,
    as_records,
    parse_timestamp,
    collect_sorted,
    write_text,
)

# The address and password are dummy values; the tests never connect to a broker.
KAFKA_SOURCE = KafkaTopics(
    "broker.invalid:9092", {"main": 2, "edge-2": 1}, {"ssl.key.password": "pw-1"}
)


def test_kafka_reads_from_earliest_offsets_with_rate_limit():
    assert KAFKA_SOURCE.reader_options(LIVE, cores=16) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.ssl.key.password": "pw-1",
        "subscribe": "main,edge-2",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "900",
        "minPartitions": "16",
        "failOnDataLoss": "true",
    }
    assert LIVE.trigger() == {"processingTime": "3000 milliseconds"}
    assert "maxOffsetsPerTrigger" not in KAFKA_SOURCE.reader_options(CATCH_UP, cores=16)
    assert "pw-1" not in repr(KAFKA_SOURCE)


def test_kafka_resumes_from_saved_offsets_and_defaults_to_earliest(spark):
    saved = [("edge-2-0", 7), ("main-1", 5), ("gone-0", 3)]
    offsets_df = spark.createDataFrame(
        saved, "topic_partition string, until_offset bigint"
    )
    offsets = json.loads(
        KAFKA_SOURCE.reader_options(LIVE, 16, offsets_df)["startingOffsets"]
    )
    assert offsets == {"main": {"0": -2, "1": 5}, "edge-2": {"0": 7}}


def test_kafka_messages_convert_to_folder_record_schema(spark):
    message = (None, "线".encode(), "main", 1, 5, parse_timestamp("20240301120000"))
    position_fields = "topic string, partition int, offset bigint"
    schema = f"key binary, value binary, {position_fields}, timestamp timestamp"
    records_df = KafkaTopics.as_records(spark.createDataFrame([message], schema))
    assert records_df.dtypes == spark.createDataFrame([], RECORDS).dtypes
    assert collect_sorted(records_df.drop("record_ts")) == [("main", 1, 5, None, "线")]


def test_kafka_backlog_is_read_from_saved_offsets_without_rate_limit(
    spark, monkeypatch
):
    position_fields = "topic string, partition int, offset bigint"
    schema = f"key binary, value binary, {position_fields}, timestamp timestamp"
    messages_df = spark.createDataFrame([(None, b"a", "main", 1, 5, None)], schema)
    mock_load = MagicMock(return_value=messages_df)
    offsets_df = spark.createDataFrame(
        [("main-1", 5)], "topic_partition string, until_offset bigint"
    )
    monkeypatch.setattr(type(spark.read), "load", mock_load)
    assert collect_sorted(KAFKA_SOURCE.read(spark, offsets_df)) == [
        ("main", 1, 5, None, None, "a")
    ]
    assert json.loads(mock_load.call_args.kwargs["startingOffsets"])["main"] == {
        "0": -2,
        "1": 5,
    }
    assert "maxOffsetsPerTrigger" not in mock_load.call_args.kwargs


def test_folder_source_respects_rate_limit(spark, tmp_path):
    for start_offset in range(0, 15, 3):
        folder = add_file(
            tmp_path / "topics", "topic_records", as_records("abc", start_offset)
        )
    pacing = Pace(batch_seconds=3, records_per_second=2, until_caught_up=True)
    records_df = FolderTopics(folder, partitions=1, records_per_file=3).stream(
        spark, pacing
    )
    writer = records_df.writeStream.trigger(**pacing.trigger())
    query = writer.start(format="noop", checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert [batch.numInputRows for batch in query.recentProgress] == [6, 6, 3]


def test_warns_when_file_size_exceeds_rate_limit(spark, tmp_path, caplog):
    folder = add_file(tmp_path / "topics", "topic_records", as_records("x" * 7201))
    FolderTopics(folder).stream(spark, LIVE)
    assert "files of 7201 records: batches will exceed 7200" in caplog.text


def test_rate_limit_uses_partition_count_from_brokers():
    spark = MagicMock()
    admin = getattr(spark._jvm, "org.apache.kafka.clients.admin.AdminClient").create()
    admin.describeTopics().allTopicNames().get()[
        "main"
    ].partitions().size.return_value = 5
    KafkaTopics("broker.invalid:9092", {"main": None, "edge-2": 1}).stream(spark, LIVE)
    assert (
        spark.readStream.format().options.call_args.kwargs["maxOffsetsPerTrigger"]
        == "1800"
    )
    admin.close.assert_called_once()


def test_compressed_log_files_keep_their_names_and_line_order(spark, tmp_path):
    (tmp_path / "a.json.gz").write_bytes(gzip.compress(b"first\r\n\r\nthird"))
    lines_df = (
        read_log(spark, str(tmp_path))
        .orderBy("line_id")
        .select("file_name", "line_text")
    )
    assert lines_df.collect() == [
        ("a.json.gz", text) for text in ("first", "", "third")
    ]


@pytest.mark.parametrize(("files", "tasks"), [(1, 4), (3, 3)])
def test_log_is_repartitioned_only_if_most_cores_would_be_idle(
    spark, tmp_path, monkeypatch, files, tasks
):
    monkeypatch.setattr(sizing, "ONE_TASK_BYTES", 0)
    for i in range(files):
        (tmp_path / f"{i}.json.gz").write_bytes(gzip.compress(b"the same line\n" * 400))
    sizes = (
        read_log(spark, str(tmp_path)).groupBy(spark_partition_id()).count().collect()
    )
    expected_size = 400 * files / tasks
    assert [row["count"] for row in sizes] == pytest.approx(
        [expected_size] * tasks, rel=0.3
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1000, True), (10, False)])
def test_lookup_is_broadcast_only_below_size_threshold(
    spark, tmp_path, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", limit)
    path = write_text(
        tmp_path / "a folder/provinces.txt", ["1 Alder", "1 Birch", "2  Cedar"]
    )
    lookup_df = provinces.lookup(read_province_lines(spark, path))
    assert collect_sorted(lookup_df) == [("1", "Alder")]
    assert (
        "broadcast" in lookup_df._jdf.queryExecution().analyzed().toString()
    ) == is_broadcast


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_settings_are_reverted_on_exit(spark):
    key = "spark.sql.shuffle.partitions"
    original = spark.conf.get(key)
    with session.settings(spark, {key: "77", "airtally.example": "on"}):
        assert spark.conf.get(key) == "77"
    assert (spark.conf.get(key), spark.conf.get("airtally.example", None)) == (
        original,
        None,
    )
