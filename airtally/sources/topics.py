"""Topic sources backed by a Kafka cluster or by a directory of Parquet files.

Both backends return the same schema, so every streaming job can run on either.
"""

import json
import logging
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from airtally.files import FileSystem, to_stream_path
from airtally.functions.text import topic_partition
from airtally.session import materialize
from airtally.sizing import broadcast_if_small, repartition_if_few_splits
from airtally.sources.text import batch_size_options

RECORD_POSITION = ("topic_name", "partition_no", "record_offset")
POSITION_SCHEMA = "topic_name string, partition_no int, record_offset bigint"
RECORDS = (
    f"{POSITION_SCHEMA}, record_ts timestamp, record_key string, record_value string"
)

_KAFKA_EARLIEST = -2
_UNLIMITED_FILE_RECORDS = 1_000_000

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a stream.

    Attributes:
        batch_seconds: the trigger interval.
        records_per_second: the per-partition rate limit; ``None`` disables it.
        until_caught_up: process all available data in back-to-back micro-batches, then stop.
    """

    batch_seconds: float = 3
    records_per_second: int | None = 100
    until_caught_up: bool = False

    def records_per_batch(self, partitions: int) -> int | None:
        """Return the rate limit as Spark expects it: records per batch across all partitions."""
        if self.records_per_second is None:
            return None
        return max(1, int(self.records_per_second * self.batch_seconds * partitions))

    def trigger(self) -> dict[str, bool | str]:
        """Return the keyword arguments for ``DataStreamWriter.trigger``."""
        if self.until_caught_up:
            return {"availableNow": True}
        return {"processingTime": f"{int(self.batch_seconds * 1000)} milliseconds"}


LIVE = Pace()
CATCH_UP = Pace(records_per_second=None, until_caught_up=True)


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. Requires Spark's ``spark-sql-kafka-0-10`` package.

    Attributes:
        brokers: comma-separated bootstrap servers.
        partitions: the topics to read, mapped to their partition counts. A count of ``None`` is
            fetched from the brokers.
        client_options: additional Kafka client settings, such as authentication.
        skip_expired: continue when unread records have expired or an offset is out of range. By
            default the stream fails, so that data loss does not go unnoticed.
    """

    brokers: str
    partitions: Mapping[str, int | None] = field(default_factory=dict)
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    skip_expired: bool = False

    def read(
        self, spark: SparkSession, start_offsets: DataFrame | None = None
    ) -> DataFrame:
        """Batch-read the available records from ``start_offsets``, or from the earliest offsets.

        The result is materialized in the shared directory, since recomputing it would pick up
        newer records.
        """
        options = self._options_in(spark, CATCH_UP, start_offsets)
        return materialize(self.as_records(spark.read.load(format="kafka", **options)))

    def stream(
        self,
        spark: SparkSession,
        pace: Pace = LIVE,
        start_offsets: DataFrame | None = None,
    ) -> DataFrame:
        """Stream all records, or those from ``start_offsets`` (topic_partition, until_offset)."""
        options = self._options_in(spark, pace, start_offsets)
        return self.as_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, lines: DataFrame, topic: str) -> None:
        """Publish each ``line_text`` as a record with a null key, from all tasks in parallel."""
        options = self._connection() | {"topic": topic, "kafka.acks": "all"}
        messages = lines.selectExpr("CAST(NULL AS string) AS key", "line_text AS value")
        messages.write.save(format="kafka", mode="append", **options)

    def reader_options(
        self, pace: Pace, cores: int, start_offsets: DataFrame | None = None
    ) -> dict[str, str]:
        """Build the Kafka source options. Large partitions are split across several cores."""
        options = self._connection() | {
            "subscribe": ",".join(self.partitions),
            "startingOffsets": self._starting_offsets(start_offsets),
            "minPartitions": str(cores),
            "failOnDataLoss": str(not self.skip_expired).lower(),
        }
        if limit := pace.records_per_batch(sum(self.partitions.values())):
            options["maxOffsetsPerTrigger"] = str(limit)
        return options

    @staticmethod
    def as_records(messages: DataFrame) -> DataFrame:
        """Map Kafka's columns to the ``RECORDS`` schema, casting key and value to strings."""
        return messages.selectExpr(
            "topic AS topic_name",
            "partition AS partition_no",
            "offset AS record_offset",
            "timestamp AS record_ts",
            "CAST(key AS string) AS record_key",
            "CAST(value AS string) AS record_value",
        )

    def _options_in(
        self, spark: SparkSession, pace: Pace, start_offsets: DataFrame | None
    ) -> dict[str, str]:
        configured = self.partitions.items()
        counts = {
            topic: count or self._partition_count(spark, topic)
            for topic, count in configured
        }
        resolved = replace(self, partitions=counts)
        return resolved.reader_options(
            pace, spark.sparkContext.defaultParallelism, start_offsets
        )

    def _connection(self) -> dict[str, str]:
        settings = {"bootstrap.servers": self.brokers, **self.client_options}
        return {f"kafka.{name}": value for name, value in settings.items()}

    def _partition_count(self, spark: SparkSession, topic: str) -> int:
        settings = {"bootstrap.servers": self.brokers, **self.client_options}
        admin = getattr(
            spark._jvm, "org.apache.kafka.clients.admin.AdminClient"
        ).create(settings)
        with closing(admin):
            return (
                admin.describeTopics([topic])
                .allTopicNames()
                .get()[topic]
                .partitions()
                .size()
            )

    def _starting_offsets(self, start_offsets: DataFrame | None) -> str:
        if start_offsets is None:
            return "earliest"
        saved_offsets = dict(
            start_offsets.select("topic_partition", "until_offset").collect()
        )
        offsets = {
            topic: {
                n: saved_offsets.get(f"{topic}-{n}", _KAFKA_EARLIEST)
                for n in range(count)
            }
            for topic, count in self.partitions.items()
        }
        return json.dumps(offsets) if saved_offsets else "earliest"


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored as Parquet files, for archiving or for running without a broker.

    Attributes:
        path: a directory or a single file.
        partitions: the number of partitions in a published topic.
        records_per_file: the maximum number of records per published file. Batches read whole
            files, so this defaults to the live job's per-batch rate limit.
        files_per_batch: the batch size when there is no rate limit. By default it is derived
            from the cluster size.
    """

    path: str
    partitions: int = 24
    records_per_file: int | None = None
    files_per_batch: int | None = None

    def read(
        self, spark: SparkSession, start_offsets: DataFrame | None = None
    ) -> DataFrame:
        """Batch-read all records, or those from ``start_offsets`` onward."""
        records = spark.read.schema(RECORDS).parquet(self.path)
        return (
            records
            if start_offsets is None
            else filter_unread_records(records, start_offsets)
        )

    def stream(
        self,
        spark: SparkSession,
        pace: Pace = LIVE,
        start_offsets: DataFrame | None = None,
    ) -> DataFrame:
        """Stream all records, or those from ``start_offsets`` (topic_partition, until_offset)."""
        limit = pace.records_per_batch(self.partitions)
        max_files = self._files_within(spark, limit) if limit else self.files_per_batch
        reader = spark.readStream.schema(RECORDS).options(
            **batch_size_options(spark, max_files)
        )
        records = reader.parquet(to_stream_path(spark, self.path))
        if start_offsets is not None:
            records = filter_unread_records(records, start_offsets)
        if pace.until_caught_up:
            records = repartition_if_few_splits(
                records, self.read(spark), *RECORD_POSITION
            )
        return records

    def publish(self, lines: DataFrame, topic: str) -> None:
        """Append each ``line_text`` as a record with a null key. Not safe for concurrent writers.

        Each task assigns offsets from its own range, which avoids a shuffle. As on a broker,
        offsets are unique and higher than those already published, but they are not contiguous.
        """
        first_offset = self._end_offset(lines.sparkSession, topic)
        records = lines.select(
            lit(topic).alias("topic_name"),
            (spark_partition_id() % self.partitions).alias("partition_no"),
            (monotonically_increasing_id() + first_offset).alias("record_offset"),
            current_timestamp().alias("record_ts"),
            lit(None).cast("string").alias("record_key"),
            col("line_text").alias("record_value"),
        )
        writer = records.write.option("maxRecordsPerFile", self._file_records)
        writer.parquet(self.path, mode="append")

    def sized_for(self, pace: Pace) -> "FolderTopics":
        """Return a copy with ``records_per_file`` derived from ``pace``, unless already set."""
        default_size = (
            pace.records_per_batch(self.partitions) or _UNLIMITED_FILE_RECORDS
        )
        return replace(self, records_per_file=self.records_per_file or default_size)

    @property
    def _file_records(self) -> int:
        return self.sized_for(LIVE).records_per_file

    def _files_within(self, spark: SparkSession, limit: int) -> int:
        """Return how many files of worst-case size fit in ``limit`` records, but at least one."""
        record_counts = self.read(spark).groupBy("_metadata.file_path").count()
        max_file_records = max(
            record_counts.agg(F.max("count")).first()[0] or 0, self._file_records
        )
        if max_file_records > limit:
            logger.warning(
                "%s has files of %d records: batches will exceed %d",
                self.path,
                max_file_records,
                limit,
            )
        return max(1, limit // max_file_records)

    def _end_offset(self, spark: SparkSession, topic: str) -> int:
        if not FileSystem(spark, self.path).exists(self.path):
            return 0
        published = self.read(spark).filter(col("topic_name") == topic)
        return published.select(coalesce(F.max("record_offset") + 1, lit(0))).first()[0]


Topics = KafkaTopics | FolderTopics


def filter_unread_records(records: DataFrame, saved_offsets: DataFrame) -> DataFrame:
    """Drop records below their partition's saved offset. Partitions without one are kept in full."""
    offsets = saved_offsets.select("topic_partition", "until_offset")
    return (
        records.select("*", topic_partition())
        .join(broadcast_if_small(offsets, offsets), "topic_partition", "left")
        .filter("until_offset IS NULL OR record_offset >= until_offset")
        .select(*records.columns)
    )
