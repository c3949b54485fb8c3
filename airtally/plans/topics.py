"""Reports on message delivery, lag and load for the topics."""

from pyspark.sql import DataFrame, SparkSession

from airtally.functions.numbers import cast_decimals_for_output
from airtally.operators import transport
from airtally.plans.dataset import Dataset
from airtally.sinks.tables import OFFSETS
from airtally.sources.topics import LIVE


def publish_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log lines per day that were lost, have expired or were published as duplicates."""
    data = Dataset(spark, data_dir)
    return transport.reconcile_published(data.log(), data.records())


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's lag per partition and its catch-up time at the rate limit."""
    data = Dataset(spark, data_dir)
    records = data.topics.read(spark)
    offsets = data.stored(OFFSETS)
    return transport.compute_consumer_lag(records, offsets, LIVE.records_per_second)


def partition_load(
    spark: SparkSession, data_dir: str, rate_limit: int = LIVE.records_per_second
) -> DataFrame:
    """Return each partition's share of its topic and peak batch size, to tune the rate limit."""
    records = Dataset(spark, data_dir).topics.read(spark)
    return transport.partition_load(records, LIVE.batch_seconds, rate_limit)


def batch_truncation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exact daily amounts with legacy counters, which truncated each batch's sum."""
    notifications = Dataset(spark, data_dir).published_notifications()
    return cast_decimals_for_output(
        transport.compute_truncation_loss(notifications, LIVE.batch_seconds)
    )


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay between request and notification arrival for each partition."""
    return cast_decimals_for_output(
        transport.compute_arrival_lateness(
            Dataset(spark, data_dir).published_notifications()
        )
    )
