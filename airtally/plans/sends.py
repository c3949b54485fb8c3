"""Reports on the send requests that submit orders to the provinces."""

from pyspark.sql import DataFrame, SparkSession

from airtally.jobs.send_failures import report_send_failures
from airtally.operators import sends
from airtally.plans.dataset import Dataset
from airtally.sinks.store import Store


def send_fail_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the send failure count and rate per province, as stored by the batch job."""
    dataset = Dataset(spark, data_dir)
    return report_send_failures(
        dataset.log_path, dataset.province_path, Store.scratch(spark, "sends")
    )


def send_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts and successes per day and attempt number to measure retry effectiveness."""
    return sends.retry_outcomes(Dataset(spark, data_dir).sends())


def send_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute send latency per province and hour."""
    dataset = Dataset(spark, data_dir)
    return sends.hourly_latency(dataset.sends(), dataset.lookup())


def recharge_amount_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of order amounts per province and how often each is rejected."""
    dataset = Dataset(spark, data_dir)
    return sends.amount_mix(dataset.sends(), dataset.lookup())
