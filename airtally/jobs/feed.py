"""Publish log files to the topic that the live job consumes."""

from pyspark.sql import SparkSession

from airtally.sinks.store import Store
from airtally.sources.text import read_lines
from airtally.sources.topics import CATCH_UP, Topics
from airtally.streaming.live import start_live_job

MAIN_TOPIC = "recharge_main"


def publish_files(
    spark: SparkSession, log_path: str, topics: Topics, topic: str = MAIN_TOPIC
) -> None:
    """Publish every line, unparsed and unchanged, as one record. A failed write fails the job."""
    topics.publish(read_lines(spark, log_path), topic)


def replay_files(
    log_path: str,
    province_path: str,
    topics: Topics,
    store: Store,
    topic: str = MAIN_TOPIC,
) -> None:
    """Publish the log files and run the live job until the stored metrics include them."""
    publish_files(store.spark, log_path, topics, topic)
    start_live_job(topics, province_path, store, CATCH_UP).awaitTermination()
