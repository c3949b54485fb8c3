"""Match send requests to their notifications.

A range join would pair every send of a stuck order with every notification. Instead, each order's
distinct timestamps are sorted and scanned once. They are split into time buckets (slots) as wide
as the match window, and each notification is also copied to the preceding bucket. Bucket size is
therefore bounded by time, however skewed the traffic is towards one order.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    current_timestamp,
    desc,
    explode,
    expr,
    inline,
    struct,
    when,
)

from airtally.functions.times import floor_to

_MICROSECONDS_PER_SECOND = 1_000_000


@dataclass(frozen=True)
class SendNotificationMatcher:
    """Matches notifications from ``early_seconds`` before a send to ``late_seconds`` after it."""

    early_seconds: int
    late_seconds: int

    def slots(self, events: DataFrame) -> DataFrame:
        """Collect ``instants`` per order and time bucket. In a stream, this is Spark's keyed state.

        ``events`` must have ``request_id``, ``at_us`` (in microseconds) and ``is_answer``.
        """
        bucket_width_us = (
            self.early_seconds + self.late_seconds
        ) * _MICROSECONDS_PER_SECOND
        instant = col("instant")
        is_notification = col("is_answer")
        bucket_start = floor_to(instant, bucket_width_us)
        buckets = when(
            is_notification, array(bucket_start, bucket_start - bucket_width_us)
        ).otherwise(array(bucket_start))
        # In a stream, this is the micro-batch timestamp, which stays the same on replay.
        batch_time = current_timestamp()
        return (
            events.withColumn(
                "instant", expr(f"at_us - IF(is_answer, 0, {self._early_us})")
            )
            .select("*", explode(buckets).alias("slot"), batch_time.alias("read_at"))
            .groupBy("request_id", "slot")
            .agg(
                collect_set(struct(instant, "read_at", is_notification)).alias(
                    "instants"
                )
            )
            .withColumn("now", batch_time)
        )

    def new_waits(self, buckets: DataFrame) -> DataFrame:
        """Return ``request_id``, ``at_us`` and ``wait_us`` for newly matched sends.

        ``wait_us`` is the latency to the earliest matching notification. A row is emitted only if
        the send or that notification arrived in the current batch.
        """
        descending_window = Window.partitionBy("request_id", "slot").orderBy(
            desc("instant")
        )
        notification = when(col("is_answer"), struct("instant", "read_at"))
        earliest_notification = F.min(notification).over(descending_window)
        return (
            buckets.select("request_id", "slot", "now", inline("instants"))
            .withColumns(
                {
                    "answer": earliest_notification,
                    "at_us": col("instant") + self._early_us,
                }
            )
            .filter("NOT is_answer AND now IN (read_at, answer.read_at)")
            .selectExpr("request_id", "at_us", "answer.instant - at_us AS wait_us")
            .filter(col("wait_us") <= self.late_seconds * _MICROSECONDS_PER_SECOND)
        )

    @property
    def _early_us(self) -> int:
        return self.early_seconds * _MICROSECONDS_PER_SECOND
