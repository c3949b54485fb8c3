"""Streaming jobs that track individual orders.

Their tables grow with traffic, so they use merge-on-read: a batch writes only the rows it
changes and never rewrites their daily partitions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from airtally.functions.numbers import MONEY
from airtally.functions.times import floor_to, hour_of, format_timestamp
from airtally.operators import events, orders
from airtally.operators.matching import SendNotificationMatcher
from airtally.sinks.store import Change, Store
from airtally.sinks.table import Table
from airtally.sources.topics import LIVE, POSITION_SCHEMA, RECORD_POSITION, Pace
from airtally.streaming import runner


def _merge_latest_outcomes(states: DataFrame) -> DataFrame:
    """Keep the latest notification per order, breaking ties by success, then by highest amount.

    This is a max aggregation, so the result is independent of arrival order.
    """
    merged = orders.group_by_order(states).agg(
        F.max(struct("notify_second", "ok", "money")).alias("latest"),
        F.sum("notify_count").alias("notify_count"),
        F.sum("success_count").alias("success_count"),
    )
    return merged.select("*", "latest.*")


def _merge_min_waits(rows: DataFrame) -> DataFrame:
    """Apply the minimum wait time to all sends with the same request ID and timestamp.

    A row without a source record only updates the wait time. It is dropped once it is merged with
    a send, which retains the value.
    """
    send_window = Window.partitionBy("request_id", "at_us")
    window_columns = {
        "wait_us": F.min("wait_us").over(send_window),
        "sends": count("topic_name").over(send_window),
    }
    return rows.withColumns(window_columns).filter(
        "topic_name IS NOT NULL OR sends = 0"
    )


ORDER_STATES = Table(
    "order_states",
    f"request_id string, request_second bigint, notify_second bigint, ok boolean, money {MONEY}, "
    "notify_count bigint, success_count bigint",
    dated_by="request_id",
    daily=True,
    merge=_merge_latest_outcomes,
    merge_on_read=True,
)
SEND_MATCHES = Table(
    "send_matches",
    f"{POSITION_SCHEMA}, request_id string, at_us bigint, published_hour string, wait_us bigint",
    dated_by="published_hour",
    daily=True,
    merge=_merge_min_waits,
    merge_on_read=True,
)


def keep_order_states(
    records: DataFrame, store: Store, pace: Pace = LIVE
) -> StreamingQuery:
    """Upsert each order's latest outcome, handling duplicate and out-of-order notifications."""
    states = runner.parse_notifications(
        records,
        "request_id",
        "request_second",
        "notify_second",
        "ok",
        "money",
        lit(1).alias("notify_count"),
        col("ok").cast("int").alias("success_count"),
    )

    def apply_batch(batch: DataFrame, change: Change) -> None:
        change.upsert(ORDER_STATES, batch)

    return runner.start("order_states", states, store, pace, apply_batch)


def current_order_states(store: Store) -> DataFrame:
    """Return one row per order, flagged ``conflicting`` if it has both a success and a failure."""
    return store.read(ORDER_STATES).select(
        "request_id",
        format_timestamp("notify_second").alias("notify_time"),
        "ok",
        "money",
        "notify_count",
        expr("success_count NOT IN (0, notify_count)").alias("conflicting"),
    )


def keep_send_matches(
    records: DataFrame,
    store: Store,
    pace: Pace = LIVE,
    early_seconds: int = 60,
    timeout_seconds: int = 600,
) -> StreamingQuery:
    """Match each accepted send to the earliest notification published within its match window.

    To allow for clock skew, the window starts ``early_seconds`` before the send. Either side may
    arrive first, and the other may be much later. Spark's state store holds the timestamps per
    order and time slot, so a batch looks up only its own orders, scans no history and writes only
    what changed.
    """
    matcher = SendNotificationMatcher(early_seconds, timeout_seconds)
    at_us = unix_micros("record_ts").alias("at_us")
    candidates = (
        events.sends_and_notifications(records, "record_value")
        .filter(events.is_notification() | col("ok"))
        .select("request_id", at_us, events.is_notification().alias("is_answer"))
    )
    accepted_sends = events.sends(records, "record_value").filter("ok")
    sends = accepted_sends.select(*RECORD_POSITION, "request_id", at_us)
    published_hour = hour_of(format_timestamp(expr("at_us DIV 1000000")))

    def apply_batch(batch: DataFrame, change: Change) -> None:
        batch = change.cache(batch)
        new_sends = batch.filter("instants IS NULL").select(sends.columns)
        updates = new_sends.unionByName(
            matcher.new_waits(batch), allowMissingColumns=True
        )
        change.upsert(
            SEND_MATCHES, updates.withColumn("published_hour", published_hour)
        )

    slots_and_sends = matcher.slots(candidates).unionByName(
        sends, allowMissingColumns=True
    )
    return runner.start("send_matches", slots_and_sends, store, pace, apply_batch)


def current_send_matches(store: Store) -> DataFrame:
    """Return one row per accepted send. Sends that are still unmatched are marked as timed out."""
    return store.read(SEND_MATCHES).select(
        *RECORD_POSITION,
        "request_id",
        (floor_to(col("wait_us"), 1000) / 1000).cast("bigint").alias("wait_ms"),
        isnull("wait_us").alias("timed_out"),
    )
