"""Streaming jobs that detect high failure rates and failure bursts per province."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from airtally.functions.times import format_timestamp
from airtally.operators import failures
from airtally.sinks.store import Change, Store
from airtally.sinks.table import Table
from airtally.sources.topics import LIVE, Pace
from airtally.streaming import runner

# A burst ends when a province has had no failure for longer than this.
SESSION_GAP_SECONDS = 300
# A few partitions suffice: tasks pre-aggregate, and the window count does not grow with traffic.
_WINDOW_PARTITIONS = 8


def _merge_spans_by_day(spans: DataFrame) -> DataFrame:
    return failures.merge_spans(spans, ["province", "day"], SESSION_GAP_SECONDS)


ALERTS = Table(
    "alerts",
    "province string, window_start string, order_count bigint, fail_count bigint",
    dated_by="window_start",
)
# Bursts of any size, split at midnight so that each day can be merged independently.
FAILURE_SPANS = Table(
    "failure_spans",
    "province string, day string, first_second bigint, last_second bigint, fail_count bigint",
    dated_by="day",
    merge=_merge_spans_by_day,
)


def keep_alerts(
    records: DataFrame, province_path: str, store: Store, pace: Pace = LIVE
) -> StreamingQuery:
    """Maintain ``ALERTS``: 15-minute sliding windows where a province's failure rate reaches 50%.

    Spark's state store holds the counts for all windows, 288 per province per day. Every window
    that a batch updates is re-evaluated, so late-arriving successes can retract an alert.
    """
    notifications = runner.parse_notifications(
        records, "province_code", "request_second", "ok"
    )
    lookup = runner.snapshot_lookup(store, province_path)

    def apply_batch(updates: DataFrame, change: Change) -> None:
        updates = change.cache(updates)
        months = ALERTS.periods_of(updates)
        unchanged_alerts = change.before(ALERTS, months).join(
            updates, ["province", "window_start"], "anti"
        )
        triggered_alerts = updates.filter(failures.has_high_failure_rate())
        change.replace(ALERTS, unchanged_alerts.unionByName(triggered_alerts), months)

    window_counts = failures.count_outcomes_by_sliding_window(notifications, lookup)
    return runner.start(
        "alerts", window_counts, store, pace, apply_batch, _WINDOW_PARTITIONS
    )


def keep_bursts(
    records: DataFrame, province_path: str, store: Store, pace: Pace = LIVE
) -> StreamingQuery:
    """Sessionize each batch's failures into bursts, extending or merging the stored ones."""

    def apply_batch(batch: DataFrame, change: Change) -> None:
        lookup = runner.read_current_lookup(batch, province_path)
        change.upsert(FAILURE_SPANS, failures.build_failure_spans(batch, lookup))

    notifications = runner.parse_notifications(
        records, "province_code", "day", "request_second", "ok"
    )
    return runner.start("bursts", notifications, store, pace, apply_batch)


def current_bursts(store: Store, min_failures: int = 3) -> DataFrame:
    """Return the bursts, merged across midnight. A province has at most 288 spans per day."""
    bursts = failures.merge_spans(
        store.read(FAILURE_SPANS), ["province"], SESSION_GAP_SECONDS
    )
    return bursts.filter(col("fail_count") >= min_failures).select(
        "province",
        format_timestamp("first_second").alias("first_time"),
        format_timestamp("last_second").alias("last_time"),
        "fail_count",
    )
