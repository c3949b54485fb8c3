"""Streaming jobs that aggregate by request day: the daily close and deduplicated totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    isnotnull,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from airtally.functions.numbers import MONEY, sum_if
from airtally.functions.text import digest
from airtally.functions.times import DAY_SECONDS, MINUTE_SECONDS, floor_to
from airtally.operators import figures
from airtally.sinks.store import Change, Store
from airtally.sinks.table import Table, summed_by
from airtally.sources.topics import LIVE, POSITION_SCHEMA, RECORD_POSITION, Pace
from airtally.streaming import runner


def _merge_distinct_totals(days: DataFrame) -> DataFrame:
    """Per day, sum the incremental measures and take the max of ``copies``, a running total."""
    return days.groupBy("day").agg(
        *figures.measure_sums(), F.max("copies").alias("copies")
    )


DAY_CLOSES = Table(
    "day_closes",
    "day string, closed_orders bigint, closed_money decimal(38,4), "
    "late_orders bigint, late_money decimal(38,4)",
    merge=summed_by("day"),
)
CORRECTIONS = Table(
    "corrections",
    f"{POSITION_SCHEMA}, record_ts timestamp, request_id string, ok boolean, money {MONEY}, "
    "day string",
    dated_by="day",
)
DISTINCT_DAY_TOTALS = Table(
    "distinct_day_totals",
    "day string, order_count bigint, money decimal(38,4), success_count bigint, "
    "total_ms decimal(38,0), copies bigint",
    merge=_merge_distinct_totals,
)


def keep_day_closes(
    records: DataFrame, store: Store, pace: Pace = LIVE, grace_minutes: int = 30
) -> StreamingQuery:
    """Close each day ``grace_minutes`` after midnight UTC and write late records as corrections.

    Lateness is based on the record's publish time, so a replay matches the live run.
    """
    day_end = floor_to(col("request_second"), DAY_SECONDS) + DAY_SECONDS
    is_late = unix_seconds("record_ts") >= day_end + grace_minutes * MINUTE_SECONDS
    columns = *RECORD_POSITION, "record_ts", "request_id", "ok", "money", "day"

    def apply_batch(batch: DataFrame, change: Change) -> None:
        batch = change.cache(batch)
        if batch.count():
            late = col("late")
            daily_totals = batch.groupBy("day").agg(
                count_if(~late).alias("closed_orders"),
                sum_if(~late, "money").alias("closed_money"),
                count_if(late).alias("late_orders"),
                sum_if(late, "money").alias("late_money"),
            )
            change.append(CORRECTIONS, batch.filter(late))
            change.upsert(DAY_CLOSES, daily_totals)

    notifications = runner.parse_notifications(records, *columns, is_late.alias("late"))
    return runner.start("day_closes", notifications, store, pace, apply_batch)


def keep_distinct_day_totals(
    records: DataFrame, store: Store, pace: Pace = LIVE
) -> StreamingQuery:
    """Maintain daily totals over deduplicated lines, however far apart the duplicates arrive.

    Spark's state store holds one row per line digest, so a batch looks up only its own lines and
    scans no history. An aggregation is used instead of ``dropDuplicates``, which would shuffle
    every duplicate of a hot key to one task. An extra row per day holds the day's total count,
    including duplicates.
    """
    dedup_keys = ["day", "digest", "ok", "money", "duration_ms"]
    # In a stream, current_timestamp() is the batch timestamp, which is stable across retries.
    batch_time = current_timestamp().alias("batch_time")
    line_counts = (
        runner.parse_notifications(records, "*", digest("record_value"), batch_time)
        .groupingSets([dedup_keys, ["day"]], *dedup_keys)
        .agg(
            count("*").alias("copies"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )

    def apply_batch(updates: DataFrame, change: Change) -> None:
        is_new_line = col("is_new") & isnotnull("digest")
        increments = {
            name: when(is_new_line, col(name)).otherwise(0) for name in figures.MEASURES
        }
        change.upsert(
            DISTINCT_DAY_TOTALS, figures.to_measures(updates).withColumns(increments)
        )

    return runner.start("distinct_day_totals", line_counts, store, pace, apply_batch)


def current_distinct_day_totals(store: Store) -> DataFrame:
    """Return the deduplicated daily totals with the number of duplicates dropped."""
    totals = store.read(DISTINCT_DAY_TOTALS)
    return totals.withColumn("dropped_count", col("copies") - col("order_count")).drop(
        "copies"
    )
