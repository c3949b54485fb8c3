"""Delivery metrics from log files through topics to consumers: data loss, latency and lag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    negate,
    size,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from airtally.functions.numbers import sum_if
from airtally.functions.text import digest, topic_partition
from airtally.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    MINUTE_SECONDS,
    day_of,
    epoch_seconds,
    floor_to,
    format_timestamp,
)
from airtally.operators import events
from airtally.sizing import broadcast_if_small

# Exclusive upper bounds in seconds. A delay gets the first matching band, or "later" if none match.
DELAY_BANDS = {
    "negative": 0,
    "minute": MINUTE_SECONDS,
    "hour": HOUR_SECONDS,
    "day": DAY_SECONDS,
}


def reconcile_published(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Reconcile the topics with the log, counting missing and surplus records per request day."""
    published = records.filter("record_value IS NOT NULL")
    combined = lines.selectExpr(
        "line_text", "1 AS logged", "0 AS published"
    ).unionByName(
        published.selectExpr(
            "record_value AS line_text", "0 AS logged", "1 AS published"
        )
    )
    has_request_time = col("is_object") & isnotnull(epoch_seconds("request_id"))
    day = when(has_request_time, day_of("request_id")).otherwise("none").alias("day")
    counts_by_digest = (
        events.parse_fields(combined)
        .groupBy(day, digest("line_text"))
        .agg(F.sum("logged").alias("logged"), F.sum("published").alias("published"))
    )
    count_diff = col("logged") - col("published")
    return counts_by_digest.groupBy("day").agg(
        F.sum("logged").alias("log_count"),
        F.sum("published").alias("topic_count"),
        sum_if(count_diff > 0, count_diff).alias("missing_count"),
        sum_if(count_diff < 0, -count_diff).alias("surplus_count"),
    )


def compute_consumer_lag(
    records: DataFrame, offsets: DataFrame, records_per_second: int
) -> DataFrame:
    """Compute lag per consumer group and partition, and flag out-of-range committed offsets."""
    join_keys = ["group_id", "topic_partition"]
    committed_offsets = offsets.select(
        *join_keys, col("until_offset").alias("saved_offset")
    )
    group_ids = offsets.select(collect_set("group_id")).scalar()
    offset_ranges = _count_by_offset_range(records, committed_offsets).withColumn(
        "groups", group_ids
    )
    is_unconsumed = isnull("saved_offset") | (
        col("first_offset") >= col("saved_offset")
    )
    lag = (
        offset_ranges.withColumn("group_id", explode("groups"))
        .join(committed_offsets, join_keys, "full")
        .groupBy(*join_keys, "saved_offset")
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("end_offset").alias("end_offset"),
            zeroifnull(sum_if(is_unconsumed, "record_count")).alias("backlog"),
        )
    )
    status = (
        when(isnull("first_offset"), "no_records")
        .when(isnull("saved_offset"), "not_started")
        .when(col("saved_offset") < col("first_offset"), "before_start")
        .when(col("saved_offset") > col("end_offset"), "past_end")
        .when(col("backlog") == 0, "caught_up")
        .otherwise("behind")
    )
    catch_up_seconds = ceil(col("backlog") / records_per_second)
    return lag.withColumns({"catch_up_seconds": catch_up_seconds, "status": status})


def _count_by_offset_range(
    records: DataFrame, committed_offsets: DataFrame
) -> DataFrame:
    """Split each topic partition at its committed offsets and count the records in each range.

    A consumer group has consumed either all of a range or none of it, so records are counted once
    regardless of the number of groups.
    """
    boundaries = committed_offsets.groupBy("topic_partition").agg(
        collect_set("saved_offset").alias("cuts")
    )
    range_index = size(
        F.filter("cuts", lambda boundary: boundary <= col("record_offset"))
    )
    return (
        records.select(topic_partition(), "record_offset")
        .join(
            broadcast_if_small(boundaries, committed_offsets), "topic_partition", "left"
        )
        .select("topic_partition", "record_offset", range_index.alias("stretch"))
        .groupBy("topic_partition", "stretch")
        .agg(
            F.min("record_offset").alias("first_offset"),
            (F.max("record_offset") + 1).alias("end_offset"),
            count("*").alias("record_count"),
        )
    )


def partition_load(
    records: DataFrame, batch_seconds: int, records_per_second: int
) -> DataFrame:
    """Compute each partition's peak batch, batches over the rate limit and share of its topic."""
    batch_start = floor_to(unix_seconds("record_ts"), batch_seconds).alias("start")
    batch_counts = records.groupBy("topic_name", "partition_no", batch_start).count()
    partition_stats = batch_counts.groupBy("topic_name", "partition_no").agg(
        F.sum("count").alias("record_count"),
        F.max("count").alias("peak_records"),
        format_timestamp(max_by("start", struct("count", negate("start")))).alias(
            "peak_time"
        ),
        count_if(col("count") > batch_seconds * records_per_second).alias(
            "overfull_batches"
        ),
    )
    topic_total = F.sum("record_count").over(Window.partitionBy("topic_name"))
    return partition_stats.withColumn("share", col("record_count") / topic_total)


def compute_truncation_loss(notifications: DataFrame, batch_seconds: int) -> DataFrame:
    """Compute the amount lost per day if each batch total is truncated to an integer."""
    batch_start = floor_to(unix_seconds("record_ts"), batch_seconds)
    batch_totals = notifications.groupBy("day", batch_start).agg(
        F.sum("money").alias("money")
    )
    truncated_amount = col("money").cast("bigint")
    return batch_totals.groupBy("day").agg(
        count("*").alias("batch_count"),
        F.sum("money").alias("money"),
        F.sum(truncated_amount).alias("truncated_money"),
        F.sum(col("money") - truncated_amount).alias("lost_money"),
    )


def compute_arrival_lateness(notifications: DataFrame) -> DataFrame:
    """Bucket each partition's notifications into ``DELAY_BANDS`` by request-to-arrival delay."""
    delay = unix_seconds("record_ts") - col("request_second")
    band_cases = (when(delay < limit, name) for name, limit in DELAY_BANDS.items())
    band = coalesce(*band_cases, lit("later"))
    band_stats = notifications.groupBy(
        "topic_name", "partition_no", band.alias("band")
    ).agg(
        count("*").alias("order_count"),
        F.sum("money").alias("money"),
        F.max(delay).alias("max_delay_seconds"),
    )
    partition_window = Window.partitionBy("topic_name", "partition_no")
    return band_stats.withColumn(
        "share", col("order_count") / F.sum("order_count").over(partition_window)
    )
