"""Recharge failure analysis: result codes, outages, alerts and bursts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    timestamp_seconds,
    unix_seconds,
    window,
)

from airtally.functions.times import (
    HOUR_SECONDS,
    minute_of,
    period_start,
    format_timestamp,
)
from airtally.operators import provinces


def has_high_failure_rate(min_orders: int = 5) -> Column:
    """True for rows with at least ``min_orders`` notifications and a failure rate of 50% or more."""
    order_count = col("order_count")
    return (order_count >= min_orders) & (col("fail_count") * 2 >= order_count)


def rank_failure_codes(events: DataFrame, province_names: DataFrame) -> DataFrame:
    """Rank the result codes of failed events by frequency within each kind and province."""
    counts_by_code = (
        events.filter("NOT ok").groupBy("kind", "province_code", "result_code").count()
    )
    failure_counts = (
        provinces.inner_join_province(counts_by_code, province_names)
        .groupBy("kind", "province", "result_code")
        .agg(F.sum("count").alias("fail_count"))
    )
    group_window = Window.partitionBy("kind", "province")
    rank_window = group_window.orderBy(
        desc("fail_count"), asc_nulls_last("result_code")
    )
    total = F.sum("fail_count").over(group_window)
    return failure_counts.select(
        "*",
        F.row_number().over(rank_window).alias("place"),
        (col("fail_count") / total).alias("share"),
        (F.sum("fail_count").over(rank_window) / total).alias("cumulative_share"),
    )


def consecutive_hour_group_id(*keys: Column | str) -> Column:
    """Return a gaps-and-islands id for consecutive hours. Requires one row per key and hour."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("hour"))
    return period_start("hour") - row_number.cast("bigint") * HOUR_SECONDS


def outage_episodes(hourly_outcomes: DataFrame) -> DataFrame:
    """Find each province's runs of consecutive hours with a high failure rate."""
    return (
        hourly_outcomes.filter(has_high_failure_rate())
        .withColumn("run", consecutive_hour_group_id("province"))
        .groupBy("province", "run")
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            count("*").cast("int").alias("hour_count"),
            F.sum("order_count").alias("order_count"),
            F.sum("fail_count").alias("fail_count"),
        )
        .drop("run")
    )


def count_outcomes_by_sliding_window(
    notifications: DataFrame,
    province_names: DataFrame,
    window_duration: str = "15 minutes",
    slide_duration: str = "5 minutes",
) -> DataFrame:
    """Count notifications and failures per province and sliding window of request time."""
    return (
        provinces.inner_join_province(notifications, province_names)
        .withColumn("requested_at", timestamp_seconds("request_second"))
        .groupBy("province", window("requested_at", window_duration, slide_duration))
        .agg(count("*").alias("order_count"), count_if(~col("ok")).alias("fail_count"))
        .select(
            "province",
            minute_of(format_timestamp(unix_seconds("window.start"))).alias(
                "window_start"
            ),
            "order_count",
            "fail_count",
        )
    )


def build_failure_spans(
    notifications: DataFrame, province_names: DataFrame
) -> DataFrame:
    """Count failures per province and second, as zero-length spans for ``merge_spans``."""
    failure_counts = (
        notifications.filter("NOT ok")
        .groupBy("province_code", "day", "request_second")
        .count()
    )
    return provinces.inner_join_province(failure_counts, province_names).selectExpr(
        "province",
        "day",
        "request_second AS first_second",
        "request_second AS last_second",
        "count AS fail_count",
    )


def merge_spans(spans: DataFrame, keys: list[str], quiet_seconds: int) -> DataFrame:
    """Merge the spans in each group that overlap or are at most ``quiet_seconds`` apart.

    The output can be merged again, so a late-arriving failure can bridge two stored spans.
    """
    span_window = Window.partitionBy(*keys).orderBy("first_second", "last_second")
    previous_max_end = F.max("last_second").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_quiet", col("first_second") - previous_max_end > quiet_seconds
        )
        .withColumn("burst", count_if("after_quiet").over(span_window))
        .groupBy(*keys, "burst")
        .agg(
            F.min("first_second").alias("first_second"),
            F.max("last_second").alias("last_second"),
            F.sum("fail_count").alias("fail_count"),
        )
        .drop("burst")
    )
