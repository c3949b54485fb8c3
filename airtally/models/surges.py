"""Detect hourly surges in the failure rate.

An hour is flagged if the failure rate of the whole network, or of any one province, gateway or
amount, far exceeds its baseline over all other hours. Consecutive flagged hours form one incident.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    log,
    struct,
    when,
)

from airtally.functions.numbers import sum_if
from airtally.functions.times import hour_of
from airtally.operators import failures, orders, provinces
from airtally.operators.events import is_notification, is_send

# Order dimensions that are known before the outcome.
EXPOSURES = ("province", "gateway", "amount")
# Placeholder for values missing from the log.
UNKNOWN = "(unknown)"

# A surge must reach both thresholds: the odds ratio (effect size) and the log-likelihood ratio
# (significance). The odds ratio keeps slight drifts in very large samples from being flagged.
SURGE_ODDS_RATIO = 4
MIN_LOG_LIKELIHOOD_RATIO = 12


def count_orders(events: DataFrame, province_names: DataFrame) -> DataFrame:
    """Count notified orders by hour, ``EXPOSURES`` and ``result_code`` (null for successes).

    Each order counts once, so a stuck order cannot trigger a surge. Province, gateway and code come
    from its first notification. The ordered amount is preferred, as failed notifications often
    carry no amount.
    """
    notification_fields = struct("province_code", "file_name", "result_code", "fee")
    per_order = orders.group_by_order(events).agg(
        orders.first_where(is_notification(), notification_fields).alias("first"),
        orders.first_where(is_send(), "fee").alias("should_fee"),
        bool_or(is_notification() & col("ok")).alias("succeeded"),
    )
    amount = coalesce("should_fee", "first.fee").cast("string")
    failure_code = when(~col("succeeded"), coalesce("first.result_code", lit(UNKNOWN)))
    counts_by_code = (
        per_order.filter("first IS NOT NULL")
        .groupBy(
            hour_of("request_id"),
            "first.province_code",
            col("first.file_name").alias("gateway"),
            amount.alias("amount"),
            failure_code.alias("result_code"),
        )
        .agg(count("*").alias("order_count"))
    )
    enriched_counts = provinces.left_join_province(
        counts_by_code, province_names
    ).fillna(UNKNOWN, list(EXPOSURES))
    return enriched_counts.select("hour", *EXPOSURES, "result_code", "order_count")


def detect_incident_hours(counts: DataFrame) -> DataFrame:
    """Return the surge hours in ``count_orders`` output, with their incident's first and last hour."""
    grouping_sets = [["hour"], *(["hour", name] for name in EXPOSURES)]
    hourly_counts = counts.groupingSets(grouping_sets, "hour", *EXPOSURES).agg(
        F.sum("order_count").alias("orders"),
        sum_if(isnotnull("result_code"), "order_count").alias("failed"),
    )
    slice_window = Window.partitionBy(*EXPOSURES)
    total = col("orders")
    failed = col("failed")
    baseline_rate = col("normal")
    leave_one_out_rate = (F.sum(failed).over(slice_window) - failed + 1) / (
        F.sum(total).over(slice_window) - total + 2
    )
    log_likelihood_ratio = deviance(failed, total * baseline_rate) + deviance(
        total - failed, total * (1 - baseline_rate)
    )
    surge_hours = (
        hourly_counts.withColumn("normal", leave_one_out_rate)
        .filter(
            f"failed * (1 - normal) >= {SURGE_ODDS_RATIO} * (orders - failed) * normal"
        )
        .filter(log_likelihood_ratio >= MIN_LOG_LIKELIHOOD_RATIO)
        .select("hour")
        .distinct()
    )
    run_window = Window.partitionBy("run")
    incident = struct(
        F.min("hour").over(run_window).alias("first_hour"),
        F.max("hour").over(run_window).alias("last_hour"),
    )
    # Run ids use an unpartitioned window, but its input is only one row per surge hour.
    return surge_hours.withColumn("run", failures.consecutive_hour_group_id()).select(
        "hour", incident.alias("incident")
    )


def deviance(observed: Column, expected: Column) -> Column:
    """Return the Poisson log-likelihood ratio of an observed count against its expected value."""
    return observed * log(greatest(observed, lit(1)) / expected) - (observed - expected)
