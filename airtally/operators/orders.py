"""Aggregate the sends and notifications that share a request id into orders.

Orders are built with aggregates only, without joins or windows. Partial aggregation therefore
reduces even a stuck order with a billion lines to one row per task before the shuffle.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    negate,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from airtally.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    day_of,
    floor_to,
    hour_of,
    period_start,
    format_timestamp,
)
from airtally.operators import provinces
from airtally.operators.events import is_notification, is_send
from airtally.session import materialize

SUCCEEDED = "succeeded"
FAILED = "failed"
PENDING = "pending"
REFUSED = "refused"

# The request time is derived from the id, so it adds no groups. It comes first because Spark sorts
# on an eight-byte prefix, and all ids from the same day share that prefix.
ORDER_KEY = ("request_second", "request_id")


def group_by_order(events: DataFrame) -> GroupedData:
    """Group events by request id."""
    return events.groupBy(*ORDER_KEY)


def first_where(condition: Column, value: Column | str) -> Column:
    """Aggregate to ``value`` from the earliest line matching ``condition``, or null if none does."""
    return min_by(value, when(condition, col("line_id")))


def build_order_lifecycle(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build one row per order with its state, fees, duration and any ``extra_aggs``."""
    is_success = is_notification() & col("ok")
    state = (
        when(bool_or(is_success), SUCCEEDED)
        .when(bool_or(is_notification()), FAILED)
        .when(bool_or(is_send() & col("ok")), PENDING)
        .otherwise(REFUSED)
    )
    orders = group_by_order(events).agg(
        min_by("province_code", "line_id").alias("province_code"),
        count_if(is_send()).alias("send_count"),
        count_if(is_notification()).alias("notify_count"),
        bool_or(is_send() & col("ok")).alias("accepted"),
        state.alias("state"),
        first_where(is_send(), "fee").alias("should_fee"),
        first_where(is_success, "fee").alias("money"),
        F.min(when(is_notification(), col("duration_ms"))).alias("duration_ms"),
        *extra_aggs,
    )
    return orders.select("*", day_of("request_id"))


def waits(notifications: DataFrame) -> DataFrame:
    """Return each notified order's request time and duration, as in ``build_order_lifecycle``."""
    return group_by_order(notifications).agg(F.min("duration_ms").alias("duration_ms"))


def compute_funnel(orders: DataFrame, province_names: DataFrame) -> DataFrame:
    """Count orders reaching each stage per day and province. Unknown codes get a null province."""
    accepted = col("accepted")
    stages = {
        "order_count": lit(True),
        "sent_count": col("send_count") > 0,
        "accepted_count": accepted,
        "notified_count": accepted & (col("notify_count") > 0),
        "succeeded_count": accepted & (col("state") == SUCCEEDED),
    }
    counts_by_code = orders.groupBy("day", "province_code").agg(
        *(count_if(condition).alias(name) for name, condition in stages.items())
    )
    return (
        provinces.left_join_province(counts_by_code, province_names)
        .groupBy("day", "province")
        .agg(*(F.sum(name).alias(name) for name in stages))
        .withColumn("conversion", try_divide("succeeded_count", "sent_count"))
    )


def count_pending_by_age(
    orders: DataFrame, province_names: DataFrame, report_day: str
) -> DataFrame:
    """Count accepted orders without a notification, by province and age as of ``report_day``."""
    pending_by_code = (
        orders.filter(col("state") == PENDING)
        .groupBy("province_code", "day")
        .agg(
            count("*").alias("order_count"),
            F.sum("should_fee").alias("open_money"),
            F.min("request_id").alias("oldest_request_id"),
        )
    )
    age_days = (period_start(lit(report_day)) - period_start("day")) / DAY_SECONDS
    return (
        provinces.left_join_province(pending_by_code, province_names)
        .groupBy("province", age_days.cast("int").alias("age_days"))
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("open_money").alias("open_money"),
            F.min("oldest_request_id").alias("oldest_request_id"),
        )
    )


def fee_mismatches(orders: DataFrame) -> DataFrame:
    """Find successful orders whose charged amount differs from the ordered amount."""
    difference = col("money") - col("should_fee")
    return orders.filter(difference != 0).select(
        "request_id",
        "province_code",
        "should_fee",
        "money",
        difference.alias("difference"),
        when(difference > 0, "over").otherwise("under").alias("direction"),
    )


def compute_duplicate_overcount(notifications: DataFrame) -> DataFrame:
    """Compute the daily overcount caused by duplicate notifications.

    Each order's first successful notification is treated as the canonical one.
    """
    orders = group_by_order(notifications).agg(
        count("*").alias("lines"),
        count_if("ok").alias("successes"),
        F.sum("money").alias("money"),
        coalesce(first_where(col("ok"), "money"), lit(0)).alias("true_money"),
    )
    notify_count = col("lines")
    success_count = col("successes")
    return orders.groupBy(day_of("request_id")).agg(
        F.sum(notify_count).alias("notify_count"),
        count("*").alias("order_count"),
        count_if(notify_count > 1).alias("repeated_orders"),
        count_if((success_count > 0) & (success_count < notify_count)).alias(
            "conflicting_orders"
        ),
        (F.sum(success_count) - count_if(success_count > 0)).alias("surplus_successes"),
        (F.sum("money") - F.sum("true_money")).alias("surplus_money"),
        F.sum("true_money").alias("net_money"),
    )


def compute_peak_in_flight(orders: DataFrame) -> DataFrame:
    """Compute each hour's peak number of concurrent orders awaiting a notification.

    An order contributes +1 when requested and -1 when notified, regardless of its duration. The
    running sum of these deltas is partitioned by day, then offset by the opening balance carried
    over from all previous days.
    """
    deltas = materialize(_in_flight_deltas_per_second(orders.filter("duration_ms > 0")))
    # This is the only unpartitioned window, and its input is just one row per calendar day.
    prior_days_window = Window.orderBy("day_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    opening_balances = (
        deltas.groupBy("day_start")
        .agg(F.sum("step").alias("balance"))
        .select(
            "day_start",
            zeroifnull(F.sum("balance").over(prior_days_window)).alias("carried"),
        )
    )
    intraday_window = Window.partitionBy("day_start").orderBy("second")
    in_flight_counts = (
        deltas.withColumn("risen", F.sum("step").over(intraday_window))
        .join(opening_balances, "day_start")
        .withColumn("open", col("carried") + col("risen"))
    )
    peak_second = max_by("second", struct("open", negate("second")))
    return (
        in_flight_counts.groupBy("day_start", floor_to(col("second"), HOUR_SECONDS))
        .agg(
            F.sum("started").alias("started_count"),
            F.max("open").alias("peak_open"),
            format_timestamp(peak_second).alias("peak_time"),
        )
        .filter("started_count > 0")
        .select(hour_of("peak_time"), "started_count", "peak_open", "peak_time")
    )


def _in_flight_deltas_per_second(orders: DataFrame) -> DataFrame:
    start = col("request_second")
    end = start + expr("duration_ms DIV 1000")
    # The zero delta makes the hour's first second a candidate for its peak.
    sweep_points = ((start, 1), (end, -1), (floor_to(start, HOUR_SECONDS), 0))
    deltas = array(
        *(
            struct(second.alias("second"), lit(delta).alias("step"))
            for second, delta in sweep_points
        )
    )
    return (
        orders.select(inline(deltas))
        .groupBy("second")
        .agg(F.sum("step").alias("step"), count_if(col("step") == 1).alias("started"))
        .withColumn("day_start", floor_to(col("second"), DAY_SECONDS))
    )
