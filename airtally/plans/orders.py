"""Order reports. An order consists of the sends and notifications that share a request id."""

from pyspark.sql import DataFrame, SparkSession

from airtally.functions.numbers import MONEY, cast_decimals_for_output
from airtally.operators import orders, sketches
from airtally.plans.dataset import Dataset
from airtally.sinks.store import Store
from airtally.sinks.table import Table

ORDERS = Table(
    "orders",
    "request_id string, day string, province_code string, send_count bigint, notify_count bigint, "
    f"accepted boolean, state string, should_fee {MONEY}, money {MONEY}, duration_ms bigint",
    dated_by="day",
    daily=True,
)
ORDER_SKETCHES = Table(
    "order_sketches", "day string, province string, notify_count bigint, sketch binary"
)
SENT_ID_FILTER = Table(
    "sent_id_filter",
    "hour string, shard int, shards int, words array<bigint>",
    dated_by="hour",
)


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per order with its outcome, fees and duration, stored by day."""
    stored_orders = Store.scratch(spark, "orders").save(
        ORDERS, Dataset(spark, data_dir).orders()
    )
    return cast_decimals_for_output(stored_orders)


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order drop-off across the send, acceptance, notification and success stages."""
    dataset = Dataset(spark, data_dir)
    return orders.compute_funnel(dataset.orders(), dataset.lookup())


def pending_order_aging(
    spark: SparkSession, data_dir: str, report_day: str = "20240312"
) -> DataFrame:
    """Compute the count and amount of accepted orders with no notification, by province and age."""
    dataset = Dataset(spark, data_dir)
    return cast_decimals_for_output(
        orders.count_pending_by_age(dataset.orders(), dataset.lookup(), report_day)
    )


def fee_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful orders whose charged amount differs from the ordered amount."""
    return cast_decimals_for_output(
        orders.fee_mismatches(Dataset(spark, data_dir).orders())
    )


def repeated_notification_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate notifications inflate daily orders, successes and amounts."""
    return cast_decimals_for_output(
        orders.compute_duplicate_overcount(Dataset(spark, data_dir).notifications())
    )


def orders_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly peak of concurrent orders awaiting a notification."""
    return orders.compute_peak_in_flight(Dataset(spark, data_dir).waits())


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders by day and province from stored HyperLogLog sketches."""
    dataset = Dataset(spark, data_dir)
    order_sketches = sketches.build_distinct_order_sketches(
        dataset.notifications(), dataset.lookup()
    )
    return sketches.estimate_distinct_orders(
        Store.scratch(spark, "sketches").save(ORDER_SKETCHES, order_sketches)
    )


def frequent_request_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stuck orders: request ids estimated to account for more than 0.1% of log events."""
    return sketches.find_frequent_ids(Dataset(spark, data_dir).events())


def unsent_notification_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notifications with no matching send, using a stored Bloom filter of sent ids."""
    dataset = Dataset(spark, data_dir)
    bloom_filters = sketches.build_sent_id_bloom_filter(
        dataset.sends(), sketches.estimate_filter_shards(dataset.log())
    )
    stored_filters = Store.scratch(spark, "screen").save(SENT_ID_FILTER, bloom_filters)
    unmatched = sketches.find_unmatched_notifications(
        dataset.notifications(), stored_filters
    )
    return cast_decimals_for_output(
        unmatched.select("line_id", "request_id", "ok", "money")
    )
