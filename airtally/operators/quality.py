"""Data quality checks: malformed lines, schema drift, clock skew, bad codes, table mismatches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    isnotnull,
    lit,
    min_by,
    negate,
    schema_of_variant,
    struct,
    substring,
    try_parse_json,
    when,
    zeroifnull,
)

from airtally.functions.numbers import stable_sum, sum_if
from airtally.functions.text import digest
from airtally.functions.times import DAY_SECONDS
from airtally.operators import events, provinces
from airtally.operators.orders import ORDER_KEY

# Maps Spark type name prefixes to JSON types. Any other prefix is a number.
_JSON_TYPES = {
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
    "OBJ": "object",
    "ARR": "array",
}


def count_lines_by_file(lines: DataFrame) -> DataFrame:
    """Count each file's lines by outcome, along with those that duplicate an earlier line."""
    outcome = coalesce("reason", "kind")
    outcomes = (events.NOTIFY, events.SEND, events.OTHER, *events.REJECT_REASONS)
    counts = (
        events.classify(lines)
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            *(count_if(outcome == name).alias(f"{name}_count") for name in outcomes),
        )
    )
    # Duplicates are all lines minus first occurrences, which only need an aggregation to find.
    first_occurrence_counts = (
        lines.groupBy(digest("line_text"))
        .agg(min_by("file_name", "line_id").alias("file_name"))
        .groupBy("file_name")
        .agg(count("*").alias("first_count"))
    )
    return (
        counts.join(first_occurrence_counts, "file_name", "left")
        .withColumn("repeat_count", col("line_count") - zeroifnull("first_count"))
        .drop("first_count")
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Profile the top-level fields and their JSON types for each event kind."""
    json_fields = try_parse_json("line_text").try_cast("map<string,variant>")
    service_name = col("members")["serviceName"].try_cast("string")
    type_map = create_map(*(lit(item) for pair in _JSON_TYPES.items() for item in pair))
    json_type = type_map[substring(schema_of_variant("value"), 1, 3)]
    return (
        lines.select("line_id", explode(array(json_fields)).alias("members"))
        .withColumn("kind", events.get_event_kind(service_name))
        .select("line_id", "kind", explode("members").alias("field_name", "value"))
        .groupBy(
            "kind", "field_name", coalesce(json_type, lit("number")).alias("json_type")
        )
        .agg(
            col("field_name").isin(*events.LOG_FIELDS).alias("known"),
            count("*").alias("line_count"),
            F.min("line_id").alias("first_line_id"),
        )
    )


def detect_clock_faults(notifications: DataFrame, longest_wait_days: int) -> DataFrame:
    """Count implausible notification durations per log file and show their effect on the mean.

    The daily total sums every duration, so a single clock that is years off can dominate it.
    ``plausible_mean_ms`` excludes durations that are negative or exceed ``longest_wait_days``.
    """
    duration = col("duration_ms")
    max_duration_ms = longest_wait_days * DAY_SECONDS * 1000
    return notifications.groupBy("file_name").agg(
        count("*").alias("notify_count"),
        count_if(duration < 0).alias("too_early_count"),
        count_if(duration > max_duration_ms).alias("too_late_count"),
        avg(duration).alias("mean_ms"),
        avg(when(duration.between(0, max_duration_ms), duration)).alias(
            "plausible_mean_ms"
        ),
    )


def suggest_provinces(valid_events: DataFrame, province_lookup: DataFrame) -> DataFrame:
    """Suggest a province for each unknown code, based on other events of the same orders.

    An order counts toward ``placed_count`` if all its known codes resolve to one province.
    ``suggestion`` is the most common province among those orders, with ties broken by name, and
    ``agreeing_count`` is the number of orders that resolve to it.
    """
    order_codes = valid_events.select(*ORDER_KEY, "province_code").distinct()
    # The window runs over each order's distinct codes rather than all of its events.
    order_window = Window.partitionBy(*ORDER_KEY)
    min_province = F.min("province").over(order_window)
    max_province = F.max("province").over(order_window)
    candidate_counts = (
        provinces.left_join_province(order_codes, province_lookup)
        .withColumn("place", when(min_province == max_province, min_province))
        .filter("province IS NULL")
        .groupBy("province_code", "place")
        .agg(count("*").alias("orders"))
    )
    is_resolved = isnotnull("place")
    sort_key = when(is_resolved, struct(negate("orders"), "place"))
    return candidate_counts.groupBy("province_code").agg(
        F.sum("orders").alias("order_count"),
        sum_if(is_resolved, "orders").alias("placed_count"),
        min_by("place", sort_key).alias("suggestion"),
        F.max(when(is_resolved, col("orders")).otherwise(0)).alias("agreeing_count"),
    )


def reconcile_failures(
    hourly_failures: DataFrame, province_totals: DataFrame
) -> DataFrame:
    """Reconcile each province's hourly failure counts with those implied by its order totals."""
    reported = hourly_failures.groupBy("province").agg(
        F.sum("fail_count").alias("hourly_failures")
    )
    implied = province_totals.groupBy("province").agg(
        (stable_sum("order_count") - stable_sum("success_count")).alias(
            "implied_failures"
        )
    )
    return reported.join(implied, "province", "full").selectExpr(
        "*",
        "coalesce(hourly_failures, 0) - coalesce(implied_failures, 0) AS gap",
        "coalesce(hourly_failures = implied_failures, false) AS agrees",
    )
