"""Metric trends: rollups, rankings, gap-filled time series and period-over-period comparisons.

All windows run over aggregated rows, so partition sizes are bounded by the number of time buckets
or provinces.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    grouping,
    lead,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from airtally.functions.times import (
    DAY_SECONDS,
    MINUTE_SECONDS,
    day_of,
    hour_of,
    hour_of_day,
    minute_of,
    period_start,
    format_timestamp,
)
from airtally.operators import figures, provinces

_DIMENSIONS = ("day", "hour", "province")
ROLLUP_LEVELS = {
    "total": (),
    "day": ("day",),
    "hour": ("day", "hour"),
    "province": ("province",),
    "day_province": ("day", "province"),
    "hour_province": ("day", "hour", "province"),
}


def rollup(measures: DataFrame, province_lookup: DataFrame) -> DataFrame:
    """Aggregate measures at each of ``ROLLUP_LEVELS``, grouping unknown codes as a null province."""
    by_code = figures.sum_by(measures, hour_of("minute"), "province_code")
    base_grain = provinces.left_join_province(by_code, province_lookup).select(
        "*", day_of("hour")
    )
    grouping_keys = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in _DIMENSIONS)
    )
    level = coalesce(
        *(
            when(grouping_keys == ",".join(keys), name)
            for name, keys in ROLLUP_LEVELS.items()
        )
    )
    return (
        base_grain.groupingSets(list(ROLLUP_LEVELS.values()), *_DIMENSIONS)
        .agg(level.alias("level"), *figures.measure_sums())
        .select(
            "level",
            *_DIMENSIONS,
            "order_count",
            "success_count",
            "money",
            (col("total_ms").cast("double") / col("order_count")).alias("mean_ms"),
        )
    )


def rank_provinces_by_day(
    measures: DataFrame, province_lookup: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each day's top provinces by order count, with their share and previous-day rank."""
    day_window = Window.partitionBy("day")
    rank_window = day_window.orderBy(desc("order_count"), "province")
    prev_day_window = (
        Window.partitionBy("province")
        .orderBy(period_start("day"))
        .rangeBetween(-DAY_SECONDS, -DAY_SECONDS)
    )
    return (
        figures.sum_by_province(measures, province_lookup, day_of("minute"))
        .select(
            "day",
            "province",
            row_number().over(rank_window).alias("place"),
            "order_count",
            (col("order_count") / F.sum("order_count").over(day_window)).alias("share"),
        )
        .withColumn("previous_place", F.max("place").over(prev_day_window))
        .filter(col("place") <= top_n)
    )


def fill_missing_minutes(measures: DataFrame, window_minutes: int = 15) -> DataFrame:
    """Zero-fill each day with traffic to 1,440 minutes and add a running total and moving mean."""
    minute_counts = figures.minute_successes(measures).select(
        day_of("minute"), period_start("minute").alias("start"), "success_count"
    )
    # Each row fills the gap after it. The first row of a day also fills the gap from midnight.
    day_window = Window.partitionBy("day").orderBy("start")
    day_start = period_start("day")
    fill_start = when(row_number().over(day_window) == 1, day_start).otherwise(
        col("start")
    )
    fill_end = coalesce(lead("start").over(day_window), day_start + DAY_SECONDS)
    minute_starts = sequence(
        "first", col("until") - MINUTE_SECONDS, lit(MINUTE_SECONDS)
    )
    filled = (
        minute_counts.withColumns({"first": fill_start, "until": fill_end})
        .select("*", explode(minute_starts).alias("slot"))
        .withColumn("success_count", expr("IF(slot = start, success_count, 0)"))
    )
    cumulative_window = Window.partitionBy("day").orderBy("slot")
    rolling_window = cumulative_window.rowsBetween(1 - window_minutes, 0)
    return filled.select(
        minute_of(format_timestamp("slot")),
        "success_count",
        F.sum("success_count").over(cumulative_window).alias("running_count"),
        avg("success_count").over(rolling_window).alias("moving_mean"),
    )


def compare_hours(measures: DataFrame) -> DataFrame:
    """Compare hourly success counts and amounts with the same hour a day and a week earlier."""
    hour_of_day_window = Window.partitionBy(hour_of_day("hour")).orderBy(
        period_start("hour")
    )
    prev_day_window, prev_week_window = (
        hour_of_day_window.rangeBetween(-days * DAY_SECONDS, -days * DAY_SECONDS)
        for days in (1, 7)
    )
    amount = col("money").cast("double")
    return figures.hourly_successes(measures).select(
        "*",
        F.max("success_count").over(prev_day_window).alias("success_day_before"),
        F.max("success_count").over(prev_week_window).alias("success_week_before"),
        try_divide(amount, F.max(amount).over(prev_day_window)).alias(
            "money_day_ratio"
        ),
        try_divide(amount, F.max(amount).over(prev_week_window)).alias(
            "money_week_ratio"
        ),
    )
