"""Recharge durations: exact percentiles, and mergeable quantile sketches for streaming."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
)

from airtally.functions.numbers import sum_if
from airtally.operators import provinces

PERCENTILES = (50, 95, 99)
# A KLL sketch of this size takes about 25 KB and has a rank error of at most about 0.3%.
SKETCH_SIZE = 1024


def compute_exact_percentiles(
    notifications: DataFrame, province_names: DataFrame
) -> DataFrame:
    """Compute nearest-rank percentiles of non-negative durations per request day and province.

    Durations are whole seconds, so each group is first aggregated into a histogram. Only the
    histogram is sorted, and its size depends on the range of durations, not on traffic volume.
    """
    valid_duration_ms = when(col("duration_ms") >= 0, col("duration_ms")).alias(
        "timed_ms"
    )
    histogram = notifications.groupBy("day", "province_code", valid_duration_ms).count()
    valid_count = sum_if(isnotnull("timed_ms"), "count")
    group_window = Window.partitionBy("day", "province")
    ranked = provinces.inner_join_province(histogram, province_names).withColumns(
        {
            "position": valid_count.over(group_window.orderBy("timed_ms")),
            "size": valid_count.over(group_window),
        }
    )
    percentiles = [
        expr(f"min(timed_ms) FILTER (WHERE position * 100 >= size * {p})").alias(
            f"p{p}_ms"
        )
        for p in PERCENTILES
    ]
    return ranked.groupBy("day", "province").agg(
        valid_count.alias("timed_count"),
        sum_if(isnull("timed_ms"), "count").alias("negative_count"),
        *percentiles,
        F.max("timed_ms").alias("max_ms"),
    )


def build_hourly_sketches(notifications: DataFrame) -> DataFrame:
    """Build one quantile sketch of non-negative durations per request hour."""
    by_hour = notifications.filter("duration_ms >= 0").groupBy("hour")
    return by_hour.agg(
        kll_sketch_agg_bigint("duration_ms", SKETCH_SIZE).alias("sketch")
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge each hour's sketches into one of the same size."""
    merged = kll_merge_agg_bigint("sketch", SKETCH_SIZE)
    return sketches.groupBy("hour").agg(merged.alias("sketch"))


def estimate_percentiles(sketches: DataFrame) -> DataFrame:
    """Return the exact count and approximate percentiles for each hour."""
    estimates = [
        kll_sketch_get_quantile_bigint("sketch", lit(p / 100)).alias(f"p{p}_ms")
        for p in PERCENTILES
    ]
    valid_count = kll_sketch_get_n_bigint("sketch").alias("timed_count")
    return sketches.select("hour", valid_count, *estimates)
