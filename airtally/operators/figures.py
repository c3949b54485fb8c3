"""The dashboard's five metrics.

All five roll up the same four additive measures over nested time grains (day, hour, minute). Each
takes *tallies*: rows with ``minute``, ``province_code`` and the measures. A tally can represent one
notification or an aggregate of many, so the same code runs on the raw log, on a micro-batch
summary and on the stored summary.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    negate,
    posexplode,
    sort_array,
    struct,
)

from airtally.functions.numbers import one_decimal_rate
from airtally.functions.times import day_of, hour_of
from airtally.operators import provinces

MEASURES = ("order_count", "success_count", "money", "total_ms")


def to_measures(notifications: DataFrame) -> DataFrame:
    """Add measure columns to each notification so it can be aggregated as a tally.

    Durations are summed as decimals, as outliers from incorrect clocks would overflow a bigint.
    """
    return notifications.selectExpr(
        "*",
        "1L AS order_count",
        "bigint(ok) AS success_count",
        "CAST(duration_ms AS decimal(18,0)) AS total_ms",
    )


@cache
def measure_sums() -> tuple[Column, ...]:
    """Return a sum expression for each measure."""
    return tuple(expr(f"sum({name}) AS {name}") for name in MEASURES)


def fail_count() -> Column:
    """Return the number of failed notifications in a tally."""
    return (col("order_count") - col("success_count")).alias("fail_count")


def sum_by(tallies: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the measures by ``keys``. Map-side partial aggregation avoids skew from hot keys."""
    return tallies.groupBy(*keys).agg(*measure_sums())


def sum_by_province(
    tallies: DataFrame, names: DataFrame, *keys: Column | str
) -> DataFrame:
    """Sum the measures by ``keys`` and province name, merging codes that share a name."""
    totals_by_code = sum_by(tallies, *keys, "province_code")
    return sum_by(
        provinces.inner_join_province(totals_by_code, names),
        *totals_by_code.columns[: len(keys)],
        "province",
    )


def summarize_by_minute_and_province(tallies: DataFrame) -> DataFrame:
    """Aggregate tallies to the coarsest grain that still supports all five metrics."""
    return sum_by(tallies, "minute", "province_code")


def daily_totals(tallies: DataFrame) -> DataFrame:
    """Sum orders, charged amounts, successes and recharge durations per request day."""
    totals = sum_by(tallies, day_of("minute"))
    return totals.select("day", "order_count", "money", "success_count", "total_ms")


def minute_successes(tallies: DataFrame) -> DataFrame:
    """Count successes per request minute. A minute with only failures has a count of 0."""
    return sum_by(tallies, "minute").select("minute", "success_count")


def hourly_successes(tallies: DataFrame) -> DataFrame:
    """Sum successes and charged amounts per request hour."""
    return sum_by(tallies, hour_of("minute")).select("hour", "success_count", "money")


def hourly_outcomes(tallies: DataFrame, names: DataFrame) -> DataFrame:
    """Count notifications and failures per request hour and province."""
    hourly_totals = sum_by_province(tallies, names, hour_of("minute"))
    return hourly_totals.select("hour", "province", "order_count", fail_count())


def province_totals(tallies: DataFrame, names: DataFrame) -> DataFrame:
    """Count successes and orders per province."""
    return sum_by_province(tallies, names).select(
        "province", "success_count", "order_count"
    )


def get_top_provinces(totals: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top provinces by order count, with success rates. Ties are broken by name."""
    active_provinces = totals.filter("order_count > 0")
    top_provinces = active_provinces.orderBy(desc("order_count"), "province").limit(
        top_n
    )
    entry = struct(negate("order_count"), "province", "success_count", "order_count")
    return top_provinces.select(posexplode(sort_array(collect_list(entry)))).select(
        (col("pos") + 1).alias("place"),
        "col.province",
        "col.success_count",
        "col.order_count",
        one_decimal_rate("col.success_count", "col.order_count").alias("success_rate"),
    )
