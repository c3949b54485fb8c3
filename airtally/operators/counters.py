"""Key-value counters that back the dashboard's daily totals and per-minute trend."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, try_divide, when

from airtally.functions.numbers import MONEY_TOLERANCE, sum_if
from airtally.functions.times import day_of
from airtally.operators import figures

# Maps each hash field under a day key (``yyyyMMdd``) to its measure. Fields are spelled as the
# dashboard expects them. Per-minute fields are stored under the day key plus the suffix.
DAY_FIELDS = {
    "count": "order_count",
    "countMonry": "money",
    "successCount": "success_count",
    "countTime": "total_ms",
}
MINUTE_KEY_SUFFIX = ":"

_DAY_HASH = "map({})".format(
    ", ".join(f"'{field}', double({measure})" for field, measure in DAY_FIELDS.items())
)
_MINUTE_KEY = f"day || '{MINUTE_KEY_SUFFIX}'"
_MINUTE_HASH = "map(minute, double(success_count))"


def is_dashboard_key() -> Column:
    """True for day and minute hash keys. Other applications may share the same store."""
    return col("hash_key").rlike(rf"^[0-9]{{8}}{MINUTE_KEY_SUFFIX}?\z")


def build_day_counters(tallies: DataFrame) -> DataFrame:
    """Build four counters per day, as (hash_key, field_name, field_value)."""
    return _to_counters(figures.daily_totals(tallies), "day", _DAY_HASH)


def build_minute_counters(tallies: DataFrame) -> DataFrame:
    """Build one success counter per minute, as (hash_key, field_name, field_value)."""
    minute_counts = figures.minute_successes(tallies).select("*", day_of("minute"))
    return _to_counters(minute_counts, _MINUTE_KEY, _MINUTE_HASH)


def all_counters(tallies: DataFrame) -> DataFrame:
    """Build day and minute counters in a single aggregation."""
    grouped = tallies.select("*", day_of("minute")).groupingSets(
        [["day"], ["day", "minute"]], "day", "minute"
    )
    return _to_counters(
        grouped.agg(*figures.measure_sums()),
        f"IF(minute IS NULL, day, {_MINUTE_KEY})",
        f"IF(minute IS NULL, {_DAY_HASH}, {_MINUTE_HASH})",
    )


def build_day_overview(counters: DataFrame) -> DataFrame:
    """Return each stored day's totals, rates, and gap between daily and per-minute successes."""
    is_minute = col("hash_key").endswith(MINUTE_KEY_SUFFIX)
    value = col("field_value")
    totals = [
        F.max(when(~is_minute & (col("field_name") == field), value)).alias(measure)
        for field, measure in DAY_FIELDS.items()
    ]
    return (
        counters.filter(is_dashboard_key())
        .groupBy(day_of("hash_key"))
        .agg(*totals, sum_if(is_minute, value).alias("minute_successes"))
        .select(
            "day",
            *DAY_FIELDS.values(),
            try_divide("success_count", "order_count").alias("success_rate"),
            try_divide("total_ms", "order_count").alias("mean_ms"),
            "minute_successes",
            (col("success_count") - col("minute_successes")).alias("success_gap"),
        )
    )


def compare_with_recount(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Reconcile stored counters with those recomputed from the log, for recomputed keys only."""
    stored_in_scope = stored.join(
        recomputed.select("hash_key").distinct(), "hash_key", "left_semi"
    )
    joined = stored_in_scope.withColumnRenamed("field_value", "stored_value").join(
        recomputed.withColumnRenamed("field_value", "log_value"),
        ["hash_key", "field_name"],
        "full",
    )
    status = (
        when(isnull("log_value"), "only_stored")
        .when(isnull("stored_value"), "only_log")
        .when(F.abs(col("stored_value") - col("log_value")) < MONEY_TOLERANCE, "equal")
        .otherwise("differs")
    )
    return joined.withColumn("status", status)


def _to_counters(totals: DataFrame, key_sql: str, fields_sql: str) -> DataFrame:
    return totals.selectExpr(
        f"{key_sql} AS hash_key", f"explode({fields_sql}) AS (field_name, field_value)"
    )
