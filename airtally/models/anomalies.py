"""Anomaly detection for hourly failure counts against each province's baseline rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt

from airtally.functions.times import day_of

_PRIOR_FAILURE_RATE = 0.5
# Small counts can fall exactly on the threshold, and rounding error must not push them over it.
_ROUNDING_TOLERANCE = 1e-12


def fit_baselines(hourly_outcomes: DataFrame, before_day: str) -> DataFrame:
    """Fit each province's failure rate before ``before_day``, Laplace-smoothed to avoid 0 and 1."""
    history = hourly_outcomes.filter(day_of("hour") < before_day)
    rate = (F.sum("fail_count") + 1) / (F.sum("order_count") + 2)
    return history.groupBy("province").agg(rate.alias("baseline"))


def flag_anomalous_hours(
    hourly_outcomes: DataFrame,
    baselines: DataFrame,
    from_day: str,
    z_threshold: float = 4,
) -> DataFrame:
    """Flag hours from ``from_day`` on whose failures have a binomial z-score above the threshold."""
    expected = col("order_count") * col("baseline")
    max_excess = (z_threshold + _ROUNDING_TOLERANCE) * sqrt(
        expected * (1 - col("baseline"))
    )
    return (
        hourly_outcomes.filter(day_of("hour") >= from_day)
        .join(baselines, "province", "left")
        .fillna({"baseline": _PRIOR_FAILURE_RATE})
        .withColumn("anomalous", col("fail_count") - expected > max_excess)
    )
