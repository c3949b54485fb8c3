"""Two-component log-normal mixture model of recharge durations (fast and slow)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airtally.functions.numbers import double_array_literal
from airtally.session import cached

# Initial duration estimate for each component, in seconds.
INITIAL_DURATION_SECONDS = {"fast": 5, "slow": 200}
MIN_VARIANCE = 0.01

_LOG_DENSITY_SQL = "(height[{0}] - pow(x - mean[{0}], 2) / (2 * variance[{0}]))"
_MEMBERSHIP_SQL = f"count / (1 + exp({_LOG_DENSITY_SQL.format('1 - part')} - {_LOG_DENSITY_SQL.format('part')}))"
_MOMENTS_SQL = ", ".join(
    f"sum({_MEMBERSHIP_SQL} * pow(x - mean[part], {power}))" for power in range(3)
)


def fit_duration_mixture(orders: DataFrame, iterations: int = 30) -> DataFrame:
    """Fit the mixture to positive order durations using expectation-maximisation (EM).

    Orders with the same duration have the same membership probabilities, so each iteration
    aggregates a cached duration histogram. The result is identical to fitting individual orders.
    """
    duration_counts = orders.filter("duration_ms > 0").groupBy("duration_ms").count()
    component_index_sql = "explode(array(0, 1)) AS part"
    component_bins = duration_counts.selectExpr(
        "ln(duration_ms / 1000) AS x", "count", component_index_sql
    )
    weight = np.full(len(INITIAL_DURATION_SECONDS), 1 / len(INITIAL_DURATION_SECONDS))
    mean = np.log(list(INITIAL_DURATION_SECONDS.values()))
    variance = np.ones_like(mean)
    with cached(component_bins) as histogram:
        has_orders = not histogram.isEmpty()
        for _ in range(iterations if has_orders else 0):
            soft_counts, first_moment, second_moment = _compute_moments(
                histogram, weight, mean, variance
            )
            has_members = soft_counts > 0
            divisor = np.where(has_members, soft_counts, 1)
            mean_delta = first_moment / divisor
            new_variance = np.maximum(
                second_moment / divisor - mean_delta**2, MIN_VARIANCE
            )
            weight, mean = soft_counts / soft_counts.sum(), mean + mean_delta
            variance = np.where(has_members, new_variance, variance)
    fitted_params = {"weight": weight, "log_mean": mean, "log_variance": variance}
    components = orders.sparkSession.createDataFrame(
        pa.table({"component": list(INITIAL_DURATION_SECONDS), **fitted_params})
    )
    return components if has_orders else components.limit(0)


def _compute_moments(
    histogram: DataFrame, weight: np.ndarray, mean: np.ndarray, variance: np.ndarray
) -> np.ndarray:
    """Return each component's unnormalised moments of order 0 to 2 about its current mean."""
    with np.errstate(divide="ignore"):
        log_coefficient = np.log(weight) - np.log(variance) / 2
    param_columns = {
        "height": double_array_literal(log_coefficient),
        "mean": double_array_literal(mean),
        "variance": double_array_literal(variance),
    }
    component_moments = (
        histogram.withColumns(param_columns)
        .groupBy("part")
        .agg(expr(f"array({_MOMENTS_SQL})"))
    )
    return np.transpose([moments for _, moments in sorted(component_moments.collect())])
