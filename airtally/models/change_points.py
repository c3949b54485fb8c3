"""Change point detection for each province's hourly failure rate."""

from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

_SEGMENT_SCHEMA = "province string, first_hour string, last_hour string, order_count bigint, fail_count bigint"
# Gains within this tolerance are treated as ties, and the earliest split is chosen.
_TIE_TOLERANCE = 1e-10


def find_stable_segments(hourly_outcomes: DataFrame, min_gain: float = 10) -> DataFrame:
    """Split each province's history into constant-rate segments using binary segmentation.

    A split is accepted if it raises the binomial log-likelihood by more than ``min_gain``. Each
    province's group has one row per hour (8,760 a year), regardless of traffic volume.
    """

    def segment_province(hourly: pd.DataFrame) -> pd.DataFrame:
        hourly = hourly.sort_values("hour", ignore_index=True)
        cum_orders, cum_failures = (
            np.cumsum([0, *hourly[name]]) for name in ("order_count", "fail_count")
        )
        return pd.DataFrame(
            (
                hourly["province"][start],
                hourly["hour"][start],
                hourly["hour"][end - 1],
                cum_orders[end] - cum_orders[start],
                cum_failures[end] - cum_failures[start],
            )
            for start, end in pairwise(
                _find_segment_boundaries(cum_orders, cum_failures, min_gain)
            )
        )

    return hourly_outcomes.groupBy("province").applyInPandas(
        segment_province, _SEGMENT_SCHEMA
    )


def _find_segment_boundaries(
    cum_orders: np.ndarray, cum_failures: np.ndarray, min_gain: float
) -> list[int]:
    """Return segment boundaries, including both endpoints, given cumulative sums starting at 0."""

    def log_likelihood(start: np.ndarray | int, end: np.ndarray | int) -> np.ndarray:
        total = cum_orders[end] - cum_orders[start]
        failed = cum_failures[end] - cum_failures[start]
        return sum(
            count * np.log(np.maximum(count, 1) / total)
            for count in (failed, total - failed)
        )

    boundaries = [0, len(cum_orders) - 1]
    pending = [tuple(boundaries)]
    while pending:
        start, end = pending.pop()
        splits = np.arange(start + 1, end)
        gains = (
            log_likelihood(start, splits)
            + log_likelihood(splits, end)
            - log_likelihood(start, end)
        )
        if splits.size and gains.max() > min_gain:
            best_split = int(splits[np.argmax(gains >= gains.max() - _TIE_TOLERANCE)])
            boundaries.append(best_split)
            pending += [(start, best_split), (best_split, end)]
    return sorted(boundaries)
