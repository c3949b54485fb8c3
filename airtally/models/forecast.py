"""Week-ahead forecast of recharge volume per province and hour.

All estimates are weighted medians over days, so they are robust to bursts of duplicates and scale
with traffic. The full history is used, with lower weights for older days and for low-volume days,
such as those created by incorrect timestamps.
"""

from datetime import UTC, datetime
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from airtally.functions.times import (
    HOUR_SECONDS,
    hour_of,
    period_start,
    format_timestamp,
)
from airtally.session import materialize

DAYS_PER_WEEK = 7
HOURS_PER_DAY = 24
# A day's weight decays to one quarter at this many days before the forecast start.
DECAY_DAYS = 28
# Prior weight, in orders, for shrinking a province's hourly profile towards the network's.
HOURLY_PROFILE_PRIOR_ORDERS = 480
# Days below this share of typical volume are attributed to bad timestamps or gaps in the log.
LOW_VOLUME_DAY_SHARE = 0.2
# Growth estimated from only a few weeks is unreliable, so it is clipped and damped.
MAX_WEEKLY_GROWTH = 1.15
TREND_DAMPING = 0.5


class _NetworkModel(NamedTuple):
    """Network-wide historical daily orders and weights, daily forecast and hourly profile."""

    orders: pd.Series
    weights: pd.Series
    coming: np.ndarray
    rhythm: np.ndarray


def forecast_week(hourly_outcomes: DataFrame, from_day: str) -> DataFrame:
    """Forecast the 168 hours starting at ``from_day`` for each province with earlier data.

    forecast = trend-adjusted network volume for the weekday x the province's share of the network
    x the hour's share of the province's daily volume. ``actual_count`` is the count observed so far
    and is not used for fitting. The size of collected and grouped data is bounded by the number of
    hours in the history.
    """
    start = int(datetime.strptime(from_day, "%Y%m%d").replace(tzinfo=UTC).timestamp())
    hour_offset = ((period_start("hour") - start) / HOUR_SECONDS).cast("int")
    hourly = materialize(
        hourly_outcomes.select("province", hour_offset.alias("ahead"), "order_count")
    )
    history = hourly.where("ahead < 0")
    totals = (
        history.groupBy("ahead")
        .agg(F.sum("order_count").alias("order_count"))
        .toArrow()
    )
    network = (
        _fit_network_model(_pivot_by_day(totals.to_pandas()))
        if totals.num_rows
        else None
    )
    schema = "province string, ahead int, forecast double"
    return (
        history.groupBy("province")
        .applyInPandas(lambda group: _forecast_province_week(network, group), schema)
        .join(hourly, ["province", "ahead"], "left")
        .select(
            "province",
            hour_of(
                format_timestamp(col("ahead").cast("bigint") * HOUR_SECONDS + start)
            ),
            zeroifnull("order_count").alias("actual_count"),
            "forecast",
        )
    )


def _pivot_by_day(hourly: pd.DataFrame) -> pd.DataFrame:
    """Pivot to one row per day with orders and one column per hour. Day 0 is the forecast start."""
    counts = hourly["order_count"].set_axis(
        list(divmod(hourly["ahead"].to_numpy(), HOURS_PER_DAY))
    )
    return counts.unstack(fill_value=0).reindex(
        columns=range(HOURS_PER_DAY), fill_value=0
    )


def _fit_network_model(counts_by_day: pd.DataFrame) -> _NetworkModel:
    orders = counts_by_day.sum(axis=1)
    recency_weights = (1 - orders.index.to_series() / DECAY_DAYS) ** -2
    # Square-root weighting keeps many low-volume days, or one spike, from dominating the median.
    baseline = _weighted_median(orders, recency_weights * np.sqrt(orders))
    weights = recency_weights * orders.clip(upper=baseline)
    uniform = np.full(HOURS_PER_DAY, 1 / HOURS_PER_DAY)
    full_day_orders = orders[orders >= LOW_VOLUME_DAY_SHARE * baseline]
    return _NetworkModel(
        orders,
        weights,
        _forecast_daily_volume(full_day_orders, recency_weights),
        _estimate_hourly_profile(counts_by_day, weights, uniform),
    )


def _forecast_daily_volume(orders: pd.Series, recency_weights: pd.Series) -> np.ndarray:
    """Forecast days 0 to 6, adding the overall median as a pseudo-observation for each weekday."""
    ratios = (orders / orders.set_axis(orders.index + DAYS_PER_WEEK)).dropna()
    growth = _weighted_median(ratios, recency_weights) if len(ratios) else 1
    damped_growth = (
        np.clip(growth, 1 / MAX_WEEKLY_GROWTH, MAX_WEEKLY_GROWTH) ** TREND_DAMPING
    )
    lag_weeks = (
        _weighted_median(orders.index.max() - orders.index.to_series(), recency_weights)
        / DAYS_PER_WEEK
    )
    baseline = pd.Series(
        _weighted_median(orders, recency_weights), range(DAYS_PER_WEEK)
    )
    weights = pd.concat(
        [
            recency_weights,
            pd.Series(recency_weights[orders.index].max(), baseline.index),
        ]
    )
    by_weekday = pd.concat([orders, baseline]).groupby(lambda day: day % DAYS_PER_WEEK)
    return by_weekday.apply(_weighted_median, weights).to_numpy() * damped_growth ** (
        lag_weeks + 0.5
    )


def _forecast_province_week(
    network: _NetworkModel, hourly: pd.DataFrame
) -> pd.DataFrame:
    """Forecast one province. Missing days lower its share only after its first observed day."""
    counts_by_day = _pivot_by_day(hourly)
    orders = counts_by_day.sum(axis=1)
    active_fraction = (
        network.weights[counts_by_day.index].sum()
        / network.weights.loc[counts_by_day.index.min() :].sum()
    )
    share = active_fraction * _weighted_median(
        orders / network.orders[counts_by_day.index], network.weights
    )
    profiles = (
        _estimate_hourly_profile(counts_by_day, network.weights, network.rhythm),
        network.rhythm,
    )
    profile = np.average(
        profiles, axis=0, weights=(orders.sum(), HOURLY_PROFILE_PRIOR_ORDERS)
    )
    forecast = share * np.outer(network.coming, profile).ravel()
    return pd.DataFrame(
        {
            "province": hourly["province"].iloc[0],
            "ahead": range(len(forecast)),
            "forecast": forecast,
        }
    )


def _estimate_hourly_profile(
    counts_by_day: pd.DataFrame, weights: pd.Series, fallback: np.ndarray
) -> np.ndarray:
    """Estimate median hourly shares, allocating any remainder from sparse data by ``fallback``."""
    shares = (
        counts_by_day.div(counts_by_day.sum(axis=1), axis=0)
        .apply(_weighted_median, args=(weights,))
        .to_numpy()
    )
    return shares / max(shares.sum(), 1) + max(1 - shares.sum(), 0) * fallback


def _weighted_median(by_day: pd.Series, weights: pd.Series) -> float:
    sorted_values = by_day.sort_values()
    sorted_weights = weights[sorted_values.index].to_numpy()
    return float(
        np.interp(
            sorted_weights.sum() / 2,
            sorted_weights.cumsum() - sorted_weights / 2,
            sorted_values,
        )
    )
