"""Test predictive models for accuracy on held-out days and for data leakage."""

import numpy as np
import pandas as pd
import pytest
from airtally.models.forecast import forecast_week
from tests.comparison import query_events


def index_by_request_id(df):
    return df.toArrow().to_pandas().set_index("request_id").sort_index()


@pytest.mark.parametrize("volume", [1, 100])
def test_forecasts_weekly_total_from_one_day_of_history_at_any_volume(
    spark, sample_dir, volume
):
    counts = query_events(
        f"SELECT province, hour, {volume} * order_count FROM province_hours", sample_dir
    )
    hourly_df = spark.createDataFrame(
        counts, "province string, hour string, order_count bigint"
    )
    actual, forecast = forecast_week(hourly_df, "20240221").groupBy().sum().first()
    assert forecast == pytest.approx(actual, rel=0.25)


def test_forecast_handles_spikes_and_new_or_inactive_provinces(spark):
    def make_constant_series(province, first_day, last_day, order_count):
        hours = pd.date_range(first_day, f"{last_day} 23:00", freq="h").strftime(
            "%Y%m%d%H"
        )
        return [(province, hour, order_count) for hour in hours]

    rows = make_constant_series("flooded", "2023-11-01", "2024-03-04", 1000)
    rows[-30] = (*rows[-30][:2], 1_500_000)
    rows += make_constant_series("new", "2024-03-04", "2024-03-04", 50) + [
        ("stray", "20000101", 3)
    ]
    rows += make_constant_series("silent", "2023-11-01", "2023-11-30", 50)
    hours = spark.createDataFrame(
        rows, "province string, hour string, order_count bigint"
    )
    forecasts = forecast_week(hours, "20240305").toPandas().groupby("province").forecast
    assert [forecasts.min().flooded, forecasts.max().flooded] == pytest.approx(
        [1000, 1000], rel=0.1
    )
    assert forecasts.mean().new == pytest.approx(50, rel=0.1)
    assert 0 < forecasts.max().stray < forecasts.min().silent < 5
