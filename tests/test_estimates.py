"""Test the accuracy of sketches and samples against exact counts."""

import math
import random

import pyarrow as pa
import pytest

from airtally.operators import durations, sampling, sketches
from airtally.plans import log, orders, streams
from tests.builders import collect_sorted
from tests.comparison import query_events
from tests.sessions import side_by_side

NOTIFICATIONS_WITH_PROVINCE = "log_notifications LEFT JOIN lookup USING (province_code)"

both_datasets = pytest.mark.parametrize("dataset", ["sample", "awkward"])


def assert_within_two_percent_of_rank(estimates, values):
    ordered = sorted(values)
    count = len(ordered)
    assert estimates.timed_count == count
    for percentile in durations.PERCENTILES:
        min_rank = max((percentile - 2) * count // 100, 1)
        max_rank = min(math.ceil((percentile + 2) * count / 100), count)
        assert (
            ordered[min_rank - 1]
            <= estimates[f"p{percentile}_ms"]
            <= ordered[max_rank - 1]
        )


@both_datasets
@side_by_side
def test_approx_distinct_orders_within_tolerance_at_every_cube_level(
    spark, datasets, dataset
):
    exact = query_events(
        f"""SELECT ['day_province', 'day', 'province', 'total'][1 + grouping(day, province)],
                   coalesce(day, ''), coalesce(province, ''), count(*), count(DISTINCT request_id)
            FROM {NOTIFICATIONS_WITH_PROVINCE} GROUP BY CUBE (day, province)""",
        datasets[dataset],
    )
    expected = sorted(exact.itertuples(index=False))
    actual = collect_sorted(
        orders.approx_distinct_orders(spark, datasets[dataset]).fillna("")
    )
    assert actual == [
        (*row[:-1], pytest.approx(row[-1], rel=0.03, abs=1)) for row in expected
    ]


@both_datasets
@side_by_side
def test_finds_frequent_request_ids(spark, datasets, dataset):
    exact = query_events(
        "SELECT request_id FROM log_valid", datasets[dataset]
    ).request_id.value_counts()
    actual = dict(orders.frequent_request_ids(spark, datasets[dataset]).collect())
    total = exact.sum()
    assert (
        {*exact[exact > total / 1000].index}
        <= {*actual}
        <= {*exact[exact >= total / 2000].index}
    )
    assert actual == pytest.approx(exact[list(actual)].to_dict(), abs=total / 2000)


@pytest.mark.parametrize("tasks", [1, 7])
def test_frequent_ids_stay_within_error_bounds_when_sketch_overflows(spark, tasks):
    ids_df = spark.range(600_000, numPartitions=tasks).selectExpr(
        """CASE WHEN id < 601 THEN 'early' WHEN id % 3 = 0 THEN 'flood' WHEN id % 990 = 1
           THEN 'spread' WHEN id % 2010 = 2 THEN 'too rare' ELSE string(id) END AS request_id"""
    )
    expected = {"early": 601, "flood": 199_799, "spread": 606}
    assert dict(sketches.find_frequent_ids(ids_df).collect()) == pytest.approx(
        expected, abs=150
    )


@both_datasets
@side_by_side
def test_screen_finds_nearly_all_unsent_orders_with_all_their_rows(
    spark, datasets, dataset
):
    data_dir = datasets[dataset]
    unsent = query_events(
        "FROM log_notifications ANTI JOIN log_sends USING (request_id)", data_dir
    )
    actual = orders.unsent_notification_screen(spark, data_dir).toArrow().to_pandas()
    assert sorted(actual.line_id) == sorted(
        unsent.line_id[unsent.request_id.isin(actual.request_id)]
    )
    assert unsent.request_id.nunique() - actual.request_id.nunique() <= 2


def test_full_bloom_filter_has_low_false_positive_rate(spark):
    columns = "string(id % 2) AS hour", "string(id) AS request_id", "id"
    ids_df = spark.range(120_000).selectExpr(*columns)
    unmatched_df = sketches.find_unmatched_notifications(
        ids_df,
        sketches.build_sent_id_bloom_filter(ids_df.where("id < 100000"), shards=3),
    )
    count, min_id = unmatched_df.selectExpr("count(*)", "min(id)").first()
    assert min_id >= 100_000
    assert count >= 0.998 * 20_000


@both_datasets
@side_by_side
def test_streaming_quantiles_within_rank_tolerance(spark, datasets, dataset):
    timed = query_events(
        "FROM topic_notifications WHERE duration_ms >= 0", datasets[dataset]
    )
    actual = streams.stream_duration_quantiles(spark, datasets[dataset]).collect()
    assert sorted(row.hour for row in actual) == sorted(timed.hour.unique())
    for row in actual:
        assert_within_two_percent_of_rank(
            row, timed.duration_ms[timed.hour == row.hour]
        )


def test_merged_sketch_of_high_volume_hour_stays_small_and_accurate(spark):
    rng = random.Random(5)
    values = sorted(int(rng.lognormvariate(9, 2)) for _ in range(200_000))
    merged_df = None
    for start in range(0, len(values), 50_000):
        batch_df = spark.createDataFrame(
            pa.table({"duration_ms": values[start : start + 50_000]})
        )
        sketch_df = durations.build_hourly_sketches(
            batch_df.selectExpr("'2024030112' AS hour", "*")
        )
        merged_df = (
            durations.merge_sketches(sketch_df.union(merged_df))
            if merged_df
            else sketch_df
        )
    assert len(merged_df.first().sketch) < 30_000
    assert_within_two_percent_of_rank(
        durations.estimate_percentiles(merged_df).first(), values
    )


@both_datasets
@side_by_side
def test_sample_has_exact_stratum_sizes_and_no_position_bias(spark, datasets, dataset):
    lines = query_events(
        f"""SELECT line_id, request_id, ok, money::DOUBLE AS money,
                   count(*) OVER stratum AS lines, rank() OVER (stratum ORDER BY line_id) AS place,
                   min(line_id) OVER stratum AS stratum
            FROM {NOTIFICATIONS_WITH_PROVINCE} WINDOW stratum AS (PARTITION BY province, ok)""",
        datasets[dataset],
    )
    sample = (
        log.audit_sample(spark, datasets[dataset])
        .toArrow()
        .to_pandas()
        .merge(lines, "left")
    )
    sizes = lines.groupby("stratum").size()
    assert sample.line_id.is_unique
    assert sample.stratum_size.equals(sample.lines)
    assert sample.groupby("stratum").size().equals(sizes.clip(upper=20))
    assert sample.groupby("stratum").weight.sum().to_dict() == pytest.approx(
        sizes.to_dict()
    )
    assert abs(((sample.place - 0.5) / sample.lines).mean() - 0.5) < 1 / math.sqrt(
        len(sample)
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def sample(tasks, seed):
        df = spark.range(500, numPartitions=tasks).selectExpr(
            "id AS line_id", "id % 2 AS half"
        )
        return collect_sorted(sampling.stratified_sample(df, ["half"], 5, seed))

    assert sample(tasks=1, seed=1) == sample(tasks=7, seed=1) != sample(tasks=1, seed=2)
