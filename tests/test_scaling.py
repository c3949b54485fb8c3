"""Inspect physical plans to check that the reports scale to a large cluster."""

import re

import pytest

from airtally.operators import orders
from airtally.operators.events import sends_and_notifications
from airtally.operators.matching import SendNotificationMatcher
from airtally.plans.catalog import reports
from tests.awkward import NOON
from tests.builders import parse_timestamp, make_log_df, notify, send, write_dataset
from tests.sessions import side_by_side

# Maximum number of shuffles allowed for each report that runs as a single plan over the log.
EXPECTED_SHUFFLE_COUNTS = {
    "notify_parsed": 0,
    "send_orders_flat": 0,
    "unknown_province": 0,
    "daily_kpi": 1,
    "minute_trend": 1,
    "hourly_success": 1,
    "fee_mismatches": 1,
    "hour_province_failures": 2,
    "province_top10": 2,
    "kpi_rollup": 2,
    "hourly_comparison": 2,
    "minute_trend_filled": 2,
    "duration_percentiles": 2,
    "send_latency": 2,
    "frequent_request_ids": 2,
    "repeated_notification_overcount": 2,
    "order_funnel": 3,
    "failure_code_pareto": 3,
    "outage_episodes": 3,
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan()


def get_max_shuffle_input_rows(df, node_name):
    """Execute ``df`` and return the row count of the largest shuffle feeding a ``node_name`` node."""

    def get_children(node):
        return [node.children().apply(n) for n in range(node.children().size())]

    def iter_shuffle_row_counts(node, is_below_target):
        is_below_target = is_below_target or node.nodeName() == node_name
        if is_below_target and node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
            is_below_target = False
        for child in get_children(node):
            yield from iter_shuffle_row_counts(child, is_below_target)

    df.collect()
    return max(iter_shuffle_row_counts(get_executed_plan(df), False))


@pytest.fixture(scope="module")
def static_spark(spark):
    """Return a session with adaptive query execution disabled, so plan metrics are easy to read."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
@side_by_side
def test_log_is_parsed_once_in_jvm_and_aggregated_before_shuffle(
    spark, sample_dir, name
):
    plan = get_executed_plan(reports()[name](spark, sample_dir)).toString()
    assert plan.count("from_json(") == 1
    assert len(re.findall(r"\bExchange ", plan)) <= EXPECTED_SHUFFLE_COUNTS[name]
    assert not re.search(
        "Python|InPandas|InArrow|Cartesian|NestedLoop|SortMergeJoin", plan
    )
    assert "file_name" not in plan
    if EXPECTED_SHUFFLE_COUNTS[name]:
        plan_above_parse = plan.partition("from_json(")[0]
        assert (
            "Aggregate(" in plan_above_parse.rpartition(" Exchange ")[2].splitlines()[1]
        )


def test_province_top10_avoids_full_sort(spark, sample_dir):
    plan = get_executed_plan(reports()["province_top10"](spark, sample_dir)).toString()
    assert "TakeOrderedAndProject(limit=10" in plan


def test_hot_key_is_aggregated_to_one_row_per_task_before_shuffle(static_spark):
    log_df = make_log_df(static_spark, [send(NOON), notify(NOON)] * 3000)
    assert (
        get_max_shuffle_input_rows(
            orders.build_order_lifecycle(sends_and_notifications(log_df)), "Exchange"
        )
        <= 4
    )


def test_matching_hot_key_avoids_row_explosion(static_spark):
    skewed_df = static_spark.range(400_000).selectExpr(
        "'stuck' AS request_id",
        "id % 1000 * 1000000 AS at_us",
        "id >= 200000 AS is_answer",
    )
    matcher = SendNotificationMatcher(early_seconds=60, late_seconds=600)
    matched_df = matcher.new_waits(matcher.slots(skewed_df))
    counts_df = matched_df.selectExpr(
        "count(*)", "count_if(wait_us = greatest(-at_us, -60000000))"
    )
    assert get_max_shuffle_input_rows(counts_df, "Window") <= 3000
    assert counts_df.first() == (1000, 1000)


@pytest.mark.parametrize("name", ["audit_sample", "unsent_notification_screen"])
def test_sampling_and_screening_parse_once_and_avoid_sort_merge_join(
    spark, sample_dir, name
):
    plan = get_executed_plan(reports()[name](spark, sample_dir)).toString()
    assert plan.count("from_json(") == 1 and "SortMergeJoin" not in plan


@pytest.fixture(scope="module")
def wrong_clocks_dir(tmp_path_factory):
    """Write a dataset of 9,000-year durations whose sum in milliseconds overflows a bigint."""
    line = notify("10000101000000", receiveNotifyTime="99990101000000000")
    return write_dataset(tmp_path_factory.mktemp("clocks"), [line] * 33_000)


@pytest.mark.parametrize(
    ("name", "total"),
    [
        ("kpi_rollup", "mean_ms * order_count"),
        ("daily_kv", "value"),
        ("counter_store_audit", "log_value"),
        ("kpi_backfill_job", "total"),
    ],
)
@side_by_side
def test_total_duration_does_not_overflow(spark, wrong_clocks_dir, name, total):
    duration = parse_timestamp("99990101000000") - parse_timestamp("10000101000000")
    expected = 33_000 * duration.total_seconds() * 1000
    (actual,) = (
        reports()[name](spark, wrong_clocks_dir).selectExpr(f"max({total})").first()
    )
    assert actual == pytest.approx(expected, rel=1e-12) and expected > 2**63


def test_bigint_overflow_nulls_only_total_duration(spark, wrong_clocks_dir):
    daily_df = reports()["daily_kpi"](spark, wrong_clocks_dir)
    assert daily_df.collect() == [("10000101", 33_000, 330_000, 33_000, None)]
