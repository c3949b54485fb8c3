"""Test operators that avoid pairwise joins and rescans against brute force on random input."""

from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.operators import failures, orders
from airtally.operators.matching import SendNotificationMatcher
from tests.builders import shift_timestamp, collect_sorted

EPOCH = "19700101000000"

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def keyed_numbers(low, high):
    pairs = st.tuples(st.sampled_from("abc"), st.integers(low, high))
    return st.lists(pairs, min_size=30, max_size=60)


@few_examples
@given(keyed_numbers(-60, 60), keyed_numbers(-60, 60))
def test_matcher_agrees_with_pairwise_search(spark, sends, notifications):
    def make_df(rows, is_notification):
        rows_us = [(key, second * 10**6, is_notification) for key, second in rows]
        return spark.createDataFrame(
            rows_us, "request_id string, at_us long, is_answer boolean"
        )

    def get_min_latency(key, sent):
        latencies = (
            ts - sent
            for other_key, ts in notifications
            if other_key == key and -2 <= ts - sent <= 5
        )
        return min((seconds * 10**6 for seconds in latencies), default=None)

    matcher = SendNotificationMatcher(early_seconds=2, late_seconds=5)
    sent = make_df(sends, False)
    latencies = matcher.new_waits(
        matcher.slots(sent.union(make_df(notifications, True)))
    )
    actual_df = sent.drop("is_answer").join(latencies, ["request_id", "at_us"], "left")
    assert collect_sorted(actual_df) == [
        (key, ts * 10**6, get_min_latency(key, ts)) for key, ts in sorted(sends)
    ]


@few_examples
@given(keyed_numbers(0, 200))
def test_merged_failure_spans_are_independent_of_batching(spark, batches_and_seconds):
    expected = []
    for second in sorted(second for _, second in batches_and_seconds):
        extends_span = expected and second - expected[-1][1] <= 4
        start, _, count = expected.pop() if extends_span else (second, second, 0)
        expected.append((start, second, count + 1))
    spans_df = spark.createDataFrame(
        [("Alder", batch, second, second, 1) for batch, second in batches_and_seconds],
        ["province", "batch", "first_second", "last_second", "fail_count"],
    )
    per_batch_df = failures.merge_spans(
        spans_df, ["province", "batch"], quiet_seconds=4
    )
    merged_df = failures.merge_spans(per_batch_df, ["province"], quiet_seconds=4)
    assert collect_sorted(merged_df.drop("province")) == expected


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(0, 400), st.integers(-3, 200)), min_size=30, max_size=60
    )
)
def test_peak_in_flight_matches_brute_force_count(spark, starts_and_durations):
    spans = [
        (start * 600, (start + duration) * 600)
        for start, duration in starts_and_durations
    ]
    valid_spans = [(start, end) for start, end in spans if start < end]

    def count_in_flight(ts):
        return sum(start <= ts < end for start, end in valid_spans)

    expected = []
    for hour in sorted({start - start % 3600 for start, _ in valid_spans}):
        peak_ts = max(range(hour, hour + 3600, 600), key=count_in_flight)
        started = sum(hour <= start < hour + 3600 for start, _ in valid_spans)
        expected.append(
            (
                shift_timestamp(EPOCH, hour)[:10],
                started,
                count_in_flight(peak_ts),
                shift_timestamp(EPOCH, peak_ts),
            )
        )
    rows = [(start, (end - start) * 1000) for start, end in spans]
    durations_df = spark.createDataFrame(
        rows, "request_second bigint, duration_ms bigint"
    )
    assert collect_sorted(orders.compute_peak_in_flight(durations_df)) == expected
