"""Test log line classification and rejection reasons. The malformed lines are synthetic."""

from decimal import Decimal

import pytest

from airtally.operators import events
from tests import awkward
from tests.awkward import NOON
from tests.builders import ABSENT, make_log_df, notify, collect_sorted, send


def classify_lines(spark, lines):
    classified_df = events.classify(make_log_df(spark, lines))
    return dict(
        classified_df.selectExpr("line_text", "coalesce(reason, kind)").collect()
    )


def test_assigns_first_applicable_rejection_reason(spark):
    expected = {
        notify(NOON, requestId="x", receiveNotifyTime="x", fee="x")[:-1]: "bad_json",
        notify(NOON, requestId="x", receiveNotifyTime="x", fee="x"): "request_time",
        notify(NOON, receiveNotifyTime="x", fee="x"): "notify_time",
        notify(NOON, fee="x"): "fee",
        notify(NOON): "notify",
    }
    assert classify_lines(spark, expected) == expected


def test_fee_is_required_for_successful_notifications_and_all_sends(spark):
    expected = {
        notify(NOON, result="2107", fee=ABSENT): "notify",
        notify(NOON, result=ABSENT, fee="x"): "notify",
        notify(NOON, fee=ABSENT, shouldfee="10"): "fee",
        send(NOON, result="2107", fee=ABSENT, chargefee="10"): "fee",
        send(NOON, startReqTime="x", receiveNotifyTime="x"): "send",
    }
    assert classify_lines(spark, expected) == expected


def test_other_services_are_never_rejected(spark):
    names = [
        "payNotifyReq",
        " reChargeNotifyReq",
        "reChargeNotifyReq\n",
        "ſendRechargeReq",
        None,
    ]
    lines = ["{}", *(notify(NOON, serviceName=name, requestId="x") for name in names)]
    assert set(classify_lines(spark, lines).values()) == {"other"}


def test_non_object_lines_are_classified_as_bad_json(spark):
    assert set(classify_lines(spark, [*awkward.NON_OBJECT_LINES, None]).values()) == {
        "bad_json"
    }


def test_failed_notifications_have_duration_but_zero_amount(spark):
    lines = [
        notify(NOON, fee="12.5", after=3),
        notify(NOON, result="2107", fee="99", after=-2),
    ]
    actual_df = events.notifications(make_log_df(spark, lines)).select(
        "ok", "money", "duration_ms"
    )
    assert collect_sorted(actual_df) == [
        (False, 0, -2000),
        (True, Decimal("12.5"), 3000),
    ]


@pytest.mark.parametrize(
    ("select", "kinds"),
    [
        (events.notifications, ["notify"]),
        (events.sends, ["send"]),
        (events.sends_and_notifications, ["notify", "send"]),
    ],
)
def test_prefiltering_by_kind_matches_full_parse(spark, select, kinds):
    log_df = make_log_df(spark, [line for _, line in awkward.build_timestamped_lines()])
    classified_df = events.classify(log_df)
    expected_df = classified_df.filter(classified_df.kind.isin(kinds)).filter(
        "reason IS NULL"
    )
    assert collect_sorted(select(log_df)) == collect_sorted(expected_df)
