"""Test audit and auxiliary reports on small synthetic datasets with hand-calculated expected results."""

from decimal import Decimal

import pytest

from airtally.plans.catalog import reports
from tests.awkward import NOON
from tests.builders import (
    ABSENT,
    as_records,
    parse_timestamp,
    notify,
    collect_sorted,
    send,
    write_dataset,
)
from tests.sessions import side_by_side

NEXT_DAY = "20240302120000"


def make_kafka_record(partition, offset, line=None, delay_seconds=0):
    return "edge-2", partition, offset, parse_timestamp(NOON, delay_seconds), None, line


def make_file_inputs(**lines_by_file):
    rows = [
        (file_name, line)
        for file_name, lines in lines_by_file.items()
        for line in lines
    ]
    return {
        "recharge_log": [(line_number, *row) for line_number, row in enumerate(rows)]
    }


def consumer_lag():
    records = [make_kafka_record(0, offset) for offset in range(10, 310, 2)] + [
        make_kafka_record(1, 5)
    ]
    committed_offsets = [
        ("a", "edge-2-0", 107),
        ("a", "edge-2-1", 6),
        ("b", "edge-2-0", 9),
        ("b", "edge-2-1", 7),
        ("c", "gone-0", 3),
    ]
    return {"topic_records": records, "consumer_offsets": committed_offsets}, [
        ("a", "edge-2-0", 107, 10, 309, 101, 2, "behind"),
        ("a", "edge-2-1", 6, 5, 6, 0, 0, "caught_up"),
        ("b", "edge-2-0", 9, 10, 309, 150, 2, "before_start"),
        ("b", "edge-2-1", 7, 5, 6, 0, 0, "past_end"),
        ("c", "edge-2-0", None, 10, 309, 150, 2, "not_started"),
        ("c", "edge-2-1", None, 5, 6, 1, 1, "not_started"),
        ("c", "gone-0", 3, None, None, 0, 0, "no_records"),
    ]


def publish_audit():
    lost_line = send(NOON)
    duplicated_line = notify(NOON)
    published = as_records(
        [lost_line, duplicated_line, duplicated_line, notify(NEXT_DAY), None]
    )
    return {
        "lines": [lost_line] * 3 + [duplicated_line, "no json"],
        "topic_records": published,
    }, [
        ("20240301", 4, 3, 2, 1),
        ("20240302", 0, 1, 0, 1),
        ("none", 1, 0, 1, 0),
    ]


def arrival_lateness():
    delays = [-0.5, 0, 59.9, 60, 3599, 3600, 86_399, 86_400]
    records = [
        make_kafka_record(0, offset, notify(NOON), delay)
        for offset, delay in enumerate(delays)
    ]
    records += [
        make_kafka_record(1, 0, notify(NOON, result="2107"), 7),
        make_kafka_record(1, 1, send(NOON), 99),
    ]
    return {"topic_records": records}, [
        ("edge-2", 0, "day", 2, 20, 86_399, 0.25),
        ("edge-2", 0, "hour", 2, 20, 3599, 0.25),
        ("edge-2", 0, "later", 1, 10, 86_400, 0.125),
        ("edge-2", 0, "minute", 2, 20, 59, 0.25),
        ("edge-2", 0, "negative", 1, 10, -1, 0.125),
        ("edge-2", 1, "minute", 1, 0, 7, 1),
    ]


def day_overview():
    totals = {"count": 4, "countMonry": 30.5, "successCount": 3, "countTime": 10_000}
    counters = [("20240301", *field) for field in totals.items()] + [
        ("20240301:", "202403011200", 1),
        ("20240301:", "202403011201", 1),
        ("20240302", "count", 0),
        ("20240302", "successCount", 0),
        ("20249999:", "any", 5),
        ("20240301:notes", "count", 9),
    ]
    return {"counter_store": counters}, [
        ("20240301", 4, 30.5, 3, 10_000, 0.75, 2500, 2, 1),
        ("20240302", 0, None, 0, None, None, None, 0, 0),
        ("20249999", None, None, None, None, None, None, 5, None),
    ]


def counter_store_audit():
    counters = [
        ("20240301", "count", 3),
        ("20240301", "countMonry", 10.00004),
        ("20240301", "successCount", 1),
        ("20240301:", "202403011159", 2),
        ("20240229", "count", 7),
    ]
    return {
        "lines": [notify(NOON), notify(NOON, result="2107")],
        "counter_store": counters,
    }, [
        ("20240301", "count", 3, 2, "differs"),
        ("20240301", "countMonry", 10.00004, 10, "equal"),
        ("20240301", "countTime", None, 10_000, "only_log"),
        ("20240301", "successCount", 1, 1, "equal"),
        ("20240301:", "202403011159", 2, None, "only_stored"),
        ("20240301:", "202403011200", None, 1, "only_log"),
    ]


def insert_tables_cross_check():
    failures = [("2024030112", province, 2) for province in ("Alder", "Alder", "Birch")]
    orders = [("Alder", 6, 10), ("Birch", 1, 4), ("alder", 5, 5)]
    return {
        "failure_inserts": [*failures, ("2024030112", "", 1)],
        "province_inserts": orders,
    }, [
        ("", 1, None, 1, False),
        ("Alder", 4, 4, 0, True),
        ("Birch", 2, 3, -1, False),
        ("alder", None, 0, 0, False),
    ]


def log_quality_by_file():
    valid_lines = [notify(NOON), send(NOON), "{}"]
    invalid_lines = [
        "[]",
        send(NOON, requestId="soon"),
        notify(NOON, receiveNotifyTime="20240230120000000"),
        notify(NOON, fee=ABSENT),
        send(NOON, fee="NaN"),
    ]
    return make_file_inputs(
        a=[*valid_lines, valid_lines[0]],
        b=[*invalid_lines, invalid_lines[0], valid_lines[1]],
    ), [
        ("a", 4, 2, 1, 1, 0, 0, 0, 0, 1),
        ("b", 7, 0, 1, 0, 2, 1, 1, 2, 2),
    ]


def log_field_census():
    lines = [
        "[1]",
        '{"serviceName": "SENDRECHARGEREQ", "shouldfee": "10", "tags": [], "x": {"chargefee": 1}}',
        '{"serviceName": "sendRechargeReq", "shouldfee": 10}',
        '{"ServiceName": null, "retry": true}',
    ]
    return make_file_inputs(a=lines), [
        ("other", "ServiceName", "null", False, 1, 3),
        ("other", "retry", "boolean", False, 1, 3),
        ("send", "serviceName", "string", True, 2, 1),
        ("send", "shouldfee", "number", True, 1, 2),
        ("send", "shouldfee", "string", True, 1, 1),
        ("send", "tags", "array", False, 1, 1),
        ("send", "x", "object", False, 1, 1),
    ]


def daily_province_ranking():
    province_codes = "ABCDEFGHIJK"
    lines = [notify(NOON, code) for code in [*province_codes, "J", "unknown"]]
    lines += [notify(NEXT_DAY, code) for code in "KKKA"] + [
        notify("20240304120000", "A")
    ]
    return {
        "lines": lines,
        "provinces": [f"{code} {code}" for code in province_codes],
    }, [
        *(
            ("20240301", province, rank, 1, 1 / 12, None)
            for rank, province in enumerate("ABCDEFGHI", 2)
        ),
        ("20240301", "J", 1, 2, 2 / 12, None),
        ("20240302", "A", 2, 1, 0.25, 2),
        ("20240302", "K", 1, 3, 0.75, 11),
        ("20240304", "A", 1, 1, 1, None),
    ]


def pending_order_aging():
    pending = [send(NOON + "b", fee="5"), send(NOON + "a"), send(NOON + "a", after=9)]
    settled = [
        send(NOON + "c"),
        notify(NOON + "c", result="2107"),
        send(NOON + "d", result="9999"),
    ]
    return {"lines": [*pending, *settled, send("20240313235959", "999")]}, [
        (None, -1, 1, 10, "20240313235959"),
        ("Alder", 11, 2, 15, NOON + "a"),
    ]


def recharge_amount_mix():
    damson_lines = [send(NOON, "571", fee="30"), send(NOON, "572", "9999", "30.00")]
    damson_lines += [send(NOON, "571", fee=30), send(NOON, "571", fee="-1")]
    return {
        "lines": [*damson_lines, send(NOON, "100", ABSENT, "0"), send(NOON, "999")]
    }, [
        ("Alder", Decimal(0), 1, 1, 1),
        ("Damson", Decimal(-1), 1, 0, 0.25),
        ("Damson", Decimal(30), 3, 1, 0.75),
    ]


def clock_faults():
    month_seconds = 30 * 86_400
    lines_by_file = {
        "a": [notify(NOON, after=seconds) for seconds in (2, 4, -7, month_seconds + 1)],
        "b": [notify(NOON, after=month_seconds)],
    }
    return make_file_inputs(**lines_by_file), [
        ("a", 4, 1, 1, month_seconds * 250, 3000),
        ("b", 1, 0, 0, month_seconds * 1000, month_seconds * 1000),
    ]


def unknown_code_suggestions():
    known_codes = [["571"], ["572"], ["100"], ["100", "200"], []]
    lines = [
        send(f"{NOON}{n}", code)
        for n, codes in enumerate(known_codes)
        for code in codes
    ]
    lines += [notify(f"{NOON}{n}", "57I") for n in range(5)] + [notify(NOON, "000")]
    return {"lines": lines}, [("000", 1, 0, None, 0), ("57I", 5, 3, "Damson", 2)]


EXAMPLES = [
    consumer_lag,
    publish_audit,
    arrival_lateness,
    day_overview,
    counter_store_audit,
    insert_tables_cross_check,
    log_quality_by_file,
    log_field_census,
    daily_province_ranking,
    pending_order_aging,
    recharge_amount_mix,
    clock_faults,
    unknown_code_suggestions,
]


@pytest.mark.parametrize("example", EXAMPLES)
@side_by_side
def test_report_returns_expected_rows(spark, tmp_path_factory, example):
    tables, expected = example()
    data_dir = write_dataset(tmp_path_factory.mktemp(example.__name__), **tables)
    assert collect_sorted(reports()[example.__name__](spark, data_dir)) == expected
