"""Test reports on a small synthetic log with hand-calculated expected results."""

import pytest

from airtally.plans.catalog import reports
from tests.builders import (
    ABSENT,
    parse_timestamp,
    notify,
    collect_sorted,
    send,
    write_dataset,
)
from tests.sessions import side_by_side

INPUT_LINES = [
    notify("20170412080001", "100", fee="30.50", after=10),
    notify(
        "20170412080059", "200", fee="99.99", after=3, serviceName="RECHARGENOTIFYREQ"
    ),
    notify("20170412080130", "200", result="1001", fee="50.00", after=0),
    notify("20170412090000", "571", result=ABSENT, fee=ABSENT, after=5),
    notify("20170412090010", "572", fee=20, after=10),
    notify("20170412235959", "100", fee="10.25", after=2),
    notify("20170413000010", "210", result="0002", fee="5", after=-5),
    notify("20170412100000", "999", result="0001", after=1),
    notify("20170412080001", "100", serviceName="payNotifyReq"),
    "not json",
    notify("20170412080001", requestId="2017"),
    notify("20170412100000", fee=ABSENT),
    notify("20170412100000", result="0001", receiveNotifyTime="20170412256199000"),
    send("20170412080000", "100"),
    *(
        send("20170412080100", "200", result)
        for result in ("0000", "9999", "0000", "0000")
    ),
    send("20170412090000", "571", "9999"),
    send("20170412090000", "572"),
]

EXPECTED_ROWS = {
    "daily_kpi": [("20170412", 7, 160.74, 4, 31000), ("20170413", 1, 0.0, 0, -5000)],
    "minute_trend": [
        ("201704120800", 2),
        ("201704120801", 0),
        ("201704120900", 1),
        ("201704121000", 0),
        ("201704122359", 1),
        ("201704130000", 0),
    ],
    "hour_province_failures": [
        ("2017041208", "Alder", 0),
        ("2017041208", "Birch", 1),
        ("2017041209", "Damson", 1),
        ("2017041223", "Alder", 0),
        ("2017041300", "Cedar", 1),
    ],
    "province_top10": [
        (1, "Alder", 2, 2, "1.0"),
        (2, "Birch", 1, 2, "0.5"),
        (3, "Damson", 1, 2, "0.5"),
        (4, "Cedar", 0, 1, "0.0"),
    ],
    "hourly_success": [
        ("2017041208", 2, 130.49),
        ("2017041209", 1, 20.0),
        ("2017041210", 0, 0.0),
        ("2017041223", 1, 10.25),
        ("2017041300", 0, 0.0),
    ],
    "send_fail_rate": [
        ("Alder", 0, 1, "0.0"),
        ("Birch", 1, 4, "0.3"),
        ("Damson", 1, 2, "0.5"),
    ],
    "unknown_province": [(70, "notify", "20170412100000", "999")],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("example"), INPUT_LINES)


@pytest.mark.parametrize("name", EXPECTED_ROWS)
@side_by_side
def test_report_returns_expected_rows(spark, example_dir, name):
    assert collect_sorted(reports()[name](spark, example_dir)) == EXPECTED_ROWS[name]


def test_partition_load_flags_only_batches_exceeding_rate_limit(spark, tmp_path):
    arrivals = enumerate([0, 1, 2.999, 3, 3, 4, 5.999, 6])
    records = [
        ("main", 0, offset, parse_timestamp("20240301120000", delay), None, None)
        for offset, delay in arrivals
    ]
    data_dir = write_dataset(tmp_path, topic_records=records)
    partition_load_df = reports()["partition_load"](spark, data_dir, rate_limit=1)
    assert collect_sorted(partition_load_df) == [
        ("main", 0, 8, 4, "20240301120003", 1, 1.0)
    ]
