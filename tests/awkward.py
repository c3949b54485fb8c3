"""Edge-case dataset. All log lines, including the malformed ones, are synthetic."""

import json
import random
from pathlib import Path

from tests.builders import (
    ABSENT,
    parse_timestamp,
    shift_timestamp,
    notify,
    send,
    write_dataset,
)

NOON = "20240301120000"

PROVINCES = [
    "100 Alder",
    "200\tBirch",
    "300",
    "300 alder",
    "100 Renamed",
    "400  Doubled",
    " 500 Indented",
    "600　Wide",
    "",
    "073 Élan extra",
    "571 雾岚",
    "572 雾岚",
    "700 ",
    # These two names sort differently in code point order and UTF-16 order.
    "801 Ａ",
    "802 \U0001d400",
    *(f"9{n}0 Minor{n}" for n in range(6)),
]
EDITS = [
    (4, parse_timestamp(NOON), "100 Second"),
    (3, parse_timestamp(NOON), "100 First"),
    (1, parse_timestamp("20240307000000"), "100 Birch"),
    (2, parse_timestamp("20240301000000"), "400 Listed"),
    (5, parse_timestamp("20240302000000"), "200  Malformed"),
    (6, parse_timestamp("20500101000000"), "571 Future"),
]
CODES = ["100"] * 8 + ["200", "300", "073", "571", "572", "400", "", None, 100, "0100"]

NON_OBJECT_LINES = [
    "",
    "  ",
    "null",
    "7",
    '"text"',
    "[]",
    "-- rotated --",
    f"[{notify(NOON)}]",
]
MALFORMED_LINES = [
    notify(NOON)[:-1],
    send(NOON)[:40],
    "WARN " + notify(NOON),
    *(
        notify(NOON, requestId=bad)
        for bad in (
            None,
            ABSENT,
            "",
            "2024030112",
            " " + NOON,
            "20230229120000",
            "20240301235960",
        )
    ),
    *(
        notify(NOON, receiveNotifyTime=bad)
        for bad in (ABSENT, "2024-03-01 12:00", "20240301240000")
    ),
    *(
        notify(NOON, fee=bad)
        for bad in (ABSENT, None, "", "NaN", "¥10", "1,000", "1e14", True)
    ),
    send(NOON, requestId="R" + NOON),
    send(NOON, result="9999", fee="n/a"),
]
EDGE_CASE_LINES = [
    "{}",
    ' {"serviceName": "RECHARGENOTIFYREQ", "requestId": 2024030112000077, "provinceCode": 100,'
    ' "bussinessRst": "0000", "chargefee": 1.25e1, "receiveNotifyTime": 20240301120009} ',
    notify(NOON + "1").replace('"reCharge', '"\\u0072eCharge'),
    notify(NOON + "2").replace('"serviceName"', '"service\\u004eame"'),
    json.dumps(dict(reversed(json.loads(send(NOON + "3")).items()))),
    notify(NOON + "4", serviceName="reChargeNotifyReq "),
    notify(NOON + "5", serviceName="payNotifyReq", upstream=json.loads(notify(NOON))),
    notify(NOON + "6", serviceName=None, build=[1, {"a": 2}], flag=False, ratio=0.5),
    notify(NOON + "7", result=0, fee="n/a", bussinessrst="0000"),
    notify(NOON + "8", result="0000 ", detail='said "no" \\ 线路' * 3000),
    *(
        notify(NOON + "9", fee=fee)
        for fee in (" 3.5 ", "-0.00005", "1.00005", "+.5E1", 0, "-40.75")
    ),
    notify("20000101000000", after=24 * 365 * 86_400),
    notify("20421231235959", after=-3),
    send("20420101000000", startReqTime=None, endReqTime=ABSENT),
    send(NOON + "10", startReqTime=NOON + "900", endReqTime=NOON + "100"),
    send(NOON + "10", startReqTime=NOON, result="e210"),
    *(
        notify(f"{NOON}t{code}", code)
        for code in ["801", "802", *(f"9{n}0" for n in range(6))]
    ),
]


def build_timestamped_lines() -> list[tuple]:
    """Return a (publish timestamp, line) pair for every log line."""
    static = [
        (parse_timestamp(NOON), line)
        for line in NON_OBJECT_LINES + MALFORMED_LINES + EDGE_CASE_LINES
    ]
    return static + _build_boundary_lines() + _generate_traffic(random.Random(7))


def _build_boundary_lines() -> list[tuple]:
    events = []
    for n, latency in enumerate((-60.000001, -60, -0.0005, 0, 600, 600.000001)):
        request_id = f"20240302080000w{n}"
        events += [
            (parse_timestamp(request_id), send(request_id)),
            (parse_timestamp(request_id, latency), notify(request_id)),
        ]
    for delay in (1800.999999, 1801):
        events.append(
            (
                parse_timestamp("20240302235959", delay),
                notify("20240302235959", fee="0.75"),
            )
        )
    for second in (0, 300, 600, 901, 901, 1201, 1502):
        request_id = shift_timestamp("20240303235200", second)
        events.append(
            (parse_timestamp(request_id, 60), notify(request_id, "200", result="2107"))
        )
    retried_id = "20240304100000stuck"
    for attempt in range(8):
        result = "0000" if attempt > 4 else "9999"
        events += [
            (
                parse_timestamp(retried_id, 200 * attempt),
                send(retried_id, result=result, after=attempt),
            )
        ] * 2
        events.append(
            (
                parse_timestamp(retried_id, 330 * attempt),
                notify(retried_id, result=result, fee=attempt),
            )
        )
    return events


def _generate_traffic(rng: random.Random) -> list[tuple]:
    """Generate bursts spanning midnight on a leap day, a day and a week later, and a DST change."""
    starts = "20240229230000", "20240301230000", "20240307230000", "20240310013000"
    events = []
    for n in range(240):
        request_id = (
            f"{shift_timestamp(rng.choice(starts), rng.randrange(7200))}{n:04d}"
        )
        code = rng.choice(CODES)
        fee = rng.choice(["30", "30.00", 30, "49.9", "100"])
        for attempt in range(rng.choice([0, 1, 1, 1, 2, 3])):
            result = rng.choice(["0000", "0000", "0000", "E210", "e210", ABSENT])
            events.append(
                (
                    parse_timestamp(request_id, attempt),
                    send(request_id, code, result, fee, attempt),
                )
            )
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            result = rng.choice(["0000", "0000", "0000", "2107", "", None])
            latency = rng.choice([-2, 0, 3, 3, 8, 59, 60, 400, 3600, 86_400])
            line = notify(
                request_id, code, result, rng.choice([fee, fee, fee, "29.5"]), latency
            )
            events += [
                (parse_timestamp(request_id, latency + 0.25), line)
            ] * rng.choice([1, 1, 1, 2])
    return events


def records() -> list[tuple]:
    """Return most lines as shuffled records on two topics, with duplicates and one null value."""
    events = build_timestamped_lines()
    published = events[:-9] + events[100:110] + [(parse_timestamp(NOON), None)]
    random.Random(8).shuffle(published)
    return [
        ("edge-2" if n % 4 == 0 else "main", n % 3, 2 * n, published_at, None, line)
        for n, (published_at, line) in enumerate(published)
    ]


def write(data_dir: Path) -> str:
    lines = [line for _, line in build_timestamped_lines()]
    random.Random(9).shuffle(lines)
    return write_dataset(
        data_dir,
        lines,
        PROVINCES,
        topic_records=records(),
        province_edits=EDITS,
        consumer_offsets=[
            ("kpi_main", "main-0", 601),
            ("kpi_main", "main-1", 10**10),
            ("kpi_main", "edge-2-0", 240),
            ("kpi_main", "gone-0", 5),
            ("standby", "main-2", 0),
            (
                "standby",
                "main-0",
                1 + max(r[2] for r in records() if r[:2] == ("main", 0)),
            ),
        ],
        counter_store=[
            ("20240301", "count", 10.0),
            ("20240301", "countMonry", 0.1),
            ("20240301", "Count", 3.0),
            ("20240301:", "202403010000", 2.0),
            ("20240301:", "202403010633", 4.0),
            ("20240301:notes", "count", 1.0),
            ("20240230", "count", 0.0),
            ("20240230", "successCount", 1.0),
            ("20240216:", "count", 1.5),
            ("20000101", "count", 1.0),
            ("dashboard/visits=%", "ratio", 0.123456789012),
            ("", "", 1e25),
        ],
        failure_inserts=[
            ("2024030112", "Alder", 2),
            ("2024030112", "Alder", 2),
            ("2024030199", "", 0),
            ("2024021607", "Retired", 2**31 - 1),
            ("2024021607", "Retired", 2**31 - 1),
            ("soon", "Birch", 1),
        ],
        province_inserts=[
            ("Alder", 1.0, 3.0),
            ("Alder", 1.0, 3.0),
            ("Birch", 0.5, 2.75),
            ("Idle", 0.0, 0.0),
        ],
        money_inserts=[
            ("2024030112", 1.0, 0.1),
            ("2024030112", 1.5, 0.2),
            ("2024021607", 0.0, 0.0),
            ("", 1.0, -5.0),
        ],
    )
