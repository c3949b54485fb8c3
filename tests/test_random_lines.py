"""Fuzz the parser against a pure Python reference, using synthetic and partly malformed lines."""

import json
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from airtally.operators import events
from tests.builders import make_log_df, collect_sorted

TIMES = [
    *['"20240229235959123"', '"20240310023000"', "20240301120000123456789012"] * 4,
    *(
        '"\\u00320240301120000"',
        '"20230229120000"',
        '"2024030112000"',
        '" 20240301120000"',
    ),
    *("-20240301120000", '"２０２４0301120000"', '""', "null", '["20240301120000"]'),
]
FEES = [
    *(
        '"30"',
        "30",
        '" 49.90 "',
        "49.90",
        "-0.00005",
        '"1.00004999"',
        "1.5E2",
        '"2e-3"',
        "0",
    ),
    *(
        "12345678901234.5678",
        "99999999999999.9999",
        "1.00004999999999999999",
        "1e14",
        "1e400",
    ),
    *(
        '"NaN"',
        '"1,5"',
        '""',
        "true",
        "null",
        "[1]",
        '{"a":1}',
        "9999999999999999999999",
    ),
]
VALUES = {
    "serviceName": [
        *['"reChargeNotifyReq"', '"sendRechargeReq"'] * 4,
        *(
            '"SENDRECHARGEREQ"',
            '"\\u0052echargenotifyreq"',
            '"sendRechargeReq "',
            "null",
            "7",
        ),
    ],
    "requestId": TIMES,
    "receiveNotifyTime": TIMES,
    "provinceCode": ['"100"', "100", '"0100"', '""', "null", '"雾\\n"'],
    "bussinessRst": ['"0000"'] * 5 + ['"000\\u0030"', '"0000 "', "0", "null", '"2107"'],
    "chargefee": FEES,
    "shouldfee": FEES,
    "ChargeFee": ['"1"'],
    "upstream": [
        '{"serviceName":"sendRechargeReq","chargefee":"7"}',
        '"\\"shouldfee\\":1"',
    ],
}


def random_line(rng):
    names = [name for name in VALUES if rng.random() < 0.9]
    if rng.random() < 0.5:
        rng.shuffle(names)
    padding = rng.choice(["", "", " ", "\t"])
    members = f",{padding}".join(
        f'"{name}":{padding}{rng.choice(VALUES[name])}' for name in names
    )
    line = f"{padding}{{{members}}}{padding}"
    malformed = [
        line[: rng.randrange(len(line))],
        f"[{line}]",
        f"x{line}",
        f"{{{members},}}",
    ]
    return rng.choice(malformed) if rng.random() < 0.1 else line


def parse_time(text):
    if not (isinstance(text, str) and re.match("[0-9]{14}", text)):
        return None
    try:
        return datetime.fromisoformat(f"{text[:8]}T{text[8:14]}")
    except ValueError:
        return None


def parse_amount(text):
    if not (
        isinstance(text, str) and re.fullmatch(r" *-?[0-9.]+([eE]-?[0-9]+)? *", text)
    ):
        return None
    value = Decimal(text)
    return (
        value.quantize(Decimal("0.0001"), ROUND_HALF_UP)
        if abs(value) < 10**14
        else None
    )


def parse_line_reference(line):
    """Return (reason or kind, province code, ok, fee, duration); the last four only if valid."""
    try:
        fields = json.loads(line, parse_int=str, parse_float=str)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return ("bad_json",)
    kinds = {"rechargenotifyreq": "notify", "sendrechargereq": "send"}
    kind = kinds.get(str(fields.get("serviceName")).lower(), "other")
    ok = fields.get("bussinessRst") == "0000"
    request_time = parse_time(fields.get("requestId"))
    notify_time = parse_time(fields.get("receiveNotifyTime"))
    fee = parse_amount(fields.get("shouldfee" if kind == "send" else "chargefee"))
    if kind == "other":
        return ("other",)
    if not request_time:
        return ("request_time",)
    if kind == "notify" and not notify_time:
        return ("notify_time",)
    if fee is None and (ok or kind == "send"):
        return ("fee",)
    duration_ms = notify_time and (notify_time - request_time).total_seconds() * 1000
    return kind, fields.get("provinceCode"), ok, fee, duration_ms


def test_spark_parser_matches_python_reference_on_random_lines(spark):
    rng = random.Random(11)
    lines = [random_line(rng) for _ in range(5000)]
    classified_df = events.classify(make_log_df(spark, lines)).selectExpr(
        "line_id", "coalesce(reason, kind)", "province_code", "ok", "fee", "duration_ms"
    )
    for line, (_, *actual) in zip(lines, collect_sorted(classified_df), strict=True):
        expected = parse_line_reference(line)
        assert tuple(actual[: len(expected)]) == expected, line
