"""Test replaying notifications with unknown province codes."""

import pytest
from airtally.operators.provinces import backfill_lookup
from tests.awkward import NOON
from tests.builders import arrow_table, as_records, parse_timestamp, collect_sorted


def test_backfills_only_unknown_codes_from_latest_valid_edit(spark):
    early = parse_timestamp(NOON)
    late = parse_timestamp(NOON, 60)
    edits = [
        (1, late, "7 Elm"),
        (2, late, "7 Fir"),
        (3, early, "7 Gum"),
        (4, late, "7  Hazel"),
    ]
    edits = spark.createDataFrame(
        arrow_table("province_edits", [*edits, (5, late, "1 Ivy")])
    )
    lines = spark.createDataFrame(arrow_table("province_lines", [(1, "1 Alder")]))
    assert collect_sorted(backfill_lookup(lines, edits)) == [
        ("1", "Alder"),
        ("7", "Fir"),
    ]
