"""Test backlog processing under per-partition rate limits. The malformed records are synthetic."""

import pytest
from airtally.jobs.paced_inserts import batch_totals, process_backlog
from airtally.operators import provinces
from airtally.sources.topics import FolderTopics, Pace
from airtally.streaming import runner
from airtally.streaming.runner import CheckpointMismatchError
from tests.awkward import NOON
from tests.builders import add_file, as_records, notify, write_text

TWO_RECORDS_PER_BATCH = Pace(
    batch_seconds=1, records_per_second=2, until_caught_up=True
)


@pytest.fixture
def two_batches(tmp_path):
    lines = [notify(NOON), "{broken", notify(NOON), notify(NOON, "999")]
    add_file(tmp_path / "topics", "topic_records", as_records(lines))
    return FolderTopics(str(tmp_path / "topics"))


@pytest.mark.parametrize("others", [0, 300])
def test_cached_lookup_reloads_only_when_file_changes(spark, tmp_path, others):
    def get_names_by_code():
        return dict(
            provinces.left_join_province(codes_df, lookup.current(codes_df)).collect()
        )

    filler = [f"x{n} Elsewhere" for n in range(others)]
    codes_df = spark.createDataFrame(
        [("100",), ("200",), (None,)], "province_code string"
    )
    lookup = runner.CachedLookup(
        spark, write_text(tmp_path / "names.txt", [*filler, "100 Xi'an"])
    )
    assert get_names_by_code() == {"100": "Xi'an", "200": None, None: None}
    assert lookup.current(codes_df) is lookup.current(codes_df)
    write_text(tmp_path / "names.txt", [*filler, "100 Alder", "200 Birch"])
    assert get_names_by_code() == {"100": "Alder", "200": "Birch", None: None}
