"""End-to-end CLI tests, from input text files to printed results."""

import pytest

from airtally.cli import main
from airtally.streaming.catalog import VIEWS
from tests.awkward import NOON
from tests.builders import notify, send, write_text


@pytest.fixture
def run(spark, capsys, tmp_path, province_path):
    """Run a command with ``{tmp}`` replaced by ``tmp_path`` and return the printed table rows."""
    lines = [
        notify(NOON),
        notify(NOON, result="2107"),
        notify(NOON, "200"),
        send(NOON, result="9"),
    ]
    write_text(tmp_path / "logs/a.json", lines)
    input_args = ["--logs", str(tmp_path / "logs"), "--provinces", province_path]
    write_text(tmp_path / "inputs.args", input_args)

    def run_command(command):
        main([arg.format(tmp=tmp_path) for arg in command.split()])
        rows = [
            row for row in capsys.readouterr().out.splitlines() if row.startswith("|")
        ]
        return [" ".join(row.replace("|", " ").split()) for row in rows[1:]]

    return run_command


def test_streams_log_files_to_province_ranking(run):
    read_args = (
        "--topic-folder {tmp}/topics --provinces {tmp}/provinces.txt --until-caught-up"
    )
    run("publish --logs {tmp}/logs --topic-folder {tmp}/topics --topic edge-2:3")
    run("live --store {tmp}/all " + read_args)
    run("compact --store {tmp}/all")
    run("stream province-totals --store {tmp}/one " + read_args)
    for store in ("{tmp}/all", "{tmp}/one"):
        assert run("show top-provinces --store " + store) == [
            "1 Alder 1 2 0.5",
            "2 Birch 1 1 1.0",
        ]
    assert run("show offsets --store {tmp}/all") == ["kpi_main edge-2-0 4"]


def test_replays_parked_records_with_corrected_lookup_after_handover(run, tmp_path):
    write_text(tmp_path / "short.txt", ["100 Alder"])
    sources = "--logs {tmp}/logs --topic-folder {tmp}/topics"
    run("publish " + sources)
    run(
        "hand-over --provinces {tmp}/short.txt --store {tmp}/store --until-caught-up "
        + sources
    )
    run("replay-parked --provinces {tmp}/provinces.txt --store {tmp}/store")
    assert run("show top-provinces --store {tmp}/store") == [
        "1 Alder 1 2 0.5",
        "2 Birch 1 1 1.0",
    ]


def test_backfill_matches_replay(run):
    run("replay @{tmp}/inputs.args --topic-folder {tmp}/topics --store {tmp}/replayed")
    run("backfill @{tmp}/inputs.args --store {tmp}/rebuilt")
    counters = run("show counters --store {tmp}/rebuilt")
    assert len(counters) == 5
    assert counters == run("show counters --store {tmp}/replayed")


def test_send_failure_rate_in_batch_and_streaming_modes(run):
    assert run("send-fail-rate @{tmp}/inputs.args --store {tmp}/a") == ["Alder 1 1 1.0"]
    run("watch-sends @{tmp}/inputs.args --store {tmp}/b --until-caught-up")
    assert run("show hourly-send-fail-rates --store {tmp}/b") == [
        "2024030112 Alder 1 1 1.0"
    ]


def test_report_accepts_settings_and_writes_parquet(spark, run, awkward_dir, tmp_path):
    run(
        f"report audit_sample --data {awkward_dir} --set size=1 --output {{tmp}}/sample"
    )
    strata_df = (
        spark.read.parquet(str(tmp_path / "sample")).groupBy("province", "ok").count()
    )
    assert {stratum["count"] for stratum in strata_df.collect()} == {1}


def test_take_over_requires_new_store(run, awkward_dir):
    command = f"take-over --store {{tmp}}/store --data {awkward_dir}"
    run(command)
    assert "kpi_main edge-2-0 240" in run("show offsets --store {tmp}/store")
    with pytest.raises(SystemExit, match="already in use"):
        run(command)


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        (
            "stream totals-as-named --topic-folder x --store x",
            "--provinces and --edits",
        ),
        ("export --store {tmp}/store", "--jdbc-url, --redis-url or both"),
        (
            "export --store {tmp}/store --redis-url x",
            "never took over.*--replace-history",
        ),
        ("take-over --store {tmp}/store", "needs --data"),
        ("report audit_sample --data x --set colour=red", "size, seed"),
    ],
)
def test_incomplete_command_reports_missing_arguments(run, command, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run(command)


@pytest.mark.parametrize("name", VIEWS)
def test_views_are_empty_for_new_store(store, name):
    assert VIEWS[name](store).isEmpty()
