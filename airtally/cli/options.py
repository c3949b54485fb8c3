"""Argument parsing for the subcommands and their options."""

from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable

from airtally.cli import commands
from airtally.jobs.feed import MAIN_TOPIC
from airtally.plans.catalog import reports
from airtally.sources.topics import LIVE
from airtally.streaming.catalog import SINGLE_JOBS, VIEWS
from airtally.streaming.live import MAIN_GROUP

OptionGroup = Callable[[ArgumentParser], None]


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The parsed namespace's ``run`` attribute is the subcommand handler."""
    parser = ArgumentParser(
        prog="airtally",
        description="Analytics for mobile recharge logs.",
        epilog="@FILE stands for the arguments in FILE, one on each line. Keep passwords there.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add_command(name: str, handler: Callable, *option_groups: OptionGroup) -> None:
        job = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        job.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(job)

    add_command(
        "live",
        commands.run_live,
        _add_topic_options,
        _add_provinces_option,
        _store,
        _add_batch_options,
        _rate,
        _add_consumer_group_option,
    )
    add_command(
        "hand-over",
        commands.run_hand_over,
        _add_logs_option,
        _add_topic_options,
        _add_provinces_option,
        _store,
        _add_batch_options,
        _rate,
    )
    add_command(
        "paced-inserts",
        commands.run_paced_inserts,
        _add_topic_options,
        _add_provinces_option,
        _store,
        _add_insert_options,
        _add_consumer_group_option,
    )
    add_command(
        "replay-parked",
        commands.run_replay_parked,
        _add_provinces_option,
        _add_edits_option,
        _store,
    )
    add_command(
        "stream",
        commands.run_stream,
        _add_single_job_options,
        _add_topic_options,
        _store,
        _add_batch_options,
        _rate,
    )
    add_command(
        "watch-sends",
        commands.run_watch_sends,
        _add_logs_option,
        _add_provinces_option,
        _store,
        _add_batch_options,
    )
    add_command(
        "publish",
        commands.run_publish,
        _add_logs_option,
        _add_topic_options,
        _add_reader_options,
        _rate,
    )
    add_command(
        "replay",
        commands.run_replay,
        _add_logs_option,
        _add_topic_options,
        _add_provinces_option,
        _store,
    )
    add_command(
        "send-fail-rate",
        commands.run_send_fail_rate,
        _add_logs_option,
        _add_provinces_option,
        _store,
        _add_output_options,
    )
    add_command(
        "ingest", commands.run_ingest, _add_logs_option, _add_output_folder_option
    )
    add_command(
        "backfill",
        commands.run_backfill,
        _add_logs_option,
        _add_provinces_option,
        _store,
    )
    add_command("compact", commands.run_compact, _store)
    add_command(
        "take-over",
        commands.run_take_over,
        _store,
        _add_legacy_table_options,
        _add_server_options,
        _add_consumer_group_option,
    )
    add_command(
        "export", commands.run_export, _store, _add_server_options, _add_export_options
    )
    add_command(
        "show", commands.run_show, _add_view_options, _store, _add_output_options
    )
    add_command("report", commands.run_report, _add_report_options, _add_output_options)
    return parser


def _add_logs_option(job: ArgumentParser) -> None:
    job.add_argument(
        "--logs", required=True, metavar="PATH", help="text files, or a .parquet log"
    )


def _add_provinces_option(job: ArgumentParser) -> None:
    job.add_argument(
        "--provinces", required=True, metavar="FILE", help="lines of code and name"
    )


def _add_edits_option(job: ArgumentParser) -> None:
    job.add_argument("--edits", metavar="TABLE", help="dated changes to those lines")


def _store(job: ArgumentParser) -> None:
    job.add_argument(
        "--store", required=True, metavar="FOLDER", help="where the tables are kept"
    )


def _add_output_folder_option(job: ArgumentParser) -> None:
    job.add_argument(
        "--output", required=True, metavar="FOLDER", help="must not exist yet"
    )


def _add_consumer_group_option(job: ArgumentParser) -> None:
    job.add_argument(
        "--group", default=MAIN_GROUP, help="the reading group that owns the offsets"
    )


def _add_topic_options(job: ArgumentParser) -> None:
    source_group = job.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--brokers", metavar="HOST:PORT,...", help="a Kafka cluster"
    )
    source_group.add_argument(
        "--topic-folder", metavar="FOLDER", help="a folder that stands in for one"
    )
    job.add_argument(
        "--topic",
        nargs="+",
        type=_parse_topic,
        default=[(MAIN_TOPIC, None)],
        metavar="NAME[:PARTITIONS]",
    )
    job.add_argument(
        "--records-per-file", type=int, help="in a folder; by default, one batch"
    )
    job.add_argument(
        "--skip-expired", action="store_true", help="go on if Kafka lost records"
    )
    _add_key_value_option(job, "--kafka-option", "a Kafka client setting")


def _add_batch_options(job: ArgumentParser) -> None:
    job.add_argument("--batch-seconds", type=float, default=LIVE.batch_seconds)
    job.add_argument(
        "--until-caught-up", action="store_true", help="read what is there and stop"
    )


def _add_reader_options(job: ArgumentParser) -> None:
    job.add_argument(
        "--batch-seconds", type=float, default=LIVE.batch_seconds, help="of readers"
    )
    job.set_defaults(until_caught_up=False)


def _rate(job: ArgumentParser) -> None:
    job.add_argument(
        "--rate-limit",
        type=int,
        default=LIVE.records_per_second,
        help="records per second and partition; 0 lifts the limit",
    )


def _add_server_options(job: ArgumentParser) -> None:
    job.add_argument("--jdbc-url", help="the dashboard's database")
    job.add_argument("--redis-url", help="the dashboard's Redis server")
    _add_key_value_option(
        job, "--jdbc-option", "a JDBC option, such as user or password"
    )


def _add_insert_options(job: ArgumentParser) -> None:
    sink_group = job.add_mutually_exclusive_group(required=True)
    sink_group.add_argument("--jdbc-url", help="the dashboard's database")
    sink_group.add_argument(
        "--database-folder", metavar="FOLDER", help="a folder that stands in for it"
    )
    _add_key_value_option(
        job, "--jdbc-option", "a JDBC option, such as user or password"
    )
    _rate(job)
    job.add_argument("--batch-seconds", type=float, default=LIVE.batch_seconds)
    job.add_argument(
        "--no-pauses",
        dest="until_caught_up",
        action="store_true",
        help="do not wait for the clock",
    )


def _add_legacy_table_options(job: ArgumentParser) -> None:
    job.add_argument(
        "--data", metavar="FOLDER", help="Parquet copies, in place of the servers"
    )


def _add_export_options(job: ArgumentParser) -> None:
    job.add_argument(
        "--every", type=float, metavar="SECONDS", help="keep copying changes"
    )
    job.add_argument(
        "--replace-history", action="store_true", help="even without a take-over"
    )


def _add_single_job_options(job: ArgumentParser) -> None:
    job.add_argument(
        "name", choices=SINGLE_JOBS, metavar="NAME", help="one of %(choices)s"
    )
    job.add_argument("--provinces", metavar="FILE", help="lines of code and name")
    _add_edits_option(job)


def _add_view_options(job: ArgumentParser) -> None:
    job.add_argument("name", choices=VIEWS, metavar="NAME", help="one of %(choices)s")


def _add_report_options(job: ArgumentParser) -> None:
    job.add_argument(
        "name", choices=sorted(reports()), metavar="NAME", help="one of %(choices)s"
    )
    job.add_argument(
        "--data", required=True, metavar="FOLDER", help="the folder of input tables"
    )
    _add_key_value_option(job, "--set", "a setting of the report")


def _add_output_options(job: ArgumentParser) -> None:
    job.add_argument("--rows", type=int, default=50, help="how many rows to print")
    job.add_argument(
        "--output", metavar="FOLDER", help="write all rows here, as Parquet"
    )


def _add_key_value_option(job: ArgumentParser, flag: str, help_text: str) -> None:
    job.add_argument(
        flag,
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="NAME=VALUE",
        help=help_text,
    )


def _parse_topic(text: str) -> tuple[str, int | None]:
    name, colon, partitions = text.partition(":")
    if not name or (colon and not partitions.isdigit()):
        raise ArgumentTypeError("expected NAME or NAME:PARTITIONS")
    return name, int(partitions) if colon else None


def _parse_key_value(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name, value
