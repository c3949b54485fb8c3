"""Subcommand handlers. Each handler's docstring is used as its help text."""

import inspect
import time
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from airtally.jobs import (
    backfill,
    compaction,
    dashboard_sync,
    feed,
    handover,
    ingest,
    paced_inserts,
    parked,
    send_failures,
)
from airtally.operators import provinces
from airtally.plans.catalog import reports
from airtally.plans.dataset import Dataset
from airtally.servers import Database, Redis
from airtally.sinks import tables
from airtally.sinks.store import Store
from airtally.sources.text import (
    read_log,
    read_province_edits,
    read_province_lines,
    stream_log,
)
from airtally.sources.topics import CATCH_UP, FolderTopics, KafkaTopics, Pace, Topics
from airtally.stand_ins import StoredDatabase
from airtally.streaming import figures, live
from airtally.streaming.catalog import MERGED_ON_READ, SINGLE_JOBS, VIEWS


def run_live(spark: SparkSession, args: Namespace) -> None:
    """Continuously update all five dashboard metrics from the topics."""
    store = Store(spark, args.store)
    pacing = _build_pace(args)
    query = live.start_live_job(
        _build_topics(args, pacing), args.provinces, store, pacing, args.group
    )
    query.awaitTermination()


def run_hand_over(spark: SparkSession, args: Namespace) -> None:
    """Bootstrap the five metrics from the log files, then stream records not already counted."""
    store = Store(spark, args.store)
    pacing = _build_pace(args)
    province_lookup = provinces.lookup(read_province_lines(spark, args.provinces))
    try:
        handover.load_history(read_log(spark, args.logs), province_lookup, store)
    except handover.StoreNotEmptyError as error:
        raise SystemExit(str(error)) from error
    query = handover.start_after_history(
        _build_topics(args, pacing), args.provinces, store, pacing
    )
    query.awaitTermination()


def run_paced_inserts(spark: SparkSession, args: Namespace) -> None:
    """Aggregate the topic backlog into the database, with a per-partition rate limit."""
    if not args.rate_limit:
        raise SystemExit("paced-inserts needs a --rate-limit")
    store = Store(spark, args.store)
    pacing = _build_pace(args)
    database = _build_database(args) or StoredDatabase(spark, args.database_folder)
    topics = _build_topics(args, pacing)
    paced_inserts.process_backlog(
        topics, args.provinces, store, database, pacing, args.group
    )


def run_replay_parked(spark: SparkSession, args: Namespace) -> None:
    """Add parked notifications whose province code is now known to the province metrics."""
    province_lines = read_province_lines(spark, args.provinces)
    if args.edits:
        province_lookup = provinces.backfill_lookup(
            province_lines, read_province_edits(spark, args.edits)
        )
    else:
        province_lookup = provinces.lookup(province_lines)
    print("replayed:", parked.replay(Store(spark, args.store), province_lookup))


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Continuously update a single metric or table from the topics."""
    job = SINGLE_JOBS[args.name]
    pacing = _build_pace(args)
    paths = [getattr(args, name) for name in job.inputs]
    if None in paths:
        raise SystemExit(
            f"{args.name} needs " + " and ".join(f"--{name}" for name in job.inputs)
        )
    records = _build_topics(args, pacing).stream(spark, pacing)
    job.start(records, *paths, Store(spark, args.store), pacing).awaitTermination()


def run_watch_sends(spark: SparkSession, args: Namespace) -> None:
    """Update send failures per hour and province as log files arrive."""
    lines = stream_log(spark, args.logs)
    store = Store(spark, args.store)
    pacing = Pace(args.batch_seconds, None, args.until_caught_up)
    figures.start_send_failures_stream(
        lines, args.provinces, store, pacing
    ).awaitTermination()


def run_publish(spark: SparkSession, args: Namespace) -> None:
    """Publish every line of the log files to the first topic."""
    feed.publish_files(
        spark,
        args.logs,
        _build_topics(args, _build_pace(args)),
        _first_topic_name(args),
    )


def run_replay(spark: SparkSession, args: Namespace) -> None:
    """Publish the log files and run the live job until it has caught up."""
    store = Store(spark, args.store)
    topics = _build_topics(args, CATCH_UP)
    feed.replay_files(args.logs, args.provinces, topics, store, _first_topic_name(args))


def run_send_fail_rate(spark: SparkSession, args: Namespace) -> None:
    """Store failed sends and the failure rate per province."""
    rates = send_failures.report_send_failures(
        args.logs, args.provinces, Store(spark, args.store)
    )
    _write_or_show(rates, args)


def run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest the log files into a table of their known fields."""
    ingest.ingest(read_log(spark, args.logs), args.output)


def run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute the stored metrics for the days that the log files cover."""
    province_lookup = provinces.lookup(read_province_lines(spark, args.provinces))
    days = backfill.backfill(
        read_log(spark, args.logs), province_lookup, Store(spark, args.store)
    )
    print("rebuilt:", *days)


def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the tables that batches append to, leaving one row per key."""
    store = Store(spark, args.store)
    compaction.compact(store)
    compaction.compact_daily_partitions(store, MERGED_ON_READ)


def run_take_over(spark: SparkSession, args: Namespace) -> None:
    """Initialize a new store with the totals and offsets of a legacy system."""
    store = Store(spark, args.store)
    if not store.is_new():
        raise SystemExit(f"{args.store} is already in use")
    if args.data:
        legacy = Dataset(spark, args.data)
        live.take_over(
            store, legacy.stored(tables.OFFSETS), legacy.copies(*tables.FIGURE_TABLES)
        )
    elif args.jdbc_url and args.redis_url:
        dashboard_sync.take_over(
            store, _build_database(args), _build_redis(args), args.group
        )
    else:
        raise SystemExit("take-over needs --data, or both --jdbc-url and --redis-url")


def run_export(spark: SparkSession, args: Namespace) -> None:
    """Export the stored metrics to a database, a Redis server or both."""
    if not (args.jdbc_url or args.redis_url):
        raise SystemExit("export needs --jdbc-url, --redis-url or both")
    store = Store(spark, args.store)
    try:
        export = dashboard_sync.Export(
            store, _build_database(args), _build_redis(args), args.replace_history
        )
    except dashboard_sync.HistoryAtRisk as error:
        raise SystemExit(
            f"{error}; give --replace-history to export all the same"
        ) from error
    export.refresh()
    while args.every:
        time.sleep(args.every)
        export.refresh()


def run_show(spark: SparkSession, args: Namespace) -> None:
    """Query a view of a store, even while a job is writing to it."""
    _write_or_show(VIEWS[args.name](Store(spark, args.store)), args)


def run_report(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in report on a data folder."""
    report = reports()[args.name]
    parameters = inspect.signature(report).parameters
    defaults = {
        name: p.default for name, p in parameters.items() if p.default is not p.empty
    }
    if not defaults.keys() >= dict(args.set).keys():
        raise SystemExit(
            f"the settings of {args.name} are: {', '.join(defaults) or 'none'}"
        )
    overrides = {name: type(defaults[name])(value) for name, value in args.set}
    _write_or_show(report(spark, args.data, **overrides), args)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.orderBy(*df.columns).show(args.rows, truncate=False)


def _build_topics(args: Namespace, pacing: Pace) -> Topics:
    partitions = dict(args.topic)
    if args.brokers:
        return KafkaTopics(
            args.brokers, partitions, dict(args.kafka_option), args.skip_expired
        )
    total_partitions = sum(
        count or FolderTopics.partitions for count in partitions.values()
    )
    return FolderTopics(
        args.topic_folder, total_partitions, args.records_per_file
    ).sized_for(pacing)


def _first_topic_name(args: Namespace) -> str:
    name, _ = args.topic[0]
    return name


def _build_pace(args: Namespace) -> Pace:
    return Pace(args.batch_seconds, args.rate_limit or None, args.until_caught_up)


def _build_database(args: Namespace) -> Database | None:
    return Database(args.jdbc_url, dict(args.jdbc_option)) if args.jdbc_url else None


def _build_redis(args: Namespace) -> Redis | None:
    return Redis(args.redis_url) if args.redis_url else None
