"""Plans that run a streaming job until it catches up with the topics and return its output."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airtally.functions.numbers import cast_decimals_for_output
from airtally.jobs import handover, paced_inserts, parked
from airtally.operators.figures import daily_totals, minute_successes
from airtally.operators.provinces import backfill_lookup
from airtally.plans.dataset import Dataset
from airtally.session import new_work_folder
from airtally.sinks import tables
from airtally.sinks.store import Store
from airtally.sinks.table import Table
from airtally.sources.text import read_province_edits
from airtally.sources.topics import CATCH_UP, Pace
from airtally.stand_ins import StoredDatabase
from airtally.streaming import archive, days, figures, incidents, live, orders


def recharge_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live job on an empty store and return all five metrics."""
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark, "live")
    live.start_live_job(
        data.topics, data.province_path, store, CATCH_UP
    ).awaitTermination()
    return tables.stored_totals(store)


def recharge_stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the live job from saved offsets and totals and return all five metrics."""
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark, "resume")
    live.take_over(
        store, data.stored(tables.OFFSETS), data.copies(*tables.FIGURE_TABLES)
    )
    live.start_live_job(
        data.topics, data.province_path, store, CATCH_UP
    ).awaitTermination()
    return tables.stored_totals(store)


def history_handover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all five metrics from the log and then the topics, deduplicating the overlap."""
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark, "handover")
    handover.load_history(data.log(), data.lookup(), store)
    query = handover.start_after_history(
        data.topics, data.province_path, store, CATCH_UP
    )
    query.awaitTermination()
    return handover.totals_by_origin(store)


def unknown_province_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live job's province metrics after replaying unknown codes with lookup edits."""
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark, "parked")
    live.start_live_job(
        data.topics, data.province_path, store, CATCH_UP
    ).awaitTermination()
    edits = read_province_edits(spark, data.path("province_edits"))
    parked.replay(store, backfill_lookup(data.province_lines(), edits))
    return parked.recovery_totals(store)


def stream_paced_inserts(
    spark: SparkSession,
    data_dir: str,
    batch_seconds: float = 3.0,
    records_per_second: int = 100,
) -> DataFrame:
    """Drain the backlog with a per-partition rate limit and report reads and inserts per batch."""
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark, "paced")
    database = StoredDatabase(spark, new_work_folder(spark, "database"))
    pacing = Pace(batch_seconds, records_per_second, until_caught_up=True)
    paced_inserts.process_backlog(
        data.topics, data.province_path, store, database, pacing
    )
    return paced_inserts.batch_totals(store, database)


def stream_daily_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals from the minute summary maintained by the stream."""
    store = _run_until_caught_up(Dataset(spark, data_dir), figures.keep_minute_summary)
    return cast_decimals_for_output(daily_totals(store.read(tables.MINUTE_SUMMARY)))


def stream_minute_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-minute success trend from the minute summary maintained by the stream."""
    store = _run_until_caught_up(Dataset(spark, data_dir), figures.keep_minute_summary)
    return minute_successes(store.read(tables.MINUTE_SUMMARY))


def stream_daily_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the stream's daily totals to the counter store and return the counters."""
    data = Dataset(spark, data_dir)
    store = _run_until_caught_up(
        data, figures.keep_day_counters, opening=data.copies(tables.COUNTERS)
    )
    return tables.stored_counters(store)


def stream_minute_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the stream's per-minute successes to the counter store and return the counters."""
    data = Dataset(spark, data_dir)
    store = _run_until_caught_up(
        data, figures.keep_minute_counters, opening=data.copies(tables.COUNTERS)
    )
    return tables.stored_counters(store)


def stream_hour_province_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts per hour and province across previously stored and streamed data."""
    data = Dataset(spark, data_dir)
    seed_tables = data.copies(tables.FAILURES)
    store = _run_until_caught_up(
        data, figures.keep_hourly_failures, data.province_path, opening=seed_tables
    )
    return tables.cumulative(store, tables.FAILURES).withColumnRenamed(
        "hour_key", "hour"
    )


def stream_province_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return success and order counts per province across previously stored and streamed data."""
    return figures.current_province_totals(
        _run_province_totals_stream(Dataset(spark, data_dir))
    )


def stream_province_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten provinces by order count across previously stored and streamed data."""
    return figures.current_top_provinces(
        _run_province_totals_stream(Dataset(spark, data_dir))
    )


def stream_hourly_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the success count and amount per hour across previously stored and streamed data."""
    data = Dataset(spark, data_dir)
    seed_df = tables.HOURLY_MONEY.merge(data.stored(tables.HOURLY_MONEY))
    store = _run_until_caught_up(
        data, figures.keep_hourly_totals, opening={figures.HOURLY_TOTALS: seed_df}
    )
    return figures.current_hourly_totals(store)


def stream_lookup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders per province, using the province name as of each record's publish time."""
    data = Dataset(spark, data_dir)
    paths = data.province_path, data.path("province_edits")
    return _run_until_caught_up(data, figures.keep_totals_as_named, *paths).read(
        figures.PROVINCE_TOTALS_AS_OF
    )


def stream_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly median and tail recharge durations from one sketch per hour."""
    store = _run_until_caught_up(
        Dataset(spark, data_dir), figures.keep_duration_sketches
    )
    return figures.current_quantiles(store)


def stream_notify_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive valid notifications in a typed table to preserve them beyond topic retention."""
    data = Dataset(spark, data_dir)
    store = _run_until_caught_up(data, archive.keep_archive, data.province_path)
    return cast_decimals_for_output(archive.archived_notifications(store))


def stream_day_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's totals as of the 00:30 cutoff, along with later corrections."""
    store = _run_until_caught_up(Dataset(spark, data_dir), days.keep_day_closes)
    return cast_decimals_for_output(store.read(days.DAY_CLOSES))


def stream_dedup_daily_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals after deduplicating lines that were published more than once."""
    store = _run_until_caught_up(
        Dataset(spark, data_dir), days.keep_distinct_day_totals
    )
    return cast_decimals_for_output(days.current_distinct_day_totals(store))


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest outcome for each order."""
    store = _run_until_caught_up(Dataset(spark, data_dir), orders.keep_order_states)
    return cast_decimals_for_output(orders.current_order_states(store))


def stream_send_notify_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted send with its notification latency, or a timeout after ten minutes."""
    store = _run_until_caught_up(Dataset(spark, data_dir), orders.keep_send_matches)
    return orders.current_send_matches(store)


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15-minute sliding windows in which a province's failure rate is at least 50%."""
    data = Dataset(spark, data_dir)
    return _run_until_caught_up(data, incidents.keep_alerts, data.province_path).read(
        incidents.ALERTS
    )


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure bursts per province, sessionized with a five-minute inactivity gap."""
    data = Dataset(spark, data_dir)
    return incidents.current_bursts(
        _run_until_caught_up(data, incidents.keep_bursts, data.province_path)
    )


def _run_province_totals_stream(data: Dataset) -> Store:
    seed_tables = data.copies(tables.PROVINCES)
    return _run_until_caught_up(
        data, figures.keep_province_totals, data.province_path, opening=seed_tables
    )


def _run_until_caught_up(
    data: Dataset,
    start: Callable[..., StreamingQuery],
    *paths: str,
    opening: Mapping[Table, DataFrame] | None = None,
) -> Store:
    """Run a job on a new store, without a rate limit, until it has consumed all topic records."""
    store = Store.scratch(data.spark, start.__name__)
    if opening:
        store.open_with(opening)
    start(
        data.topics.stream(data.spark, CATCH_UP), *paths, store, CATCH_UP
    ).awaitTermination()
    return store
