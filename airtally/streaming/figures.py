"""Streaming jobs that each maintain one metric, so that they can run and fail independently."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from airtally.operators import counters, durations, events, figures, provinces, sends
from airtally.sinks import tables
from airtally.sinks.store import Change, Store
from airtally.sinks.table import Table, summed_by
from airtally.sources.text import read_province_edits, read_province_lines
from airtally.sources.topics import LIVE, Pace
from airtally.streaming import runner

# Unlike HOURLY_MONEY, which holds partial sums, this table has one row per hour.
HOURLY_TOTALS = replace(tables.HOURLY_MONEY, name="hourly_totals")
PROVINCE_TOTALS_AS_OF = Table(
    "province_totals_as_named",
    "province string, success_count bigint, order_count bigint",
    merge=summed_by("province"),
)
SEND_FAILURES = Table(
    "hourly_send_failures",
    "hour string, province string, fail_count bigint, order_count bigint",
    dated_by="hour",
    merge=summed_by("hour", "province"),
)
DURATION_SKETCHES = Table(
    "duration_sketches",
    "hour string, sketch binary",
    dated_by="hour",
    daily=True,
    merge=durations.merge_sketches,
)


def keep_minute_summary(
    records: DataFrame, store: Store, pace: Pace = LIVE
) -> StreamingQuery:
    """Upsert each batch into the summary by minute and province code.

    One write serves all five metrics: ``store.read(MINUTE_SUMMARY)`` returns measures that every
    metric and trend accepts as input.
    """

    def apply_batch(measures: DataFrame, change: Change) -> None:
        change.upsert(tables.MINUTE_SUMMARY, measures)

    return runner.start(
        "minute_summary", runner.parse_measures(records), store, pace, apply_batch
    )


def keep_day_counters(
    records: DataFrame, store: Store, pace: Pace = LIVE
) -> StreamingQuery:
    """Increment the order, amount, success and duration counters for each request day."""

    def apply_batch(measures: DataFrame, change: Change) -> None:
        change.upsert(tables.COUNTERS, counters.build_day_counters(measures))

    return runner.start(
        "day_counters", runner.parse_measures(records), store, pace, apply_batch
    )


def keep_minute_counters(
    records: DataFrame, store: Store, pace: Pace = LIVE
) -> StreamingQuery:
    """Increment the success counter for each request minute."""

    def apply_batch(measures: DataFrame, change: Change) -> None:
        change.upsert(tables.COUNTERS, counters.build_minute_counters(measures))

    return runner.start(
        "minute_counters", runner.parse_measures(records), store, pace, apply_batch
    )


def keep_hourly_failures(
    records: DataFrame, province_path: str, store: Store, pace: Pace = LIVE
) -> StreamingQuery:
    """Append each batch's failure counts by hour and province as partial sums."""

    def apply_batch(measures: DataFrame, change: Change) -> None:
        joined = provinces.inner_join_province(
            measures, runner.read_current_lookup(measures, province_path)
        )
        change.append(tables.FAILURES, tables.failure_rows(joined))

    return runner.start(
        "hourly_failures", runner.parse_measures(records), store, pace, apply_batch
    )


def keep_province_totals(
    records: DataFrame, province_path: str, store: Store, pace: Pace = LIVE
) -> StreamingQuery:
    """Append each batch's order and success counts by province as partial sums."""

    def apply_batch(measures: DataFrame, change: Change) -> None:
        joined = provinces.inner_join_province(
            measures, runner.read_current_lookup(measures, province_path)
        )
        change.append(tables.PROVINCES, tables.province_rows(joined))

    return runner.start(
        "province_totals", runner.parse_measures(records), store, pace, apply_batch
    )


def current_province_totals(store: Store) -> DataFrame:
    """Return the cumulative success and order counts per province, cast to bigint."""
    bigint_counts = {
        name: col(name).cast("bigint") for name in ("success_count", "order_count")
    }
    return tables.cumulative(store, tables.PROVINCES).withColumns(bigint_counts)


def current_top_provinces(store: Store, places: int = 10) -> DataFrame:
    """Return the top provinces, ranked on cumulative totals rather than a single batch's sums."""
    return figures.get_top_provinces(current_province_totals(store), places)


def keep_hourly_totals(
    records: DataFrame, store: Store, pace: Pace = LIVE
) -> StreamingQuery:
    """Upsert each batch's success count and amount, keeping one row per hour."""

    def apply_batch(measures: DataFrame, change: Change) -> None:
        change.upsert(HOURLY_TOTALS, tables.money_rows(measures))

    return runner.start(
        "hourly_totals", runner.parse_measures(records), store, pace, apply_batch
    )


def current_hourly_totals(store: Store) -> DataFrame:
    """Return the count (as bigint) and total amount of successful orders per hour."""
    return store.read(HOURLY_TOTALS).selectExpr(
        "hour_key AS hour",
        "bigint(success_count) AS success_count",
        "money_sum AS money",
    )


def keep_totals_as_named(
    records: DataFrame,
    province_path: str,
    edits_path: str,
    store: Store,
    pace: Pace = LIVE,
) -> StreamingQuery:
    """Count orders by province name as of each record's publish time.

    The province file and its edits are reloaded for every batch, so edits need no restart.
    """

    def apply_batch(measures: DataFrame, change: Change) -> None:
        spark = measures.sparkSession
        history = provinces.build_name_history(
            read_province_lines(spark, province_path),
            read_province_edits(spark, edits_path),
        )
        joined = provinces.join_province_as_of(measures, history, "record_ts")
        change.upsert(PROVINCE_TOTALS_AS_OF, joined)

    timestamped_measures = runner.parse_measures(records, "record_ts")
    return runner.start(
        "totals_as_named", timestamped_measures, store, pace, apply_batch
    )


def start_send_failures_stream(
    lines: DataFrame, province_path: str, store: Store, pace: Pace = LIVE
) -> StreamingQuery:
    """Upsert total and failed send counts by hour and province from a stream of log lines."""

    def apply_batch(batch: DataFrame, change: Change) -> None:
        lookup = runner.read_current_lookup(batch, province_path)
        change.upsert(SEND_FAILURES, sends.failures_by_province(batch, lookup, "hour"))

    valid_sends = events.sends(lines).select("hour", "province_code", "ok")
    return runner.start("send_failures", valid_sends, store, pace, apply_batch)


def current_send_fail_rates(store: Store) -> DataFrame:
    """Return the stored send counts with their failure rates."""
    return sends.with_fail_rate(store.read(SEND_FAILURES))


def keep_duration_sketches(
    records: DataFrame, store: Store, pace: Pace = LIVE
) -> StreamingQuery:
    """Merge each batch's recharge durations into one bounded-size sketch per request hour."""

    def apply_batch(batch: DataFrame, change: Change) -> None:
        change.upsert(DURATION_SKETCHES, durations.build_hourly_sketches(batch))

    notifications = runner.parse_notifications(records, "hour", "duration_ms")
    return runner.start("duration_sketches", notifications, store, pace, apply_batch)


def current_quantiles(store: Store) -> DataFrame:
    """Return the number of recorded durations and their approximate percentiles per hour."""
    return durations.estimate_percentiles(store.read(DURATION_SKETCHES))
