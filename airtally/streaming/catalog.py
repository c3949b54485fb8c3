"""Registry of single-purpose streaming jobs and store views, keyed by name."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airtally.sinks import tables
from airtally.sinks.store import Store
from airtally.sinks.table import Table
from airtally.streaming import archive, days, figures, incidents, live, orders

View = Callable[[Store], DataFrame]


class SingleJob(NamedTuple):
    """A streaming job that maintains a single result.

    Attributes:
        start: starts the query, given the records, a path for each of ``inputs``, the store and
            the pacing settings.
        view: reads the result from the store.
        inputs: the input files the job needs in addition to the records.
    """

    start: Callable[..., StreamingQuery]
    view: View
    inputs: tuple[str, ...] = ()


def _totals_view(table: Table) -> View:
    return partial(tables.cumulative, table=table)


_LOOKUP_INPUTS = ("provinces",)

SINGLE_JOBS = {
    "minute-summary": SingleJob(
        figures.keep_minute_summary, _totals_view(tables.MINUTE_SUMMARY)
    ),
    "day-counters": SingleJob(figures.keep_day_counters, tables.stored_counters),
    "minute-counters": SingleJob(figures.keep_minute_counters, tables.stored_counters),
    "hourly-failures": SingleJob(
        figures.keep_hourly_failures, _totals_view(tables.FAILURES), _LOOKUP_INPUTS
    ),
    "province-totals": SingleJob(
        figures.keep_province_totals, figures.current_province_totals, _LOOKUP_INPUTS
    ),
    "hourly-totals": SingleJob(
        figures.keep_hourly_totals, figures.current_hourly_totals
    ),
    "totals-as-named": SingleJob(
        figures.keep_totals_as_named,
        _totals_view(figures.PROVINCE_TOTALS_AS_OF),
        (*_LOOKUP_INPUTS, "edits"),
    ),
    "duration-quantiles": SingleJob(
        figures.keep_duration_sketches, figures.current_quantiles
    ),
    "archive": SingleJob(
        archive.keep_archive, archive.archived_notifications, _LOOKUP_INPUTS
    ),
    "day-closes": SingleJob(days.keep_day_closes, _totals_view(days.DAY_CLOSES)),
    "distinct-day-totals": SingleJob(
        days.keep_distinct_day_totals, days.current_distinct_day_totals
    ),
    "order-states": SingleJob(orders.keep_order_states, orders.current_order_states),
    "send-matches": SingleJob(orders.keep_send_matches, orders.current_send_matches),
    "alerts": SingleJob(
        incidents.keep_alerts, _totals_view(incidents.ALERTS), _LOOKUP_INPUTS
    ),
    "bursts": SingleJob(
        incidents.keep_bursts, incidents.current_bursts, _LOOKUP_INPUTS
    ),
}

MERGED_ON_READ = (tables.MINUTE_SUMMARY, orders.ORDER_STATES, orders.SEND_MATCHES)

VIEWS = {
    "totals": tables.stored_totals,
    "counters": tables.stored_counters,
    "top-provinces": figures.current_top_provinces,
    "hourly-money": _totals_view(tables.HOURLY_MONEY),
    "ledger": _totals_view(live.LEDGER),
    "offsets": live.saved_offsets,
    "rejected-records": _totals_view(tables.REJECTED_RECORDS),
    "rejected-lines": _totals_view(tables.REJECTED_LINES),
    "unknown-provinces": _totals_view(live.UNKNOWN_RECORDS),
    "hourly-send-fail-rates": figures.current_send_fail_rates,
    "archive-quarantine": archive.quarantined_records,
    "corrections": _totals_view(days.CORRECTIONS),
    **{name: job.view for name, job in SINGLE_JOBS.items()},
}
