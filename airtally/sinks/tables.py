"""Dashboard tables and the side outputs shared by several jobs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.times import hour_of
from airtally.operators import counters, figures
from airtally.sinks.store import Store
from airtally.sinks.table import Table, summed_by
from airtally.sources.topics import POSITION_SCHEMA


def _merge_max_offsets(offsets: DataFrame) -> DataFrame:
    by_partition = offsets.groupBy("group_id", "topic_partition")
    return by_partition.agg(F.max("until_offset").alias("until_offset"))


COUNTERS = Table(
    "counter_store",
    "hash_key string, field_name string, field_value double",
    dated_by="hash_key",
    daily=True,
    merge=summed_by("hash_key", "field_name"),
)

# These three tables hold partial sums, one row per batch and key. Sum the rows to get the totals.
FAILURES = Table(
    "failure_inserts",
    "hour_key string, province string, fail_count bigint",
    dated_by="hour_key",
    merge=summed_by("hour_key", "province"),
)
PROVINCES = Table(
    "province_inserts",
    "province string, success_count double, order_count double",
    merge=summed_by("province"),
)
HOURLY_MONEY = Table(
    "money_inserts",
    "hour_key string, success_count double, money_sum double",
    dated_by="hour_key",
    merge=summed_by("hour_key"),
)

PARTIAL_SUM_TABLES = (FAILURES, PROVINCES, HOURLY_MONEY)
FIGURE_TABLES = (COUNTERS, *PARTIAL_SUM_TABLES)

MEASURES_SCHEMA = "order_count bigint, success_count bigint, money decimal(38,4), total_ms decimal(38,0)"

# The coarsest grain from which all five metrics can still be derived.
MINUTE_SUMMARY = Table(
    "minute_summary",
    f"minute string, province_code string, {MEASURES_SCHEMA}",
    dated_by="minute",
    daily=True,
    merge=summed_by("minute", "province_code"),
    merge_on_read=True,
)

OFFSETS = Table(
    "consumer_offsets",
    "group_id string, topic_partition string, until_offset bigint",
    merge=_merge_max_offsets,
)

REJECTED_LINES = Table(
    "rejected_lines",
    "line_id bigint, file_name string, reason string, line_text string",
)
REJECTED_RECORDS = Table(
    "rejected_records", f"{POSITION_SCHEMA}, reason string, record_value string"
)

# Unpivot spec for each metric table: (target name, entry column, field/value expressions).
_TARGETS = {
    COUNTERS: ("counters", "hash_key", "field_name, field_value"),
    FAILURES: ("failures", "hour_key", "province, double(fail_count)"),
    PROVINCES: (
        "provinces",
        "province",
        "'successCount', success_count, 'count', order_count",
    ),
    HOURLY_MONEY: ("money", "hour_key", "'count', success_count, 'money', money_sum"),
}


def failure_rows(named_tallies: DataFrame) -> DataFrame:
    """Aggregate tallies with a non-null ``province`` into increments for ``FAILURES``."""
    matched_df = named_tallies.filter("province IS NOT NULL")
    hourly_df = figures.sum_by(
        matched_df, hour_of("minute").alias("hour_key"), "province"
    )
    return hourly_df.select("hour_key", "province", figures.fail_count())


def province_rows(named_tallies: DataFrame) -> DataFrame:
    """Aggregate tallies with a non-null ``province`` into increments for ``PROVINCES``."""
    return figures.sum_by(named_tallies.filter("province IS NOT NULL"), "province")


def money_rows(tallies: DataFrame) -> DataFrame:
    """Aggregate ``tallies`` into increments for ``HOURLY_MONEY``."""
    column_mapping = {"hour": "hour_key", "money": "money_sum"}
    return figures.hourly_successes(tallies).withColumnsRenamed(column_mapping)


def unpivot_totals(
    merged_tables: Mapping[Table, DataFrame], *extra_columns: str
) -> DataFrame:
    """Unpivot and union metric tables with one row per key into (target, entry, field, total)."""
    dfs = []
    for table, df in merged_tables.items():
        target, entry, fields = _TARGETS[table]
        unpivot_expr = f"explode(map({fields})) AS (field, total)"
        dfs.append(
            df.selectExpr(
                f"'{target}' AS target",
                f"{entry} AS entry",
                unpivot_expr,
                *extra_columns,
            )
        )
    return reduce(DataFrame.unionByName, dfs)


def compute_totals(
    named_tallies: DataFrame, tables: tuple[Table, ...] = FIGURE_TABLES
) -> DataFrame:
    """Aggregate tallies with a ``province`` column into increments for ``tables``.

    The result has the columns (target, entry, field, total).
    """
    aggregators = {
        COUNTERS: counters.all_counters,
        FAILURES: failure_rows,
        PROVINCES: province_rows,
        HOURLY_MONEY: money_rows,
    }
    return unpivot_totals(
        {table: table.conform(aggregators[table](named_tallies)) for table in tables}
    )


def cumulative(store: Store, table: Table) -> DataFrame:
    """Return a metric table's totals across all committed batches, one row per key."""
    df = store.read(table)
    return table.merge(df) if table in PARTIAL_SUM_TABLES else df


def stored_totals(store: Store, tables: tuple[Table, ...] = FIGURE_TABLES) -> DataFrame:
    """Return dashboard totals from one consistent snapshot as (target, entry, field, total)."""
    store = store.pinned()
    return unpivot_totals({table: cumulative(store, table) for table in tables})


def stored_counters(store: Store) -> DataFrame:
    """Return the counters in key-value store layout: (hash_key, field, value)."""
    return store.read(COUNTERS).toDF("hash_key", "field", "value")
