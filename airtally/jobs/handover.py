"""Bootstrap the dashboard from historical log files, then cut over to streaming from the topics.

The sources overlap, each has lines that the other lacks, and no timestamp or offset separates them.
To deduplicate across them, the history stores an occurrence count per notification text digest. A
record whose digest has a remaining count decrements it and is skipped; any other counts as live.
Each distinct line is thus counted max(history count, topic count) times, regardless of ordering or
batch boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, isnotnull, least, lit, when
from pyspark.sql.streaming import StreamingQuery

from airtally.functions.text import digest
from airtally.functions.times import hour_of
from airtally.operators import events, figures, sifting
from airtally.sinks import tables
from airtally.sinks.store import Change, Store
from airtally.sinks.table import Table
from airtally.sizing import BROADCAST_BYTES
from airtally.sources.topics import LIVE, RECORD_POSITION, Pace, Topics
from airtally.streaming import live, runner

# Historical occurrence counts per digest. Matches from the stream are appended as negative counts.
HISTORY_LINES = Table(
    "history_lines",
    "hour string, digest binary, copies bigint",
    dated_by="hour",
    daily=True,
)
# Metric increments from the historical load and from each subsequent batch.
CONTRIBUTIONS = Table(
    "contributions",
    f"is_history boolean, minute string, province string, {tables.MEASURES_SCHEMA}",
)

_HISTORY = "history"
_DIGEST_BYTES = 32


class StoreNotEmptyError(RuntimeError):
    """Raised when the store already has metrics, which may include the historical data."""


def load_history(log: DataFrame, province_lookup: DataFrame, store: Store) -> None:
    """Initialize a new store with the five metrics from ``log``. No-op if already loaded."""
    if store.last_batch(_HISTORY) >= 0:
        return
    if not store.is_new():
        raise StoreNotEmptyError(f"{store.root} was not opened with a history")
    lines = _deduplicate_lines(
        events.classify(log), province_lookup, "line_text", ("line_id", "file_name")
    )
    with store.change(_HISTORY, 0) as txn:
        lines = txn.cache(lines)
        contents = sifting.contents(lines)
        aggregates = sifting.tallies(lines)
        txn.append(tables.REJECTED_LINES, sifting.rejected(lines))
        txn.append(HISTORY_LINES, aggregates.withColumnRenamed("order_count", "copies"))
        _write_aggregates(txn, aggregates, contents, is_history=True)


def start_after_history(
    topics: Topics, province_path: str, store: Store, pacing: Pace = LIVE
) -> StreamingQuery:
    """Start a stream that updates the metrics with records not already in the history.

    The stream starts from the earliest offsets or resumes from its checkpoint. Each batch reads
    history only for its own request hours, so a batch containing only newer days reads none. The
    checkpoint is shared with the live job, which can resume on the same store once the overlap
    has been processed.
    """

    def process_batch(batch: DataFrame, txn: Change) -> None:
        province_lookup = runner.read_current_lookup(batch, province_path)
        lines = txn.cache(
            _deduplicate_lines(batch, province_lookup, "record_value", RECORD_POSITION)
        )
        with_overlap = txn.cache(_with_history_overlap(sifting.tallies(lines), txn))
        new_count = col("order_count") - col("overlap")
        measures = {name: col(f"each_{name}") * new_count for name in figures.MEASURES}
        aggregates = sifting.tallies(with_overlap.withColumns(measures))
        _write_aggregates(
            txn, aggregates, sifting.contents(aggregates), is_history=False
        )
        side_outputs = {
            HISTORY_LINES: with_overlap.filter("overlap > 0").withColumn(
                "copies", -col("overlap")
            ),
            tables.REJECTED_RECORDS: sifting.rejected(lines),
        }
        for table, df in side_outputs.items():
            if not df.isEmpty():
                txn.append(table, df)

    records = live.classified(topics.stream(store.spark, pacing))
    return runner.start(live.STREAM, records, store, pacing, process_batch)


def totals_by_origin(store: Store) -> DataFrame:
    """Return each stored ``total`` with its breakdown into ``history_total`` and ``live_total``."""
    store = store.pinned()
    join_keys = ["target", "entry", "field"]
    totals = tables.stored_totals(store)
    contributions = store.read(CONTRIBUTIONS)
    origin_filters = {"history_total": "is_history", "live_total": "NOT is_history"}
    for name, condition in origin_filters.items():
        subtotals = tables.compute_totals(
            contributions.filter(condition)
        ).withColumnRenamed("total", name)
        totals = totals.join(subtotals, join_keys, "left")
    return totals.fillna(0.0, list(origin_filters)).select(
        *join_keys, *origin_filters, "total"
    )


def _deduplicate_lines(
    classified: DataFrame,
    province_lookup: DataFrame,
    text_col: str,
    id_cols: Sequence[str],
) -> DataFrame:
    """Aggregate lines by digest, so a heavily duplicated line is a single row before any join."""
    ids_if_rejected = {name: when(isnotnull("reason"), col(name)) for name in id_cols}
    return sifting.sift(
        classified.withColumns(ids_if_rejected).select("*", digest(text_col)),
        province_lookup,
        events.NOTIFY,
        id_cols,
        text_col,
        more=[F.max(name).alias(f"each_{name}") for name in figures.MEASURES],
        summed_by=("minute", "province", "digest"),
    ).select("*", hour_of("minute"))


def _with_history_overlap(lines: DataFrame, txn: Change) -> DataFrame:
    """Add ``overlap``, the number of each line's occurrences already counted in the history.

    Only one row per distinct hour is collected to the driver.
    """
    counts_by_hour = dict(lines.groupBy("hour").count().collect())
    history = txn.before(HISTORY_LINES, HISTORY_LINES.periods_with(counts_by_hour))
    digests = lines.select("digest")
    if sum(counts_by_hour.values()) * _DIGEST_BYTES <= BROADCAST_BYTES:
        digests = broadcast(digests)
    remaining_counts = (
        history.filter(col("hour").isin(list(counts_by_hour)))
        .join(digests, "digest", "left_semi")
        .groupBy("digest")
        .agg(F.sum("copies").alias("unused"))
    )
    overlap = least("order_count", coalesce("unused", lit(0)))
    return lines.join(remaining_counts, "digest", "left").withColumn("overlap", overlap)


def _write_aggregates(
    txn: Change, lines: DataFrame, contents: sifting.Contents, is_history: bool
) -> None:
    if contents.days:
        aggregates = txn.cache(figures.sum_by(lines, "minute", "province"))
        live.add_figures(txn, aggregates, contents)
        txn.append(CONTRIBUTIONS, aggregates.withColumn("is_history", lit(is_history)))
    if contents.has_unknown:
        txn.append(
            live.UNKNOWN_RECORDS, live.UNKNOWN_RECORDS.padded(sifting.unknown(lines))
        )
