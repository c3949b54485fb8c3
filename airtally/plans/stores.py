"""Plans that read, audit and repair tables written by earlier runs."""

from pyspark.sql import DataFrame, SparkSession

from airtally.jobs.backfill import BACKFILLED_TABLES, backfill
from airtally.jobs.compaction import compact
from airtally.operators import counters, figures, quality
from airtally.plans.dataset import Dataset
from airtally.session import materialize
from airtally.sinks import tables
from airtally.sinks.store import Store


def day_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's daily overview from stored counters, flagging inconsistent days."""
    return counters.build_day_overview(Dataset(spark, data_dir).stored(tables.COUNTERS))


def counter_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored counters with a recount from the log to see if a backfill is needed."""
    data = Dataset(spark, data_dir)
    recount_df = materialize(
        counters.all_counters(figures.sum_by(data.tallies(), "minute"))
    )
    comparison_df = counters.compare_with_recount(
        data.stored(tables.COUNTERS), recount_df
    )
    return comparison_df.withColumnRenamed("field_name", "field")


def insert_tables_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile per-province failure counts across two stored tables to detect faulty writes."""
    data = Dataset(spark, data_dir)
    return quality.reconcile_failures(
        data.stored(tables.FAILURES), data.stored(tables.PROVINCES)
    )


def insert_tables_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the three partial-sum tables to one row per key and verify the result."""
    data = Dataset(spark, data_dir)
    sources = {table: data.stored(table) for table in tables.PARTIAL_SUM_TABLES}
    return compact(Store.scratch(spark, "compaction"), sources)


def kpi_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the days covered by the log and return the updated stored totals."""
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark, "backfill")
    store.open_with(data.copies(*BACKFILLED_TABLES))
    backfill(data.log(), data.lookup(), store)
    return tables.stored_totals(store, BACKFILLED_TABLES)
