"""Access to the platform's input directory: one ``<name>.parquet`` file or directory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import events, figures, orders, provinces
from airtally.sinks.table import Table
from airtally.sizing import repartition_if_few_splits
from airtally.sources.text import read_log, read_province_lines
from airtally.sources.topics import RECORD_POSITION, FolderTopics


@dataclass(frozen=True)
class Dataset:
    """Reader for the collected log, topics, province file and tables stored by previous runs.

    The directory is treated as read-only.
    """

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the Parquet path for ``table_name``."""
        return f"{self.folder}/{table_name}.parquet"

    @property
    def log_path(self) -> str:
        return self.path("recharge_log")

    @property
    def province_path(self) -> str:
        return self.path("province_lines")

    @property
    def topics(self) -> FolderTopics:
        return FolderTopics(self.path("topic_records"))

    def log(self) -> DataFrame:
        """Read the raw log lines."""
        return read_log(self.spark, self.log_path)

    def notifications(self) -> DataFrame:
        """Return the valid notifications in the log."""
        return events.notifications(self.log())

    def sends(self) -> DataFrame:
        """Return the valid sends in the log."""
        return events.sends(self.log())

    def events(self) -> DataFrame:
        """Return the valid sends and notifications in the log."""
        return events.sends_and_notifications(self.log())

    def tallies(self) -> DataFrame:
        """Return the valid notifications as additive measures, ready for aggregation."""
        return figures.to_measures(self.notifications())

    def hourly_outcomes(self) -> DataFrame:
        """Count notifications and failures per hour and known province."""
        return figures.hourly_outcomes(self.tallies(), self.lookup())

    def orders(self) -> DataFrame:
        """Return one row per order in the log."""
        return orders.build_order_lifecycle(self.events())

    def waits(self) -> DataFrame:
        """Return the request time and duration of each notified order in the log."""
        return orders.waits(self.notifications())

    def province_lines(self) -> DataFrame:
        """Read the raw lines of the province file."""
        return read_province_lines(self.spark, self.province_path)

    def lookup(self) -> DataFrame:
        """Return the province code-to-name lookup."""
        return provinces.lookup(self.province_lines())

    def records(self) -> DataFrame:
        """Batch-read the topic records, with enough partitions to parse them across the cluster."""
        records = self.topics.read(self.spark)
        return repartition_if_few_splits(records, records, *RECORD_POSITION)

    def published_notifications(self) -> DataFrame:
        """Batch-read the valid notifications from the topic records."""
        return events.notifications(self.records(), "record_value")

    def stored(self, table: Table) -> DataFrame:
        """Read a table stored by previous runs."""
        return self.spark.read.schema(table.schema).parquet(self.path(table.name))

    def copies(self, *tables: Table) -> dict[Table, DataFrame]:
        """Read tables stored by previous runs, for seeding a new store."""
        return {table: self.stored(table) for table in tables}
