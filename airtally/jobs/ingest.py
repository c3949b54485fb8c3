"""Ingest the raw log into a table of its nine known fields, so downstream jobs can skip parsing."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airtally.functions.numbers import MONEY, amount
from airtally.operators import events
from airtally.sources.text import LOG_LINES

_FIELDS = list(events.LOG_FIELDS.values())
_FEES = [events.LOG_FIELDS[name] for name in events.FEE_FIELDS]


@dataclass(frozen=True)
class IngestedLog:
    """Reader for the Parquet dataset written by ``ingest``."""

    spark: SparkSession
    folder: str

    def objects(self) -> DataFrame:
        """Return all lines that are JSON objects, from any service, with fees as decimals."""
        return self._objects(events.NOTIFY, events.SEND, events.OTHER)

    def quarantine(self) -> DataFrame:
        """Return the raw lines that are not JSON objects."""
        return self._read("quarantine").select("line_id", "file_name", "line_text")

    def valid_events(self, *kinds: str, period: str = "") -> DataFrame:
        """Return the valid events of the given kinds, in the schema that the operators expect.

        Partitions of other kinds are pruned. If ``period`` is a month, day or hour prefix, predicate
        pushdown also skips reading most events requested outside it.
        """
        fees_as_strings = {name: col(name).cast("string") for name in _FEES}
        filtered = self._objects(*kinds).filter(col("request_id").startswith(period))
        fields = filtered.withColumns({**fees_as_strings, "is_object": lit(True)})
        return events.filter_valid_events(fields, *kinds)

    def _objects(self, *kinds: str) -> DataFrame:
        return self._read(*kinds).select("line_id", "file_name", *_FIELDS)

    def _read(self, *outcomes: str) -> DataFrame:
        fields_ddl = ", ".join(
            f"{name} {MONEY if name in _FEES else 'string'}" for name in _FIELDS
        )
        reader = self.spark.read.schema(f"{LOG_LINES}, {fields_ddl}, outcome string")
        return reader.parquet(self.folder).filter(col("outcome").isin(*outcomes))


def ingest(lines: DataFrame, output: str) -> IngestedLog:
    """Write JSON objects to ``output/outcome=<kind>`` and other lines to ``outcome=quarantine``.

    A single write produces all partitions, so the log is parsed once without caching. Each file is
    sorted by request time. ``output`` must not exist yet.
    """
    parsed = (
        events.parse_fields(lines)
        .withColumns({name: amount(col(name)) for name in _FEES})
        .withColumn("kind", events.get_event_kind(col("service_name")))
        .selectExpr(
            "line_id",
            "file_name",
            *_FIELDS,
            "IF(is_object, NULL, line_text) AS line_text",
            "IF(is_object, kind, 'quarantine') AS outcome",
        )
    )
    sorted_df = parsed.sortWithinPartitions("outcome", "request_id")
    sorted_df.write.partitionBy("outcome").parquet(output)
    return IngestedLog(lines.sparkSession, output)
