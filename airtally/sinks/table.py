"""The definition of a stored table: its schema, partitioning and merge rule."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from airtally.functions.numbers import stable_sum
from airtally.functions.times import DAY_LENGTH, MONTH_LENGTH

UNDATED = "undated"

MergeRule = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Table:
    """A table in a ``Store``.

    Attributes:
        name: the table's directory name in the store.
        schema: the schema as a DDL string.
        dated_by: a string column that starts with a date. Its month is the row's partition value
            (*period*), and jobs read and rewrite only the affected partitions.
        daily: partition by day, for tables that are too large for monthly partitions.
        merge: reduces rows to one per key. Must be idempotent.
        merge_on_read: for tables that grow with traffic. Upserts write only the incoming rows,
            which are merged by key when the table is read or its small files are compacted.
    """

    name: str
    schema: str
    dated_by: str | None = None
    daily: bool = False
    merge: MergeRule | None = None
    merge_on_read: bool = False

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self._types]

    def period(self) -> Column:
        """Return the partition expression, which is ``UNDATED`` for rows without a date prefix."""
        if self.dated_by is None:
            return lit(UNDATED)
        length = self._period_length
        prefix = f"substring({self.dated_by}, 1, {length})"
        return expr(f"IF({prefix} RLIKE '[0-9]{{{length}}}', {prefix}, '{UNDATED}')")

    def periods_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values in ``df``; the date range bounds their number."""
        return {period for (period,) in df.select(self.period()).distinct().collect()}

    def periods_with(self, time_keys: Iterable[str]) -> set[str]:
        """Return the partition values for the given days or hours."""
        prefixes = {time_key[: self._period_length] for time_key in time_keys}
        return {prefix if prefix.isdigit() else UNDATED for prefix in prefixes}

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of ``df`` to match this table's schema."""
        return df.selectExpr(
            *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self._types)
        )

    def padded(self, df: DataFrame) -> DataFrame:
        """Add any table columns missing from ``df``, filled with nulls."""
        missing_columns = {
            name: lit(None) for name in self.columns if name not in df.columns
        }
        return df.withColumns(missing_columns) if missing_columns else df

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema that the optimizer can prune from joins."""
        columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self._types
        )
        return spark.sql(f"SELECT {columns} LIMIT 0")

    @property
    def _period_length(self) -> int:
        return DAY_LENGTH if self.daily else MONTH_LENGTH

    @cached_property
    def _types(self) -> list[tuple[str, str]]:
        return [
            (c.name, c.dataType.simpleString()) for c in StructType.fromDDL(self.schema)
        ]


def summed_by(*key_columns: str) -> MergeRule:
    """Return a merge rule that groups by ``key_columns`` and sums all other columns."""

    def merge(df: DataFrame) -> DataFrame:
        sum_exprs = [
            (stable_sum(name) if dtype == "double" else F.sum(name)).alias(name)
            for name, dtype in df.dtypes
            if name not in key_columns
        ]
        return df.groupBy(*key_columns).agg(*sum_exprs)

    return merge
