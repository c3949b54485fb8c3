"""Compute running totals within groups that are too large for a single task.

The caller range-partitions each ``group`` by its sort order and stores the partition id in the
``stretch`` column. Neither column may be null. Each partition is summed independently, and only the
partition totals are combined across the group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright

from airtally.llm.frames import salt_count

_PARTITION_KEYS = ["group", "stretch"]


def hash_range_partition(spark: SparkSession, hash_col: Column) -> Column:
    """Partition a 64-bit hash into equal-width ranges, a few per task.

    Hashes are uniformly distributed, so no sampling is needed to choose the boundaries.
    """
    num_bits = salt_count(spark).bit_length()
    return shiftright(hash_col, 64 - num_bits).alias("stretch")


def partition_totals(df: DataFrame, *value_cols: str) -> DataFrame:
    """Sum each of ``value_cols`` per group and range partition."""
    return df.groupBy(*_PARTITION_KEYS).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    *value_cols: str,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Add ``running_<name>``, the inclusive cumulative sum per group, for each of ``value_cols``.

    Pass ``totals`` to reuse the output of ``partition_totals``. Any extra columns in it are joined
    onto the result.
    """
    if totals is None:
        totals = partition_totals(df, *value_cols)
    group_window = Window.partitionBy("group").orderBy("stretch")
    preceding_rows = group_window.rowsBetween(Window.unboundedPreceding, -1)
    partition_offsets = totals.withColumns(
        {
            f"running_{name}": coalesce(F.sum(name).over(preceding_rows), lit(0))
            for name in value_cols
        }
    ).drop(*value_cols)
    running_window = (
        Window.partitionBy(*_PARTITION_KEYS)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.join(partition_offsets, _PARTITION_KEYS).withColumns(
        {
            f"running_{name}": col(f"running_{name}") + F.sum(name).over(running_window)
            for name in value_cols
        }
    )
