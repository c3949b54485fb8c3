"""Broadcast and partitioning decisions based on measured input size."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from airtally.files import FileSystem

# Size on disk. Even at ten times this size in memory, a broadcast fits easily on any executor.
BROADCAST_BYTES = 16 * 2**20
# A single task parses this much data faster than Spark can start an extra stage.
ONE_TASK_BYTES = 2**20


def fit_in_broadcast(*sources: DataFrame) -> bool:
    """Return whether the source files fit the broadcast limit; False if any source has no files."""
    return _within_size_limit(BROADCAST_BYTES, *sources)


def broadcast_if_small(rows: DataFrame, *sources: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``rows`` if the ``sources`` they are reduced from are small enough.

    Otherwise the join is left to Spark, which shuffles it and splits skewed partitions.
    """
    return broadcast(rows) if fit_in_broadcast(*sources) else rows


def repartition_if_few_splits(
    lines: DataFrame, source: DataFrame, *unique_key: str
) -> DataFrame:
    """Repartition ``lines`` across all cores if ``source`` would use fewer than half of them.

    This happens with gzipped files, which are not splittable, and with a few megabytes of Parquet.
    Parsing a line costs several times more than shuffling it. Inputs that already have enough
    parallelism are left unchanged.
    """
    cores = source.sparkSession.sparkContext.defaultParallelism
    is_underpartitioned = 0 < source.rdd.getNumPartitions() < cores / 2
    if is_underpartitioned and not _within_size_limit(ONE_TASK_BYTES, source):
        return lines.repartition(cores, *unique_key)
    return lines


def coalesce_if_single_split(rows: DataFrame) -> DataFrame:
    """Tell the planner when ``rows`` has a single partition, so it aggregates without a shuffle.

    Otherwise every aggregation over a small batch shuffles, and the extra stages dominate the cost.
    """
    return rows.coalesce(1) if rows.rdd.getNumPartitions() == 1 else rows


def _within_size_limit(max_bytes: int, *sources: DataFrame) -> bool:
    total_bytes = 0
    for source in sources:
        paths = [unquote(uri) for uri in source.inputFiles()]
        if not paths:
            return False
        fs = FileSystem(source.sparkSession, paths[0])
        for path in paths:
            total_bytes += fs.size(path)
            if total_bytes > max_bytes:
                return False
    return True
