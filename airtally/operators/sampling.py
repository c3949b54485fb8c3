"""Reproducible random sampling for manual audits."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, row_number, xxhash64

_SAMPLE_SORT_KEYS = ("lot", "line_id")


def stratified_sample(
    lines: DataFrame, strata: list[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows from each stratum and add sampling weights.

    Rows with the lowest hash of ``seed`` and ``line_id`` are selected, so the sample is independent
    of input partitioning. The input is scanned once. Each task emits only its ``size`` lowest-hash
    rows and its row count per stratum, which avoids shuffling a whole stratum to one task.
    """
    sample_hash = xxhash64(lit(seed), "line_id")
    hashed = lines.withColumns({"lot": sample_hash, "stands_for": expr("1L")})
    stratum_window = Window.partitionBy(*strata)
    return (
        hashed.mapInArrow(
            partial(_sample_partition, strata=strata, size=size), hashed.schema
        )
        .withColumn("stratum_size", F.sum("stands_for").over(stratum_window))
        .withColumn(
            "draw", row_number().over(stratum_window.orderBy(*_SAMPLE_SORT_KEYS))
        )
        .filter(col("draw") <= size)
        .withColumn("weight", col("stratum_size") / least("stratum_size", lit(size)))
        .drop("lot", "stands_for", "draw")
    )


def _sample_partition(
    batches: Iterator[pa.RecordBatch], strata: list[str], size: int
) -> Iterator[pa.RecordBatch]:
    reservoir = []
    for batch in batches:
        reservoir = _take_lowest_hashes(
            pa.Table.from_batches([*reservoir, batch]), strata, size
        ).to_batches()
    yield from reservoir


def _take_lowest_hashes(table: pa.Table, strata: list[str], size: int) -> pa.Table:
    """Keep the ``size`` lowest-hash rows per stratum.

    ``stands_for`` holds the stratum's total row count on its first row and zero on the rest.
    """
    table = table.sort_by([(name, "ascending") for name in _SAMPLE_SORT_KEYS])
    indexed = table.append_column("row", pa.array(np.arange(table.num_rows)))
    stratum_stats = indexed.group_by(strata, use_threads=False).aggregate(
        [("row", "list"), ("row", "min"), ("stands_for", "sum")]
    )
    row_counts = np.zeros(table.num_rows, np.int64)
    row_counts[stratum_stats["row_min"]] = stratum_stats["stands_for_sum"]
    column_index = table.schema.get_field_index("stands_for")
    with_counts = table.set_column(
        column_index, table.field(column_index), pa.array(row_counts)
    )
    return with_counts.take(
        pc.list_flatten(pc.list_slice(stratum_stats["row_list"], 0, size))
    )
