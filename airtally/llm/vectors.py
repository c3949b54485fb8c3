"""Shared utilities for the two vector search implementations.

Vectors and queries are DataFrames with ``id`` and ``vector`` columns. A row is dropped if its id or
vector is null, or if the vector contains a null or non-finite value. Duplicate ids are resolved by
keeping the lexicographically smallest vector. Shorter vectors are zero-padded.

The index is split into shards and the queries into batches, both of bounded size. Each task
searches one shard for one batch. Neither side is broadcast, and a task returns at most ``k`` rows
per query.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from airtally.llm.arrays import list_sizes, row_indices, ranges
from airtally.llm.frames import settle


def is_finite(vector: Column | str) -> Column:
    """Return true if every component is a finite number, and null or false otherwise."""
    return forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by id, keeping the smallest vector."""
    valid_vectors = vectors.filter(isnotnull("id") & is_finite("vector"))
    vector_id = col("id").cast("long").alias("id")
    return settle(valid_vectors.groupBy(vector_id).agg(F.min("vector").alias("vector")))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width`` (default: maximum length)."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = list_sizes(vectors)
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=width or 1)), values.dtype)
    matrix[row_indices(sizes), ranges(np.zeros_like(sizes), sizes)] = values
    return matrix[:, :width]


def search_shards(
    shards: DataFrame,
    routed_queries: DataFrame,
    num_batches: int,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
) -> DataFrame:
    """Call ``search`` with the rows of each ``shard`` and each batch of queries routed to it."""
    replicated = shards.withColumn(
        "batch", explode(sequence(lit(0), lit(num_batches - 1)))
    )
    batched = routed_queries.withColumn(
        "batch", pmod(xxhash64("id", lit(1)), num_batches).cast("int")
    )
    cogrouped = replicated.groupBy("shard", "batch").cogroup(
        batched.groupBy("shard", "batch")
    )
    schema = f"query_id long, id long, score {score_type}"
    return cogrouped.applyInArrow(lambda shard, queries: search(shard, queries), schema)


def rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` by score with a 1-based ``rank``. Ties go to the smaller id."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    other_columns = candidates.drop("query_id").columns
    return candidates.select("query_id", rank.alias("rank"), *other_columns).filter(
        col("rank") <= k
    )


def required_partitions(num_rows: int, rows_per_partition: int) -> int:
    """Return the number of partitions needed for ``num_rows``, with a minimum of one."""
    return max(-(-num_rows // rows_per_partition), 1)
