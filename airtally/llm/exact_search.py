"""Exact top-k inner product search using vector-approximation files (VA-files).

Each dimension is quantized into a few cells, and a vector is approximated by its cell indices.
Scanning these gives lower and upper bounds on its distance from a query, where distance is the
negated inner product. Exact vectors are then read in order of lower bound, until the next bound
shows that the top k cannot change.

Inputs follow the rules in ``vectors``.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.types import IntegralType

from airtally.llm.arrays import to_list_array
from airtally.llm.frames import settle
from airtally.llm.vectors import (
    as_matrix,
    required_partitions,
    rank_top_k,
    search_shards,
    filter_valid_vectors,
)

_QUERIES_PER_CHUNK = 256
# Widen cells by this relative tolerance, so that rounding never makes a bound too tight.
_ROUNDING_TOLERANCE = 1e-12


def build_index(vectors: DataFrame, bits: int = 6, shard_rows: int = 8192) -> DataFrame:
    """Build an index with one row per shard of about ``shard_rows`` vectors.

    Each shard stores the ``low`` and ``high`` bounds of its own ``2 ** bits`` cells per dimension,
    the bit-packed ``cells`` of its vectors, and their ``ids`` and exact ``components``. The index
    can be written as Parquet.
    """
    if not 1 <= bits <= 8:
        raise ValueError("a cell number has 1 to 8 bits")
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    vector_type = "array<long>" if is_integral else "array<double>"
    valid_df = filter_valid_vectors(
        vectors.select("id", col("vector").cast(vector_type))
    )
    shard_id = pmod(
        xxhash64("id"), required_partitions(valid_df.count(), shard_rows)
    ).cast("int")
    schema = (
        "shard int, ids array<long>, low array<double>, high array<double>, "
        f"components {vector_type}, bits long, cells binary"
    )
    shards = valid_df.withColumn("shard", shard_id).groupBy("shard")
    return settle(
        shards.applyInArrow(lambda shard: _quantize_shard(shard, bits), schema)
    )


def top_k(
    index: DataFrame, queries: DataFrame, k: int, batch_rows: int = 8192
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``id`` and ``score`` for each query's top ``k`` inner products.

    A query's own id is excluded, and ties are broken by smallest id. An integer index takes integer
    queries and returns exact scores; a score that overflows a long fails the job.
    """
    element_type = index.schema["components"].dataType.elementType.simpleString()
    queries = filter_valid_vectors(
        queries.select("id", col("vector").cast(f"array<{element_type}>"))
    )
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    routed_queries = queries.withColumn(
        "shard", explode(sequence(lit(0), lit(last_shard)))
    )
    num_batches = required_partitions(queries.count(), batch_rows)
    return rank_top_k(
        search_shards(
            index,
            routed_queries,
            num_batches,
            partial(_search_shard, k=k),
            element_type,
        ),
        k,
    )


class ApproximationFile:
    """A searchable VA-file for one index shard. ``reads`` counts the exact vectors read."""

    def __init__(self, shard: pa.Table):
        self._ids, low, high, components = (
            shard[name][0].values.to_numpy()
            for name in ("ids", "low", "high", "components")
        )
        self._vectors = components.reshape(len(self._ids), -1)
        self.width, self.reads = self._vectors.shape[1], 0
        bits = shard["bits"][0].as_py()
        packed = np.frombuffer(shard["cells"][0].as_py(), np.uint8)
        cell_bits = np.unpackbits(packed)[: self._vectors.size * bits].reshape(
            -1, self.width, bits
        )
        cells = np.packbits(cell_bits, axis=2, bitorder="little")[:, :, 0]
        low, high = (
            bounds.reshape(self.width, -1)[range(self.width), cells]
            for bounds in (low, high)
        )
        self._centres = (low + high) / 2
        self._radii = (high - low) / 2 + _ROUNDING_TOLERANCE * (
            np.abs(low) + np.abs(high)
        )

    def distance_bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the distance between each query and each vector."""
        estimate = -(queries @ self._centres.T)
        max_error = np.abs(queries) @ self._radii.T
        return estimate - max_error, estimate + max_error

    def nearest(
        self,
        query_id: int,
        query: np.ndarray,
        lower: np.ndarray,
        upper: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the ``k`` nearest vectors, given one query's bounds."""
        candidates = np.flatnonzero(self._ids != query_id)
        if len(candidates) > k:
            candidates = candidates[
                lower[candidates] <= np.partition(upper[candidates], k - 1)[k - 1]
            ]
        pending = candidates[np.argsort(lower[candidates], kind="stable")]
        top_indices = pending[:0]
        scores = query[:0]
        batch_size = k
        while len(pending):
            if len(top_indices) == k and (-scores[-1], top_indices[-1]) < (
                lower[pending[0]],
                pending[0],
            ):
                break
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            top_indices = np.append(top_indices, batch)
            scores = np.append(scores, self._read(batch, query))
            order = np.lexsort((top_indices, -scores))[:k]
            top_indices = top_indices[order]
            scores = scores[order]
            batch_size = batch_size + batch_size // 2 + 1
        return self._ids[top_indices], scores

    def _read(self, indices: np.ndarray, query: np.ndarray) -> np.ndarray:
        self.reads += len(indices)
        vectors = self._vectors[indices]
        if (
            vectors.dtype.kind == "i"
            and np.abs(vectors @ query.astype(float)).max() >= 2**63
        ):
            raise OverflowError("an inner product does not fit in 64 bits")
        return (vectors * query).sum(axis=1)


def _quantize_shard(shard: pa.Table, bits: int) -> pa.Table:
    """Quantize a shard into one index row. Vectors are sorted by id, which breaks ties in search.

    Half of the cell boundaries are quantiles and half are evenly spaced, so that neither a dense
    cluster nor an outlier leaves most vectors in wide cells.
    """
    shard = shard.sort_by("id")
    vectors = as_matrix(shard["vector"])
    cells = np.empty(vectors.shape, np.uint8)
    low, high = np.full((2, vectors.shape[1], 2**bits), [[[np.inf]], [[-np.inf]]])
    fractions = np.linspace(0, 1, 2 ** (bits - 1) + 1)[1:]
    for dimension, values in enumerate(vectors.T.astype(float)):
        uniform_boundaries = values.min() + fractions[:-1] * np.ptp(values)
        boundaries = np.sort(
            np.append(
                uniform_boundaries, np.quantile(values, fractions - fractions[0] / 2)
            )
        )
        cells[:, dimension] = np.searchsorted(boundaries, values)
        np.minimum.at(low[dimension], cells[:, dimension], values)
        np.maximum.at(high[dimension], cells[:, dimension], values)
    cell_bits = np.unpackbits(cells[:, :, None], axis=2, count=bits, bitorder="little")
    arrays = {
        "ids": shard["id"].to_numpy(),
        "low": low,
        "high": high,
        "components": vectors,
    }
    list_columns = {
        name: to_list_array(array.ravel(), [0, array.size])
        for name, array in arrays.items()
    }
    packed = np.packbits(cell_bits).tobytes()
    return pa.table(
        {"shard": shard["shard"][:1], **list_columns, "bits": [bits], "cells": [packed]}
    )


def _search_shard(shard: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    rows = []
    if shard.num_rows:
        va_file = ApproximationFile(shard)
        for batch in queries.to_batches(_QUERIES_PER_CHUNK):
            query_matrix = as_matrix(batch["vector"], va_file.width)
            bounds = va_file.distance_bounds(query_matrix)
            for query_id, *query_and_bounds in zip(
                batch["id"].to_pylist(), query_matrix, *bounds
            ):
                ids, scores = va_file.nearest(query_id, *query_and_bounds, k)
                rows += [(query_id, *hit) for hit in zip(ids.tolist(), scores.tolist())]
    fields = {
        "query_id": pa.int64(),
        "id": pa.int64(),
        "score": queries["vector"].type.value_type,
    }
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(fields)))
