"""Approximate nearest neighbour search by cosine similarity, using an inverted file (IVF) index.

Each vector is assigned to the inverted list of its nearest centroid. A query probes its nearest
lists, where ``dimension_scan`` prunes most candidates early. The rest are scored exactly.

The lists are concatenated and split into equal-sized shards, so a list with a third of all rows
spans a third of the shards. A query is routed only to the shards of the lists it probes.

Inputs follow the rules in ``vectors``. Zero vectors are also excluded, as they have no direction.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    exists,
    expr,
    lit,
    pmod,
    size,
    xxhash64,
)

from airtally.llm.arrays import (
    to_list_array,
    offsets_from_sizes,
    ranges,
    count_row_items,
)
from airtally.llm.dimension_scan import (
    BLOCK_WIDTH,
    TopKCandidates,
    to_column_blocks,
    pruning_thresholds,
    prune_candidates,
)
from airtally.llm.frames import settle
from airtally.llm.vectors import (
    as_matrix,
    required_partitions,
    rank_top_k,
    search_shards,
    filter_valid_vectors,
)

_LOG = logging.getLogger(__name__)
_SAMPLE_ROWS_PER_LIST = 16
_KMEANS_ITERATIONS = 8
_ROWS_PER_CHUNK = 256
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class IndexLayout:
    """Index metadata: a random ``rotation``, and each list's unit centroid and row offsets."""

    rotation: np.ndarray
    centroids: np.ndarray
    bounds: np.ndarray
    shard_rows: int

    def directions(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return ``vectors`` as a matrix of unit vectors with the index's dimension."""
        return _normalize_rows(_to_double_matrix(vectors, len(self.rotation)))


@dataclass(frozen=True)
class Index:
    """An IVF index: its layout, and one row of ``pages`` per (shard, list) pair."""

    layout: IndexLayout
    pages: DataFrame


def build_index(
    vectors: DataFrame, sample_rows: int = 32_768, shard_rows: int = 8192, seed: int = 0
) -> Index:
    """Build an index over all n vectors, with about sqrt(n) inverted lists.

    The centroids are fitted to the ``sample_rows`` vectors whose ids have the smallest hashes.
    """
    valid_df = _with_direction(vectors)
    count, max_dim = valid_df.agg(F.count("*"), F.max(size("vector"))).first()
    dim = BLOCK_WIDTH * required_partitions(max_dim or 0, BLOCK_WIDTH)
    sample = _normalize_rows(
        _to_double_matrix(_collect_sample(valid_df, sample_rows, seed)["vector"], dim)
    )
    num_lists = max(min(math.isqrt(count), len(sample) // _SAMPLE_ROWS_PER_LIST), 1)
    centroids = _fit_centroids(sample, num_lists) if count else np.zeros((1, dim))

    @arrow_udf("long")
    def assign_list(batch: pa.Array) -> pa.Array:
        return pa.array(
            _nearest_centroids(
                _normalize_rows(_to_double_matrix(batch, dim)), centroids
            )
        )

    assigned_df = settle(valid_df.withColumn("list", assign_list("vector")))
    sizes = dict(assigned_df.groupBy("list").count().collect())
    offsets = offsets_from_sizes(
        [sizes.get(list_id, 0) for list_id in range(num_lists)]
    )
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(dim, dim))).Q
    layout = IndexLayout(rotation, centroids, offsets, shard_rows)
    return Index(layout, settle(_build_pages(assigned_df, layout)))


def probes_for_recall(
    index: Index,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    sample_size: int = 256,
) -> int:
    """Estimate the minimum number of lists to probe to reach the target ``recall`` at ``k``.

    Ground truth is computed by brute force over all rows, for at most ``sample_size`` queries.
    """
    layout = index.layout
    sample = _collect_sample(_with_direction(queries), sample_size, seed=0)
    query_ids = sample["id"].to_numpy()
    unit_vectors = layout.directions(sample["vector"])

    def score_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (page for batch in batches for page in batch.to_struct_array()):
            ids, page_vectors = _unpack_page(page)
            scores = unit_vectors @ _normalize_rows(page_vectors).T
            candidate_idx = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
            query_idx, rank = np.nonzero(ids[candidate_idx] != query_ids[:, None])
            candidate_idx = candidate_idx[query_idx, rank]
            list_ids = np.full(len(query_idx), page["list"].as_py())
            columns = [
                query_idx,
                ids[candidate_idx],
                scores[query_idx, candidate_idx],
                list_ids,
            ]
            yield pa.record_batch(columns, ["query_id", "id", "score", "list"])

    scored_df = index.pages.mapInArrow(
        score_pages, "query_id long, id long, score double, list long"
    )
    neighbours = rank_top_k(scored_df, k).select("query_id", "list").toArrow()
    if not neighbours.num_rows:
        return 1
    list_ranks = np.argsort(
        np.argsort(-unit_vectors @ layout.centroids.T, axis=1), axis=1
    )
    required_probes = (
        1 + list_ranks[neighbours["query_id"].to_numpy(), neighbours["list"].to_numpy()]
    )
    probes = int(np.quantile(required_probes, recall, method="inverted_cdf"))
    sample_recall = (required_probes <= probes).mean()
    _LOG.info(
        "%d of %d lists hold %.3f of the neighbours",
        probes,
        len(layout.centroids),
        sample_recall,
    )
    return probes


def nearest(
    index: Index,
    queries: DataFrame,
    k: int,
    probes: int,
    significance: float = 0.002,
    batch_rows: int = 8192,
) -> DataFrame:
    """Return the approximate top ``k`` as ``query_id``, ``rank``, ``id`` and ``score``.

    Scores are exact cosine similarities. A query probes at least ``probes`` lists, and more if
    needed to cover ``k`` other rows. Self-matches are excluded, and ties go to the smaller id. Each
    pruning test drops a true neighbour with probability at most ``significance``. Components beyond
    the index's dimension are ignored.
    """
    layout = index.layout
    queries = _with_direction(queries)
    schema = f"id long, vector {_vector_type(queries)}, reach double, shard int"
    routed_df = queries.mapInArrow(
        partial(_route_queries, layout=layout, k=k, probes=probes), schema
    )
    thresholds = pruning_thresholds(len(layout.rotation), significance)
    search = partial(_search_shard, layout=layout, k=k, shares=thresholds)
    num_batches = required_partitions(queries.count(), batch_rows)
    return rank_top_k(
        search_shards(index.pages, routed_df, num_batches, search, "double"), k
    )


def _with_direction(vectors: DataFrame) -> DataFrame:
    """Keep valid non-zero vectors. Float32 is stored and shuffled as is, and upcast in tasks."""
    vector_type = (
        "array<float>" if _vector_type(vectors) == "array<float>" else "array<double>"
    )
    typed_df = vectors.select("id", col("vector").cast(vector_type))
    return filter_valid_vectors(typed_df.filter(exists("vector", lambda x: x != 0)))


def _vector_type(vectors: DataFrame) -> str:
    return dict(vectors.dtypes)["vector"]


def _to_double_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    return as_matrix(vectors, dim).astype(float, copy=False)


def _unpack_page(page: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    """Return a page's ids and their original vectors in double precision."""
    ids, components = (page[name].values.to_numpy() for name in ("ids", "components"))
    return ids, components.astype(float, copy=False).reshape(len(ids), -1)


def _collect_sample(df: DataFrame, sample_size: int, seed: int) -> pa.Table:
    return df.orderBy(xxhash64(lit(seed), "id"), "id").limit(sample_size).toArrow()


def _lengths(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(matrix).sum(axis=1))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(_lengths(matrix), np.finfo(float).tiny)[:, None]


def _split_into_chunks(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, required_partitions(len(rows), _ROWS_PER_CHUNK))


def _nearest_centroids(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            (chunk @ centroids.T).argmax(axis=1)
            for chunk in _split_into_chunks(unit_vectors)
        ]
    )


def _fit_centroids(sample: np.ndarray, num_lists: int) -> np.ndarray:
    """Run spherical k-means, seeded with the first rows. Empty clusters keep their centroid."""
    centroids = sample[:num_lists]
    for _ in range(_KMEANS_ITERATIONS):
        sums = _ROUNDING_TOLERANCE * centroids
        np.add.at(sums, _nearest_centroids(sample, centroids), sample)
        centroids = _normalize_rows(sums)
    return centroids


def _build_pages(assigned_df: DataFrame, layout: IndexLayout) -> DataFrame:
    def build_page(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        vectors = as_matrix(group["vector"], len(layout.rotation))
        blocks = to_column_blocks(
            _normalize_rows(vectors.astype(float)) @ layout.rotation
        )
        arrays = {
            "ids": group["id"].to_numpy(),
            "blocks": blocks,
            "components": vectors,
        }
        list_columns = {
            name: to_list_array(array.ravel(), [0, array.size])
            for name, array in arrays.items()
        }
        return pa.table(
            {"shard": group["shard"][:1], "list": group["list"][:1], **list_columns}
        )

    offsets = expr(f"array({', '.join(f'{offset}L' for offset in layout.bounds)})")
    start = offsets[col("list")]
    end = offsets[col("list") + 1]
    position = start + pmod(xxhash64("id"), end - start)
    shard = call_function("div", position, lit(layout.shard_rows)).cast("int")
    vector_type = _vector_type(assigned_df)
    schema = f"shard int, list long, ids array<long>, blocks array<float>, components {vector_type}"
    return (
        assigned_df.withColumn("shard", shard)
        .groupBy("shard", "list")
        .applyInArrow(build_page, schema)
    )


def _route_queries(
    batches: Iterator[pa.RecordBatch], layout: IndexLayout, k: int, probes: int
) -> Iterator[pa.RecordBatch]:
    """Emit each query once per probed shard. ``reach`` is the last probed centroid's cosine."""
    sizes = np.diff(layout.bounds)
    first_shard = layout.bounds[:-1] // layout.shard_rows
    last_shard = (layout.bounds[1:] - 1) // layout.shard_rows
    shard_counts = np.where(sizes, last_shard - first_shard + 1, 0)
    for batch in batches:
        for chunk in map(batch.take, _split_into_chunks(np.arange(len(batch)))):
            cosines = layout.directions(chunk["vector"]) @ layout.centroids.T
            order = np.argsort(-cosines, axis=1)
            min_last_rank = (np.cumsum(sizes[order], axis=1) <= k).sum(axis=1)
            last_rank = np.minimum(
                np.maximum(min_last_rank, probes - 1), len(sizes) - 1
            )
            min_cosine = np.take_along_axis(cosines, order, axis=1)[
                np.arange(len(chunk)), last_rank
            ]
            query_idx, list_ids = np.nonzero(cosines >= min_cosine[:, None])
            shards = ranges(first_shard[list_ids], shard_counts[list_ids])
            query_idx, shards, _ = count_row_items(
                np.repeat(query_idx, shard_counts[list_ids]), shards
            )
            routed = chunk.append_column("reach", pa.array(min_cosine)).take(query_idx)
            yield routed.append_column("shard", pa.array(shards, pa.int32()))


def _search_shard(
    pages: pa.Table, queries: pa.Table, layout: IndexLayout, k: int, shares: list[float]
) -> pa.Table:
    query_ids = queries["id"].to_numpy()
    min_cosine = queries["reach"].to_numpy()
    query_vectors = _to_double_matrix(queries["vector"], len(layout.rotation))
    unit_vectors = _normalize_rows(query_vectors)
    query_norms = _lengths(query_vectors)
    query_blocks = to_column_blocks(unit_vectors @ layout.rotation)
    top_k = TopKCandidates(len(query_ids), k)
    for page in pages.sort_by("list").to_struct_array():
        ids, page_vectors = _unpack_page(page)
        blocks = page["blocks"].values.to_numpy().reshape(-1, len(ids), BLOCK_WIDTH)
        page_norms = _lengths(page_vectors)
        probe_mask = (
            unit_vectors @ layout.centroids[page["list"].as_py()]
            >= min_cosine - _ROUNDING_TOLERANCE
        )
        for query_chunk, candidate_chunk in product(
            _split_into_chunks(np.flatnonzero(probe_mask)),
            _split_into_chunks(np.arange(len(ids))),
        ):
            radii = top_k.radii(query_chunk)
            query_idx, candidate_idx = prune_candidates(
                query_blocks[:, query_chunk], blocks[:, candidate_chunk], radii, shares
            )
            not_self = (
                query_ids[query_chunk[query_idx]] != ids[candidate_chunk[candidate_idx]]
            )
            query_idx = query_chunk[query_idx[not_self]]
            candidate_idx = candidate_chunk[candidate_idx[not_self]]
            dot_products = (query_vectors[query_idx] * page_vectors[candidate_idx]).sum(
                axis=1
            )
            cosines = dot_products / (
                query_norms[query_idx] * page_norms[candidate_idx]
            )
            top_k.offer(query_idx, ids[candidate_idx], cosines)
    query_idx, rank = np.nonzero(top_k.scores > -np.inf)
    columns = (
        query_ids[query_idx],
        top_k.ids[query_idx, rank],
        top_k.scores[query_idx, rank],
    )
    return pa.table(columns, ["query_id", "id", "score"])
