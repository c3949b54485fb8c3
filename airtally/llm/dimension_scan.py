"""Scan a list of vectors one block of dimensions at a time, pruning candidates early.

After a random rotation, the fraction of a squared distance in the leading dimensions follows a
known Beta distribution. A partial distance therefore tests the hypothesis that a candidate is as
close as the current k-th best. Rejected candidates are pruned without reading their remaining
dimensions.
"""

import numpy as np

from airtally.llm.arrays import offsets_from_sizes

BLOCK_WIDTH = 32
# Error bound for single-precision distances between rotated unit vectors.
_ROUNDING_TOLERANCE = 1e-4
_GRID = 2**14


def to_column_blocks(rotated: np.ndarray) -> np.ndarray:
    """Reshape vectors to ``[block, vector, dimension]``, making each block contiguous in memory."""
    blocks = rotated.astype(np.float32).reshape(
        -1, rotated.shape[1] // BLOCK_WIDTH, BLOCK_WIDTH
    )
    return np.ascontiguousarray(blocks.swapaxes(0, 1))


def pruning_thresholds(num_dims: int, significance: float) -> list[float]:
    """Return the distance fraction exceeded with probability ``significance`` after each block."""
    grid = (np.arange(_GRID) + 0.5) / _GRID
    thresholds = []
    for scanned_dims in range(BLOCK_WIDTH, num_dims, BLOCK_WIDTH):
        log_density = (scanned_dims / 2 - 1) * np.log(grid) + (
            (num_dims - scanned_dims) / 2 - 1
        ) * np.log1p(-grid)
        cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
        thresholds.append(
            grid[
                np.searchsorted(
                    cumulative_mass, (1 - significance) * cumulative_mass[-1]
                )
            ]
        )
    return [*thresholds, 1.0]


def prune_candidates(
    queries: np.ndarray, candidates: np.ndarray, radii: np.ndarray, shares: list[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) index pairs that pass the pruning test after every block.

    ``queries`` and ``candidates`` come from ``to_column_blocks``, and ``shares`` from
    ``pruning_thresholds``. ``radii`` holds the squared distance cutoff of each query.
    """
    squared_norms = np.square(queries[0]).sum(axis=1)[:, None] + np.square(
        candidates[0]
    ).sum(axis=1)
    partial_distances = squared_norms - 2 * queries[0] @ candidates[0].T
    query_indices, candidate_indices = np.nonzero(
        partial_distances <= radii[:, None] * shares[0] + _ROUNDING_TOLERANCE
    )
    distances = partial_distances[query_indices, candidate_indices]
    for query_block, candidate_block, threshold in zip(
        queries[1:], candidates[1:], shares[1:]
    ):
        diffs = query_block.take(query_indices, axis=0) - candidate_block.take(
            candidate_indices, axis=0
        )
        distances += np.einsum("ij,ij->i", diffs, diffs)
        in_range = distances <= radii[query_indices] * threshold + _ROUNDING_TOLERANCE
        query_indices = query_indices[in_range]
        candidate_indices = candidate_indices[in_range]
        distances = distances[in_range]
    return query_indices, candidate_indices


class TopKCandidates:
    """Running top ``k`` candidates per query, by highest cosine similarity, then smallest id."""

    def __init__(self, num_queries: int, k: int):
        self.scores = np.full((num_queries, k), -np.inf)
        self.ids = np.zeros((num_queries, k), np.int64)

    def radii(self, query_indices: np.ndarray) -> np.ndarray:
        """Return each query's squared distance to its k-th best candidate, assuming unit vectors."""
        return 2 - 2 * self.scores[query_indices, -1]

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge one candidate per entry of ``query_indices`` into the top k."""
        k = self.ids.shape[1]
        unique_queries, counts = np.unique(query_indices, return_counts=True)
        ids = np.append(self.ids[unique_queries], ids)
        scores = np.append(self.scores[unique_queries], scores)
        order = np.lexsort(
            (ids, -scores, np.append(np.repeat(unique_queries, k), query_indices))
        )
        top_indices = order[offsets_from_sizes(counts + k)[:-1, None] + np.arange(k)]
        self.ids[unique_queries], self.scores[unique_queries] = (
            ids[top_indices],
            scores[top_indices],
        )
