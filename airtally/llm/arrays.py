"""NumPy building blocks for the work inside tasks: ragged arrays and hashes.

A ragged array is a flat array with ``bounds``: row ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB
_INVERSE_GOLDEN = pow(_GOLDEN, -1, 2**64)


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """The bounds of rows of these sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def row_indices(sizes: np.ndarray) -> np.ndarray:
    """The row of each item, for rows of these sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for every pair, end to end."""
    bounds = offsets_from_sizes(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """True for the first row, and for each that differs from the one before in some column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def find_true_runs(flags: np.ndarray) -> np.ndarray:
    """The start and end of each run of true flags, one run to a row."""
    padded = np.concatenate([[False], flags, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)


def count_row_items(
    rows: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct row and item, and how often it occurs. Only an item's lowest 40 bits count."""
    bits = 40
    keys = rows << bits | items.astype(np.int64) & 2**bits - 1
    found, counts = np.unique(keys, return_counts=True)
    return found >> bits, found & 2**bits - 1, counts


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into runs whose sizes, apart from the last row's, add up to less than ``limit``."""
    starts = np.flatnonzero(change_mask(offsets_from_sizes(sizes)[:-1] // limit))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def list_sizes(lists: pa.Array) -> np.ndarray:
    """The length of each list; 0 for a null."""
    return lists.value_lengths().fill_null(0).to_numpy()


def to_list_array(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A ragged array as an Arrow column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)


def scramble(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply one of a family of random-looking permutations of the 64-bit numbers."""
    mixed = values + np.uint64((seed + 1) * _GOLDEN % 2**64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(_FIRST_MIX)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(_SECOND_MIX)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]``, at a cost that does not depend on its length.

    It is a polynomial in the values, taken as the difference of two prefix sums.
    """
    count = len(values)
    powers = np.cumprod(np.full(count + 1, _GOLDEN, np.uint64))
    prefixes = np.zeros(count + 1, np.uint64)
    np.cumsum((values + np.uint64(1)) * powers[:count], out=prefixes[1:])
    unshift = powers[count - starts] * np.uint64(pow(_INVERSE_GOLDEN, count, 2**64))
    return scramble((prefixes[ends] - prefixes[starts]) * unshift)


def shingle_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` tokens, in order."""
    starts = np.arange(max(len(tokens) - length + 1, 0))
    return span_hashes(tokens, starts, starts + length)
