"""Compact windows, and the interval joins that turn their collisions into candidate passages.

In the Cartesian tree of a text's token hashes, each node is the minimum hash between its ``left``
and ``right`` bounds. Every subsequence in that range that contains the node's ``centre`` has the
same min-hash, so one compact window represents them all. Only nodes at least as wide as a passage
are needed, and a text has about two of them per passage length.
"""

from typing import NamedTuple

import numpy as np

from airtally.llm.arrays import ranges

_LOW_BITS = 32
_LOW_MASK = 2**_LOW_BITS - 1
# Break ties by position times this odd constant, so that a run of equal tokens is split evenly.
_TIE_BREAKER = 0x9E3779B1


class Intervals(NamedTuple):
    """Half-open position ranges ``[first, end)``."""

    first: np.ndarray
    end: np.ndarray

    def at(self, selector: np.ndarray) -> "Intervals":
        """Select intervals by index array, boolean mask or slice."""
        return Intervals(self.first[selector], self.end[selector])

    def set_apart(self, group_ids: np.ndarray) -> "Intervals":
        """Offset the intervals by group id, so that different groups never overlap."""
        return Intervals(
            group_ids << _LOW_BITS | self.first, group_ids << _LOW_BITS | self.end
        )


def compact_windows(
    hashes: np.ndarray, positions: np.ndarray, text_spans: Intervals, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left, centre and right of each tree node spanning at least ``width`` tokens.

    ``text_spans`` gives each text's range in ``hashes``, and ``positions`` gives each token's
    offset within its text. All trees are built together, one level at a time.
    """
    tie_breakers = (positions * _TIE_BREAKER & _LOW_MASK).astype(np.uint64)
    keys = np.append(hashes >> _LOW_BITS << _LOW_BITS | tie_breakers, np.uint64(0))
    mod_inverse = pow(_TIE_BREAKER, -1, 2**_LOW_BITS)
    spans = np.column_stack(text_spans)
    levels = [np.empty((0, 3), np.int64)]
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= width]):
        left, right = spans.T
        min_keys = np.minimum.reduceat(keys[: right[-1] + 1], spans.ravel())[::2]
        centre = (
            left
            - positions[left]
            + (min_keys * mod_inverse & _LOW_MASK).astype(np.int64)
        )
        levels.append(np.column_stack([left, centre, right]))
        spans = np.column_stack([left, centre, centre + 1, right]).reshape(-1, 2)
    return tuple(np.concatenate(levels).T)


def passage_starts(
    left: np.ndarray, centre: np.ndarray, right: np.ndarray, width: int
) -> Intervals:
    """Return the start positions of each window's subsequences of exactly ``width`` tokens."""
    return Intervals(
        np.maximum(left, centre - width + 1), np.minimum(centre, right - width) + 1
    )


def find_weighted_overlaps(
    group_ids: np.ndarray, intervals: Intervals, weights: np.ndarray, min_weight: int
) -> tuple[np.ndarray, Intervals]:
    """Return the group ids and ranges where a group's total weight is at least ``min_weight``."""
    endpoints = np.concatenate(intervals.set_apart(group_ids))
    endpoints, endpoint_ids = np.unique(endpoints, return_inverse=True)
    meets_threshold = (
        np.cumsum(np.bincount(endpoint_ids, np.concatenate([weights, -weights])))
        >= min_weight
    )
    bounds = endpoints[np.diff(meets_threshold, prepend=False)]
    return bounds[::2] >> _LOW_BITS, Intervals(
        bounds[::2] & _LOW_MASK, bounds[1::2] & _LOW_MASK
    )


def overlapping_sets(
    group_ids: np.ndarray, intervals: Intervals, size: int
) -> tuple[np.ndarray, Intervals]:
    """Find every set of ``size`` overlapping intervals within a group.

    Returns the interval indices, one column per set, and the intersection of each set. A position
    lies in one window per hash function, so each window overlaps only a few others.
    """
    shifted = intervals.set_apart(group_ids)
    order = np.argsort(shifted.first)
    shifted = shifted.at(order)
    sets = np.arange(len(order))[None]
    end = shifted.end
    for _ in range(size - 1):
        next_index = sets[-1] + 1
        overlap_counts = np.searchsorted(shifted.first, end) - next_index
        sets = np.vstack(
            [
                np.repeat(sets, overlap_counts, axis=1),
                ranges(next_index, overlap_counts),
            ]
        )
        end = np.minimum(np.repeat(end, overlap_counts), shifted.end[sets[-1]])
    return order[sets], Intervals(shifted.first[sets[-1]] & _LOW_MASK, end & _LOW_MASK)
