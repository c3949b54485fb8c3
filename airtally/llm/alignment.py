"""Verify a candidate duplicate passage by aligning it with its source text."""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from airtally.llm.arrays import offsets_from_sizes, find_true_runs, shingle_hashes
from airtally.llm.compact_windows import Intervals

_ROUNDING_TOLERANCE = 1e-6
_SLACK = 0.01


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and MinHash settings for duplicate passage detection.

    Two passages match if both have at least ``min_words`` words, they start and end with the same
    shingles, and their shingles have a Jaccard similarity of at least ``similarity``. Passages are
    compared if ``agreeing`` of their ``hashes`` MinHash values are equal. The defaults give 98%
    recall for the shortest, least similar matches, and higher recall for all others.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 6
    agreeing: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.shingle_words <= self.min_words:
            raise ValueError("a shingle must fit in the shortest passage")
        if not 0 < self.agreeing <= self.hashes <= 256:
            raise ValueError(
                "there must be as many hashes as are to agree, and at most 256"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def max_gap(self) -> int:
        """The limit on consecutive mismatched shingles, keeping unique text out of long matches."""
        return round((1 - self.similarity) * self.min_words) + self.shingle_words - 1


class ShingleMatches(NamedTuple):
    """The shingles of two texts. ``own[i]`` occurs in ``other`` at ``places[low[i]:high[i]]``.

    Each shingle's positions are in ascending order.
    """

    own: np.ndarray
    other: np.ndarray
    places: np.ndarray
    low: np.ndarray
    high: np.ndarray


def find_matching_spans(matches: ShingleMatches, likeness: MatchConfig) -> list[tuple]:
    """Return the word spans of a text that have an exact or near duplicate in the source text."""
    target, source, positions, low, high = matches
    if min(len(target), len(source)) < likeness.width:
        return []
    if low[0] < high[0] and _common_prefix_length(
        target, source[positions[low[0]] :]
    ) == len(target):
        return [(0, len(target) + likeness.shingle_words - 1)]
    spans = []
    # Chaining can only miss an exact match when a shingle occurs more than once in the source.
    if (high - low).max() > 1:
        target_hashes, source_hashes = (
            shingle_hashes(side.astype(np.uint64), likeness.width)
            for side in (target, source)
        )
        source_hashes.sort()
        is_exact = (
            source_hashes.take(source_hashes.searchsorted(target_hashes), mode="clip")
            == target_hashes
        )
        spans = [
            (start, end + likeness.min_words - 1)
            for start, end in find_true_runs(is_exact).tolist()
        ]
        if is_exact.all():
            return spans
    return merge_spans(sorted([*spans, *_find_chained_spans(matches, likeness)]))


def find_candidate_intervals(
    runs: Intervals, likeness: MatchConfig, source_positions: Intervals | None = None
) -> Intervals:
    """Return the shingle intervals a match could span, given the ``runs`` shared with a source.

    Uses an upper bound on the similarity in ``find_similar_spans``: every shared shingle is paired,
    and the source span is as short as the runs' ``source_positions`` allow. Without positions, the
    source span is assumed to contain only the shared shingles. Extending a match to a whole run
    never lowers its similarity, so only run boundaries need to be checked.
    """

    def suffix_max(values: np.ndarray) -> np.ndarray:
        return np.maximum.accumulate(values[::-1])[::-1]

    threshold = likeness.similarity
    width = likeness.width
    sizes = runs.end - runs.first
    exceeds_max_gap = runs.first[1:] - runs.end[:-1] > likeness.max_gap
    if exceeds_max_gap.all():
        return runs.at(sizes >= width)
    shared = offsets_from_sizes(sizes)
    source_starts, source_ends = source_positions or (shared[:-1], shared[1:])
    # Penalise each gap over max_gap so heavily that no span can cross it.
    gap_penalty = offsets_from_sizes(exceeds_max_gap) * (
        2 * shared[-1] + source_starts.max()
    )
    start_scores = (
        (1 + threshold) * shared[:-1]
        - threshold * (runs.first + source_starts)
        - gap_penalty
        - _SLACK
    )
    end_scores = (
        (1 + threshold) * shared[1:]
        - threshold * (runs.end + source_ends)
        - gap_penalty
    )
    min_start_scores = np.minimum.accumulate(np.concatenate([[np.inf], start_scores]))
    max_end_scores = suffix_max(np.concatenate([end_scores, [-np.inf]]))
    start_scores[
        start_scores > max_end_scores[runs.end.searchsorted(runs.first + width)]
    ] = np.inf
    end_scores[
        end_scores
        < min_start_scores[runs.first.searchsorted(runs.end - width, "right")]
    ] = -np.inf
    best_start_scores = np.minimum.accumulate(start_scores)
    best_end_scores = suffix_max(end_scores)
    ends = runs.end.copy()
    np.copyto(
        ends[:-1], runs.first[1:], where=best_start_scores[:-1] <= best_end_scores[1:]
    )
    return Intervals(runs.first, ends).at(best_start_scores <= best_end_scores)


def merge_spans(spans: list[tuple]) -> list[tuple]:
    """Merge sorted spans that overlap or are adjacent, keeping the first span's extra fields."""
    merged = []
    for start, end, *rest in spans:
        if merged and start <= merged[-1][1]:
            start, prev_end, *rest = merged.pop()
            end = max(end, prev_end)
        merged.append((start, end, *rest))
    return merged


def find_similar_spans(
    words: np.ndarray, source_words: np.ndarray, likeness: MatchConfig
) -> Iterator[tuple[int, int]]:
    """Return the spans of ``words`` that match a span of ``source_words``.

    Shingles are paired one-to-one and in order, so similarity is never overestimated.
    """
    target, source = (
        shingle_hashes(side, likeness.shingle_words) for side in (words, source_words)
    )
    positions = np.argsort(source, kind="stable")
    low, high = (
        np.searchsorted(source[positions], target, side) for side in ("left", "right")
    )
    return _find_chained_spans(
        ShingleMatches(target, source, positions, low, high), likeness
    )


def _find_chained_spans(
    matches: ShingleMatches, likeness: MatchConfig
) -> Iterator[tuple[int, int]]:
    """Yield the longest matching word span starting at each run of each chain."""
    threshold = likeness.similarity
    width = likeness.width
    for chain in _build_chains(matches, likeness.max_gap):
        if _run_ends(chain[-1])[0] - chain[0][0] < width:
            continue
        start_scores, end_scores, shared = [], [], 0
        # Split "shared >= threshold * (sum of lengths - shared)" into start and end scores.
        for start, source_start, length in chain:
            start_scores.append(
                (1 + threshold) * shared - threshold * (start + source_start)
            )
            shared += length
            end_scores.append(
                (1 + threshold) * shared
                - threshold * (start + source_start + 2 * length)
            )
        reversed_suffix_max = list(accumulate(reversed(end_scores), max))
        for (start, source_start, _), start_score in zip(chain, start_scores):
            end, source_end = _run_ends(
                chain[
                    -1
                    - bisect_left(
                        reversed_suffix_max, start_score - _ROUNDING_TOLERANCE
                    )
                ]
            )
            if min(end - start, source_end - source_start) >= width:
                yield start, end + likeness.shingle_words - 1


def _build_chains(
    matches: ShingleMatches, max_gap: int
) -> Iterator[list[tuple[int, ...]]]:
    """Yield chains of shared ``(start, source_start, length)`` runs at most ``max_gap`` apart.

    A shingle that cannot extend a chain starts a new one, with the whole run around its first
    occurrence in the source. Earlier chains stay open, so a phrase that also occurs elsewhere does
    not break them.
    """
    target, source, positions, low, high = matches
    # Scalar access is several times faster through a memoryview.
    matched, positions, low, high = map(
        memoryview, (*(low < high).nonzero(), positions, low, high)
    )
    chains, end = [], 0
    while (next_idx := bisect_left(matched, end)) < len(matched):
        start = matched[next_idx]
        candidates = positions[low[start] : high[start]]
        while chains and start - _run_ends(chains[0][-1])[0] > max_gap:
            yield chains.pop(0)
        for chain_idx in reversed(range(len(chains))):
            end, source_end = _run_ends(chains[chain_idx][-1])
            cutoff_idx = bisect_left(candidates, source_end + max_gap + 1)
            if within_gap := candidates[
                bisect_left(candidates, source_end) : cutoff_idx
            ]:
                expected_pos = source_end + start - end
                _, source_start = min(
                    (abs(pos - expected_pos), pos) for pos in within_gap
                )
                chain = chains.pop(chain_idx)
                break
        else:
            left_extension = _common_prefix_length(
                target[:start][::-1], source[: candidates[0]][::-1]
            )
            chain = []
            start = start - left_extension
            source_start = candidates[0] - left_extension
        length = _common_prefix_length(target[start:], source[source_start:])
        chain.append((start, source_start, length))
        chains.append(chain)
        end = start + length
    yield from chains


def _run_ends(run: tuple[int, ...]) -> tuple[int, int]:
    start, source_start, length = run
    return start + length, source_start + length


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the arrays' common prefix, in time proportional to that length."""
    max_length, size = min(len(left), len(right)), 0
    while size < max_length:
        size = min(4 * size + 256, max_length)
        (mismatches,) = (left[:size] != right[:size]).nonzero()
        if len(mismatches):
            return int(mismatches[0])
    return max_length
