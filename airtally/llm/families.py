"""Match each excerpt in a family against the excerpts of all earlier documents in that family.

Aligning every pair would be slow, so an inverted index of shingles prunes the sources that cannot
match any word not already removed. All remaining sources are aligned using the same index.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import cached_property

import numpy as np

from airtally.llm.alignment import (
    MatchConfig,
    ShingleMatches,
    find_matching_spans,
    find_candidate_intervals,
)
from airtally.llm.arrays import (
    offsets_from_sizes,
    change_mask,
    row_indices,
    chunk_slices,
    ranges,
    find_true_runs,
    span_hashes,
)
from airtally.llm.compact_windows import Intervals

_FLAGS_PER_CHUNK = 2**15
_DEPTH_GROWTH_FACTOR = 8


class ExcerptFamily:
    """An inverted shingle index over excerpts, given as word hashes and sorted by document.

    Equal shingles share a shingle id (``_kinds``). A posting (``_holdings``) pairs a shingle id
    with an excerpt that contains it.
    """

    def __init__(self, excerpts: list[np.ndarray], likeness: MatchConfig):
        self._likeness = likeness
        lengths = np.array([len(words) for words in excerpts])
        self._sizes = np.maximum(lengths - likeness.shingle_words + 1, 0)
        offsets = offsets_from_sizes(self._sizes)
        excerpt_ids = row_indices(self._sizes)
        positions = np.arange(offsets[-1]) - offsets[excerpt_ids]
        starts = offsets_from_sizes(lengths)[excerpt_ids] + positions
        shingles = span_hashes(
            np.concatenate(excerpts), starts, starts + likeness.shingle_words
        )
        order = shingles.argsort()
        is_new_shingle = change_mask(shingles[order])
        shingle_ids = is_new_shingle.cumsum() - 1
        index_bits = len(order).bit_length()
        # Ordering equal shingles in a second pass is much faster than a stable sort.
        order = np.sort(shingle_ids << index_bits | order) & 2**index_bits - 1
        postings = shingle_ids * len(excerpts) + excerpt_ids[order]
        (posting_starts,) = change_mask(postings).nonzero()
        self._holdings, (self._starts,) = (
            postings[posting_starts],
            is_new_shingle[posting_starts].nonzero(),
        )
        # Each posting's range of positions. The last range is empty, for the missing sentinel -1.
        posting_offsets = np.concatenate([posting_starts, [len(order)] * 2])
        self._places = positions[order]
        self._ranges = Intervals(posting_offsets[:-1], posting_offsets[1:])
        flat_postings = np.empty_like(order)
        flat_shingle_ids = np.empty_like(order)
        flat_postings[order], flat_shingle_ids[order] = (
            row_indices(posting_offsets[1:] - posting_offsets[:-1]),
            shingle_ids,
        )
        excerpt_spans = list(map(slice, offsets[:-1].tolist(), offsets[1:].tolist()))
        self._held, self._kinds = (
            [flat[span] for span in excerpt_spans]
            for flat in (flat_postings, flat_shingle_ids)
        )
        self._columns = np.full(len(self._starts), -1)

    def repeats(
        self, excerpt_id: int, num_sources: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start, end, source) spans covering all matches with the first ``num_sources`` excerpts.

        Each shingle's posting list is probed to increasing depth, until the shingle is removed or
        the list is exhausted.
        """
        shingle_ids = self._kinds[excerpt_id]
        num_excerpts = len(self._kinds)
        likeness = self._likeness
        starts = self._starts[shingle_ids]
        ends = self._held[excerpt_id]
        if num_sources != excerpt_id:
            ends = self._holdings.searchsorted(shingle_ids * num_excerpts + num_sources)
        source_counts = ends - starts
        intervals = find_candidate_intervals(
            Intervals(*find_true_runs(source_counts > 0).T), likeness
        )
        matchable = np.zeros(len(shingle_ids), bool)
        uncovered = np.ones(len(shingle_ids), bool)
        for start, end in zip(intervals.first.tolist(), intervals.end.tolist()):
            matchable[start:end] = True
        uncovered_words = np.ones(len(shingle_ids) + likeness.shingle_words - 1, bool)
        visited = np.zeros(num_sources, bool)
        depth = 0
        probe_mask = matchable
        while len(probes := np.flatnonzero(probe_mask & (source_counts > depth))):
            if depth > 1:
                is_rare = source_counts <= depth
                pruned = self._overlay.hopeless(
                    shingle_ids, ~is_rare, depth, uncovered
                )[:num_sources]
                pruned[
                    self._holdings[ranges(starts[is_rare], source_counts[is_rare])]
                    % num_excerpts
                ] = False
                visited |= pruned
                if visited.all():
                    return
            next_depth = _DEPTH_GROWTH_FACTOR * depth + 1
            posting_indices = ranges(
                starts[probes] + depth,
                np.minimum(source_counts[probes], next_depth) - depth,
            )
            hit_counts = np.bincount(
                self._holdings[posting_indices] % num_excerpts, minlength=num_sources
            )
            (sources,) = ((hit_counts > 0) & ~visited).nonzero()
            visited[sources], depth = True, next_depth
            sources = sources[(-hit_counts[sources]).argsort(kind="stable")]
            for source, offset, matches in self._pairings(
                shingle_ids, sources, uncovered
            ):
                for start, end in find_matching_spans(matches, likeness):
                    if uncovered_words[offset + start : offset + end].any():
                        uncovered_words[offset + start : offset + end] = False
                        yield offset + start, offset + end, source
                uncovered[:] = uncovered_words[: len(shingle_ids)]
                for word_offset in range(1, likeness.shingle_words):
                    uncovered |= uncovered_words[
                        word_offset : word_offset + len(shingle_ids)
                    ]
                if not (matchable & uncovered).any():
                    return
            probe_mask = self._telling(matchable, uncovered)

    @cached_property
    def _overlay(self) -> "_Overlay":
        excerpt_counts = np.diff(self._starts, append=len(self._holdings))
        return _Overlay(self._kinds, excerpt_counts, self._likeness)

    def _telling(self, matchable: np.ndarray, uncovered: np.ndarray) -> np.ndarray:
        """Return a mask of shingles to probe: a source must contain one to cover any new word.

        A match can bridge a short gap between two covered spans without containing any shingle
        from that gap.
        """
        probe_mask = matchable & uncovered
        max_gap = self._likeness.max_gap
        if probe_mask.any():
            for start, end in find_true_runs(uncovered).tolist():
                if end - start <= max_gap and end < len(uncovered) and matchable[start]:
                    probe_mask[max(end - max_gap - 1, 0) : start] = True
        return probe_mask

    def _pairings(
        self, shingle_ids: np.ndarray, sources: np.ndarray, uncovered: np.ndarray
    ) -> Iterator[tuple[int, int, ShingleMatches]]:
        """Yield (source, offset, matches) for each source that could match an uncovered shingle.

        The caller may update ``uncovered`` in place between sources.
        """
        sizes = self._sizes[sources] + len(shingle_ids)
        chunks = (
            chunk_slices(sizes, _FLAGS_PER_CHUNK)
            if sizes.sum() > _FLAGS_PER_CHUNK
            else [slice(None)]
        )
        for source_batch in (sources[chunk].tolist() for chunk in chunks):
            postings = self._looked_up(shingle_ids, source_batch)
            rows, intervals = self._reaches(postings)
            while len(rows) and len(
                candidate_rows := rows[_any_in_intervals(intervals, uncovered)]
            ):
                row = int(candidate_rows[0])
                low, high = rows.searchsorted([row, row + 1]).tolist()
                span = slice(int(intervals.first[low]), int(intervals.end[high - 1]))
                source_shingle_ids = self._kinds[source_batch[row]]
                position_ranges = self._ranges.at(postings[row, span])
                yield source_batch[row], span.start, ShingleMatches(
                    shingle_ids[span],
                    source_shingle_ids,
                    self._places,
                    *position_ranges,
                )
                rows = rows[high:]
                intervals = intervals.at(slice(high, None))

    def _looked_up(self, shingle_ids: np.ndarray, sources: list[int]) -> np.ndarray:
        """Return one row per source with its posting for each of ``shingle_ids``, or -1 if missing.

        Each row is padded with a gap too long for a match, so the matrix can be searched flattened.
        """
        postings = np.full(
            (len(sources), len(shingle_ids) + self._likeness.max_gap + 1), -1
        )
        self._columns[shingle_ids] = positions = np.arange(len(shingle_ids))
        for row, source in zip(postings, sources):
            row[self._columns[self._kinds[source]]] = self._held[source]
        columns = self._columns[shingle_ids]
        self._columns[shingle_ids] = postings[:, -1] = -1
        (duplicates,) = (columns != positions).nonzero()
        if len(duplicates):
            postings[:, duplicates] = postings[:, columns[duplicates]]
        return postings

    def _reaches(self, postings: np.ndarray) -> tuple[np.ndarray, Intervals]:
        """Return the rows and intervals where ``postings`` has enough shingles for a match."""
        (hit_indices,) = (postings.ravel() >= 0).nonzero()
        low, high = self._ranges.at(postings.ravel()[hit_indices])
        min_positions = self._places[low]
        max_positions = self._places[high - 1]
        first, last = _find_consecutive_runs(hit_indices, min_positions, max_positions)
        runs = Intervals(hit_indices[first], hit_indices[last] + 1)
        intervals = find_candidate_intervals(
            runs,
            self._likeness,
            Intervals(max_positions[first], min_positions[last] + 1),
        )
        rows, starts = np.divmod(intervals.first, postings.shape[1])
        return rows, Intervals(starts, starts + intervals.end - intervals.first)


class _Overlay:
    """A reference alignment of excerpts that gives each shingle id a position on a shared axis.

    An excerpt's drift is the range of offsets between its own positions and the reference. None of
    its spans is shorter than on the reference by more than the drift, so one bound applies to all
    sources with the same drift.
    """

    def __init__(
        self,
        excerpts: list[np.ndarray],
        excerpt_counts: np.ndarray,
        likeness: MatchConfig,
    ):
        self._excerpts = excerpts
        self._holders = excerpt_counts
        self._likeness = likeness
        self._drifts = {}
        self._positions = np.zeros_like(excerpt_counts)
        weights = np.zeros_like(excerpt_counts)
        for shingle_ids in filter(len, excerpts):
            anchor, (unseen,) = (
                weights[shingle_ids].argmax(),
                (weights[shingle_ids] == 0).nonzero(),
            )
            self._positions[shingle_ids[unseen]] = (
                self._positions[shingle_ids[anchor]] - anchor + unseen
            )
            weights[shingle_ids] = excerpt_counts[shingle_ids]

    def hopeless(
        self,
        shingle_ids: np.ndarray,
        is_common: np.ndarray,
        depth: int,
        uncovered: np.ndarray,
    ) -> np.ndarray:
        """Flag the excerpts that cannot match an uncovered shingle using common shingles alone.

        Each shingle marked in ``is_common`` must occur in more than ``depth`` excerpts.
        """

        def can_match(drift: int) -> bool:
            source_bounds = Intervals(positions[first] + drift, positions[last] + 1)
            return _any_in_intervals(
                find_candidate_intervals(runs, self._likeness, source_bounds), uncovered
            ).any()

        if depth not in self._drifts:
            drifts = [self._drift(excerpt, depth) for excerpt in self._excerpts]
            self._drifts[depth] = np.unique(drifts, return_inverse=True)
        drifts, ranks = self._drifts[depth]
        (common_indices,) = is_common.nonzero()
        positions = self._positions[shingle_ids[common_indices]]
        first, last = _find_consecutive_runs(common_indices, positions)
        runs = Intervals(common_indices[first], common_indices[last] + 1)
        return ranks < bisect_left(drifts, True, key=can_match)

    def _drift(self, shingle_ids: np.ndarray, depth: int) -> int:
        """Compute an excerpt's drift over the shingles that occur in more than ``depth`` excerpts."""
        (positions,) = (self._holders[shingle_ids] > depth).nonzero()
        return (
            np.ptp(self._positions[shingle_ids[positions]] - positions)
            if len(positions)
            else 0
        )


def _find_consecutive_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last row index of each run in which every column increments by one."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] - column[:-1] != 1
    (boundaries,) = is_boundary.nonzero()
    return boundaries[:-1], boundaries[1:] - 1


def _any_in_intervals(intervals: Intervals, mask: np.ndarray) -> np.ndarray:
    """Return whether ``mask`` has a true value within each interval."""
    (positions,) = mask.nonzero()
    return positions.searchsorted(intervals.first) < positions.searchsorted(
        intervals.end
    )
