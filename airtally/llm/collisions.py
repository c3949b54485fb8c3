"""Find candidate passages in batches of documents from min-hash collisions between their windows.

Each function takes an Arrow batch of documents keyed by ``doc`` and ``version``, and yields dicts
of columns. A window's positions are the word offsets at which a passage can start. A window's
``source`` is the first document with the same signature.

There is about one window per four words, too many to store one per row. Instead, each row packs
the windows from one batch of documents (a ``lot``) that fall in one ``bucket`` of signatures.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from airtally.llm.alignment import MatchConfig
from airtally.llm.arrays import (
    change_mask,
    row_indices,
    chunk_slices,
    scramble,
    shingle_hashes,
)
from airtally.llm.compact_windows import (
    Intervals,
    compact_windows,
    overlapping_sets,
    find_weighted_overlaps,
    passage_starts,
)
from airtally.llm.texts import (
    to_binary_array,
    flatten_bytes,
    separated_bytes,
    split_words,
    text_chunk_slices,
)

# Passages that share more min-hashes also share three, and larger sets are far more numerous.
_MAX_SET_SIZE = 3
_WINDOWS_PER_CHUNK = 2**16
_LOT_WINDOWS = 2**19
_INT64_MAX = 2**63 - 1

_WINDOW_FIELDS = [("signature", "<i8"), ("first", "<i4"), ("end", "<i4")]
_DOC_FIELDS = [("doc", "<i8"), ("version", "<i8")]
_SOURCE_FIELDS = [("source", "<i8"), ("source_version", "<i8")]
_BUCKETED_DTYPE = np.dtype([*_WINDOW_FIELDS, ("known", "?"), *_DOC_FIELDS])
_SHARED_DTYPE = np.dtype([*_WINDOW_FIELDS, *_DOC_FIELDS, *_SOURCE_FIELDS])
_COLLISION_DTYPE = np.dtype([*_WINDOW_FIELDS, *_SOURCE_FIELDS])


class _Collisions:
    """The colliding windows (``own``) of a batch of documents, each with its ``source``."""

    def __init__(self, batch: pa.RecordBatch):
        windows, sizes = _unpack_records(batch["collisions"], _COLLISION_DTYPE)
        self.row = row_indices(sizes)
        self.doc, self.version = (
            batch[name].to_numpy()[self.row] for name in ("doc", "version")
        )
        self.source = windows["source"]
        self.source_version = windows["source_version"]
        self.signature = windows["signature"]
        self.own = Intervals(windows["first"], windows["end"])

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's (document, source) pair id, and the index of one window per pair."""
        order = np.lexsort((self.source_version, self.source, self.row))
        is_new_pair = change_mask(
            self.row[order], self.source[order], self.source_version[order]
        )
        pair_ids = np.empty(len(order), np.int64)
        pair_ids[order] = np.cumsum(is_new_pair) - 1
        return pair_ids, order[is_new_pair]


def minhash_set_size(likeness: MatchConfig) -> int:
    """Return the number of min-hashes two passages must share to belong to the same family."""
    return min(likeness.agreeing, _MAX_SET_SIZE)


def single_windows(
    batch: pa.RecordBatch, likeness: MatchConfig, buckets: int
) -> Iterator[dict]:
    """Compute compact windows for every hash function. The batch must be sorted and numbered."""
    batch = _deduplicate_batch(batch)
    texts = batch["text"]
    window_chunks = (
        _compute_windows(texts[chunk], chunk.start, likeness)
        for chunk in text_chunk_slices(texts)
    )
    return (
        _bucket_windows(batch, lot, buckets) for lot in _batch_windows(window_chunks)
    )


def combined_windows(
    batch: pa.RecordBatch, likeness: MatchConfig, buckets: int
) -> Iterator[dict]:
    """Intersect windows that have different sources, combining their min-hashes into a signature.

    Windows with the same source need no combining: any document with their min-hashes already
    joins that source's family. The batch must be sorted and numbered.
    """
    batch = _deduplicate_batch(batch)
    chunks = chunk_slices(
        _unpack_records(batch["collisions"], _COLLISION_DTYPE)[1], _WINDOWS_PER_CHUNK
    )
    window_chunks = (
        _combine_windows(batch[chunk], chunk.start, likeness) for chunk in chunks
    )
    return (
        _bucket_windows(batch, lot, buckets) for lot in _batch_windows(window_chunks)
    )


def shared_windows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield the windows whose signature also occurs in another document, grouped by lot.

    The batch must contain complete buckets.
    """
    windows, sizes = _unpack_records(batch["windows"], _BUCKETED_DTYPE)
    signature_ids, source, version = _find_first_docs(
        windows["signature"], windows["doc"], windows["version"]
    )
    is_duplicate = (windows["doc"] != source[signature_ids]) | (
        windows["version"] != version[signature_ids]
    )
    is_shared = np.zeros(len(source), bool)
    is_shared[signature_ids[is_duplicate | windows["known"]]] = True
    (indices,) = is_shared[signature_ids].nonzero()
    lot_ids = np.repeat(batch["lot"].to_numpy(), sizes)
    indices = indices[lot_ids[indices].argsort(kind="stable")]
    lot_ids = lot_ids[indices]
    signature_ids = signature_ids[indices]
    run_starts, packed = _pack_records(
        _attach_sources(
            windows.take(indices),
            source[signature_ids],
            version[signature_ids],
            _SHARED_DTYPE,
        ),
        lot_ids,
    )
    yield {"lot": lot_ids[run_starts], "windows": packed}


def by_document(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield each document's ``collisions``: its shared windows with their sources.

    The batch must contain complete lots. The first document with a signature in each lot already
    has the global source, which is propagated to the lot's other documents.
    """
    lot_starts = np.flatnonzero(change_mask(batch["lot"].to_numpy())).tolist()
    for start, end in pairwise([*lot_starts, len(batch)]):
        lot, _ = _unpack_records(batch["windows"][start:end], _SHARED_DTYPE)
        lot = lot.take(np.lexsort((lot["version"], lot["doc"])))
        signature_ids, source, version = _find_first_docs(
            lot["signature"], lot["source"], lot["source_version"]
        )
        collisions = _attach_sources(
            lot, source[signature_ids], version[signature_ids], _COLLISION_DTYPE
        )
        run_starts, packed = _pack_records(collisions, lot["doc"], lot["version"])
        yield {
            "doc": lot["doc"][run_starts],
            "version": lot["version"][run_starts],
            "collisions": packed,
        }


def candidates(
    batch: pa.RecordBatch, likeness: MatchConfig, agreeing: int
) -> Iterator[dict]:
    """Yield padded word ranges where at least ``agreeing`` windows have the same source."""
    collisions = _Collisions(batch)
    margin = likeness.min_words
    window_pair_ids, representatives = collisions.pairs()
    pair_ids, starts = find_weighted_overlaps(
        window_pair_ids, collisions.own, np.ones(len(window_pair_ids)), agreeing
    )
    ends = starts.end + likeness.min_words - 1
    padded = Intervals(np.maximum(starts.first - margin, 0), ends + margin)
    pair_ids, merged = find_weighted_overlaps(
        pair_ids, padded, np.ones(len(pair_ids)), 1
    )
    window_indices = representatives[pair_ids]
    yield {
        "doc": collisions.doc[window_indices],
        "version": collisions.version[window_indices],
        "source": collisions.source[window_indices],
        "source_version": collisions.source_version[window_indices],
        **merged._asdict(),
    }


def _compute_windows(
    texts: pa.Array, row_offset: int, likeness: MatchConfig
) -> np.ndarray:
    """Return the signature, row and ``[first, end)`` passage starts of each window in ``texts``."""
    words = split_words(*separated_bytes(texts))
    shingles = shingle_hashes(words.hashes.astype(np.uint32), likeness.shingle_words)
    text_spans = Intervals(
        words.bounds[:-1], words.bounds[1:] - likeness.shingle_words + 1
    )
    rows = row_indices(np.diff(words.bounds))[: len(shingles)]
    positions = np.arange(len(shingles)) - words.bounds[rows]
    windows = []
    for seed in range(likeness.hashes):
        hashes = scramble(shingles, seed)
        left, centre, right = compact_windows(
            hashes, positions, text_spans, likeness.width
        )
        row = rows[centre]
        starts = (
            np.array(passage_starts(left, centre, right, likeness.width))
            - words.bounds[row]
        )
        windows.append([hashes[centre].view(np.int64), row_offset + row, *starts])
    return np.concatenate(windows, axis=1)


def _combine_windows(
    batch: pa.RecordBatch, row_offset: int, likeness: MatchConfig
) -> np.ndarray:
    """Return the signature, row and ``[first, end)`` passage starts of each overlap in ``batch``."""
    collisions = _Collisions(batch)
    window_sets, intersections = overlapping_sets(
        collisions.row, collisions.own, minhash_set_size(likeness)
    )
    pair_ids = collisions.pairs()[0][window_sets]
    is_multi_source = (pair_ids != pair_ids[0]).any(axis=0)
    signature = collisions.signature[window_sets[:, is_multi_source]].sum(axis=0)
    return np.array(
        [
            signature,
            row_offset + collisions.row[window_sets[0, is_multi_source]],
            *intersections.at(is_multi_source),
        ]
    )


def _deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    is_first = change_mask(batch["doc"].to_numpy(), batch["version"].to_numpy())
    return batch if is_first.all() else batch.filter(is_first)


def _batch_windows(window_chunks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Buffer chunks into lots, flushing at ``_LOT_WINDOWS`` windows. Never yields an empty lot."""
    buffer, size = [], 0
    for windows in window_chunks:
        buffer.append(windows)
        size += windows.shape[1]
        if size >= _LOT_WINDOWS:
            lot = np.concatenate(buffer, axis=1)
            buffer = []
            size = 0
            yield lot
    if size:
        yield np.concatenate(buffer, axis=1)


def _bucket_windows(batch: pa.RecordBatch, lot: np.ndarray, buckets: int) -> dict:
    """Hash-partition a lot's windows into buckets by signature.

    Only the first document with each signature is compared across lots. The rest are already
    ``known`` to be shared and are salted, so that a common signature does not skew one task.
    The lot id is the ``number`` of one of its rows.
    """
    signature, row, first, end = lot
    doc, version, row_number = (
        batch[name].to_numpy() for name in ("doc", "version", "number")
    )
    unique_signatures, signature_ids = np.unique(signature, return_inverse=True)
    first_row = np.full(len(unique_signatures), len(batch))
    np.minimum.at(first_row, signature_ids, row)
    is_duplicate = row > first_row[signature_ids]
    salt = scramble((doc ^ version).view(np.uint64))[row] * is_duplicate
    bucket = ((signature.view(np.uint64) + salt) % buckets).astype(
        np.min_scalar_type(buckets)
    )
    is_shared = np.bincount(signature_ids, is_duplicate)[signature_ids] > 0
    windows = np.rec.fromarrays(
        [signature, first, end, is_shared, doc[row], version[row]], _BUCKETED_DTYPE
    )
    order = bucket.argsort(kind="stable")
    bucket = bucket[order]
    run_starts, packed = _pack_records(windows.take(order), bucket)
    lot_ids = np.full(len(run_starts), row_number[row[0]])
    return {"bucket": bucket[run_starts], "lot": lot_ids, "windows": packed}


def _find_first_docs(
    signature: np.ndarray, doc: np.ndarray, version: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each window's signature id, and the smallest (doc, version) for each id."""
    unique_signatures, signature_ids = np.unique(signature, return_inverse=True)
    first_doc, first_version = np.full((2, len(unique_signatures)), _INT64_MAX)
    np.minimum.at(first_doc, signature_ids, doc.copy())
    np.minimum.at(
        first_version,
        signature_ids,
        np.where(doc == first_doc[signature_ids], version, _INT64_MAX),
    )
    return signature_ids, first_doc, first_version


def _attach_sources(
    windows: np.ndarray, source: np.ndarray, version: np.ndarray, dtype: np.dtype
) -> np.ndarray:
    """Convert ``windows`` to records of ``dtype``, filling in its trailing source fields."""
    window_columns = (windows[name] for name in dtype.names[: -len(_SOURCE_FIELDS)])
    return np.rec.fromarrays([*window_columns, source, version], dtype)


def _pack_records(
    records: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the start of each run of equal ``keys``, and its records packed as one binary value."""
    (run_starts,) = change_mask(*keys).nonzero()
    return run_starts, to_binary_array(records, np.append(run_starts, len(records)))


def _unpack_records(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat record array and the record count of each value."""
    data, offsets = flatten_bytes(packed)
    return data.view(dtype), np.diff(offsets) // dtype.itemsize
