"""Byte-level BPE encoding and decoding, using the ranks from a ``.tiktoken`` file.

Neither operation needs a shuffle. Each task pre-tokenizes its texts into pieces, applies the merges
once per distinct piece, and caches the result for reuse within the task.
"""

import base64
import heapq
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from airtally.files import FileSystem
from airtally.llm.arrays import (
    to_list_array,
    offsets_from_sizes,
    list_sizes,
    chunk_slices,
)
from airtally.llm.pretokenise import Pretokenizer
from airtally.llm.texts import (
    to_binary_array,
    flatten_bytes,
    separated_bytes,
    text_chunk_slices,
)

_ID = np.dtype("<i4")
_NO_MERGE = 2**31 - 1
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1
# Vectorized merging handles one pair per piece per pass. Longer pieces would need too many passes.
_SHORT_PIECE_BYTES = 32
_PIECE_CACHE_SIZE = 500_000
_TOKENS_PER_CHUNK = 2**19


class Tokenizer:
    """A BPE tokenizer that uses each token's rank as its id and has no special tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._splitter = Pretokenizer.build()
        self._gap = max(ranks.values()) + 1
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank, b"") for rank in range(self._gap)], pa.binary()
        )
        self._lengths = np.diff(flatten_bytes(self._tokens)[1])
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = [
            (ranks[token[:split]] << _POSITION_BITS | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs, self._merged = np.array(
            [*sorted(merges), (2**63 - 1, _NO_MERGE)]
        ).T.copy()

    def encode(
        self, texts: pa.Array, cache: dict[bytes, bytes]
    ) -> tuple[pa.Array, pa.Array]:
        """Return each text's token ids and the byte offset at which each token starts."""
        data, text_offsets = separated_bytes(texts)
        piece_offsets = np.append(
            self._splitter.piece_starts(data, text_offsets), len(data)
        )
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        first_pieces = np.searchsorted(piece_offsets, text_offsets)
        is_separator = np.zeros(len(pieces), bool)
        is_separator[first_pieces[1:] - 1] = True
        distinct_ids = self._ids_of(pieces.dictionary.to_pylist(), cache)
        piece_indices = pa.array(pieces.indices.to_numpy(), mask=is_separator)
        packed, packed_offsets = flatten_bytes(distinct_ids.take(piece_indices))
        ids = packed.view(_ID)
        row_offsets = packed_offsets[first_pieces] // _ID.itemsize
        starts = offsets_from_sizes(self._lengths[ids])
        byte_offsets = starts[:-1] - np.repeat(
            starts[row_offsets[:-1]], np.diff(row_offsets)
        )
        return to_list_array(ids, row_offsets), to_list_array(
            byte_offsets.astype(np.int32), row_offsets
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes. An out-of-range id raises an error."""
        data, token_offsets = flatten_bytes(self._tokens.take(ids.flatten()))
        return to_binary_array(data, token_offsets[offsets_from_sizes(list_sizes(ids))])

    def _ids_of(self, pieces: list[bytes], cache: dict[bytes, bytes]) -> pa.Array:
        if len(cache) > _PIECE_CACHE_SIZE:
            cache.clear()
        short_pieces = []
        for piece in [piece for piece in pieces if piece not in cache]:
            if piece in self._ranks:
                cache[piece] = self._ranks[piece].to_bytes(_ID.itemsize, "little")
            elif len(piece) > _SHORT_PIECE_BYTES:
                cache[piece] = self._merge_long(piece)
            else:
                short_pieces.append(piece)
        if short_pieces:
            cache.update(zip(short_pieces, self._merge_short(short_pieces)))
        return pa.array([cache[piece] for piece in pieces], pa.large_binary())

    def _merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """Merge the lowest-rank pair in every piece, leftmost first, until no merges remain.

        The pieces are concatenated, each followed by a sentinel id that never merges.
        """
        offsets = offsets_from_sizes(np.array([len(piece) + 1 for piece in pieces]))
        ids = self._byte_ids[np.frombuffer(b" ".join([*pieces, b""]), np.uint8)]
        ids[offsets[1:] - 1] = self._gap
        merges = self._merge_of(ids, np.roll(ids, -1))
        while True:
            sort_keys = merges << _POSITION_BITS | np.arange(len(ids))
            best_pos = np.minimum.reduceat(sort_keys, offsets[:-1]) & _POSITION_MASK
            can_merge = merges[best_pos] != _NO_MERGE
            if not can_merge.any():
                break
            pos = best_pos[can_merge]
            ids[pos] = merges[pos]
            merges[pos - 1] = self._merge_of(ids[pos - 1], ids[pos])
            merges[pos] = self._merge_of(ids[pos], ids[pos + 2])
            ids = np.delete(ids, pos + 1)
            merges = np.delete(merges, pos + 1)
            offsets -= offsets_from_sizes(can_merge)
        packed = ids.astype(_ID).tobytes()
        packed_offsets = (offsets * _ID.itemsize).tolist()
        return [
            packed[start : end - _ID.itemsize]
            for start, end in pairwise(packed_offsets)
        ]

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << _POSITION_BITS | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NO_MERGE)

    def _merge_long(self, piece: bytes) -> bytes:
        """Apply BPE merges to one piece of any length, using a heap and a linked list of tokens."""
        size = len(piece)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size + 1))
        merges, heap = [_NO_MERGE] * size, []

        def push_merge(start: int) -> None:
            end = next_pos[next_pos[start]]
            pair = piece[start:end] if end <= size else None
            merges[start] = self._ranks.get(pair, _NO_MERGE)
            if merges[start] != _NO_MERGE:
                heapq.heappush(heap, merges[start] << _POSITION_BITS | start)

        for start in range(size):
            push_merge(start)
        while heap:
            rank, start = divmod(heapq.heappop(heap), 2**_POSITION_BITS)
            if merges[start] == rank:
                merges[next_pos[start]] = _NO_MERGE
                next_pos[start] = next_pos[next_pos[start]]
                prev_pos[next_pos[start]] = start
                push_merge(start)
                if start:
                    push_merge(prev_pos[start])
        ids, start = [], 0
        while start < size:
            ids.append(self._ranks[piece[start : next_pos[start]]])
            start = next_pos[start]
        return np.array(ids, _ID).tobytes()


def load_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Load a tokenizer from a file with one Base64-encoded token and its rank per line."""
    lines = (
        line.split()
        for line in FileSystem(spark, path).read_text(path).splitlines()
        if line
    )
    return Tokenizer({base64.b64decode(token): int(rank) for token, rank in lines})


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens``, token ``ids`` and their byte ``offsets``.

    ``ids[a:b]`` decode to the text's bytes from ``offsets[a]`` up to ``offsets[b]``. A null or
    empty text has no tokens. Bytes that are not valid UTF-8 become replacement characters.
    """

    def build_columns(ids: pa.Array, offsets: pa.Array) -> dict[str, pa.Array]:
        return {"ids": ids, "offsets": offsets}

    return _map_tokenized(
        docs, tokenizer, build_columns, "ids array<int>, offsets array<int>"
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode every row as ``encode`` does and decode it again, in the same task.

    Returns ``doc_id``, ``n_tokens``, the ``decoded`` bytes, and ``packed_ids``: the ids as
    little-endian 32-bit integers, the format used in token files.
    """

    def build_columns(ids: pa.Array, _: pa.Array) -> dict[str, pa.Array]:
        packed = to_binary_array(
            np.asarray(ids.flatten(), _ID), offsets_from_sizes(list_sizes(ids))
        )
        return {"packed_ids": packed, "decoded": tokenizer.decode(ids)}

    return _map_tokenized(
        docs, tokenizer, build_columns, "packed_ids binary, decoded binary"
    )


def decode_tokens(ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode a column of token id lists to bytes. A null list decodes to empty bytes."""

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        chunks = chunk_slices(list_sizes(id_lists), _TOKENS_PER_CHUNK)
        return pa.concat_arrays([tokenizer.decode(id_lists[chunk]) for chunk in chunks])

    return decode(ids)


def _map_tokenized(
    docs: DataFrame,
    tokenizer: Tokenizer,
    build_columns: Callable[..., dict],
    schema: str,
) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``n_tokens`` and ``build_columns(ids, offsets)``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = {}
        for batch in batches:
            for chunk in text_chunk_slices(batch["text"]):
                ids, offsets = tokenizer.encode(batch["text"][chunk], cache)
                counts = list_sizes(ids).astype(np.int64)
                base_columns = {"doc_id": batch["doc_id"][chunk], "n_tokens": counts}
                yield pa.record_batch(base_columns | build_columns(ids, offsets))

    texts_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        make_valid_utf8("text").alias("text"),
    )
    return texts_df.mapInArrow(encode_batches, f"doc_id long, n_tokens long, {schema}")
