"""Utilities for converting text columns to flat arrays of bytes, code points and words."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airtally.llm.arrays import chunk_slices, span_hashes

# Words are delimited by ASCII whitespace: space, and tab through carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
GAP_PATTERN = r"[\x20\x09-\x0D]*"

# Texts are processed in chunks of this size to limit memory use per task.
PORTION_BYTES = 2**20

LETTER, NUMBER, OTHER, SPACE = range(4)


class Words(NamedTuple):
    """Tokenized texts: each word's byte range and hash, and each text's word offsets."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def text_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices of about ``PORTION_BYTES`` each, without splitting any text."""
    return chunk_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, PORTION_BYTES
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array holding each row's raw bytes."""
    byte_offsets = (offsets * data.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def separated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten ``texts`` to bytes, appending a space to each so that no word spans two texts."""
    filled = texts.cast(pa.binary()).fill_null(b"")
    return flatten_bytes(pc.binary_join_element_wise(filled, b"", b" "))


def find_word_boundaries(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Tokenize the output of ``separated_bytes``. Word hashes are ASCII case-insensitive."""
    starts, ends = find_word_boundaries(data)
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
    return Words(
        starts,
        ends,
        span_hashes(lowercased, starts, ends),
        np.searchsorted(starts, offsets),
    )


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode valid UTF-8 into code points and their starting byte offsets."""
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return points, np.flatnonzero(data & 0xC0 != 0x80)


def character_classes() -> np.ndarray:
    """Build a lookup table classifying each code point as letter, number, whitespace or other."""
    points = np.arange(0x110000, dtype="<u4")
    points[0xD800:0xE000] = 0
    data = np.frombuffer(points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = to_binary_array(data, np.append(code_points(data)[1], len(data))).cast(
        pa.string()
    )
    classes = np.full(len(points), OTHER, np.uint8)
    predicates = {
        LETTER: pc.utf8_is_alpha,
        NUMBER: pc.utf8_is_numeric,
        SPACE: pc.utf8_is_space,
    }
    for char_class, predicate in predicates.items():
        classes[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    # Arrow, like Python, treats the four information separators as whitespace. Unicode does not.
    classes[0x1C:0x20] = OTHER
    return classes
