"""Structural text features that distinguish prose from lists, boilerplate and noise."""

import string

import numpy as np

from airtally.llm.arrays import (
    row_indices,
    count_row_items,
    shingle_hashes,
    span_hashes,
)
from airtally.llm.texts import Words

_SENTENCE_MARKS = ".,;:?'\""
_BYTE_KINDS = (
    string.ascii_uppercase,
    string.digits,
    _SENTENCE_MARKS,
    "".join(mark for mark in string.punctuation if mark not in _SENTENCE_MARKS),
    "\n",
)
_SHORT_WORD, _LONG_WORD = 3, 20
_PHRASE_WORDS = 4
NUM_STATISTICS = len(_BYTE_KINDS) + 10


def structure_statistics(
    data: np.ndarray, offsets: np.ndarray, words: Words
) -> np.ndarray:
    """Return one feature row per text: byte, word and line ratios, then log-scaled lengths."""
    num_texts = len(offsets) - 1
    word_counts = np.diff(words.bounds)
    rows = row_indices(word_counts)
    lengths = words.ends - words.starts

    def sum_per_text(text_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, values, num_texts)

    def count_duplicates(text_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        text_ids, _, counts = count_row_items(text_ids, hashes)
        return sum_per_text(text_ids, counts - 1)

    distinct_rows, _, counts = count_row_items(rows, words.hashes)
    max_word_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_word_repeats, distinct_rows, counts - 1)
    phrases = shingle_hashes(words.hashes, _PHRASE_WORDS)
    valid_starts = np.flatnonzero(rows[: len(phrases)] == rows[_PHRASE_WORDS - 1 :])
    consecutive_repeats = (words.hashes[1:] == words.hashes[:-1]) & (
        rows[1:] == rows[:-1]
    )
    word_features = [
        sum_per_text(rows, lengths == 1),
        sum_per_text(rows, (lengths > 1) & (lengths <= _SHORT_WORD)),
        sum_per_text(rows, lengths > _LONG_WORD),
        sum_per_text(distinct_rows, counts - 1),
        max_word_repeats,
        sum_per_text(rows[1:], consecutive_repeats),
        count_duplicates(rows[valid_starts], phrases[valid_starts]),
    ]
    line_offsets = np.union1d(
        words.bounds, np.searchsorted(words.starts, np.flatnonzero(data == 0x0A))
    )
    line_rows = rows[line_offsets[:-1]]
    line_hashes = span_hashes(words.hashes, line_offsets[:-1], line_offsets[1:])
    return np.column_stack(
        [
            _byte_counts(data, offsets) / np.diff(offsets)[:, None],
            np.transpose(word_features) / np.maximum(word_counts, 1)[:, None],
            count_duplicates(line_rows, line_hashes)
            / np.maximum(np.bincount(line_rows, None, num_texts), 1),
            np.log1p(sum_per_text(rows, lengths) / np.maximum(word_counts, 1)),
            np.log1p(word_counts),
        ]
    )


def _byte_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    kind_lookup = np.full(256, -1, np.int8)
    for kind, characters in enumerate(_BYTE_KINDS):
        kind_lookup[list(characters.encode())] = kind
    kinds = kind_lookup.take(data)
    positions = np.flatnonzero(kinds >= 0)
    flat_indices = (
        row_indices(np.diff(np.searchsorted(positions, offsets))) * len(_BYTE_KINDS)
        + kinds[positions]
    )
    shape = len(offsets) - 1, len(_BYTE_KINDS)
    return np.bincount(flat_indices, minlength=np.prod(shape)).reshape(shape)
