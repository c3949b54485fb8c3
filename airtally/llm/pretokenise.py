r"""Split text into the pieces that byte-level BPE encodes separately, without a regex engine.

The pieces are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

The pattern's lookahead is encoded in the character classes, so a finite automaton can detect where
pieces start. Each class defines a state transition function. Function composition is associative,
so a prefix scan computes all states with a few array operations.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from airtally.llm.texts import OTHER, SPACE, character_classes, code_points

# Lookahead classes: the last whitespace before non-whitespace (a literal space, or any other kind);
# an apostrophe starting a one- or two-letter contraction suffix; the end of a text.
_LAST_BLANK, _LAST_SPACE, _SHORT_CONTRACTION, _LONG_CONTRACTION, _END = range(4, 9)
_CLASSES = range(9)

# Within a run of letters, numbers, other characters or whitespace, the state equals that class.
_BETWEEN_PIECES, _AFTER_BLANK, _ONE_TO_GO, _TWO_TO_GO = range(4, 8)
_STATES = range(8)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@dataclass(frozen=True)
class Pretokenizer:
    """Lookup tables for the automaton. Transition function ids start with the character classes."""

    classes: np.ndarray
    composed: np.ndarray
    opens_piece: np.ndarray

    @classmethod
    def build(cls) -> Self:
        """Build the tables by closing the transitions under composition (a few hundred in all)."""
        transitions = [
            tuple(_transition(state, char_class)[0] for state in _STATES)
            for char_class in _CLASSES
        ]
        for first in transitions:
            for second in transitions[: len(_CLASSES)]:
                if _compose_transitions(first, second) not in transitions:
                    transitions.append(_compose_transitions(first, second))
        ids = {transition: index for index, transition in enumerate(transitions)}
        composed = [
            [ids[_compose_transitions(a, b)] for b in transitions] for a in transitions
        ]
        is_start = [
            [_transition(f[_BETWEEN_PIECES], char_class)[1] for char_class in _CLASSES]
            for f in transitions
        ]
        return cls(
            character_classes(), np.array(composed, np.uint16), np.array(is_start)
        )

    def piece_starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return piece start offsets in ``separated_bytes`` output. Each separator is one piece."""
        codepoints, byte_offsets = code_points(data)
        char_classes = self.classes.take(codepoints)
        char_classes[np.searchsorted(byte_offsets, bounds[1:] - 1)] = _END
        _apply_lookahead(codepoints, char_classes)
        is_start = _table_lookup(
            self.opens_piece, self._scan(char_classes)[:-1], char_classes[1:]
        )
        return byte_offsets[np.append(True, is_start)]

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compose every prefix: combine adjacent pairs, scan recursively, then fill in the rest."""
        if len(transitions) < 2:
            return transitions
        pair_prefixes = self._scan(
            _table_lookup(self.composed, transitions[:-1:2], transitions[1::2])
        )
        prefixes = transitions.astype(self.composed.dtype)
        prefixes[1::2] = pair_prefixes
        prefixes[2::2] = _table_lookup(
            self.composed, prefixes[1:-1:2], transitions[2::2]
        )
        return prefixes


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether the character starts a piece."""
    if char_class == _END:
        return _BETWEEN_PIECES, True
    if state in (_ONE_TO_GO, _TWO_TO_GO):
        return (_ONE_TO_GO if state == _TWO_TO_GO else _BETWEEN_PIECES), False
    if char_class in (_LAST_BLANK, _LAST_SPACE):
        return (_AFTER_BLANK if char_class == _LAST_BLANK else _BETWEEN_PIECES), True
    if char_class in (_SHORT_CONTRACTION, _LONG_CONTRACTION):
        if state in (OTHER, _AFTER_BLANK):
            return OTHER, False
        return (_ONE_TO_GO if char_class == _SHORT_CONTRACTION else _TWO_TO_GO), True
    return char_class, state not in (char_class, _AFTER_BLANK)


def _apply_lookahead(codepoints: np.ndarray, char_classes: np.ndarray) -> None:
    """Update ``char_classes`` in place with the lookahead classes.

    Each text ends with a separator, which no contraction can span.
    """
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & (char_classes[1:] != _END)
    )
    char_classes[last_spaces] = np.where(
        codepoints[last_spaces] == ord(" "), _LAST_BLANK, _LAST_SPACE
    )
    apostrophes = np.flatnonzero(codepoints == ord("'"))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[codepoints[matches + offset] == ord(letter)]
        char_classes[matches] = (
            _SHORT_CONTRACTION if len(suffix) == 1 else _LONG_CONTRACTION
        )


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _table_lookup(
    table: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    return table.take(rows * np.intp(table.shape[1]) + columns)
