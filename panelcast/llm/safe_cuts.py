"""Find positions where UTF-8 text can be split without changing its tokenization."""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
from tokenizers import AddedToken

_NEVER, _ALWAYS, _BY_CHARACTERS = range(3)
_OTHER, _WORD_END, _MARK = range(3)

# Characters are decoded only in spans longer than this that have no byte-level split point.
_LONGEST_USUAL_WORD = 256

# Non-ASCII whitespace characters as big-endian integers, keyed by UTF-8 byte length.
_MULTIBYTE_SPACES = {
    length: [
        int.from_bytes(encoded)
        for code_point in range(0x80, 0x3001)
        if chr(code_point).isspace()
        and len(encoded := chr(code_point).encode()) == length
    ]
    for length in (2, 3)
}


@dataclass(frozen=True)
class SplitRule:
    """A lookup table of whether it is safe to split ``between`` each pair of adjacent bytes."""

    between: np.ndarray

    @classmethod
    def never(cls) -> SplitRule:
        return cls(np.full((256, 256), _NEVER, np.uint8))

    @classmethod
    def at_word_ends(cls, added_tokens: Iterable[AddedToken]) -> SplitRule:
        """Split before whitespace, and between an alphanumeric and punctuation, in any script.

        Splits must not fall inside or next to a string that the tokenizer treats as an added token.
        """
        alphanumerics = list((string.ascii_letters + string.digits).encode())
        punctuation = list(string.punctuation.encode())
        continuation_bytes = range(0x80, 0xC0)
        lead_bytes = range(0xC0, 0xF0)
        table = cls.never().between
        table[
            np.ix_([*alphanumerics, *continuation_bytes], [*punctuation, *lead_bytes])
        ] = _BY_CHARACTERS
        table[np.ix_(alphanumerics, punctuation)] = _ALWAYS
        table[ord("!") :, list(b" \t\n\r")] = _ALWAYS
        for token in added_tokens:
            if token.rstrip or token.single_word or token.normalized:
                return cls.never()
            for pair in pairwise(token.content.encode()):
                table[pair] = _NEVER
        return cls(table)

    @classmethod
    def where_no_token_spans(cls, tokens: Iterable[bytes]) -> SplitRule:
        """Split at character boundaries that no token spans, for tokenizers without word splitting."""
        table = np.full((256, 256), _ALWAYS, np.uint8)
        table[:, 0x80:0xC0] = _NEVER
        for pair in {pair for token in tokens for pair in pairwise(token)}:
            table[pair] = _NEVER
        return cls(table)

    def places(self, window: np.ndarray) -> np.ndarray:
        """Return a mask of safe split positions in ``0..len(window)``. Whitespace runs stay intact."""
        split_types = np.full(len(window) + 1, _NEVER, np.uint8)
        split_types[1:-1] = self.between.take(
            window[:-1].astype(np.uint16) << 8 | window[1:]
        )
        is_split = split_types == _ALWAYS
        after_multibyte = 1 + np.flatnonzero(is_split[1:] & (window >= 0x80))
        is_split[_find_multibyte_space_ends(window, after_multibyte)] = False

        boundaries = np.concatenate([[0], np.flatnonzero(is_split), [len(window)]])
        for span_idx in np.flatnonzero(np.diff(boundaries) > _LONGEST_USUAL_WORD):
            start, stop = boundaries[span_idx : span_idx + 2]
            candidates = start + _find_punctuation_boundaries(window[start:stop])
            is_split[candidates[split_types[candidates] == _BY_CHARACTERS]] = True
        return is_split


def _find_multibyte_space_ends(window: np.ndarray, positions: np.ndarray) -> np.ndarray:
    suffix = window[positions - 1].astype(np.int32)
    is_space = np.zeros(len(positions), bool)
    for length, spaces in _MULTIBYTE_SPACES.items():
        suffix |= window.take(positions - length, mode="clip").astype(np.int32) << (
            8 * (length - 1)
        )
        is_space |= np.isin(suffix, spaces)
    return positions[is_space]


def _find_punctuation_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets where punctuation follows a letter or digit."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    first, second, third = (
        data.take(starts + n, mode="clip").astype(np.int32) for n in range(3)
    )
    length = np.diff(starts, append=len(data))
    two_byte_code = (first & 0x1F) << 6 | second & 0x3F
    is_two_byte = (first >= 0xC0) & (first < 0xE0)
    is_three_byte = (first >= 0xE0) & (first < 0xF0)
    is_complete = [
        first < 0x80,
        is_two_byte & (length == 2),
        is_three_byte & (length == 3),
    ]
    code_points = np.select(
        is_complete, [first, two_byte_code, two_byte_code << 6 | third & 0x3F]
    )
    classes = _build_character_classes()[code_points]
    return starts[1:][(classes[:-1] == _WORD_END) & (classes[1:] == _MARK)]


@cache
def _build_character_classes() -> np.ndarray:
    """Classify each BMP character, using ``_OTHER`` if its forms or Unicode versions disagree."""

    def classify(character: str) -> int:
        forms = character + character.lower() + unicodedata.normalize("NFKC", character)
        categories = {unicodedata.category(char)[0] for char in forms}
        categories.add(unicodedata.ucd_3_2_0.category(character)[0])
        return (
            _WORD_END
            if categories <= {"L", "N"}
            else _MARK if categories == {"P"} else _OTHER
        )

    return np.array(
        [classify(chr(code_point)) for code_point in range(1 << 16)], np.uint8
    )
