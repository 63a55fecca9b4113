"""Case and punctuation normalization for text represented as code point arrays."""

import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from fareloom.llm.arrays import hash_runs, lengths_to_offsets

NEWLINE, SPACE = ord("\n"), ord(" ")


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class CharacterMap:
    """Applies a scalar function to arrays of code points, calling it once per distinct character."""

    def __init__(self, function: Callable[[int], int], dtype: type):
        self._function = function
        self._latin = np.array([function(code) for code in range(256)], dtype)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        mapped = self._latin.take(codes, mode="clip")
        non_latin1 = np.flatnonzero(codes >= len(self._latin))
        if len(non_latin1):
            distinct, inverse = np.unique(codes[non_latin1], return_inverse=True)
            mapped[non_latin1] = np.array(
                [self._function(code) for code in distinct.tolist()], mapped.dtype
            )[inverse]
        return mapped


def _fold_code_point(code: int) -> int:
    if code == NEWLINE:
        return NEWLINE
    return (
        ord(chr(code).lower()[0])
        if unicodedata.category(chr(code))[0] in "LMN"
        else SPACE
    )


# Lowercases letters, keeps digits, marks and newlines, and maps everything else to spaces. Offsets are preserved.
fold_code_points = CharacterMap(_fold_code_point, np.uint32)


class _LetterTranslationTable(dict):
    def __missing__(self, code: int) -> int | None:
        return self.setdefault(
            code, folded if (folded := _fold_code_point(code)) > SPACE else None
        )


_LETTER_TABLE = _LetterTranslationTable()
_LATIN1_FOLD_TABLE = bytes(map(_fold_code_point, range(256)))
_LATIN1_DELETE_BYTES = bytes(
    code for code in range(256) if _LATIN1_FOLD_TABLE[code] <= SPACE
)


def normalize_letters(text: str) -> str:
    """Lowercase the text and remove everything except letters, marks and digits."""
    try:
        return (
            text.encode("latin-1")
            .translate(_LATIN1_FOLD_TABLE, _LATIN1_DELETE_BYTES)
            .decode("latin-1")
        )
    except UnicodeEncodeError:
        return text.translate(_LETTER_TABLE)


def normalize_words(text: str) -> list[str]:
    """Split the text into lowercase tokens of consecutive letters, marks and digits."""
    return fold_code_points(to_code_points(text)).tobytes().decode("utf-32-le").split()


class JoinedTexts(NamedTuple):
    """Texts concatenated into one code point array, each terminated by a newline."""

    codes: np.ndarray
    starts: np.ndarray

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position."""
        return np.searchsorted(self.starts, positions, "right") - 1


def join_texts(texts: Sequence[str]) -> JoinedTexts:
    """Concatenate texts and record their start offsets."""
    lengths = np.array([len(text) + 1 for text in texts], np.int64)
    return JoinedTexts(
        to_code_points("\n".join([*texts, ""])), lengths_to_offsets(lengths)
    )


class WordSpans(NamedTuple):
    """Start and end offsets, hashes and concatenated characters of the normalized words in a code point array."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    letters: np.ndarray


def find_words(codes: np.ndarray) -> WordSpans:
    """Locate and hash the words that `normalize_words` would return."""
    folded = fold_code_points(codes)
    is_word_char = folded > SPACE
    boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False, append=False))
    starts = boundaries[::2]
    ends = boundaries[1::2]
    letters = folded[is_word_char]
    return WordSpans(starts, ends, hash_runs(letters, ends - starts), letters)
