"""Tokenize batches of texts into words or terms without creating a Python object per token."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from degreewatch.llm.hashing import slice_hashes
from degreewatch.llm.ragged import Ragged

# Kana and Han ideographs, which are written without spaces between words.
_UNSPACED_SCRIPTS = range(0x3040, 0xA000)
_BMP_SIZE = 0x10000


def _case_fold_char(character: str) -> int:
    """Return the lowercase code point of a letter, mark or digit, or 0 for anything else."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


_CASE_FOLD_TABLE = np.array(
    [_case_fold_char(chr(code)) for code in range(_BMP_SIZE)], np.uint16
)


@dataclass(frozen=True)
class Tokens:
    """Token start and end offsets in a batch's flattened text, with token hashes per text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: Ragged


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_capital(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are uppercase ASCII letters."""
    return (data >= ord("A")) & (data <= ord("Z"))


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase the ASCII letters in UTF-8 texts."""
    return Ragged(
        texts.values | (is_capital(texts.values).view(np.uint8) << 5), texts.offsets
    )


def split_words(texts: Ragged) -> Tokens:
    """Split UTF-8 texts into words on ASCII whitespace."""
    return _tokens_from_mask(texts, ~is_space(texts.values), texts.offsets)


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode UTF-8 byte strings, replacing malformed sequences with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def to_code_points(texts: list[str]) -> Ragged:
    """Convert texts to a ragged array of Unicode code points."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return Ragged.of_lengths(
        code_points, np.array([len(text) for text in texts], np.int64)
    )


def case_fold(texts: Ragged) -> Ragged:
    """Lowercase code points, mapping everything except BMP letters, marks and digits to 0."""
    return Ragged(_CASE_FOLD_TABLE.take(texts.values, mode="clip"), texts.offsets)


def split_terms(folded: Ragged, breaks: np.ndarray | None = None) -> Tokens:
    """Split case-folded texts into terms: single ideographs and contiguous alphanumeric runs."""
    code_points = folded.values
    cjk_indices = np.flatnonzero(
        (code_points >= _UNSPACED_SCRIPTS.start)
        & (code_points < _UNSPACED_SCRIPTS.stop)
    )
    extra_breaks = [] if breaks is None else [breaks]
    return _tokens_from_mask(
        folded,
        code_points != 0,
        np.concatenate([folded.offsets, cjk_indices, cjk_indices + 1, *extra_breaks]),
    )


def _tokens_from_mask(texts: Ragged, mask: np.ndarray, breaks: np.ndarray) -> Tokens:
    """Build tokens from runs of true in ``mask``, splitting before each position in ``breaks``."""
    is_continuation = np.zeros(len(mask) + 1, bool)
    is_continuation[1:-1] = mask[1:] & mask[:-1]
    is_continuation[breaks] = False
    starts = np.flatnonzero(mask & ~is_continuation[:-1])
    ends = np.flatnonzero(mask & ~is_continuation[1:]) + 1
    hashes = slice_hashes(texts.values, starts, ends)
    return Tokens(starts, ends, Ragged(hashes, np.searchsorted(starts, texts.offsets)))
