"""64-bit hashes of the words of a text and of runs of neighbouring words."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_BYTE = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
#: True for the bytes that separate words: ASCII white space.
WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: White space, punctuation and control characters; bytes of non-ASCII letters belong to words.
NOT_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        _powers = tuple(
            np.concatenate([[np.uint64(1)], np.cumprod(np.full(size - 1, x, np.uint64))]) for x in (_BASE, _INVERSE)
        )
    return _powers


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> _HALF)) * _MIX
    return (h ^ (h >> _HALF)) * _MIX


def word_hashes(data: bytes, separators: np.ndarray = WHITE_SPACE) -> np.ndarray:
    """A hash of each word, in order, from prefix sums of a polynomial over the bytes."""
    raw = np.frombuffer(data, np.uint8)
    if not len(raw):
        return np.empty(0, np.uint64)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], separators[raw], [True]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _powers_to(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[raw] * power[: len(raw)], out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` neighbouring words, by its first word's position.

    Fewer words than that give none.
    """
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    h = np.full(n, length, np.uint64)
    for i in range(length):
        h = h * np.uint64(_BASE) + words[i : i + n]
    return _mixed(h)


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word runs.

    A-Z count as lower case, and words end at ASCII white space. A text with
    fewer words than ``length`` gives its whole word sequence as one run; a null
    text or one without words gives none.
    """
    words = word_hashes((text or "").encode().lower())
    return np.unique(run_hashes(words, min(length, len(words)))) if len(words) else words
