"""Word hashes of whole texts, computed with numpy over the raw bytes.

A word is a run of bytes other than ASCII white space (``\\x20`` and ``\\x09-\\x0D``), the same words
as ``bytes.split()`` gives.  Hashes are equal on every machine and in every run, so tasks that a
lost executor repeats agree with those that finished.
"""

from __future__ import annotations

import re

import numpy as np

CHUNK_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SPACE_BYTE = re.compile(rb"[\t-\r ]")
_BYTE_VALUES = np.random.PCG64(20).random_raw(256)
_BYTE_VALUES[_SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE_BASE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse (modulo 2^64) up to the largest chunk seen so far."""
    if len(_POWERS[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, _INVERSE_BASE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _POWERS[k] = np.multiply.accumulate(table)
    return _POWERS[0], _POWERS[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread differences over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(31))


def _chunk_hashes(data: bytes) -> np.ndarray:
    raw = np.frombuffer(data, np.uint8)
    space = _SPACE[raw]
    begins = ~space
    begins[1:] &= space[:-1]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64)
    powers, inverse = _powers(len(raw))
    sums = np.add.reduceat(_BYTE_VALUES[raw] * powers[: len(raw)], starts)
    return mix(sums * inverse[starts])


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash for each word of a UTF-8 text, in order.  Memory stays bounded for long texts."""
    if len(data) <= CHUNK_BYTES:
        return _chunk_hashes(data)
    parts, start = [], 0
    while start < len(data):
        cut = _SPACE_BYTE.search(data, start + CHUNK_BYTES)
        end = cut.start() if cut else len(data)
        parts.append(_chunk_hashes(data[start:end]))
        start = end
    return np.concatenate(parts)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive words; empty when the text has fewer words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, width):
        total *= _BASE
        total += hashes[k : n + k]
    return mix(total)


def covered(n_words: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Which words lie in a window that begins at one of the distinct ``starts``."""
    edges = np.zeros(n_words + 1, np.int32)
    edges[starts] += 1
    np.subtract.at(edges, np.minimum(starts + width, n_words), 1)
    return np.cumsum(edges[:-1]) > 0
