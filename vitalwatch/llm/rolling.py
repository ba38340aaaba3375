"""Vectorised rolling hashes over byte strings and word sequences.

A sequence of 64-bit symbols has the prefix hash
``prefix[i] = sum(symbol[j] * BASE**j for j < i)`` modulo 2**64, so the hash of
any stretch follows from two prefix values and one power of the base.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
#: One random 64-bit value per byte, the same in every process.
BYTE_VALUES = np.random.default_rng(20240115).integers(1, 1 << 63, 256, dtype=np.uint64)
#: Bytes that separate words: space, and tab to carriage return.
BREAKS = np.isin(np.arange(256), [32, *range(9, 14)])
#: As BREAKS, and all other ASCII that is not a letter or a digit.
LOOSE_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_powers = np.ones((2, 1), np.uint64)


def powers(count: int) -> np.ndarray:
    """BASE**i and BASE**-i for i < count."""
    global _powers
    if _powers.shape[1] < count:
        grown = np.ones((2, max(count, 1 << 16)), np.uint64)
        grown[0, 1:] = BASE
        grown[1, 1:] = pow(BASE, -1, 1 << 64)
        _powers = np.cumprod(grown, axis=1, dtype=np.uint64)
    return _powers[:, :count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def prefix_hash(symbols: np.ndarray) -> np.ndarray:
    out = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers(len(symbols))[0], out=out[1:])
    return out


def stretch_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the stretches [start, end)."""
    return (prefix[end] - prefix[start]) * powers(len(prefix))[1][start]


def gram_hash(prefix: np.ndarray, size: int) -> np.ndarray:
    """Mixed hash of each run of `size` symbols."""
    count = len(prefix) - size
    if count <= 0:
        return np.empty(0, np.uint64)
    return mix((prefix[size:] - prefix[:count]) * powers(len(prefix))[1][:count])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each `width` successive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def word_bounds(data: np.ndarray, breaks: np.ndarray = BREAKS) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word, and the byte after its last."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~breaks[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(data: np.ndarray, breaks: np.ndarray = BREAKS) -> np.ndarray:
    """One mixed 64-bit hash per word of UTF-8 bytes."""
    starts, ends = word_bounds(data, breaks)
    if not len(starts):
        return np.empty(0, np.uint64)
    return mix(stretch_hash(prefix_hash(BYTE_VALUES[data]), starts, ends))
