"""Hashes of many substrings at once, from running polynomial sums modulo 2**64."""

from __future__ import annotations

import numpy as np

#: Longest text whose substrings are hashed at a time; callers cut longer ones.
PIECE = 1 << 20

_BYTES = np.random.default_rng(20_240_517).integers(1, 1 << 63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_tables: dict[str, np.ndarray] = {}


def _powers(name: str, length: int) -> np.ndarray:
    """Powers of the base, or of its inverse."""
    if len(_tables.get(name, ())) < length:
        factors = np.full(max(length, 2 * PIECE), _BASE if name == "up" else pow(_BASE, -1, 1 << 64), np.uint64)
        factors[0] = 1
        _tables[name] = np.multiply.accumulate(factors)
    return _tables[name][:length]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running_sums(piece: np.ndarray) -> np.ndarray:
    """Sums over all prefixes of a byte array, the empty one included."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[piece] * _powers("up", len(piece)), dtype=np.uint64)])


def spans(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of bytes that depends on its content only."""
    return mix((sums[ends] - sums[starts]) * _powers("down", len(sums))[starts])


def windows(sums: np.ndarray, width: int) -> np.ndarray:
    """The hash of every span of ``width`` bytes."""
    return mix((sums[width:] - sums[:-width]) * _powers("down", len(sums) - width))
