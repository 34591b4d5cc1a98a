"""Polynomial hashes of byte strings in 64-bit arithmetic."""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(20)
#: What each byte counts in a hash.
BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
#: Odd factors; the first one is the base of prefix sums.
FACTORS = _RNG.integers(1, 2**63, 8, dtype=np.uint64) | np.uint64(1)
#: The base and its inverse, so that a hash can be shifted either way.
BASES = {False: FACTORS[:1], True: np.array([pow(int(FACTORS[0]), -1, 1 << 64)], np.uint64)}
_POWERS = {False: np.ones(1, np.uint64), True: np.ones(1, np.uint64)}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of hashes, so that any of them can order or group values."""
    x = (x ^ x >> np.uint64(29)) * FACTORS[7]
    return x ^ x >> np.uint64(32)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the base, or of its inverse; kept for the next call."""
    while len(_POWERS[inverse]) < n:
        have = _POWERS[inverse]
        _POWERS[inverse] = np.concatenate([have, have * (have[-1:] * BASES[inverse])])
    return _POWERS[inverse][:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes; the difference of two, shifted by a power, is the hash of what lies between."""
    sums = np.zeros(len(data) + 1, np.uint64)
    values = BYTE_VALUES[data]
    values *= powers(len(data))
    np.cumsum(values, out=sums[1:])
    return sums
