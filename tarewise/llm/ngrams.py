"""Hashes of all runs of n characters of a text, computed on whole arrays."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def ngram_hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of each run of ``n`` of the ``codes``, by starting position."""
    size = max(0, len(codes) - n + 1)
    found = np.zeros(size, np.uint64)
    for k in range(n):
        found *= _BASE
        found += codes[k : k + size]
    found ^= found >> np.uint64(29)
    found *= _BASE
    return found ^ (found >> np.uint64(32))
