"""Hashes of many parts of a text at once."""

from __future__ import annotations

import numpy as np

#: Odd multipliers for hashing modulo 2**64.
BASE, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


class SubstringHashes:
    """64-bit hashes, equal for equal parts wherever they stand; keeps the power tables between texts."""

    def __init__(self) -> None:
        self.up = self.down = np.empty(0, np.uint64)

    def of(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each ``codes[start:end]``."""
        if len(codes) > len(self.up):
            size = len(codes) + len(codes) // 4
            self.up, self.down = _powers(BASE, size), _powers(BASE_INVERSE, size)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes + MIX) * self.up[: len(codes)], out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * self.down[starts]
        for shift in (32, 29, 32):
            hashes = (hashes ^ (hashes >> np.uint64(shift))) * MIX
        return hashes ^ (hashes >> np.uint64(32))
