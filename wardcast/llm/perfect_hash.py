"""Minimal perfect hashing of SHA-256 digests using multi-level bit arrays (BBHash; Limasset et al., 2017).

Each level hashes the remaining keys into a bit array and passes colliding keys to the next level. A key's slot is
the rank of its bit (the number of set bits before it), so n keys map to exactly the slots 0 to n - 1, using about
3.3 bits per key.
"""

from dataclasses import dataclass

import numpy as np

from wardcast.llm.hashing import splitmix64

BITS_PER_KEY = 2
MAX_LEVELS = 64


def _bit_positions(digests: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    state = np.full(len(digests), level, np.uint64)
    for word in digests.T:
        state = splitmix64(state ^ word)
    return (state % np.uint64(n_bits)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Minimal perfect hash function over digests represented as rows of four 64-bit words."""

    level_sizes: list[int]
    bits: bytes

    @classmethod
    def build(cls, digests: np.ndarray) -> "PerfectHash":
        """Build a perfect hash from the given digests, which must be distinct."""
        levels = []
        while len(digests) or not levels:
            if len(levels) == MAX_LEVELS:
                raise ValueError("the digests are not distinct")
            n_bits = max(BITS_PER_KEY * len(digests), 64)
            positions = _bit_positions(digests, len(levels), n_bits)
            levels.append(np.bincount(positions, minlength=n_bits) == 1)
            digests = digests[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels],
            np.packbits(np.concatenate(levels)).tobytes(),
        )

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return the slot for each digest. Digests not in the original key set map to -1 or another digest's slot."""
        is_set = np.unpackbits(np.frombuffer(self.bits, np.uint8)).astype(bool)
        ranks = np.cumsum(is_set) - 1
        slots = np.full(len(digests), -1)
        pending, level_start = np.arange(len(digests)), 0
        for level, n_bits in enumerate(self.level_sizes):
            positions = level_start + _bit_positions(digests[pending], level, n_bits)
            found = is_set[positions]
            slots[pending[found]] = ranks[positions[found]]
            pending = pending[~found]
            level_start = level_start + n_bits
        return slots
