"""A minimal perfect hash over one shard of 256-bit digests (Limasset et al., 2017).

Each level is a bit array. A key that hashes to a position without a collision sets that bit, and
colliding keys move to the next level. A key's slot is the number of set bits before its own.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from fundgauge.llm.text import mix64

BITS_PER_KEY_AND_LEVEL = 2


class PerfectHash(NamedTuple):
    """Maps n keys one-to-one onto slots 0 to n - 1, using about 3.3 bits per key."""

    level_sizes: Sequence[int]
    bits: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash from distinct ``keys``, each a row of unsigned 64-bit words."""
        levels = []
        while len(keys):
            size = BITS_PER_KEY_AND_LEVEL * len(keys)
            positions = _hash_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(np.concatenate([np.zeros(0, bool), *levels]))
        return cls([len(level) for level in levels], bits.tobytes())

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to another key's slot or to -1."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).astype(bool)
        ranks = np.cumsum(bits) - 1
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.level_sizes):
            positions = level_offset + _hash_positions(keys[pending], level, size)
            is_hit = bits[positions]
            slots[pending[is_hit]] = ranks[positions[is_hit]]
            pending = pending[~is_hit]
            level_offset = level_offset + size
        return slots


def digests_to_keys(digests: bytes) -> np.ndarray:
    """Convert concatenated 32-byte digests to rows of four unsigned 64-bit words."""
    return np.frombuffer(digests, "<u8").reshape(-1, 4)


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    state = np.full(len(keys), level + 1, np.uint64)
    for word in keys.T:
        state = mix64(mix64(state) ^ word)
    return (state % np.uint64(size)).astype(np.int64)
