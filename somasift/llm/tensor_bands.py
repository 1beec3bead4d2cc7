"""Tensored banding for MinHash LSH (Andoni and Indyk, 2006; Christiani, 2019).

Each set gets a left and a right collection of half keys, each built from a few min-hashes. Every
left-right pair forms the key of one hash table, so `m * m` tables need min-hashes for only `2 * m`
half keys, compared with `2 * m * m` for independent bands.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np

from somasift.errors import ConfigError
from somasift.llm.arrays import combine_hashes, mix64

MAX_HASHES_PER_HALF = 8


@dataclass(frozen=True)
class Banding:
    n_halves: int
    hashes_per_half: int

    def __post_init__(self) -> None:
        if min(self.n_halves, self.hashes_per_half) < 1:
            raise ConfigError(
                "a collection needs a half key, and a half key a min-hash"
            )

    @classmethod
    def for_threshold(
        cls, threshold: float, max_miss_probability: float = 1e-4
    ) -> Banding:
        """Return the banding with the fewest half keys that meets `max_miss_probability`.

        Half keys are sized for a collision probability of about 50% at `threshold`.
        """
        ideal_n_hashes = (
            math.log(0.5) / math.log(threshold) if threshold < 1 else math.inf
        )
        hashes_per_half = max(round(min(ideal_n_hashes, MAX_HASHES_PER_HALF)), 1)
        candidates = (cls(n_halves, hashes_per_half) for n_halves in itertools.count(1))
        return next(
            banding
            for banding in candidates
            if banding.miss_chance(threshold) <= max_miss_probability
        )

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in no table."""
        side_miss_probability = (1 - similarity**self.hashes_per_half) ** self.n_halves
        return side_miss_probability * (2 - side_miss_probability)

    def half_keys(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the half keys of non-empty sets, indexed by (side, set, position in collection)."""
        starts = offsets[:-1][np.diff(offsets) > 0]
        key_indices = np.arange(2 * self.n_halves)
        keys = np.tile(key_indices[:, None], len(starts))
        for hash_index in range(self.hashes_per_half):
            multipliers = mix64(key_indices + hash_index * len(key_indices) + 1) | 1
            min_hashes = [
                np.minimum.reduceat(hashes * multiplier, starts)
                for multiplier in multipliers
            ]
            keys = combine_hashes(keys, np.array(min_hashes))
        return keys.reshape(2, self.n_halves, -1).transpose(0, 2, 1)
