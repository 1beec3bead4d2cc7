"""Minimal perfect hashing using the hash-and-displace algorithm (Belazzougui et al., 2009).

`n` keys are hashed into `n` buckets. Each bucket has a pilot that maps its keys to unique slots in
`[0, n)`. The pilot is the seed of a second hash or, if negative, the bitwise complement of the slot
of the bucket's only key.
"""

import itertools

import numpy as np

from somasift.llm.arrays import combine_hashes, hash_to_slot

PILOT_DTYPE = np.dtype("<i4")


def fingerprint_to_bucket(fingerprints: np.ndarray, n_keys: int) -> np.ndarray:
    return hash_to_slot(combine_hashes(fingerprints, 0), n_keys)


def slot_by_pilot(
    fingerprints: np.ndarray, pilots: np.ndarray, n_keys: int
) -> np.ndarray:
    """Return each key's slot given its bucket's pilot. Unknown keys map to arbitrary slots."""
    return np.where(
        pilots < 0, ~pilots, hash_to_slot(combine_hashes(fingerprints, pilots), n_keys)
    )


def find_pilots(fingerprints: np.ndarray) -> np.ndarray:
    """Find each bucket's pilot, placing the largest buckets first while most slots are free."""
    n_keys = len(fingerprints)
    if len(np.unique(fingerprints)) < n_keys:
        raise ValueError("a perfect hash needs distinct keys")
    buckets = fingerprint_to_bucket(fingerprints, n_keys)
    order = buckets.argsort()
    buckets = buckets[order]
    fingerprints = fingerprints[order]
    sizes = np.bincount(buckets)[buckets]
    pilots = np.zeros(n_keys, PILOT_DTYPE)
    occupied = np.zeros(n_keys, bool)
    for size in np.unique(sizes[sizes > 1])[::-1]:
        pending_buckets = buckets[sizes == size][::size]
        keys = fingerprints[sizes == size].reshape(-1, size)
        for pilot in itertools.count(1):
            slots = hash_to_slot(combine_hashes(keys, pilot), n_keys)
            _, inverse, slot_counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            collision_free = ((slot_counts[inverse] == 1) & ~occupied[slots]).all(
                axis=1
            )
            occupied[slots[collision_free]] = True
            pilots[pending_buckets[collision_free]] = pilot
            pending_buckets = pending_buckets[~collision_free]
            keys = keys[~collision_free]
            if not len(pending_buckets):
                break
    pilots[buckets[sizes == 1]] = ~np.flatnonzero(~occupied)
    return pilots
