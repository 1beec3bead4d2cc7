"""Exact Jaccard search within a bounded batch of sets, using set relations (Wang et al., 2017).

Work is skipped at two levels. In the inverted index, each key's posting list is split into blocks
by set size and ordered by the key's position in the set: once an entry's position is too late to
reach the threshold, the rest of its block is skipped. And a probe set very similar to the last one
searched skips candidate generation. Its overlaps are computed incrementally from that set's
overlaps and the few keys in which they differ.

Edited copies of one text can share most keys yet differ too much for either optimisation. Frequent
keys are therefore also stored as bitmaps and counted for all sets at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from somasift.llm.arrays import (
    isin_sorted,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    run_offsets,
)

# A key is common if it occurs in more than this many sets and in at least this fraction of them.
_SMALL_SET_COUNT = 8
_COMMON_KEY_FRACTION = 1 / 32


@dataclass(frozen=True)
class Sets:
    """Sets stored as sorted keys. `sizes` includes keys omitted for being unique to one set."""

    keys: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray

    def __getitem__(self, index: int) -> np.ndarray:
        return self.keys[self.offsets[index] : self.offsets[index + 1]]


def required_overlap(
    size: int, other_sizes: np.ndarray | int, threshold: Fraction
) -> np.ndarray:
    """Return the minimum overlap two sets need to reach a Jaccard similarity of `threshold`."""
    numerator, denominator = threshold.as_integer_ratio()
    return -(-(size + other_sizes) * numerator // (numerator + denominator))


class SkipIndex:
    def __init__(self, sets: Sets) -> None:
        self._sets = sets
        set_indices = offsets_to_parent_indices(sets.offsets)
        suffix_lengths = sets.offsets[set_indices + 1] - np.arange(len(set_indices))
        order = np.lexsort(
            ((sets.sizes[set_indices] << 32) - suffix_lengths, sets.keys)
        )
        self._keys = sets.keys[order]
        self._owners = set_indices[order]
        block_offsets = run_offsets(self._keys, sets.sizes[self._owners])
        self._block_starts = block_offsets[:-1]
        self._block_keys = self._keys[self._block_starts]
        # Sorted across all entries, so one binary search finds the cutoff in each block.
        self._progress = (
            offsets_to_parent_indices(block_offsets) << 32
        ) - suffix_lengths[order]

        posting_offsets = run_offsets(self._keys)
        lengths = np.diff(posting_offsets)
        is_common = (lengths > _SMALL_SET_COUNT) & (
            lengths >= _COMMON_KEY_FRACTION * len(sets.sizes)
        )
        starts = posting_offsets[:-1][is_common]
        lengths = lengths[is_common]
        self._common = self._keys[starts]
        membership = np.zeros((len(sets.sizes), len(starts)), bool)
        membership[
            self._owners[ranges(starts, lengths)],
            offsets_to_parent_indices(lengths_to_offsets(lengths)),
        ] = True
        self._common_bits = _pack_bits(membership)

    def matches(
        self, probes: Sets, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe set's index and the indices of all indexed sets that meet `threshold`.

        Jaccard distance obeys the triangle inequality. If a probe is within `slack` of the pivot,
        all its matches are among the pivot's candidates at a threshold relaxed by `slack`.
        """
        slack = threshold / 3
        reuse_threshold = 1 - slack
        relaxed_threshold = threshold - slack
        pivot_keys, pivot_size = probes.keys[:0], 0
        # Sets with no unique keys tend to be the originals, so they make the best pivots.
        for probe_idx in np.argsort(
            probes.sizes - np.diff(probes.offsets), kind="stable"
        ).tolist():
            keys = probes[probe_idx]
            size = probes.sizes[probe_idx]
            added_keys = keys[~isin_sorted(keys, pivot_keys)]
            if len(keys) - len(added_keys) < required_overlap(
                size, pivot_size, reuse_threshold
            ):
                pivot_keys, pivot_size = keys, size
                candidates = self._candidates(keys, size, relaxed_threshold)
                overlaps = pivot_overlaps = self._holders(keys)[candidates]
            else:
                removed_keys = pivot_keys[~isin_sorted(pivot_keys, keys)]
                overlaps = (
                    pivot_overlaps
                    + (self._holders(added_keys) - self._holders(removed_keys))[
                        candidates
                    ]
                )
            yield probe_idx, candidates[
                overlaps
                >= required_overlap(size, self._sets.sizes[candidates], threshold)
            ]

    def _candidates(
        self, keys: np.ndarray, size: int, threshold: Fraction
    ) -> np.ndarray:
        """Return the indices of the sets that pass the prefix and positional filters.

        If the posting lists cover every set many times over, it is cheaper to return all sets.
        """
        min_overlap = -(-size * threshold.numerator // threshold.denominator)
        prefix = keys[: max(len(keys) - min_overlap + 1, 0)]
        first_blocks = self._block_keys.searchsorted(prefix)
        n_blocks = self._block_keys.searchsorted(prefix, "right") - first_blocks
        blocks = ranges(first_blocks, n_blocks)
        starts = self._block_starts[blocks]
        n_required = required_overlap(
            size, self._sets.sizes[self._owners[starts]], threshold
        )
        can_match = (
            np.repeat(len(keys) - np.arange(len(prefix)), n_blocks) >= n_required
        )
        ends = self._progress.searchsorted(
            ((blocks << 32) - n_required)[can_match], "right"
        )
        lengths = ends - starts[can_match]
        if lengths.sum() > _SMALL_SET_COUNT * len(self._sets.sizes):
            return np.arange(len(self._sets.sizes))
        return np.flatnonzero(
            np.bincount(self._owners[ranges(starts[can_match], lengths)])
        )

    def _holders(self, keys: np.ndarray) -> np.ndarray:
        """Count how many of `keys` each indexed set contains."""
        n_common = 0
        if len(self._common):
            shared_bits = self._common_bits & _pack_bits(
                isin_sorted(self._common, keys)[None]
            )
            n_common = np.bitwise_count(shared_bits).sum(axis=0, dtype=np.int64)
            keys = keys[~isin_sorted(keys, self._common)]
        starts = self._keys.searchsorted(keys)
        postings = ranges(starts, self._keys.searchsorted(keys, "right") - starts)
        return n_common + np.bincount(
            self._owners[postings], minlength=len(self._sets.sizes)
        )


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack each row of flags into a column of 64-bit words."""
    n_rows, n_flags = flags.shape
    padded = np.zeros((n_rows, n_flags + -n_flags % 64), bool)
    padded[:, :n_flags] = flags
    return np.packbits(padded, axis=1).view(np.uint64).T.copy()
