"""Count the documents that pass each subset of up to five filters, in a single scan.

Subset `s` contains filter `i` if bit `i` of `s` is set. A document's survival bitmask has bit `s`
set if it passes every filter in subset `s`. The pass counts of all 32 subsets are the positional
popcounts of the bitmasks, computed with carry-save adders (Klarqvist, Muła and Lemire, 2021).
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from somasift.llm.arrays import lengths_to_offsets, ranges, run_offsets

MAX_FILTERS = 5
WORD_BITS = 1 << MAX_FILTERS


def truth_table(filter_index: int) -> int:
    """Return a bitmask with a bit set for each subset that contains the given filter."""
    return sum(1 << subset for subset in range(WORD_BITS) if subset >> filter_index & 1)


def survival_bitmask(failure_flags: Sequence[Column]) -> Column:
    """Build the bitmask of filter subsets that a row passes.

    Each failed filter clears the bits in its truth table. A null flag counts as a pass.
    """
    bitmask = F.lit((1 << WORD_BITS) - 1)
    for filter_index, failed in enumerate(failure_flags):
        bitmask = bitmask.bitwiseAND(
            F.when(failed, ~truth_table(filter_index)).otherwise(-1)
        )
    return bitmask


def positional_popcounts(
    groups: np.ndarray, bitmasks: np.ndarray, n_groups: int
) -> np.ndarray:
    """Count the bitmasks that have each bit set, per group.

    Bitmasks of equal weight are added three at a time until one remains per group. It holds one
    binary digit of each of the group's 32 counters, and the carries become the bitmasks of the
    next weight. As a result, only about log n of a group's n bitmasks are unpacked into bits.
    """
    counts = np.zeros((n_groups, WORD_BITS), np.int64)
    weight = 1
    while len(bitmasks):
        order = groups.argsort(kind="stable")
        groups = groups[order]
        bitmasks = bitmasks[order].astype(np.uint32)
        pending_carries = [(groups[:0], bitmasks[:0])]
        while (groups[1:] == groups[:-1]).any():
            groups, bitmasks, carries = _carry_save_add(groups, bitmasks)
            pending_carries.append((groups[carries > 0], carries[carries > 0]))
        counts[groups] += weight * (bitmasks[:, None] >> np.arange(WORD_BITS) & 1)
        groups, bitmasks = map(np.concatenate, zip(*pending_carries))
        weight *= 2
    return counts


def _carry_save_add(groups: np.ndarray, bitmasks: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each bitmask triple's group, sum and carry, zero-padding a group's last triple."""
    group_offsets = run_offsets(groups)
    n_triples = (np.diff(group_offsets) + 2) // 3
    triples = np.zeros(3 * n_triples.sum(), np.uint32)
    triples[ranges(3 * lengths_to_offsets(n_triples)[:-1], np.diff(group_offsets))] = (
        bitmasks
    )
    first, second, third = triples.reshape(-1, 3).T
    partial_sum = first ^ second
    return (
        groups[group_offsets[:-1]].repeat(n_triples),
        partial_sum ^ third,
        first & second | partial_sum & third,
    )
