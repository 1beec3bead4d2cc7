"""Compact windows (Peng et al., 2023): one record for all passages of a text that share a min-hash.

In the Cartesian tree over a text's shingle hashes, the root is the smallest hash, and its subtrees
are built from the shingles to its left and right. Every passage that lies within a node's span and
contains the node has that node as its min-hash. Only nodes spanning at least the minimum passage
length are needed. These form the top of the tree, with about two nodes per passage length.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from somasift.llm.arrays import (
    GOLDEN_GAMMA,
    combine_hashes,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    run_offsets,
)

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def covering_nodes(priorities: np.ndarray, span: int) -> np.ndarray:
    """Return the lowest Cartesian tree node covering each sliding window of `span` positions.

    That node is the window minimum by the upper 32 bits of the priorities, with ties going to the
    leftmost. Wide nodes are found as range minima by doubling, and narrow nodes are never built.
    """
    minima = priorities & ~_POSITION_MASK | np.arange(len(priorities))
    width = 1
    while width < span:
        step = min(width, span - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return minima & _POSITION_MASK


def band_windows(
    shingles: np.ndarray,
    text_starts: np.ndarray,
    n_passages: np.ndarray,
    span: int,
    seeds: range,
) -> tuple[np.ndarray, ...]:
    """Intersect the compact windows of several hash functions over a batch of texts.

    Text `i` has `n_passages[i]` passages of `span` shingles. For each run of passages that share
    all min-hashes, return its signature, text index, first passage, passage count, and the offset
    of the first hash function's node from the start of the first passage.
    """
    starts, text_ids = ranges(text_starts, n_passages), offsets_to_parent_indices(
        lengths_to_offsets(n_passages)
    )
    multipliers = mix64(np.array(seeds) + 1) | 1
    nodes = [
        covering_nodes(shingles * multiplier, span)[starts]
        for multiplier in multipliers
    ]
    min_hashes = [shingles[positions] for positions in nodes]
    run_bounds = run_offsets(text_ids, *min_hashes)
    run_starts = run_bounds[:-1]
    signatures = np.full(len(run_starts), seeds.start)
    for hashes in min_hashes:
        signatures = combine_hashes(signatures, hashes[run_starts])
    text_ids, starts = text_ids[run_starts], starts[run_starts]
    return (
        signatures,
        text_ids,
        starts - text_starts[text_ids],
        np.diff(run_bounds),
        nodes[0][run_starts] - starts,
    )


def intersect_band_runs(
    doc_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, n_bands: int
) -> tuple[np.ndarray, ...]:
    """Return the runs of passages covered by one of the given windows in every band.

    Each run is a document id, a start passage and an exclusive end passage. Windows within a band
    never overlap, so the sweep line only needs to count open windows.
    """
    doc_ids = np.tile(doc_ids, 2)
    positions = np.concatenate([starts, starts + lengths])
    deltas = np.repeat([1, -1], len(starts))
    order = np.lexsort((-deltas, positions, doc_ids))
    boundaries = order[np.diff(deltas[order].cumsum() >= n_bands, prepend=False)]
    start_idx = boundaries[::2]
    end_idx = boundaries[1::2]
    non_empty = positions[start_idx] < positions[end_idx]
    return (
        doc_ids[start_idx][non_empty],
        positions[start_idx][non_empty],
        positions[end_idx][non_empty],
    )


def find_similar_spans(
    left: np.ndarray,
    right: np.ndarray,
    span: int,
    min_matches: int,
    min_length: int | None = None,
    list_ids: np.ndarray | None = None,
) -> np.ndarray:
    """Return (start, end, common shingle count) for each similar span of two aligned shingle lists.

    A passage of `span` shingles is similar if at least `min_matches` of them match shingles in the
    aligned passage. Overlapping similar passages are merged and trimmed to their first and last
    match. Spans shorter than `min_length` (default: `span`) are dropped, and matches that point
    outside a span are not counted. For concatenated lists, `list_ids` maps positions to lists.
    """
    list_ids = np.zeros(len(left), np.int64) if list_ids is None else list_ids
    is_equal = left == right
    left_to_right = np.where(is_equal, np.arange(len(left)), -1)
    unmatched = np.flatnonzero(~is_equal)
    salt = list_ids[unmatched] * GOLDEN_GAMMA
    lookup_idx = pc.index_in(left[unmatched] + salt, pa.array(right[unmatched] + salt))
    right_idx, first_idx = np.unique(lookup_idx.drop_null(), return_index=True)
    left_idx = unmatched[np.flatnonzero(lookup_idx.is_valid())[first_idx]]
    right_idx = unmatched[right_idx]
    in_range = np.abs(left_idx - right_idx) < span
    left_to_right[left_idx[in_range]] = right_idx[in_range]

    matched = np.flatnonzero(left_to_right >= 0)
    interval_starts = np.maximum(
        np.maximum(matched, left_to_right[matched]) - span + 1, 0
    )
    interval_ends = np.minimum(matched, left_to_right[matched]) + 1
    size = len(left) + 1
    deltas = np.bincount(interval_starts, minlength=size) - np.bincount(
        interval_ends, minlength=size
    )
    similar_starts = np.flatnonzero(
        deltas.cumsum()[: max(len(left) - span + 1, 0)] >= min_matches
    )
    similar_starts = similar_starts[
        list_ids[similar_starts] == list_ids[similar_starts + span - 1]
    ]
    if not len(similar_starts):
        return np.empty((0, 3), np.int64)
    is_boundary = (np.diff(similar_starts) > span) | (
        np.diff(list_ids[similar_starts]) != 0
    )
    first_idx = matched.searchsorted(similar_starts[np.append(True, is_boundary)])
    stop_idx = matched.searchsorted(similar_starts[np.append(is_boundary, True)] + span)
    start = matched[first_idx]
    end = matched[stop_idx - 1] + 1
    offsets = lengths_to_offsets(stop_idx - first_idx)
    right_positions = left_to_right[matched[ranges(first_idx, stop_idx - first_idx)]]
    span_ids = offsets_to_parent_indices(offsets)
    in_span = (start[span_ids] <= right_positions) & (right_positions < end[span_ids])
    n_common = np.diff(lengths_to_offsets(in_span)[offsets])
    return np.stack([start, end, n_common], axis=1)[end - start >= (min_length or span)]


def find_candidate_spans(
    places: np.ndarray, span: int, min_matches: int, min_length: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return starts and ends that enclose every possible result of `find_similar_spans`.

    `places` holds the only positions that can match, in ascending order.
    """
    min_starts = places[min_matches - 1 :] - span + 1
    max_starts = places[: max(len(places) - min_matches + 1, 0)]
    is_feasible = min_starts <= max_starts
    min_starts = min_starts[is_feasible]
    max_starts = max_starts[is_feasible]
    if not len(min_starts):
        return min_starts, max_starts
    is_boundary = min_starts[1:] - max_starts[:-1] > span
    start = places[places.searchsorted(min_starts[np.append(True, is_boundary)])]
    end = (
        places[places.searchsorted(max_starts[np.append(is_boundary, True)] + span) - 1]
        + 1
    )
    meets_min_length = end - start >= (min_length or span)
    return start[meets_min_length], end[meets_min_length]
