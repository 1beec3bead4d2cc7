"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from somasift.llm.arrays import GOLDEN_GAMMA, isin_sorted, lengths_to_offsets

INITIAL_SEARCH_LENGTH = 16

_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64)).view(np.int64)
# Tiled tokens are overwritten with a different sentinel on each side so they cannot match again.
_TILED_IN_PATTERN = np.iinfo(np.int64).min
_TILED_IN_TEXT = np.iinfo(np.int64).max


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Return non-overlapping token runs common to `pattern` and `text`, longest first.

    The runs may appear in a different order on each side. Ties are broken by the earliest start in
    the pattern, then in the text. Each pass halves the search length, down to `min_match`.
    """
    pattern, text = pattern.copy(), text.copy()
    tiles: list[Tile] = []
    search_length = max(INITIAL_SEARCH_LENGTH, min_match)
    n_untiled = len(pattern)
    while n_untiled >= min_match:
        queue = sorted(_maximal_matches(pattern, text, search_length))
        while queue:
            neg_length, pattern_start, text_start = heapq.heappop(queue)
            pattern_run = pattern[pattern_start : pattern_start - neg_length]
            text_run = text[text_start : text_start - neg_length]
            is_untiled = pattern_run == text_run
            if is_untiled.all():
                tiles.append(Tile(pattern_start, text_start, len(is_untiled)))
                n_untiled -= len(is_untiled)
                pattern_run[:], text_run[:] = _TILED_IN_PATTERN, _TILED_IN_TEXT
                continue
            boundaries = np.flatnonzero(
                np.diff(is_untiled, prepend=False, append=False)
            )
            for start, end in boundaries.reshape(-1, 2).tolist():
                if end - start >= search_length:
                    heapq.heappush(
                        queue, (start - end, pattern_start + start, text_start + start)
                    )
        if search_length == min_match:
            break
        search_length = max(search_length // 2, min_match)
    return tiles


def rolling_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """Compute the Karp-Rabin hash (mod 2 ** 64) of every `length`-token window via prefix sums."""
    n_windows = max(len(tokens) - length + 1, 0)
    prefix_sums = lengths_to_offsets(
        tokens * np.full(len(tokens), GOLDEN_GAMMA).cumprod()
    )
    return (prefix_sums[length:] - prefix_sums[:n_windows]) * np.full(
        n_windows, _INVERSE
    ).cumprod()


def _maximal_matches(
    pattern: np.ndarray, text: np.ndarray, search_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield `(-length, pattern_start, text_start)` for matches at least `search_length` long."""
    pattern_hashes = rolling_hashes(pattern, search_length)
    text_hashes = rolling_hashes(text, search_length)
    hits = np.flatnonzero(isin_sorted(text_hashes, np.sort(pattern_hashes)))
    for pattern_start in np.flatnonzero(
        np.isin(pattern_hashes, text_hashes[hits])
    ).tolist():
        starts = hits[text_hashes[hits] == pattern_hashes[pattern_start]]
        if pattern_start:
            starts = starts[
                (starts == 0) | (text[starts - 1] != pattern[pattern_start - 1])
            ]
        for text_start in starts.tolist():
            max_length = min(len(pattern) - pattern_start, len(text) - text_start)
            mismatches = (
                pattern[pattern_start : pattern_start + max_length]
                != text[text_start : text_start + max_length]
            )
            length = int(mismatches.argmax()) if mismatches.any() else max_length
            if length >= search_length:
                yield -length, pattern_start, text_start
