"""Matching rules, window generation and verification for repeated passages."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from somasift.errors import ConfigError
from somasift.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    run_offsets,
)
from somasift.llm.compact_windows import band_windows, find_similar_spans
from somasift.llm.exchange import Records, concat_records
from somasift.llm.hidden_repeats import WORD_CODE_DTYPE
from somasift.llm.words import shingle_hashes

PASSAGE = ("doc_id", "start", "end", "source_id", "source_start", "n_common")

# Approximate batch size, in words, for verifying pairs.
_VERIFIED_WORDS = 1 << 15


@dataclass(frozen=True)
class PassageRules:
    """Rules for matching passages of `min_words` words at a shingle Jaccard `threshold`.

    A passage must start and end with matching words, so a shorter repeat cannot qualify by being
    padded with mismatched words. `edited_ends` allows one exception: a copy whose first or last
    word was changed. This is indistinguishable from a repeat that is one word too short, so such a
    repeat is extended by the next word, or by the previous word if either text ends there.

    An exact repeat matches in every band and is always found. A repeat with similarity `s` matches
    in a given band with probability `s ** hashes_per_band`; longer passages get several chances.
    """

    min_words: int = 50
    threshold: float = 0.75
    shingle_words: int = 5
    n_bands: int = 4
    hashes_per_band: int = 2
    edited_ends: bool = True

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words < 1 << 16:
            raise ConfigError(
                "a passage must hold a shingle, and have fewer than 65,536 words"
            )
        if not 0 < self.threshold <= 1 or min(self.n_bands, self.hashes_per_band) < 1:
            raise ConfigError(
                "the threshold must be above 0 and at most 1, and bands need hashes"
            )

    @property
    def span(self) -> int:
        return self.min_words - self.shingle_words + 1

    @property
    def shortest(self) -> int:
        """The minimum number of shingles in a passage, excluding the shingle of an edited end."""
        return self.span - self.edited_ends

    @property
    def common_needed(self) -> int:
        return math.ceil(
            round(2 * self.span * self.threshold / (1 + self.threshold), 9)
        )


class EncodedTexts:
    """A flattened column of word codes, with the hash of the shingle starting at each word."""

    def __init__(self, column: pa.Array | pa.ChunkedArray, rules: PassageRules) -> None:
        self.words, self.offsets = word_codes(column)
        self.shingles = shingle_hashes(self.words, rules.shingle_words)
        self._n_shingles = np.maximum(
            np.diff(self.offsets) - rules.shingle_words + 1, 0
        )

    def own_shingles(self, text_mask: np.ndarray | bool = True) -> Records:
        """Return the hash, text index and position of each shingle fully within a selected text."""
        counts = self._n_shingles * text_mask
        starts = ranges(self.offsets[:-1], counts)
        text_indices = offsets_to_parent_indices(lengths_to_offsets(counts))
        return self.shingles[starts], text_indices, starts - self.offsets[text_indices]


def word_codes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(column)
    return data.view(WORD_CODE_DTYPE), offsets // WORD_CODE_DTYPE.itemsize


def verify_passages(
    left: EncodedTexts, right: EncodedTexts, pairs: Records, rules: PassageRules
) -> Records:
    """Return (pair index, start, end, common shingle count) for every matching passage.

    Each pair consists of a start position in `left`, a start position in `right` and a length in
    words. Returned positions are relative to the start of the pair.
    """
    left_starts, right_starts, n_words = pairs
    tail_words = rules.shingle_words - 1
    matches = [np.empty((4, 0), np.int64)]
    for low, high in pairwise(
        run_offsets(lengths_to_offsets(n_words)[:-1] // _VERIFIED_WORDS)
    ):
        counts = np.maximum(n_words[low:high] - tail_words, 0)
        offsets = lengths_to_offsets(counts)
        pair_indices = offsets_to_parent_indices(offsets)
        left_shingles = left.shingles[ranges(left_starts[low:high], counts)]
        right_shingles = right.shingles[ranges(right_starts[low:high], counts)]
        spans = find_similar_spans(
            left_shingles,
            right_shingles,
            rules.span,
            rules.common_needed,
            1,
            pair_indices,
        )
        span_start, span_end, n_common = spans.T
        base = offsets[pair_indices[span_start]]
        matches.append(
            (
                low + pair_indices[span_start],
                span_start - base,
                span_end - base + tail_words,
                n_common,
            )
        )
    pair, start, end, n_common = concat_records(*matches)

    def measure_extension(edit_positions: np.ndarray, step: int) -> np.ndarray:
        """Return how many words each too-short passage can extend past a single changed word.

        This counts the changed word and the matching words beyond it, too few to form a shingle.
        """
        lengths = np.zeros_like(edit_positions)
        active = np.flatnonzero(end - start < rules.min_words)
        for n_equal in range(1, rules.shingle_words):
            positions = edit_positions[active] + step * n_equal
            in_bounds = (0 <= positions) & (positions < n_words[pair[active]])
            active = active[in_bounds]
            positions = positions[in_bounds]
            left_words = left.words[left_starts[pair[active]] + positions]
            active = active[
                left_words == right.words[right_starts[pair[active]] + positions]
            ]
            lengths[active] = n_equal + 1
        return lengths

    start, end = start - measure_extension(start - 1, -1), end + measure_extension(
        end, 1
    )
    if rules.edited_ends:
        one_word_short = end - start == rules.min_words - 1
        has_next_word = end < n_words[pair]
        start, end = start - (one_word_short & ~has_next_word), end + (
            one_word_short & has_next_word
        )
    return [
        field[end - start >= rules.min_words] for field in (pair, start, end, n_common)
    ]


def text_windows(
    words: np.ndarray, offsets: np.ndarray, rules: PassageRules
) -> Iterator[Records]:
    """Yield `band_windows` for each band, given the word hashes or codes of a block of texts."""
    shingles = shingle_hashes(words.astype(WORD_CODE_DTYPE), rules.shingle_words)
    n_passages = np.maximum(np.diff(offsets) - rules.min_words + 1, 0)
    for band in range(rules.n_bands):
        seeds = range(band * rules.hashes_per_band, (band + 1) * rules.hashes_per_band)
        yield band_windows(shingles, offsets[:-1], n_passages, rules.span, seeds)
