"""Verify unresolved windows against earlier candidates (holders) with the same signature.

Most cells have one window and one candidate, so each step is vectorized over a whole block of
cells. Windows are streamed: only the candidates of an incomplete cell carry over to the next block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from somasift.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_lists,
    columns_to_numpy,
    offsets_to_parent_indices,
    ranges,
    run_offsets,
)
from somasift.llm.compact_windows import find_candidate_spans
from somasift.llm.exchange import Records
from somasift.llm.passage_rules import (
    PASSAGE,
    EncodedTexts,
    PassageRules,
    verify_passages,
)
from somasift.llm.tasks import Batches, text_blocks

# Candidates checked per window in each round. Later rounds only cover words still unresolved.
HOLDERS_PER_ROUND = 16

# With this many candidates or fewer, skip pruning and verify them all.
_SMALL_CANDIDATE_COUNT = 4
# Positions are flattened to row * stride + position, so rows cannot overlap in a shared array.
_ROW_STRIDE = 1 << 33
# An inverted index entry is a shingle hash with the candidate's row index in these low bits.
_ROW_MASK = (1 << 20) - 1


def resolve_windows(batches: Batches, rules: PassageRules) -> Batches:
    """Yield `PASSAGE` and `word` for each unresolved word, from its cell's first matching candidate.

    Rows must be sorted by `signature`, `cell` and `doc_id`, and have the `start`, `node` and encoded
    `text` of their context. Rows with `open_words` are windows; the rest are candidates.
    """
    carryover = []
    for block in text_blocks(batches):
        rows = pa.Table.from_batches([*carryover, block]).combine_chunks()
        cells = _Cells(rows, rules)
        yield from cells.settle()
        carryover = rows.filter(cells.last_holders).to_batches()


class _Cells:
    def __init__(self, rows: pa.Table, rules: PassageRules) -> None:
        self._rules = rules
        self._texts = EncodedTexts(rows["text"], rules)
        self._doc_ids, self._starts, self._nodes = columns_to_numpy(
            rows, "doc_id", "start", "node"
        )
        cell_starts = run_offsets(*columns_to_numpy(rows, "signature", "cell"))
        self._cells = offsets_to_parent_indices(cell_starts)
        self._is_holder = np.asarray(rows["open_words"].is_null())
        self.last_holders = self._is_holder & (self._cells == self._cells[-1])

        doc_starts = run_offsets(self._cells, self._doc_ids)
        self._own_document = doc_starts[offsets_to_parent_indices(doc_starts)]
        n_candidates_before = np.append(0, self._is_holder.cumsum())
        self._n_earlier = (
            n_candidates_before[self._own_document]
            - n_candidates_before[cell_starts[self._cells]]
        )

        words, offsets = flatten_lists(rows["open_words"])
        windows = offsets_to_parent_indices(offsets)
        self._open_words = windows * _ROW_STRIDE + words - self._starts[windows]

    def settle(self) -> Iterator[pa.RecordBatch]:
        keys, candidates, _ = self._keyed_shingles(self._is_holder)
        index = _sorted_unique(keys | candidates)
        keys, windows, positions = self._keyed_shingles(~self._is_holder)
        flat_positions, words = windows * _ROW_STRIDE + positions, self._open_words
        # For each shingle, `index[start:end]` holds the earlier candidates not yet checked.
        start = index.searchsorted(keys)
        end = index.searchsorted(keys | self._own_document[windows])
        while (has_candidates := start < end).any():
            keys, flat_positions, start, end = (
                field[has_candidates] for field in (keys, flat_positions, start, end)
            )
            windows = flat_positions // _ROW_STRIDE
            counts = (end - start) * self._are_rarer(flat_positions, end - start, words)
            # Fetch one extra candidate to find where the next round starts.
            counts = np.minimum(counts, HOLDERS_PER_ROUND + 1)
            candidates = index[ranges(start, counts)] & _ROW_MASK
            pairs = _sorted_unique(
                np.repeat(windows, counts) * _ROW_STRIDE + candidates
            )
            window_rows, source_rows = np.divmod(pairs, _ROW_STRIDE)
            ranks = np.arange(len(window_rows)) - window_rows.searchsorted(window_rows)
            in_round = ranks < HOLDERS_PER_ROUND
            starts_next_round = ranks == HOLDERS_PER_ROUND

            matches, words = self._verify(
                window_rows[in_round], source_rows[in_round], words
            )
            yield matches
            next_candidate = np.full(len(self._cells), -1)
            next_candidate[window_rows[starts_next_round]] = source_rows[
                starts_next_round
            ]
            is_active = (next_candidate[windows] >= 0) & np.isin(
                windows, words // _ROW_STRIDE
            )
            start = end.copy()
            start[is_active] = index.searchsorted(
                keys[is_active] | next_candidate[windows[is_active]]
            )

    def _keyed_shingles(self, row_mask: np.ndarray) -> Records:
        """Return the cell-specific key, row and position of each shingle in the selected rows."""
        hashes, rows, positions = self._texts.own_shingles(row_mask)
        return (hashes + self._cells[rows] * GOLDEN_GAMMA) & ~_ROW_MASK, rows, positions

    def _are_rarer(
        self, flat_positions: np.ndarray, counts: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the shingles left after pruning each window's most frequent ones.

        Shingles are pruned as long as the pruned set alone cannot match any of `words`. The cutoff
        is found by a binary search vectorized over all windows.
        """
        rules = self._rules
        windows = flat_positions // _ROW_STRIDE
        sizes = np.bincount(windows, minlength=len(self._cells))
        ranks = np.empty_like(windows)
        ranks[(windows * _ROW_STRIDE - counts).argsort(kind="stable")] = ranges(
            0, sizes
        )
        low = np.zeros_like(sizes)
        high = sizes * (self._n_earlier > _SMALL_CANDIDATE_COUNT)
        while (low < high).any():
            middle = (low + high + 1) // 2
            frequent_positions = flat_positions[ranks < middle[windows]]
            start, end = find_candidate_spans(
                frequent_positions, rules.span, rules.common_needed, rules.shortest
            )
            covers_word = words.searchsorted(start) < words.searchsorted(
                end + rules.shingle_words - 1
            )
            can_match = (
                np.bincount(start[covers_word] // _ROW_STRIDE, minlength=len(sizes)) > 0
            )
            low = np.where(can_match, low, middle)
            high = np.where(can_match, middle - 1, high)
        return ranks >= low[windows]

    def _verify(
        self, window_rows: np.ndarray, source_rows: np.ndarray, words: np.ndarray
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        """Verify row pairs; return each word's first matching passage and the unresolved words."""
        offsets = self._texts.offsets
        # Trim the start of the contexts so that their nodes align.
        shift = self._nodes[window_rows] - self._nodes[source_rows]
        window_trim = np.maximum(shift, 0)
        source_trim = np.maximum(-shift, 0)
        window_start = offsets[window_rows] + window_trim
        source_start = offsets[source_rows] + source_trim
        pairs = (
            window_start,
            source_start,
            np.minimum(
                offsets[window_rows + 1] - window_start,
                offsets[source_rows + 1] - source_start,
            ),
        )
        matches = verify_passages(self._texts, self._texts, pairs, self._rules)

        pair, start, end, _ = matches
        flat_offset = window_rows[pair] * _ROW_STRIDE + window_trim[pair]
        first = words.searchsorted(flat_offset + start)
        counts = words.searchsorted(flat_offset + end) - first
        resolved, earliest = np.unique(ranges(first, counts), return_index=True)
        pair, start, end, n_common = (
            np.repeat(field, counts)[earliest] for field in matches
        )
        window_rows = window_rows[pair]
        source_rows = source_rows[pair]
        context_start = self._starts[window_rows]
        fields = [
            self._doc_ids[window_rows],
            context_start + window_trim[pair] + start,
            context_start + window_trim[pair] + end,
            self._doc_ids[source_rows],
            self._starts[source_rows] + source_trim[pair] + start,
            n_common,
            context_start + words[resolved] % _ROW_STRIDE,
        ]
        return pa.record_batch(fields, [*PASSAGE, "word"]), np.delete(words, resolved)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return sorted unique values. At this size, sorting is much faster than `np.unique`'s hashing."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]
