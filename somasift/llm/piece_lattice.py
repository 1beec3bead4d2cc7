"""Sample segmentations for a batch of texts from a SentencePiece vocabulary.

Pieces never cross a word boundary, so a text's lattice splits into one independent lattice per
word. The forward pass runs once per distinct word in the batch, and the backward pass once per
occurrence. Both are vectorised across words. That would be slow for a single very long word, so
words over `LONG_WORD_BYTES` are processed separately, with the same probabilities and random draws.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece

from somasift.errors import ConfigError, InputError
from somasift.llm.arrays import (
    GOLDEN_GAMMA,
    binary_column,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    ranges,
    run_offsets,
)

LONG_WORD_BYTES = 4096
# Maximum text size to build lattices for at once. Lattices need about 40x the memory of the text.
LATTICE_BYTES = 1 << 20

_SLICE_BYTES = 1 << 16
_CHARACTER_BYTES = 4
_SPACE = ord(" ")
_SPACE_MARK = "▁"
# Finite, to avoid NaN at unreachable nodes inside a multi-byte character.
_LOG_ZERO = -1e30


class PieceVocabulary:
    """A vocabulary stored as a byte trie, with a log probability per piece.

    Unigram models provide their own probabilities. BPE models only rank their pieces, so their
    probabilities are derived from Zipf's law. Texts are not normalised, as that would be lossy.
    """

    def __init__(self, model: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = processor.get_piece_size()
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{n:02X}>") for n in range(256)]
        )
        if not all(processor.is_byte(int(piece_id)) for piece_id in self.byte_ids):
            raise ConfigError("lossless encoding needs a model with byte fallback")
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        piece_bytes = {
            piece_id: processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
            for piece_id in range(self.size)
            if not any(check(piece_id) for check in special_checks)
        }
        self.children, self.piece_at = self._trie(piece_bytes)
        self.longest = max(*map(len, piece_bytes.values()), _CHARACTER_BYTES)

        scores = np.array([processor.get_score(piece_id) for piece_id in piece_bytes])
        if np.array_equal(scores, scores.round()):
            zipf_weights = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        # The id `size` is a sentinel for "no piece".
        self.log_probability = np.full(self.size + 1, _LOG_ZERO)
        self.log_probability[list(piece_bytes)] = scores
        self.log_probability[self.byte_ids] = scores.min()

        piece_bytes |= {
            int(piece_id): bytes([n]) for n, piece_id in enumerate(self.byte_ids)
        }
        self._bytes, self._offsets = flatten_bytes(
            pa.array(map(piece_bytes.get, range(self.size)))
        )

    def _trie(self, piece_bytes: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Build the trie's transition table and the piece id of each state.

        State 0 is the dead state and state 1 the root. Transitions are at `256 * state + byte`.
        """
        states = {b"": 1}
        for piece in piece_bytes.values():
            for length in range(1, len(piece) + 1):
                states.setdefault(piece[:length], len(states) + 1)
        children = np.zeros(256 * (len(states) + 1), np.min_scalar_type(len(states)))
        for prefix, state in states.items():
            if prefix:
                children[256 * states[prefix[:-1]] + prefix[-1]] = state
        piece_at = np.full(len(states) + 1, self.size, np.min_scalar_type(self.size))
        piece_at[[states[piece] for piece in piece_bytes.values()]] = list(piece_bytes)
        return children, piece_at

    def sample(
        self, texts: pa.Array, seeds: np.ndarray, alpha: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample one segmentation per text with weight P ** alpha. Return piece ids and offsets."""
        data, offsets = flatten_bytes(texts)
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], _SPACE)
        offsets = offsets + lengths_to_offsets(non_empty)
        bounds = _word_bounds(data, offsets)
        # The random draw at a byte depends only on the text's seed and the byte's position in it.
        streams = np.repeat(
            seeds - offsets[:-1] * GOLDEN_GAMMA, np.diff(bounds.searchsorted(offsets))
        )
        sampled_ids = np.full(len(data), self.size, self.piece_at.dtype)
        is_long = np.diff(bounds) > LONG_WORD_BYTES
        chunk_offsets = run_offsets(
            bounds[:-1] // LATTICE_BYTES, np.where(is_long, bounds[:-1], -1)
        )
        for start, end in pairwise(chunk_offsets):
            chunk_bounds = bounds[start : end + 1]
            if is_long[start]:
                word_slice = slice(*chunk_bounds)
                stream = streams[start:end] + chunk_bounds[:1] * GOLDEN_GAMMA
                _sample_long_word(
                    self, data[word_slice], stream, alpha, sampled_ids[word_slice]
                )
                continue
            words = binary_column(data, chunk_bounds).dictionary_encode()
            lattice = _filter_forward(self, *flatten_bytes(words.dictionary), alpha)
            lattice.sample_backward(
                words.indices.to_numpy(), chunk_bounds, streams[start:end], sampled_ids
            )
        end_positions = np.flatnonzero(sampled_ids != self.size)
        return sampled_ids[end_positions].astype(np.int32), end_positions.searchsorted(
            offsets
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space added by encoding."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < self.size:
            raise InputError(f"piece ids must lie between 0 and {self.size - 1}")
        piece_bytes = binary_column(self._bytes, self._offsets).take(ids)
        data, piece_offsets = flatten_bytes(piece_bytes)
        offsets = piece_offsets[offsets]
        has_prefix = np.diff(offsets) > 0
        has_prefix[has_prefix] = data[offsets[:-1][has_prefix]] == _SPACE
        return binary_column(
            np.delete(data, offsets[:-1][has_prefix]),
            offsets - lengths_to_offsets(has_prefix),
        )


@dataclass(frozen=True)
class _Lattice:
    """Segmentation lattices for a batch of distinct words.

    Byte `d` of word `w` is node `first_node[d] + rank[w]`, with words ranked longest first.
    Row `n` of `piece` holds the id of the `n + 1`-byte piece ending at each node. The same row of
    `chance` holds the cumulative probability that the piece ending there has at most `n + 1` bytes.
    """

    rank: np.ndarray
    first_node: np.ndarray
    piece: np.ndarray
    chance: np.ndarray

    def sample_backward(
        self,
        words: np.ndarray,
        bounds: np.ndarray,
        streams: np.ndarray,
        sampled_ids: np.ndarray,
    ) -> None:
        """Write each sampled piece's id into `sampled_ids` at the position of its last byte."""
        rank = self.rank[words]
        start = bounds[:-1]
        depth = np.diff(bounds) - 1
        while len(depth):
            node = self.first_node[depth] + rank
            position = start + depth
            draw = _uniform_draws(streams, position)
            row = np.zeros(len(node), np.int64)
            pending = np.flatnonzero(self.chance[0][node] <= draw)
            for n in range(1, len(self.chance)):
                if not len(pending):
                    break
                row[pending] = n
                pending = pending[self.chance[n][node[pending]] <= draw[pending]]
            sampled_ids[position] = self.piece.take(row * self.piece.shape[1] + node)
            depth -= row + 1
            active = np.flatnonzero(depth >= 0)
            rank = rank[active]
            start = start[active]
            depth = depth[active]
            streams = streams[active]


def _word_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _uniform_draws(streams: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (mix64(streams + places * GOLDEN_GAMMA) & 0xFFFFFF).astype(np.float32) / (
        1 << 24
    )


def _sample_long_word(
    vocab: PieceVocabulary,
    word: np.ndarray,
    stream: np.ndarray,
    alpha: float,
    sampled_ids: np.ndarray,
) -> None:
    """Run the forward pass in slices, carrying over the trailing weights, then backtrack.

    A random draw depends only on its position, so the piece ending at each byte is sampled while
    that slice is in memory.
    """
    chosen_ids = np.empty_like(sampled_ids)
    lengths = np.empty(len(word), np.uint16)
    lookback = vocab.longest
    forward = [0.0] * vocab.longest
    for start in range(0, len(word), _SLICE_BYTES):
        size = min(_SLICE_BYTES, len(word) - start)
        # The margins cover every piece and character that overlaps the slice.
        left_margin = min(lookback + _CHARACTER_BYTES, start)
        window = word[start - left_margin : start + size + _CHARACTER_BYTES]
        positions = np.arange(len(window))
        window_ids = _find_pieces(
            vocab, window, np.full(len(window), len(window)), positions
        )
        piece_ids = window_ids[:, left_margin : left_margin + size]
        positions = positions[:size]
        ends, rows = np.nonzero(piece_ids.T != vocab.size)
        weights = alpha * vocab.log_probability[piece_ids[rows, ends]]
        targets = lookback + ends
        sources = lookback + ends - rows - 1
        forward = forward[-lookback:] + [_LOG_ZERO] * size
        for target, source, weight in zip(
            targets.tolist(), sources.tolist(), weights.tolist()
        ):
            current = forward[target]
            incoming = forward[source] + weight
            forward[target] = max(current, incoming) + math.log1p(
                math.exp(-abs(current - incoming))
            )
        log_totals = np.array(forward)
        probs = np.zeros(piece_ids.shape)
        probs[rows, ends] = np.exp(log_totals[sources] + weights - log_totals[targets])
        cumulative = probs.cumsum(axis=0)
        row = (
            cumulative > _uniform_draws(stream, start + positions) * cumulative[-1]
        ).argmax(axis=0)
        chosen_ids[start : start + size], lengths[start : start + size] = (
            piece_ids[row, positions],
            row + 1,
        )
    position = len(word) - 1
    while position >= 0:
        sampled_ids[position] = chosen_ids[position]
        position -= lengths.item(position)


def _filter_forward(
    vocab: PieceVocabulary, data: np.ndarray, offsets: np.ndarray, alpha: float
) -> _Lattice:
    lengths = np.diff(offsets)
    rank = np.empty(len(lengths), np.int64)
    rank[np.argsort(-lengths)] = np.arange(len(lengths))
    nodes_per_depth = len(lengths) - np.bincount(lengths).cumsum()[:-1]
    first_node = lengths_to_offsets(nodes_per_depth)
    byte_to_node = first_node[ranges(np.zeros_like(lengths), lengths)] + np.repeat(
        rank, lengths
    )
    piece_ids = _find_pieces(vocab, data, np.repeat(offsets[1:], lengths), byte_to_node)

    log_weights = alpha * vocab.log_probability
    cdf = np.zeros(piece_ids.shape, np.float32)
    # Row `n` holds, per word, the log weight of all segmentations that end `n + 1` bytes earlier.
    forward = np.zeros((1, len(lengths)))
    for start, count in zip(first_node.tolist(), nodes_per_depth.tolist()):
        forward = forward[: len(piece_ids), :count]
        nodes = np.s_[: len(forward), start : start + count]
        path_scores = log_weights[piece_ids[nodes]] + forward
        max_scores = path_scores.max(axis=0)
        cumulative = np.exp(path_scores - max_scores).cumsum(axis=0)
        cdf[nodes] = cumulative / cumulative[-1]
        forward = np.vstack([max_scores + np.log(cumulative[-1]), forward])
    return _Lattice(rank, first_node, piece_ids, cdf)


def _find_pieces(
    vocab: PieceVocabulary,
    data: np.ndarray,
    word_end: np.ndarray,
    byte_to_node: np.ndarray,
) -> np.ndarray:
    """Traverse the trie from every character, using byte fallback for out-of-vocabulary ones."""
    char_starts = np.flatnonzero((data & 0xC0) != 0x80)
    position = char_starts
    state = np.ones(len(char_starts), np.int64)
    char_widths = np.diff(char_starts, append=len(data))
    rows = []
    while len(position) or len(rows) < char_widths.max():
        rows.append(np.full(len(data), vocab.size, vocab.piece_at.dtype))
        state = vocab.children[256 * state + data[position]].astype(np.int64)
        rows[-1][byte_to_node[position]] = vocab.piece_at[state]
        active = np.flatnonzero((state != 0) & (position + 1 < word_end[position]))
        position = position[active] + 1
        state = state[active]
    piece_ids = np.stack(rows)
    is_unknown = (
        piece_ids[char_widths - 1, byte_to_node[char_starts + char_widths - 1]]
        == vocab.size
    )
    fallback_positions = ranges(char_starts[is_unknown], char_widths[is_unknown])
    piece_ids[0, byte_to_node[fallback_positions]] = vocab.byte_ids[
        data[fallback_positions]
    ]
    return piece_ids
