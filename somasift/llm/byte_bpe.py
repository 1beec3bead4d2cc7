"""Cached text encoding with a byte-level BPE tokenizer from the `tokenizers` library.

Most words in a text have been seen before, so texts are split into chunks at boundaries where the
tokenizer always splits too. Chunks are looked up in a fixed-size cache, and only misses are sent to
the tokenizer. The token ids are identical to those from encoding each text in full. Special token
literals in the input are encoded as plain text.
"""

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from somasift.errors import ConfigError
from somasift.llm.arrays import (
    binary_column,
    combine_hashes,
    flatten_bytes,
    lengths_to_offsets,
    ranges,
    hash_to_slot,
)
from somasift.llm.words import ByteReader, is_ascii_letter, is_ascii_space

CACHE_SLOTS = 1 << 21

# A chunk of up to 15 bytes and its length fit in two integers, giving a collision-free cache key.
_KEY_BYTES = 15
_IDS_PER_SLOT = 6
_CHUNKS_PER_CALL = 256

# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def id_type(definition: bytes) -> np.dtype:
    """Return little-endian uint16 if all token ids fit in it, otherwise uint32."""
    max_id = max(Tokenizer.from_buffer(definition).get_vocab().values())
    return np.dtype("<u2" if max_id < 1 << 16 else "<u4")


@lru_cache(maxsize=1)
def encoder_for(definition: bytes) -> "Encoder":
    """Return the per-process encoder, so that its cache is reused across tasks."""
    return Encoder(definition)


class Encoder:
    def __init__(self, definition: bytes, n_slots: int = CACHE_SLOTS) -> None:
        _require_plain_byte_level(json.loads(definition))
        self.id_type = id_type(definition)
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Each slot stores both halves of a key and its ids' pool location as start << 8 | count.
        self._slots = np.zeros((n_slots, 3), np.int64)
        self._pool = np.empty(_IDS_PER_SLOT * n_slots, self.id_type)
        self._used = 0

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and offsets of the texts, appending `eos_id` to each text."""
        data, offsets = flatten_bytes(texts)
        self._make_room(len(data))
        bounds = _chunk_bounds(data, offsets)
        starts, lengths = bounds[:-1], np.diff(bounds)
        reader = ByteReader(data)
        key_head = reader.read(starts, lengths)
        key_tail = reader.read(starts + 8, lengths - 8) << 8 | np.minimum(
            lengths, _KEY_BYTES + 1
        )
        slots = hash_to_slot(combine_hashes(key_head, key_tail), len(self._slots))

        cached = self._slots.take(slots, axis=0)
        pool_starts = cached[:, 2] >> 8
        counts = cached[:, 2] & 0xFF
        misses = np.flatnonzero((cached[:, 0] != key_head) | (cached[:, 1] != key_tail))
        pool_starts[misses], counts[misses] = self._tokenize(
            binary_column(data, bounds).take(misses)
        )
        inserts = misses[lengths[misses] <= _KEY_BYTES]
        inserts = inserts[np.unique(slots[inserts], return_index=True)[1]]
        self._slots[slots[inserts]] = np.stack(
            [
                key_head[inserts],
                key_tail[inserts],
                pool_starts[inserts] << 8 | counts[inserts],
            ],
            1,
        )

        id_offsets = lengths_to_offsets(counts)[bounds.searchsorted(offsets)]
        ids = np.insert(self._pool[ranges(pool_starts, counts)], id_offsets[1:], eos_id)
        return ids, id_offsets + np.arange(len(id_offsets))

    def _make_room(self, n_ids: int) -> None:
        if self._used + n_ids > len(self._pool):
            self._slots[:] = 0
            self._pool = np.empty(
                max(n_ids, _IDS_PER_SLOT * len(self._slots)), self.id_type
            )
            self._used = 0

    def _tokenize(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Append the chunks' ids to the pool and return each chunk's offset and token count."""
        dict_array = chunks.cast(pa.string()).dictionary_encode()
        unique_chunks = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        pool_start = self._used
        counts = np.zeros(len(unique_chunks), np.int64)
        for start in range(0, len(unique_chunks), _CHUNKS_PER_CALL):
            batch = unique_chunks[start : start + _CHUNKS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            counts[start : start + len(batch)] = np.bincount(
                encoding.word_ids, minlength=len(batch)
            )
            self._pool[self._used : self._used + len(encoding)] = encoding.ids
            self._used += len(encoding)
        codes = np.asarray(dict_array.indices)
        return pool_start + lengths_to_offsets(counts)[codes], counts[codes]


def _chunk_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Split where whitespace begins and where an ASCII non-letter follows an ASCII letter."""
    is_space = is_ascii_space(data)
    is_letter = is_ascii_letter(data)
    may_end_space = is_space.copy()
    for byte in _UNICODE_SPACE_BYTES:
        may_end_space[1:] |= data[:-1] == byte
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~may_end_space[:-1] | is_letter[
        :-1
    ] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _require_plain_byte_level(config: dict) -> None:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ConfigError(
            "the tokenizer must be byte-level, without normalizer or prefix space"
        )
