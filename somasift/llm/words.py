"""Split a block of texts into words and compute a 64-bit hash of each word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from somasift.llm.arrays import GOLDEN_GAMMA, flatten_bytes, mix64

# Longer words are rare, and faster to hash individually than in vectorized eight-byte chunks.
_LONG_WORD_BYTES = 48
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64).view(
    np.int64
)


@dataclass(frozen=True)
class Words:
    """Word spans for a block of texts. Text `i` has the words `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first `prefix_bytes` bytes if given."""
        lengths = self.ends - self.starts
        if prefix_bytes:
            lengths = np.minimum(lengths, prefix_bytes)
        return _hash_spans(self.data, self.starts, lengths)

    def characters_before(self, text_index: int, places: np.ndarray) -> np.ndarray:
        """Convert `places`, byte offsets into `data`, to character offsets within one text."""
        text_start = self.text_starts[text_index]
        is_leading_byte = (self.data[text_start : places.max()] & 0xC0) != 0x80
        return np.flatnonzero(is_leading_byte).searchsorted(places - text_start)


def split_on_space(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split the texts on ASCII whitespace."""
    data, offsets = _prepend_spaces(pc.ascii_lower(texts))
    return _build_words(data, offsets, ~is_ascii_space(data))


def split_on_punctuation(texts: pa.Array) -> Words:
    """Lowercase the texts and split them into runs of letters and digits of any script.

    Beyond ASCII, only U+0080 to U+00BF and U+2000 to U+203F count as punctuation.
    """
    data, offsets = _prepend_spaces(pc.utf8_lower(texts))
    is_word_byte = is_ascii_letter(data) | (data - ord("0") < 10) | (data >= 0x80)
    latin1_starts = np.flatnonzero(data == 0xC2)
    general_punct_starts = np.flatnonzero(data == 0xE2)
    general_punct_starts = general_punct_starts[data[general_punct_starts + 1] == 0x80]
    is_word_byte[
        np.concatenate(
            [
                latin1_starts,
                latin1_starts + 1,
                general_punct_starts,
                general_punct_starts + 1,
                general_punct_starts + 2,
            ]
        )
    ] = False
    return _build_words(data, offsets, is_word_byte)


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every `width` consecutive words. Callers must exclude shingles that span texts."""
    n_shingles = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:n_shingles].astype(np.int64)
    for offset in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + n_shingles]
    return mix64(hashes)


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data - ord("\t") < 5)


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20) - ord("a") < 26


class ByteReader:
    """Reads up to eight bytes at any offset as a little-endian integer."""

    def __init__(self, data: np.ndarray) -> None:
        padded = np.concatenate([data, np.zeros(16, np.uint8)])
        self._integers = np.ndarray(len(data) + 8, "<i8", padded, strides=1)

    def read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._integers[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def _prepend_spaces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten texts to bytes and offsets, prefixing each with a space so no word spans texts."""
    texts = texts.cast(pa.string()).fill_null("")
    return flatten_bytes(pc.binary_join_element_wise("", texts, " "))


def _build_words(
    data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray
) -> Words:
    boundaries = np.flatnonzero(np.diff(is_word_byte, append=False))
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    return Words(data, offsets[:-1] + 1, starts, ends, starts.searchsorted(offsets))


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    reader = ByteReader(data)
    hashes = mix64(reader.read(starts, lengths) + lengths * GOLDEN_GAMMA)
    pending_indices = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending_indices] - offset
        hashes[pending_indices] = mix64(
            hashes[pending_indices]
            ^ reader.read(starts[pending_indices] + offset, remaining_bytes)
        )
        pending_indices = pending_indices[remaining_bytes > 8]
    for word_index in pending_indices:
        span = data[starts[word_index] : starts[word_index] + lengths[word_index]]
        hashes.view(np.uint64)[word_index] = xxhash.xxh3_64_intdigest(span)
    return hashes
