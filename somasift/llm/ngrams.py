"""Exact counts of tokens and frequent n-grams, using one corpus pass per n-gram length.

Each text is tokenized as a start marker, its words and an end marker. Apriori pruning reduces the
shuffle: an n-gram can be frequent only if both of its (n-1)-grams are. Counts are pre-aggregated
in each task, so frequent n-grams do not skew the buckets.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from somasift.llm.arrays import combine_hashes, mix64, run_offsets
from somasift.llm.corpus import Corpus
from somasift.llm.exchange import (
    BUCKET_TEXT_BYTES,
    Exchange,
    Records,
    buffer_records,
    group_by_bucket,
    concat_records,
)
from somasift.llm.key_filter import BloomFilter
from somasift.llm.tasks import Batches, map_batches, store, text_blocks
from somasift.llm.words import split_on_space
from somasift.operators.joins import join_lookup
from somasift.sources.paths import SharedPath

START, END = combine_hashes(np.array([1, 2]), 0).tolist()

_MAX_BUFFERED_RECORDS = 1 << 19


def hash_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's start marker, words and end marker, and the text offsets."""
    words = split_on_space(texts)
    marker_positions = np.repeat(words.offsets, 2)[1:-1]
    symbols = np.insert(
        words.hashes(), marker_positions, np.tile([START, END], len(texts))
    )
    return symbols, words.offsets + 2 * np.arange(len(words.offsets))


def hash_ngrams_by_position(
    symbols: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and a mask of the n-grams that do not cross a text boundary.

    Column `n` corresponds to the `n + 1` symbols ending at each position.
    """
    ngrams = np.zeros((max_length, len(symbols)), np.int64)
    is_valid = np.zeros(ngrams.shape, bool)
    ngrams[0], is_valid[0] = symbols, True
    for n in range(1, max_length):
        ngrams[n, 1:] = mix64(
            _combine_reversibly(ngrams[n - 1, :-1], ngrams[n - 1, 1:])
        )
        is_valid[n, 1:] = is_valid[n - 1, :-1] & (symbols[1:] != START)
    return ngrams.T, is_valid.T


def count_symbols(corpus: Corpus) -> DataFrame:
    """Return the `key` and `count` of every symbol."""
    counts = _count_by_key(
        corpus, lambda texts: hash_symbols(texts)[:1], {"symbol": 8}, 1
    )
    return counts.selectExpr("symbol AS key", "count")


def count_longer_ngrams(
    corpus: Corpus,
    shorter_ngrams: DataFrame,
    length: int,
    min_count: int,
    folder: SharedPath,
) -> DataFrame:
    """Count the n-grams of `length + 1` symbols that occur at least `min_count` times.

    `shorter_ngrams` holds the frequent n-grams of `length` symbols. Each output row has a `key`,
    a `count`, the keys of its `context` (all but the last symbol) and `suffix` (all but the
    first), and the context's count as `total`.

    Only a few bytes of the context are shuffled, as a `hint` for joining to `shorter_ngrams`. A
    hint collision adds a spurious row whose suffix is not in `shorter_ngrams`, which a downstream
    join must drop.
    """
    bloom_filter = BloomFilter.of(shorter_ngrams, "key")
    hint_bytes = min(bloom_filter.n_keys.bit_length() // 8 + 1, 7)
    hint_mask = (1 << 8 * hint_bytes) - 1

    def extract_candidates(texts: pa.Array) -> Records:
        symbols, _ = hash_symbols(texts)
        ngrams, is_valid = (
            matrix[:, -1] for matrix in hash_ngrams_by_position(symbols, length)
        )
        maybe_frequent = is_valid & bloom_filter.may_hold(ngrams)
        positions = np.flatnonzero(
            maybe_frequent[:-1] & maybe_frequent[1:] & (symbols[1:] != START)
        )
        return (
            _combine_reversibly(ngrams[positions], ngrams[positions + 1]),
            ngrams[positions] & hint_mask,
        )

    counts = store(
        _count_by_key(
            corpus, extract_candidates, {"pair": 8, "hint": hint_bytes}, min_count
        ),
        folder,
    )
    contexts = shorter_ngrams.selectExpr(
        f"key & {hint_mask}L AS hint", "key AS context", "count AS total"
    )
    return join_lookup(counts, contexts, ["hint"], "inner", scout=counts).selectExpr(
        "key",
        "count",
        "context",
        "pair ^ ((context << 1) | (context >>> 63)) AS suffix",
        "total",
    )


def _combine_reversibly(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Combine two hashes so that either can be recovered from the result and the other."""
    return (contexts << 1 | contexts >> 63 & 1) ^ suffixes


def _count_by_key(
    corpus: Corpus,
    extract_records: Callable[[pa.Array], Records],
    widths: dict[str, int],
    min_count: int,
) -> DataFrame:
    """Count records by their first field, which must determine the others. `key` is its hash."""
    exchange = Exchange({**widths, "count": 4}, corpus.n_parts(BUCKET_TEXT_BYTES))
    columns = ["key", *exchange.widths]

    def pre_aggregate(batches: Batches) -> Batches:
        # Keys that have repeated are likely to recur, so buffer them for further aggregation.
        buffered = [np.zeros(0, np.int64)] * len(exchange.widths)
        for fields in buffer_records(
            extract_records(block["text"]) for block in text_blocks(batches)
        ):
            records = _sum_by_key(
                *concat_records(buffered, (*fields, np.ones(len(fields[0]), np.int64)))
            )
            retain = records[-1] > 1
            retain &= retain.cumsum() <= _MAX_BUFFERED_RECORDS
            buffered, flushed = (
                [field[mask] for field in records] for mask in (retain, ~retain)
            )
            yield exchange.pack(flushed[0], flushed)
        yield exchange.pack(buffered[0], buffered)

    def merge_counts(bucket: pa.Table) -> pa.Table:
        records = _sum_by_key(*exchange.unpack(bucket))
        return pa.table([mix64(records[0]), *records], columns).filter(
            records[-1] >= min_count
        )

    partial_counts = map_batches(
        corpus.rows.select("text"), pre_aggregate, exchange.schema
    )
    return group_by_bucket(partial_counts).applyInArrow(
        merge_counts, ", ".join(f"{name} long" for name in columns)
    )


def _sum_by_key(*records: np.ndarray) -> Records:
    """Group records by the first field and sum the last field."""
    *fields, counts = records
    order = fields[0].argsort()
    starts = run_offsets(fields[0][order])[:-1]
    return [
        *(field[order[starts]] for field in fields),
        np.add.reduceat(counts[order], starts),
    ]
