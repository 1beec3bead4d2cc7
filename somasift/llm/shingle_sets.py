"""Build per-document shingle sets, pruned to what a similarity join needs.

Shingles are compared by 56-bit hashes. The high byte holds a shingle's tier, the logarithm of its
document frequency, so sorting a set puts its rarest shingles first.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from somasift.llm.arrays import (
    isin_sorted,
    list_column,
    columns_to_numpy,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    run_offsets,
)
from somasift.llm.corpus import Corpus
from somasift.llm.exchange import (
    BUCKET_TEXT_BYTES,
    Exchange,
    buffer_records,
    group_by_bucket,
    estimate_hot_keys,
)
from somasift.llm.tasks import Batches, map_batches, text_blocks
from somasift.llm.words import shingle_hashes, split_on_space

_HASH_BITS = 56
_HASH_MASK = (1 << _HASH_BITS) - 1
_HOT_TIER = 63
# The text index must fit in the bits above the hash, so a single sort orders every set in a chunk.
_TEXTS_PER_SORT = 128


def compute_set_digests(corpus: Corpus, shingle_words: int) -> DataFrame:
    """Return `doc_id`, `n_shingles` and a 128-bit `digest` that is identical for equal sets."""

    def compute_digests(batches: Batches) -> Batches:
        for doc_ids, keys, offsets in iter_hashed_sets(batches, shingle_words):
            digests = [
                xxhash.xxh3_128_digest(doc_keys)
                for doc_keys in np.split(keys, offsets[1:-1])
            ]
            sizes = np.diff(offsets)
            yield pa.record_batch(
                {"doc_id": doc_ids, "n_shingles": sizes, "digest": digests}
            )

    return map_batches(
        corpus.rows, compute_digests, "doc_id long, n_shingles long, digest binary"
    )


def shared_shingles(
    corpus: Corpus,
    selected_sets: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    hot_count: int,
) -> DataFrame:
    """Add `keys` and `anchor` to the `selected_sets` (`set_id`, `size`, `n_docs`) that can match.

    `keys` are the set's shingles that also occur in another document, rarest first. Sets with too
    few of them to reach the threshold are dropped. `anchor` is the smallest hash in the median
    key's tier: a MinHash that ignores unique edits and boilerplate, so near-duplicates share it.
    """
    n_buckets = corpus.n_parts(BUCKET_TEXT_BYTES)
    shingle_exchange = Exchange({"key": 7, "doc_id": 8}, n_buckets)
    doc_exchange = Exchange({"key": 8, "doc_id": 8}, n_buckets)
    set_exchange = Exchange({"set_id": 8, "size": 8, "n_docs": 8}, n_buckets)
    hot_keys = estimate_hot_keys(
        corpus.rows,
        lambda batches: (
            chunk[1] for chunk in iter_hashed_sets(batches, shingle_words)
        ),
        hot_count,
    )
    hot_keys_bc = corpus.rows.sparkSession.sparkContext.broadcast(hot_keys)

    def partition_shingles(batches: Batches) -> Batches:
        sets = iter_hashed_sets(batches, shingle_words)
        chunks = (
            (keys, ids[offsets_to_parent_indices(offsets)])
            for ids, keys, offsets in sets
        )
        for keys, doc_ids in buffer_records(chunks):
            partition_keys = np.where(
                isin_sorted(keys, hot_keys_bc.value), doc_ids, keys
            )
            yield shingle_exchange.pack(partition_keys, (keys, doc_ids))

    def assign_tiers(bucket: pa.Table) -> pa.Table:
        keys, doc_ids = shingle_exchange.unpack(bucket)
        order = keys.argsort()
        counts = np.diff(run_offsets(keys[order]))
        tiers = np.empty(len(keys), np.int8)
        tiers[order] = np.repeat(np.log2(counts).astype(np.int8), counts)
        tiers[isin_sorted(keys, hot_keys_bc.value)] = _HOT_TIER
        shared = np.flatnonzero(tiers)
        keys = keys[shared] | tiers[shared].astype(np.int64) << _HASH_BITS
        doc_ids = doc_ids[shared]
        return pa.table(doc_exchange.pack(doc_ids, (keys, doc_ids)))

    def partition_sets(batches: Batches) -> Batches:
        for records in buffer_records(
            columns_to_numpy(batch, *set_exchange.widths) for batch in batches
        ):
            yield set_exchange.pack(records[0], records)

    def assemble_bucket(sets: pa.Table, shingles: pa.Table) -> pa.Table:
        return _assemble_sets(
            *set_exchange.unpack(sets), *doc_exchange.unpack(shingles), threshold
        )

    shingle_buckets = group_by_bucket(
        map_batches(corpus.rows, partition_shingles, shingle_exchange.schema)
    )
    doc_buckets = group_by_bucket(
        shingle_buckets.applyInArrow(assign_tiers, doc_exchange.schema)
    )
    set_buckets = group_by_bucket(
        map_batches(
            selected_sets.select(*set_exchange.widths),
            partition_sets,
            set_exchange.schema,
        )
    )
    schema = "set_id long, size long, n_docs long, keys array<long>, anchor long"
    return set_buckets.cogroup(doc_buckets).applyInArrow(assemble_bucket, schema)


def _assemble_sets(
    set_ids: np.ndarray,
    sizes: np.ndarray,
    n_docs: np.ndarray,
    keys: np.ndarray,
    doc_ids: np.ndarray,
    threshold: Fraction,
) -> pa.Table:
    order = np.lexsort((keys, doc_ids))
    keys, doc_ids = keys[order], doc_ids[order]
    starts = doc_ids.searchsorted(set_ids)
    counts = doc_ids.searchsorted(set_ids, "right") - starts
    can_match = counts * threshold.denominator >= sizes * threshold.numerator
    starts = starts[can_match]
    counts = counts[can_match]
    tier_starts = run_offsets(doc_ids, keys >> _HASH_BITS)
    median_tiers = tier_starts.searchsorted(starts + counts // 2, "right") - 1
    return pa.table(
        {
            "set_id": set_ids[can_match],
            "size": sizes[can_match],
            "n_docs": n_docs[can_match],
            "keys": list_column(
                keys[ranges(starts, counts)], lengths_to_offsets(counts)
            ),
            "anchor": keys[tier_starts[median_tiers]],
        }
    )


def iter_hashed_sets(
    batches: Batches, shingle_words: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield chunks of document ids, each document's distinct shingle hashes, and their offsets."""
    for block in text_blocks(batches):
        for chunk_start in range(0, len(block), _TEXTS_PER_SORT):
            chunk = block.slice(chunk_start, _TEXTS_PER_SORT)
            words = split_on_space(chunk["text"])
            n_words = np.diff(words.offsets)
            padding = np.where(n_words > 0, np.maximum(shingle_words - n_words, 0), 0)
            padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
            counts = np.where(n_words > 0, n_words + padding - shingle_words + 1, 0)
            starts = ranges(lengths_to_offsets(n_words + padding)[:-1], counts)
            hashes = shingle_hashes(padded, shingle_words)[starts]
            packed_keys = np.sort(
                offsets_to_parent_indices(lengths_to_offsets(counts)) << _HASH_BITS
                | hashes & _HASH_MASK
            )
            packed_keys = packed_keys[run_offsets(packed_keys)[:-1]]
            offsets = (packed_keys >> _HASH_BITS).searchsorted(
                np.arange(len(chunk) + 1)
            )
            yield np.asarray(chunk["doc_id"]), packed_keys & _HASH_MASK, offsets
