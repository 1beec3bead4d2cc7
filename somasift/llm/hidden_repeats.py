"""Recover exact repeats that were missed because a partial match precedes their source.

A window is verified against the first window with the same signature, which may share little beyond
its MinHash values. An exact repeat, however, matches an earlier document in every band. The few
such passages that remain unverified are looked up by a hash of all their words, so none is missed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
)
from somasift.llm.corpus import might_contain_doc_id
from somasift.llm.key_filter import BloomFilter
from somasift.llm.tasks import Batches, map_batches, map_texts, store
from somasift.llm.words import shingle_hashes
from somasift.operators.joins import join_lookup

WORD_CODE_DTYPE = np.dtype("<i4")

_OCCURRENCE_SCHEMA = "key long, doc_id long, start long"


def find_missed_repeats(
    candidates: DataFrame, verified: DataFrame, encoded_docs: DataFrame, min_words: int
) -> DataFrame:
    """Return `doc_id`, `start`, `end`, `source_id` and `source_start` of repeats not in `verified`.

    `candidates` and `verified` hold word intervals as `doc_id`, `start` and `end`. `encoded_docs`
    has the `doc_id` and word `codes` of every document that shares a signature with another.
    """
    unresolved = store(find_unresolved_starts(candidates, verified, min_words))
    passage_hashes = store(
        _hash_unresolved_passages(unresolved, encoded_docs, min_words)
    )
    sources = _find_first_occurrences(
        encoded_docs, BloomFilter.of(passage_hashes, "key"), min_words
    )
    repeats = join_lookup(
        passage_hashes, sources, ["key"], "inner", scout=passage_hashes
    )
    row_number = (
        "row_number() OVER (PARTITION BY doc_id, source_id, shift ORDER BY start)"
    )
    return (
        repeats.filter("source_id < doc_id")
        .withColumn("shift", F.expr("start - source_start"))
        .withColumn("run", F.expr(f"start - {row_number}"))
        .groupBy("doc_id", "source_id", "shift", "run")
        .agg(F.min("start").alias("start"), (F.max("start") + min_words).alias("end"))
        .selectExpr(
            "doc_id", "start", "end", "source_id", "start - shift AS source_start"
        )
    )


def find_unresolved_starts(
    candidates: DataFrame, verified: DataFrame, min_words: int
) -> DataFrame:
    """Return, per document, the `starts` of candidate passages not fully covered by `verified`."""

    def find_doc_starts(candidate_spans: list, verified_spans: list) -> np.ndarray:
        is_unresolved = np.ones(max(end for _, end in candidate_spans), bool)
        for start, end in verified_spans:
            is_unresolved[start:end] = False
        prefix_sums = lengths_to_offsets(is_unresolved)
        span_start, end = np.array(candidate_spans).T
        starts = ranges(span_start, end - span_start - min_words + 1)
        return starts[prefix_sums[starts + min_words] > prefix_sums[starts]]

    def subtract_verified(batches: Batches) -> Batches:
        for batch in batches:
            starts = map(
                find_doc_starts, batch["suspected"].tolist(), batch["settled"].tolist()
            )
            start_lists = pa.array(list(starts), pa.list_(pa.int64()))
            yield pa.record_batch({"doc_id": batch["doc_id"], "starts": start_lists})

    intervals = candidates.selectExpr(
        "doc_id", "array(start, end) AS suspected"
    ).unionByName(
        verified.selectExpr("doc_id", "array(start, end) AS settled"),
        allowMissingColumns=True,
    )
    aggregations = (
        F.collect_list(name).alias(name) for name in ("suspected", "settled")
    )
    per_document = (
        intervals.groupBy("doc_id").agg(*aggregations).filter("size(suspected) > 0")
    )
    unresolved = map_batches(
        per_document, subtract_verified, "doc_id long, starts array<long>"
    )
    return unresolved.filter("size(starts) > 0")


def _hash_unresolved_passages(
    unresolved: DataFrame, encoded_docs: DataFrame, min_words: int
) -> DataFrame:
    def hash_passages(block: pa.RecordBatch) -> dict:
        keys, text_starts = _passage_keys(block, min_words)
        starts, offsets = flatten_lists(block["starts"])
        doc_indices = offsets_to_parent_indices(offsets)
        doc_ids = np.asarray(block["doc_id"])[doc_indices]
        return {
            "key": keys[text_starts[doc_indices] + starts],
            "doc_id": doc_ids,
            "start": starts,
        }

    texts = encoded_docs.filter(might_contain_doc_id(unresolved)).withColumnRenamed(
        "codes", "text"
    )
    return map_texts(
        texts.join(unresolved, "doc_id"), hash_passages, _OCCURRENCE_SCHEMA
    )


def _find_first_occurrences(
    encoded_docs: DataFrame, key_filter: BloomFilter, min_words: int
) -> DataFrame:
    def find_occurrences(block: pa.RecordBatch) -> dict:
        keys, text_starts = _passage_keys(block, min_words)
        positions = np.flatnonzero(key_filter.may_hold(keys))
        doc_indices = text_starts.searchsorted(positions, "right") - 1
        in_bounds = positions + min_words <= text_starts[doc_indices + 1]
        positions = positions[in_bounds]
        doc_indices = doc_indices[in_bounds]
        doc_ids = np.asarray(block["doc_id"])[doc_indices]
        return {
            "key": keys[positions],
            "doc_id": doc_ids,
            "start": positions - text_starts[doc_indices],
        }

    occurrences = map_texts(
        encoded_docs.withColumnRenamed("codes", "text"),
        find_occurrences,
        _OCCURRENCE_SCHEMA,
    )
    first = F.expr("min(struct(doc_id AS source_id, start AS source_start)) AS source")
    return occurrences.groupBy("key").agg(first).select("key", "source.*")


def _passage_keys(
    block: pa.RecordBatch, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage hash at each position in a block of encoded texts, and the text offsets."""
    data, offsets = flatten_bytes(block["text"])
    return (
        shingle_hashes(data.view(WORD_CODE_DTYPE), min_words),
        offsets // WORD_CODE_DTYPE.itemsize,
    )
