"""Find near-duplicate passages whose source is not the first window with their signature.

A window that could not be verified against its first candidate is compared with the other earlier
windows that share its signature (source candidates, or holders), until all its words are resolved
or no candidates remain. Three pruning steps reduce comparisons without losing recall:

1. A word is considered only if the union of all earlier texts' shingles could verify it.
2. Candidates with identical context are deduplicated, keeping the earliest.
3. A candidate must contain one of the window's rarer shingles if the frequent ones cannot suffice.

Windows and candidates are shuffled as positions and digests. Their words are joined in last and
shuffled only once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.llm.arrays import (
    binary_column,
    flatten_lists,
    list_column,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    run_offsets,
)
from somasift.llm.compact_windows import find_candidate_spans
from somasift.llm.corpus import might_contain_doc_id
from somasift.llm.exchange import Exchange, Records, buffer_records, group_by_bucket
from somasift.llm.hidden_repeats import WORD_CODE_DTYPE, find_unresolved_starts
from somasift.llm.holder_cells import resolve_windows
from somasift.llm.key_filter import BloomFilter
from somasift.llm.passage_rules import (
    PASSAGE,
    EncodedTexts,
    PassageRules,
    text_windows,
    word_codes,
)
from somasift.llm.tasks import Batches, map_batches, map_texts, store, text_blocks
from somasift.operators.joins import join_lookup
from somasift.sources.scratch import scratch_folder, stage_scratch

# A signature's candidates are salted into cells of about this size. Unresolved windows are
# replicated to every cell.
CANDIDATES_PER_CELL = 1 << 10

# A collision on the truncated key only marks a new shingle as seen, which costs a comparison.
_SHINGLE_FIELD_WIDTHS = {"key": 4, "doc_id": 8, "place": 4, "is_familiar": 1}
_POSITION_FIELD_WIDTHS = {"doc_id": 8, "place": 4}
_CANDIDATE_SCHEMA = "signature long, doc_id long, start long, node long, n_words long"
_MATCH_SCHEMA = ", ".join([*(f"{name} long" for name in PASSAGE), "word long"])
_TEXT_STRIDE = 1 << 33
# Texts are split into pages so that a long text is not copied in full for each of its windows.
_PAGE_WORDS = 1 << 11


def find_additional_repeats(
    encoded_docs: DataFrame,
    verified: DataFrame,
    rules: PassageRules,
    n_buckets: int,
    cell_size: int,
) -> DataFrame:
    """Return the `PASSAGE` columns of repeats that contain a word outside the `verified` intervals.

    Each such word is attributed to its earliest source. `encoded_docs` has the `doc_id` and word
    `codes` of every document that shares a signature with another.
    """
    texts = encoded_docs.withColumnRenamed("codes", "text")
    output_dir = scratch_folder(encoded_docs.sparkSession)
    with stage_scratch():
        seen_spans = _find_previously_seen_spans(texts, rules, n_buckets)
        unresolved_words = store(find_unresolved_starts(seen_spans, verified, 1))
        if unresolved_words.isEmpty():
            return encoded_docs.sparkSession.createDataFrame([], _MATCH_SCHEMA).drop(
                "word"
            )
        windows = store(_find_unresolved_windows(texts, unresolved_words, rules))
        candidates = store(_holders(texts, BloomFilter.of(windows, "signature"), rules))
        cell_rows = store(_assign_cells(windows, candidates, cell_size))
        return store(
            _verify_candidates(_attach_context_codes(cell_rows, texts, rules), rules),
            output_dir,
        )


def _assign_cells(
    windows: DataFrame, candidates: DataFrame, cell_size: int
) -> DataFrame:
    """Salt candidates into cells and replicate each window to all cells of its signature.

    Candidates with no later window and windows with no earlier candidate are dropped.
    """
    last_ids = windows.groupBy("signature").agg(F.max("doc_id").alias("last_id"))
    joined = join_lookup(candidates, last_ids, ["signature"], "inner", scout=candidates)
    eligible = store(joined.filter("doc_id < last_id").drop("last_id"))
    n_cells = F.expr(f"ceil(count(*) / {cell_size}) AS n_cells")
    cell_counts = store(
        eligible.groupBy("signature").agg(n_cells, F.min("doc_id").alias("first_id"))
    )
    salted = join_lookup(
        eligible, cell_counts, ["signature"], "inner", scout=eligible
    ).withColumn("cell", F.expr("pmod(xxhash64(doc_id, start), n_cells)"))
    replicated = (
        join_lookup(windows, cell_counts, ["signature"], "inner", scout=windows)
        .filter("first_id < doc_id")
        .withColumn("cell", F.expr("explode(sequence(0L, n_cells - 1))"))
    )
    return salted.unionByName(replicated, allowMissingColumns=True).drop(
        "n_cells", "first_id"
    )


def _attach_context_codes(
    cell_rows: DataFrame, texts: DataFrame, rules: PassageRules
) -> DataFrame:
    """Add the word `codes` of each row's context.

    Pages overlap, so a context fits in one page unless the text is periodic at that point. Such
    contexts are read from page -1, which holds the full text.
    """
    overlap = 5 * rules.min_words

    def paginate(block: pa.RecordBatch) -> dict:
        codes, offsets = word_codes(block["text"])
        first_page = -(np.diff(offsets) > _PAGE_WORDS + overlap).astype(np.int64)
        n_pages = -(-np.diff(offsets) // _PAGE_WORDS) - first_page
        doc_indices = offsets_to_parent_indices(lengths_to_offsets(n_pages))
        pages = ranges(first_page, n_pages)
        starts = offsets[doc_indices] + np.maximum(pages, 0) * _PAGE_WORDS
        lengths = offsets[doc_indices + 1] - starts
        lengths[pages >= 0] = np.minimum(lengths[pages >= 0], _PAGE_WORDS + overlap)
        page_codes = binary_column(
            codes[ranges(starts, lengths)], lengths_to_offsets(lengths)
        )
        return {
            "doc_id": block["doc_id"].take(doc_indices),
            "page": pages,
            "codes": page_codes,
        }

    pages = map_texts(texts, paginate, "doc_id long, page long, codes binary")
    fits_in_page = f"start % {_PAGE_WORDS} + n_words <= {_PAGE_WORDS + overlap}"
    with_page = cell_rows.withColumn(
        "page", F.expr(f"if({fits_in_page}, start DIV {_PAGE_WORDS}, -1)")
    )
    width = WORD_CODE_DTYPE.itemsize
    context_expr = f"substring(codes, int({width} * (start % {_PAGE_WORDS}) + 1), int({width} * n_words))"
    joined = join_lookup(with_page, pages, ["doc_id", "page"], "inner", scout=with_page)
    return joined.withColumn("codes", F.expr(context_expr)).drop("page", "n_words")


def _verify_candidates(cell_rows: DataFrame, rules: PassageRules) -> DataFrame:
    partition_keys = ("signature", "cell")
    cells = cell_rows.repartition(*partition_keys).sortWithinPartitions(
        *partition_keys, "doc_id", "start", "node"
    )
    texts = cells.withColumnRenamed("codes", "text")
    word_matches = map_batches(
        texts, lambda batches: resolve_windows(batches, rules), _MATCH_SCHEMA
    )
    best_expr = F.expr(
        "min(struct(source_id, start - end, start, end, source_start, n_common)) best"
    )
    best_matches = (
        word_matches.groupBy("doc_id", "word").agg(best_expr).select("doc_id", "best.*")
    )
    return best_matches.select(*PASSAGE).distinct()


def _find_previously_seen_spans(
    texts: DataFrame, rules: PassageRules, n_buckets: int
) -> DataFrame:
    """Return the word intervals that would match a source with every earlier text's shingles."""
    key_exchange = Exchange(_SHINGLE_FIELD_WIDTHS, n_buckets)
    doc_exchange = Exchange(_POSITION_FIELD_WIDTHS, n_buckets)

    def extract_shingles(batches: Batches) -> Iterator[Records]:
        for block in text_blocks(batches):
            keys, doc_indices, positions = EncodedTexts(
                block["text"], rules
            ).own_shingles()
            yield keys, np.asarray(block["doc_id"])[doc_indices], positions

    def partition_shingles(batches: Batches) -> Batches:
        for keys, doc_ids, positions in buffer_records(extract_shingles(batches)):
            # Partition already-seen shingles by document so frequent ones cannot skew a bucket.
            seen_locally = _in_earlier_text(keys, doc_ids)
            yield key_exchange.pack(
                np.where(seen_locally, doc_ids, keys),
                (keys, doc_ids, positions, seen_locally),
            )

    def select_seen_positions(bucket: pa.Table) -> pa.Table:
        keys, doc_ids, positions, seen_locally = key_exchange.unpack(bucket)
        is_seen = (seen_locally > 0) | _in_earlier_text(keys, doc_ids)
        return pa.table(
            doc_exchange.pack(doc_ids[is_seen], (doc_ids[is_seen], positions[is_seen]))
        )

    def merge_into_spans(bucket: pa.Table) -> pa.Table:
        doc_ids, positions = doc_exchange.unpack(bucket)
        doc_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
        flat_positions = np.sort(doc_indices * _TEXT_STRIDE + positions)
        flat_start, flat_end = find_candidate_spans(
            flat_positions, rules.span, rules.common_needed, rules.shortest
        )
        doc_indices, start = np.divmod(flat_start, _TEXT_STRIDE)
        end = start + flat_end - flat_start + rules.shingle_words - 1
        return pa.table({"doc_id": doc_ids[doc_indices], "start": start, "end": end})

    shingles = map_batches(texts, partition_shingles, key_exchange.schema)
    positions = group_by_bucket(shingles).applyInArrow(
        select_seen_positions, doc_exchange.schema
    )
    return group_by_bucket(positions).applyInArrow(
        merge_into_spans, "doc_id long, start long, end long"
    )


def _in_earlier_text(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    order = keys.argsort()
    runs = run_offsets(keys[order])
    sorted_ids = doc_ids[order]
    is_seen = np.empty(len(keys), bool)
    is_seen[order] = sorted_ids > np.repeat(
        np.minimum.reduceat(sorted_ids, runs[:-1]), np.diff(runs)
    )
    return is_seen


def _find_unresolved_windows(
    texts: DataFrame, unresolved_words: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return the windows whose context contains any of `unresolved_words`."""

    def select_windows(batches: Batches) -> Batches:
        for block in text_blocks(batches):
            positions, offsets = flatten_lists(block["starts"])
            flat_positions = np.unique(
                offsets_to_parent_indices(offsets) * _TEXT_STRIDE + positions
            )
            contexts = _WindowContexts(block, rules)
            first = flat_positions.searchsorted(
                contexts.texts * _TEXT_STRIDE + contexts.start
            )
            counts = (
                flat_positions.searchsorted(
                    contexts.texts * _TEXT_STRIDE + contexts.end
                )
                - first
            )
            has_unresolved = counts > 0
            context_words = flat_positions[ranges(first, counts)] % _TEXT_STRIDE
            word_lists = list_column(
                context_words, lengths_to_offsets(counts[has_unresolved])
            )
            yield pa.record_batch(
                {**contexts.columns(has_unresolved), "open_words": word_lists}
            )

    unresolved_docs = texts.filter(might_contain_doc_id(unresolved_words)).join(
        unresolved_words, "doc_id"
    )
    return map_batches(
        unresolved_docs, select_windows, f"{_CANDIDATE_SCHEMA}, open_words array<long>"
    )


def _holders(
    texts: DataFrame, signature_filter: BloomFilter, rules: PassageRules
) -> DataFrame:
    """Return the earliest window per distinct context for each signature in `signature_filter`."""

    def select_candidates(block: pa.RecordBatch) -> dict:
        contexts = _WindowContexts(block, rules)
        mask = signature_filter.may_hold(contexts.signatures)
        return {**contexts.columns(mask), "digest": contexts.digests(mask)}

    windows = map_texts(texts, select_candidates, f"{_CANDIDATE_SCHEMA}, digest long")
    first = F.expr("min(struct(doc_id, start)) AS first")
    deduplicated = windows.groupBy("signature", "node", "n_words", "digest").agg(first)
    return deduplicated.select("signature", "first.*", "node", "n_words")


class _WindowContexts:
    """A block's windows and their contexts: the words from `start` to `end` used in verification."""

    def __init__(self, block: pa.RecordBatch, rules: PassageRules) -> None:
        self._codes, self._offsets = word_codes(block["text"])
        self._doc_ids = np.asarray(block["doc_id"])
        fields = map(
            np.concatenate, zip(*text_windows(self._codes, self._offsets, rules))
        )
        self.signatures, self.texts, window_start, length, node = fields
        self._nodes = window_start + node
        self.start = np.maximum(self._nodes - rules.span + 1 - rules.min_words, 0)
        context_end = (
            np.maximum(window_start + length, self._nodes + 1) + 2 * rules.min_words
        )
        self.end = np.minimum(context_end, np.diff(self._offsets)[self.texts])

    def columns(self, mask: np.ndarray) -> dict:
        start = self.start[mask]
        return {
            "signature": self.signatures[mask],
            "doc_id": self._doc_ids[self.texts[mask]],
            "start": start,
            "node": self._nodes[mask] - start,
            "n_words": self.end[mask] - start,
        }

    def digests(self, mask: np.ndarray) -> np.ndarray:
        text_starts = self._offsets[self.texts[mask]]
        codes = memoryview(self._codes)
        spans = zip(
            (text_starts + self.start[mask]).tolist(),
            (text_starts + self.end[mask]).tolist(),
        )
        digests = [xxhash.xxh3_64_intdigest(codes[start:end]) for start, end in spans]
        return np.array(digests, np.uint64).view(np.int64)
