"""Find and remove passages that are exact or near duplicates of text in an earlier document.

1. Compute each text's compact windows under several hash functions. Group the functions into
   bands and intersect their windows within each band.
2. Join windows on signature. Each is paired with the first occurrence in the corpus, so
   a passage in `n` documents produces `n` pairs rather than `n` squared.
3. Merge overlapping intervals of pairs that have the same documents and alignment.
4. Verify the candidates by fetching and comparing the words of both intervals.
5. Run an exact search on passages that matched in every band but failed verification
   (`find_missed_repeats`).
6. Compare windows that still have unverified words with the other windows that share their
   signature (`find_additional_repeats`).
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.llm.arrays import (
    binary_column,
    isin_sorted,
    columns_to_numpy,
    offsets_to_parent_indices,
    run_offsets,
)
from somasift.llm.compact_windows import intersect_band_runs
from somasift.llm.corpus import Corpus, might_contain_doc_id
from somasift.llm.exchange import (
    BUCKET_TEXT_BYTES,
    HOT_KEY_THRESHOLD,
    Exchange,
    Records,
    buffer_records,
    group_by_bucket,
    concat_records,
    estimate_hot_keys,
)
from somasift.llm.further_sources import CANDIDATES_PER_CELL, find_additional_repeats
from somasift.llm.hidden_repeats import WORD_CODE_DTYPE, find_missed_repeats
from somasift.llm.passage_rules import (
    PASSAGE,
    EncodedTexts,
    PassageRules,
    text_windows,
    verify_passages,
)
from somasift.llm.tasks import Batches, map_batches, map_texts, store, text_blocks
from somasift.llm.words import split_on_space
from somasift.operators.joins import join_lookup
from somasift.sources.scratch import scratch_folder, stage_scratch

_WINDOW_FIELD_WIDTHS = {"signature": 8, "doc_id": 8, "first": 4, "length": 4, "node": 2}
_MATCH_FIELD_WIDTHS = {"doc_id": 8, "source_id": 8, "shift": 8, "first": 4, "length": 4}
_WORD_AND_WHITESPACE = re.compile(r"[^ \t-\r]+[ \t-\r]*")


def find_repeated_passages(
    docs: DataFrame,
    rules: PassageRules = PassageRules(),
    hot_count: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return one row per verified passage that a document shares with a lower-id document.

    The columns are `doc_id`, `start`, `end`, `source_id`, `source_start` and `similarity`.
    Positions are zero-based word offsets, and `end` is exclusive. Passages with different sources
    can overlap. Words are split on ASCII whitespace, with A-Z lowercased. Repeats within a single
    text are not reported. Null, empty and short texts yield no passages; see `Corpus` for how null
    and duplicate ids are handled. Very long texts are searched without truncation.

    The similarity threshold applies to each window of `min_words` words. Overlapping or adjacent
    windows are merged into one passage, whose overall `similarity` can fall below the threshold.
    """
    return _materialize_passages(Corpus.of(docs), rules, hot_count)


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove the passages reported by `find_repeated_passages`, keeping the first occurrence.

    Returns every document with `doc_id`, the remaining `text`, `has_repeats`, `n_removed_words` and
    `source_ids` in ascending order. Each word is removed along with its trailing whitespace. All
    other text is preserved, except that a null text becomes an empty string.
    """
    corpus = Corpus.of(docs)
    passages_by_doc = _materialize_passages(corpus, rules, HOT_KEY_THRESHOLD).groupBy(
        "doc_id"
    )
    spans = F.collect_list(F.array("start", "end")).alias("spans")
    removals = store(
        passages_by_doc.agg(
            spans, F.expr("array_sort(collect_set(source_id)) source_ids")
        )
    )

    def remove_passages(block: pa.RecordBatch) -> dict:
        texts, removed_counts = zip(
            *map(_remove_spans, block["text"].to_pylist(), block["spans"].to_pylist())
        )
        return {
            "doc_id": block["doc_id"],
            "text": pa.array(texts, pa.string()),
            "n_removed_words": pa.array(removed_counts, pa.int64()),
            "source_ids": block["source_ids"],
        }

    schema = "doc_id long, text string, n_removed_words long, source_ids array<long>"
    might_have_repeats = might_contain_doc_id(removals)
    deduplicated = map_texts(
        corpus.rows.filter(might_have_repeats).join(removals, "doc_id", "left"),
        remove_passages,
        schema,
    )
    unchanged = corpus.rows.filter(~might_have_repeats).selectExpr(
        "*", "0L AS n_removed_words"
    )
    return deduplicated.unionByName(unchanged, allowMissingColumns=True).selectExpr(
        "doc_id",
        "text",
        "n_removed_words > 0 AS has_repeats",
        "n_removed_words",
        "coalesce(source_ids, array()) AS source_ids",
    )


def _remove_spans(text: str, spans: list[list[int]] | None) -> tuple[str, int]:
    if not spans:
        return text, 0
    words = _WORD_AND_WHITESPACE.findall(text)
    leading_whitespace = text[: _WORD_AND_WHITESPACE.search(text).start()]
    for start, end in spans:
        words[start:end] = [""] * (end - start)
    return leading_whitespace + "".join(words), words.count("")


def _materialize_passages(
    corpus: Corpus, rules: PassageRules, hot_count: int
) -> DataFrame:
    output_folder = scratch_folder(corpus.rows.sparkSession)
    with stage_scratch():
        return store(_search_passages(corpus, rules, hot_count), output_folder)


def _search_passages(corpus: Corpus, rules: PassageRules, hot_count: int) -> DataFrame:
    intervals = store(_candidates(corpus, rules, hot_count))
    candidates = intervals.filter("source_id IS NOT NULL")
    all_band_matches = intervals.filter("source_id IS NULL").withColumn(
        "end", F.expr("start + n_words")
    )

    def encode_words(block: pa.RecordBatch) -> dict:
        words = split_on_space(block["text"])
        codes = binary_column(words.hashes().astype(WORD_CODE_DTYPE), words.offsets)
        return {"doc_id": block["doc_id"], "codes": codes}

    candidate_ids = candidates.selectExpr("explode(array(doc_id, source_id)) AS doc_id")
    candidate_docs = corpus.rows.filter(might_contain_doc_id(candidate_ids))
    encoded_docs = store(
        map_texts(candidate_docs, encode_words, "doc_id long, codes binary")
    )

    def join_word_codes(
        df: DataFrame, id_col: str, start_col: str, output_col: str
    ) -> DataFrame:
        width = WORD_CODE_DTYPE.itemsize
        code_slice = F.expr(
            f"substring(codes, int({width} * {start_col} + 1), int({width} * n_words))"
        )
        joined = join_lookup(
            df, encoded_docs.toDF(id_col, "codes"), [id_col], "inner", scout=candidates
        )
        return joined.withColumn(output_col, code_slice).drop("codes")

    def verify_candidates(block: pa.RecordBatch) -> dict:
        doc_texts = EncodedTexts(block["text"], rules)
        source_texts = EncodedTexts(block["theirs"], rules)
        n_words = np.minimum(np.diff(doc_texts.offsets), np.diff(source_texts.offsets))
        pairs = doc_texts.offsets[:-1], source_texts.offsets[:-1], n_words
        row_indices, start, end, n_common = verify_passages(
            doc_texts, source_texts, pairs, rules
        )
        candidate_fields = columns_to_numpy(
            block, "doc_id", "start", "source_id", "source_start"
        )
        doc_ids, doc_starts, source_ids, source_starts = (
            field[row_indices] for field in candidate_fields
        )
        fields = (
            doc_ids,
            doc_starts + start,
            doc_starts + end,
            source_ids,
            source_starts + start,
            n_common,
        )
        return dict(zip(PASSAGE, fields))

    with_source_codes = join_word_codes(
        candidates, "source_id", "source_start", "theirs"
    )
    encoded_pairs = join_word_codes(with_source_codes, "doc_id", "start", "text")
    n_shingles = f"(end - start - {rules.shingle_words - 1})"
    output_exprs = (
        *PASSAGE[:-1],
        f"n_common / (2 * {n_shingles} - n_common) AS similarity",
    )
    verified = store(
        map_texts(encoded_pairs, verify_candidates, _long_schema(PASSAGE))
    ).selectExpr(*output_exprs)
    output_folder = scratch_folder(encoded_docs.sparkSession)
    with stage_scratch():
        missed_repeats = store(
            find_missed_repeats(
                all_band_matches, verified, encoded_docs, rules.min_words
            ),
            output_folder,
        )
    confirmed_repeats = verified.unionByName(
        missed_repeats.withColumn("similarity", F.lit(1.0))
    )
    n_buckets = corpus.n_parts(BUCKET_TEXT_BYTES)
    additional_repeats = find_additional_repeats(
        encoded_docs,
        confirmed_repeats,
        rules,
        n_buckets,
        min(hot_count, CANDIDATES_PER_CELL),
    )
    return confirmed_repeats.unionByName(additional_repeats.selectExpr(*output_exprs))


def _candidates(corpus: Corpus, rules: PassageRules, hot_count: int) -> DataFrame:
    """Return aligned word intervals where a document shares a signature with an earlier one.

    Rows with a null `source_id` are intervals whose passages have such a match in every band.
    """
    n_buckets = corpus.n_parts(BUCKET_TEXT_BYTES)
    window_exchange = Exchange(_WINDOW_FIELD_WIDTHS, n_buckets)
    match_exchange = Exchange(_MATCH_FIELD_WIDTHS, n_buckets)
    hot_windows = corpus.rows.sparkSession.sparkContext.broadcast(
        _collect_first_hot_windows(corpus, rules, hot_count)
    )

    def partition_windows(batches: Batches) -> Batches:
        for windows in buffer_records(_iter_windows(batches, rules)):
            signatures, doc_ids = windows[:2]
            partition_keys = np.where(
                isin_sorted(signatures, hot_windows.value[0]), doc_ids, signatures
            )
            yield window_exchange.pack(partition_keys, windows)

    def match_windows(bucket: pa.Table) -> pa.Table:
        matches = _match_with_first(
            concat_records(hot_windows.value, window_exchange.unpack(bucket))
        )
        return pa.table(match_exchange.pack(matches[0], matches))

    def merge_matches(bucket: pa.Table) -> pa.Table:
        doc_ids, _, _, first, length = matches = match_exchange.unpack(bucket)
        doc_ids, start, end = intersect_band_runs(doc_ids, first, length, rules.n_bands)
        n_words = end - start + rules.min_words - 1
        all_band_matches = pa.table(
            {"doc_id": doc_ids, "start": start, "n_words": n_words}
        )
        aligned = _merge_intervals(matches, rules.min_words)
        return pa.concat_tables([aligned, all_band_matches], promote_options="default")

    windows = map_batches(corpus.rows, partition_windows, window_exchange.schema)
    matches = group_by_bucket(windows).applyInArrow(
        match_windows, match_exchange.schema
    )
    schema = _long_schema(("doc_id", "source_id", "start", "source_start", "n_words"))
    return group_by_bucket(matches).applyInArrow(merge_matches, schema)


def _iter_windows(batches: Batches, rules: PassageRules) -> Iterator[Records]:
    for block in text_blocks(batches):
        words = split_on_space(block["text"])
        doc_ids = np.asarray(block["doc_id"])
        for signatures, text_indices, *intervals in text_windows(
            words.hashes(), words.offsets, rules
        ):
            yield signatures, doc_ids[text_indices], *intervals


def _collect_first_hot_windows(
    corpus: Corpus, rules: PassageRules, hot_count: int
) -> Records:
    """Collect the first window of each hot signature.

    Every bucket needs a copy because a hot signature's other windows are spread across buckets.
    """
    hot_keys = estimate_hot_keys(
        corpus.rows,
        lambda batches: (records[0] for records in _iter_windows(batches, rules)),
        hot_count,
    )
    if not len(hot_keys):
        return [hot_keys] * len(_WINDOW_FIELD_WIDTHS)
    broadcast_keys = corpus.rows.sparkSession.sparkContext.broadcast(hot_keys)

    def filter_hot_windows(batches: Batches) -> Batches:
        for windows in _iter_windows(batches, rules):
            batch = pa.record_batch(list(windows), list(_WINDOW_FIELD_WIDTHS))
            yield batch.filter(isin_sorted(windows[0], broadcast_keys.value))

    windows = map_batches(
        corpus.rows, filter_hot_windows, _long_schema(_WINDOW_FIELD_WIDTHS)
    )
    first_windows = windows.groupBy("signature").agg(
        F.min(F.struct(*_WINDOW_FIELD_WIDTHS)).alias("window")
    )
    return columns_to_numpy(
        first_windows.select("window.*").toArrow().sort_by("signature"),
        *_WINDOW_FIELD_WIDTHS,
    )


def _match_with_first(windows: Records) -> Records:
    _, group_ids, group_sizes = np.unique(
        windows[0], return_inverse=True, return_counts=True
    )
    duplicate_indices = np.flatnonzero(group_sizes[group_ids] > 1)
    order = duplicate_indices[
        np.lexsort([field[duplicate_indices] for field in windows[2::-1]])
    ]
    signatures, doc_ids, first, length, node = (field[order] for field in windows)
    group_offsets = run_offsets(signatures)
    source_indices = group_offsets[offsets_to_parent_indices(group_offsets)]
    shift = (first + node) - (first + node)[source_indices]
    is_later_doc = doc_ids != doc_ids[source_indices]
    return [
        field[is_later_doc]
        for field in (doc_ids, doc_ids[source_indices], shift, first, length)
    ]


def _merge_intervals(matches: Records, min_words: int) -> pa.Table:
    """Merge overlapping intervals that have the same documents and alignment.

    Intervals are padded by one passage length on each side so verification finds the true bounds.
    """
    order = np.lexsort(matches[3::-1])
    doc_ids, source_ids, shift, first, length = (field[order] for field in matches)
    start = np.maximum(first - min_words, np.maximum(shift, 0))
    # Offset each alignment group past the previous ones so a single running maximum covers all groups.
    group_offset = (
        offsets_to_parent_indices(run_offsets(doc_ids, source_ids, shift)) << 33
    )
    max_end = np.maximum.accumulate(group_offset + first + length + 2 * min_words)
    first_indices = np.flatnonzero(group_offset + start > np.append(-1, max_end)[:-1])
    last_indices = np.append(first_indices, len(start))[1:] - 1
    return pa.table(
        {
            "doc_id": doc_ids[first_indices],
            "source_id": source_ids[first_indices],
            "start": start[first_indices],
            "source_start": (start - shift)[first_indices],
            "n_words": (max_end - group_offset)[last_indices] - start[first_indices],
        }
    )


def _long_schema(names: tuple[str, ...] | dict) -> str:
    return ", ".join(f"{name} long" for name in names)
