"""Fit a lexicon of toxic terms, scored by log-odds under a Dirichlet prior.

Each word is counted once per distinct context, so duplicates and boilerplate cannot inflate the
counts and make the ordinary words of one toxic text look toxic. Word stems are also counted, to
cover word forms that do not occur in the labelled texts.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.llm.arrays import (
    combine_hashes,
    list_column,
    columns_to_numpy,
    offsets_to_parent_indices,
    run_offsets,
)
from somasift.llm.exchange import Exchange, Records, buffer_records, group_by_bucket
from somasift.llm.lexicon_lookup import (
    STEM_MASK,
    Lexicon,
    LexiconTable,
    compute_term_keys,
)
from somasift.llm.tasks import Batches, map_batches, store, text_blocks
from somasift.llm.words import shingle_hashes, split_on_punctuation
from somasift.sources.scratch import scratch_folder, stage_scratch

N_FOLDS = 4
# Lexicon view `k` is trained with fold `k` held out. This last view is trained on all folds.
ALL_FOLDS = N_FOLDS
NEIGHBOURS = 2
# Each term takes 48 bytes. Larger lexicons are joined with the texts instead of broadcast.
MAX_BROADCAST_TERMS = 1_000_000

# Pseudocount added to every term, split between the classes in proportion to their size.
PRIOR_COUNT = 2.0
# Minimum log-odds and log-likelihood ratio (against the null hypothesis) to select a term.
MIN_LOG_ODDS = 2.0
MIN_EVIDENCE = 10.0

_COUNT_COLUMNS = [
    f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(N_FOLDS)
]
_VIEWS = range(N_FOLDS + 1)


def fit_lexicon(
    labelled_df: DataFrame,
    n_buckets: int,
    most_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> Lexicon | LexiconTable:
    """Fit a lexicon on rows of `text`, `toxic` and `fold`, keeping terms selected in any view."""
    output_dir = scratch_folder(labelled_df.sparkSession)
    with stage_scratch():
        term_counts_df = store(_count_terms(labelled_df, n_buckets))
        # Every word is counted twice: once in full and once as a stem.
        totals = (
            np.array(
                [n or 0 for n in term_counts_df.groupBy().sum(*_COUNT_COLUMNS).first()]
            )
            / 2
        )
        totals = totals.reshape(2, N_FOLDS)
        lexicon_df = store(_select_lexicon_terms(term_counts_df, totals), output_dir)
    table = LexiconTable(
        lexicon_df.select("term", "log_odds"), _background_log_odds(lexicon_df, totals)
    )
    return table.collect() if lexicon_df.count() <= most_broadcast_terms else table


def _select_lexicon_terms(term_counts_df: DataFrame, totals: np.ndarray) -> DataFrame:
    """Keep terms selected in any view and add their per-view `log_odds` (0 where not selected)."""

    def select_terms(batches: Batches) -> Batches:
        for batch in batches:
            counts = _stack_counts(batch)
            view_scores = (
                _score_terms(*_sum_training_folds(view, counts, totals))
                for view in _VIEWS
            )
            log_odds = np.stack(
                [
                    np.where(is_selected, scores, 0)
                    for scores, is_selected in view_scores
                ],
                axis=1,
            )
            offsets = np.arange(len(batch) + 1) * len(_VIEWS)
            entries = batch.append_column(
                "log_odds", list_column(log_odds.ravel(), offsets)
            )
            yield entries.filter(log_odds.any(axis=1))

    candidates_df = term_counts_df.where(" + ".join(_COUNT_COLUMNS[N_FOLDS:]) + " > 0")
    return map_batches(
        candidates_df,
        select_terms,
        f"{term_counts_df.schema.toDDL()}, log_odds array<double>",
    )


def _background_log_odds(lexicon_df: DataFrame, totals: np.ndarray) -> np.ndarray:
    """Return each view's log-odds for out-of-vocabulary words. The values are always negative."""
    exploded_df = lexicon_df.selectExpr(
        f"term & {STEM_MASK} = term AS is_stem",
        "posexplode(log_odds) AS (view, odds)",
        *_COUNT_COLUMNS,
    )
    sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    grouped_counts = (
        exploded_df.where("odds > 0")
        .groupBy("view", "is_stem")
        .agg(*sum_exprs)
        .toArrow()
    )
    background_scores = []
    for view in _VIEWS:
        view_counts = _stack_counts(grouped_counts)[
            np.asarray(grouped_counts["view"]) == view
        ]
        lexicon_counts, train_totals = _sum_training_folds(view, view_counts, totals)
        log_p_clean, log_p_toxic = np.log(
            (train_totals - lexicon_counts.max(axis=0, initial=0) + 1)
            / (train_totals + 1)
        )
        background_scores.append(min(log_p_toxic - log_p_clean, -1e-6))
    return np.array(background_scores)


def _stack_counts(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Stack the count columns into an array indexed by row, label and fold."""
    return np.stack(columns_to_numpy(rows, *_COUNT_COLUMNS), axis=1).reshape(
        -1, 2, N_FOLDS
    )


def _sum_training_folds(view: int, *fold_counts: np.ndarray) -> list[np.ndarray]:
    return [
        counts[..., np.arange(N_FOLDS) != view].sum(axis=-1) for counts in fold_counts
    ]


def _score_terms(
    counts: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's log-odds and whether it meets the selection thresholds."""
    class_priors = np.array(
        [1 - _smoothed_toxic_rate(totals), _smoothed_toxic_rate(totals)]
    )
    log_rates = np.log(counts / class_priors + PRIOR_COUNT)
    log_odds = log_rates[:, 1] - log_rates[:, 0]
    expected_counts = np.maximum(counts.sum(axis=1, keepdims=True), 1) * class_priors
    log_likelihood_ratio = (
        counts * np.log(np.maximum(counts, 1) / expected_counts)
    ).sum(axis=1)
    return log_odds, (log_odds >= MIN_LOG_ODDS) & (log_likelihood_ratio >= MIN_EVIDENCE)


def _smoothed_toxic_rate(totals: np.ndarray) -> float:
    return float((totals[1] + 1) / (totals.sum() + 2))


def _count_terms(labelled_df: DataFrame, n_buckets: int) -> DataFrame:
    exchange = Exchange({"word": 8, "stem": 5, "setting": 4, "column": 1}, n_buckets)

    def partition_occurrences(batches: Batches) -> Batches:
        for records in buffer_records(map(_extract_occurrences, text_blocks(batches))):
            words, _, contexts, _ = records = _deduplicate_occurrences(records)
            yield exchange.pack(combine_hashes(words, contexts), records)

    def count_bucket_terms(bucket: pa.Table) -> pa.Table:
        words, stems, _, column_indices = _deduplicate_occurrences(
            exchange.unpack(bucket)
        )
        term_indices, terms = pd.factorize(np.concatenate([words, stems]))
        flat_indices = np.tile(column_indices, 2) * len(terms) + term_indices
        counts = np.bincount(
            flat_indices, minlength=len(_COUNT_COLUMNS) * len(terms)
        ).reshape(len(_COUNT_COLUMNS), -1)
        return pa.table([terms, *counts], ["term", *_COUNT_COLUMNS])

    schema = ", ".join(f"{name} long" for name in ("term", *_COUNT_COLUMNS))
    bucketed_df = map_batches(labelled_df, partition_occurrences, exchange.schema)
    partial_counts_df = group_by_bucket(bucketed_df).applyInArrow(
        count_bucket_terms, schema
    )
    return partial_counts_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _extract_occurrences(block: pa.RecordBatch) -> Records:
    """Return each word's hash, stem, context hash (neighbours and label) and count column index."""
    words = split_on_punctuation(block["text"])
    (hashes, stems), text_indices = compute_term_keys(words), offsets_to_parent_indices(
        words.offsets
    )
    is_toxic, folds = (
        column[text_indices] for column in columns_to_numpy(block, "toxic", "fold")
    )
    window_starts = np.arange(len(hashes)) + NEIGHBOURS * text_indices
    padded_hashes = np.zeros(len(hashes) + NEIGHBOURS * (len(block) + 1), np.int64)
    padded_hashes[window_starts + NEIGHBOURS] = hashes
    contexts = (
        shingle_hashes(padded_hashes, 2 * NEIGHBOURS + 1)[window_starts] + is_toxic
    ) & 0xFFFFFFFF
    return hashes, stems, contexts, is_toxic * N_FOLDS + folds


def _deduplicate_occurrences(records: Records) -> Records:
    """Deduplicate by word and context, keeping the lowest fold regardless of input order."""
    words, _, contexts, column_indices = records
    keys = combine_hashes(words, contexts) >> 8
    order = (keys << 8 | column_indices).argsort()
    unique_indices = np.sort(order[run_offsets(keys[order])[:-1]])
    return [field[unique_indices] for field in records]
