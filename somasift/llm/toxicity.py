"""Detect toxic passages and use them to score documents.

Each word is scored by its log-odds of occurring in a toxic text, and a single pass finds all
maximal scoring segments. An extreme value distribution fitted on clean texts gives each segment a
p-value adjusted for text length. The evidence of the significant segments is summed and converted
to a probability by Platt scaling. Both calibration steps are fitted on out-of-fold scores.

The model holds every term that meets the selection thresholds. If the lexicon is small enough to
broadcast, scoring is map-only. Otherwise each text is first joined with its matching terms (see
`lexicon_lookup`).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.llm.arrays import columns_to_numpy
from somasift.llm.corpus import select_id_and_text, sanitize_text
from somasift.llm.exchange import BUCKET_TEXT_BYTES
from somasift.llm.lexicon_lookup import Lexicon, LexiconTable
from somasift.llm.segments import ExtremeValues, Segment, maximal_segments
from somasift.llm.tasks import (
    Batches,
    map_batches,
    map_texts,
    shuffle_partitions,
    store,
    text_blocks,
)
from somasift.llm.toxic_lexicon import (
    ALL_FOLDS,
    MAX_BROADCAST_TERMS,
    N_FOLDS,
    fit_lexicon,
)
from somasift.llm.words import Words, split_on_punctuation

SIGNIFICANCE = 0.05

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Calibration:
    """Parameters that map segment scores to p-values and combined evidence to a probability."""

    chance: ExtremeValues
    intercept: float
    slope: float

    def judge(self, texts: pa.Array, lexicon: Lexicon) -> dict:
        """Return the toxicity `score` and significant `passages` for each text."""
        words = split_on_punctuation(texts)
        evidence = np.zeros(len(texts))
        passages = [[] for _ in range(len(texts))]
        for text_index, n_tokens, segments in _iter_text_segments(
            words, lexicon, ALL_FOLDS
        ):
            surprisals = self.chance.surprises(
                [segment.score for segment in segments], n_tokens
            )
            evidence[text_index] = _combine_evidence(surprisals)
            spans = np.array(
                [
                    (words.starts[segment.first], words.ends[segment.last])
                    for segment in segments
                ]
            )
            passages[text_index] = [
                (*span, segment.score, math.exp(-surprisal))
                for span, segment, surprisal in zip(
                    words.characters_before(text_index, spans).tolist(),
                    segments,
                    surprisals,
                )
                if surprisal >= -math.log(SIGNIFICANCE)
            ]
        return {
            "score": _sigmoid(self.intercept + self.slope * evidence),
            "passages": pa.array(passages, pa.list_(_PASSAGE_TYPE)),
        }


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon | LexiconTable
    calibration: Calibration

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return `doc_id`, `score`, `predicted` and the significant `passages` for each input row.

        `predicted` is 1 when the score is at least 0.5. Each passage has a zero-based character
        range [`start`, `end`), its `log_odds` and its `p_value`. Null and empty texts get no
        passages and the lowest score. Long texts are not truncated. Null and duplicate ids are
        preserved.
        """
        texts_df, get_lexicon = self.lexicon.bring_to(select_id_and_text(docs_df))
        score_texts = self.calibration.judge

        def score_block(block: pa.RecordBatch) -> dict:
            return {
                "doc_id": block["doc_id"],
                **score_texts(block["text"], get_lexicon(block["entries"])),
            }

        scored_df = map_texts(
            texts_df,
            score_block,
            "doc_id long, score double, "
            "passages array<struct<start: long, end: long, log_odds: double, p_value: double>>",
        )
        return scored_df.selectExpr(
            "doc_id", "score", "int(score >= 0.5D) AS predicted", "passages"
        )

    def drop_toxic(self, docs_df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below `threshold`, preserving all columns."""
        nested_df = docs_df.select(
            F.struct("*").alias("row"), sanitize_text().alias("text")
        )
        texts_df, get_lexicon = self.lexicon.bring_to(nested_df)
        score_texts = self.calibration.judge

        @F.arrow_udf("double")
        def score_toxicity(texts: pa.Array, entries: pa.Array) -> pa.Array:
            blocks = text_blocks([pa.record_batch({"text": texts, "entries": entries})])
            scored_blocks = (
                score_texts(block["text"], get_lexicon(block["entries"]))
                for block in blocks
            )
            return pa.array(np.concatenate([block["score"] for block in scored_blocks]))

        return texts_df.filter(score_toxicity("text", "entries") < threshold).select(
            "row.*"
        )


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_per_class: int = 25_000,
    most_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> ToxicityModel:
    """Fit a toxicity model on `labels_df` (`doc_id`, `toxic`) and the matching full texts.

    Up to `max_per_class` documents are sampled from each class by a hash of the id. Labels other
    than 0 and 1 are ignored, and an id with both counts as toxic. If there are too few labels to
    select any term, all texts get the same score: roughly the toxic base rate, and below 0.5 if no
    label is toxic. `most_broadcast_terms` only chooses between a broadcast and a join.
    """
    valid_labels = labels_df.filter("toxic IN (0, 1)").groupBy("doc_id")
    valid_labels = valid_labels.agg(F.max("toxic").cast("long").alias("toxic"))
    valid_labels = store(
        valid_labels.join(docs_df.select("doc_id"), "doc_id", "left_semi")
    )
    class_sizes = dict(valid_labels.groupBy("toxic").count().collect())
    clean_df, toxic_df = (
        valid_labels.filter(f"toxic = {label}")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    sample_df = clean_df.union(toxic_df).withColumn(
        "fold", F.pmod(F.xxhash64("doc_id"), F.lit(N_FOLDS))
    )
    labelled_df = store(
        select_id_and_text(docs_df).join(F.broadcast(sample_df), "doc_id")
    )
    (n_bytes,) = labelled_df.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
    n_buckets = max(
        n_bytes // BUCKET_TEXT_BYTES, min(shuffle_partitions(docs_df.sparkSession), 256)
    )
    lexicon = fit_lexicon(labelled_df, n_buckets, most_broadcast_terms)

    out_of_fold_df = store(_out_of_fold_segments(labelled_df, lexicon))
    null_distribution = ExtremeValues.fit(
        *out_of_fold_df.filter("toxic = 0")
        .selectExpr(
            "coalesce(sum(n_tokens), 0)",
            "coalesce(sum(size(scores)), 0)",
            "coalesce(sum(aggregate(scores, 0D, (total, score) -> total + score)), 0)",
        )
        .first()
    )

    def compute_evidence(batches: Batches) -> Batches:
        for batch in batches:
            surprisals = map(
                null_distribution.surprises,
                batch["scores"].tolist(),
                batch["n_tokens"].tolist(),
            )
            evidence = pa.array(map(_combine_evidence, surprisals), pa.float64())
            yield pa.record_batch({"toxic": batch["toxic"], "evidence": evidence})

    evidence_table = map_batches(
        out_of_fold_df, compute_evidence, "toxic long, evidence double"
    ).toArrow()
    is_toxic, evidence = columns_to_numpy(evidence_table, "toxic", "evidence")
    class_weights = np.array(
        [max(class_sizes.get(label, 0) / max_per_class, 1) for label in (0, 1)]
    )
    coefficients = _fit_platt_scaling(evidence, is_toxic, class_weights[is_toxic])
    return ToxicityModel(lexicon, Calibration(null_distribution, *coefficients))


def _iter_text_segments(
    words: Words, lexicon: Lexicon, view: int
) -> Iterator[tuple[int, int, list[Segment]]]:
    """Yield the index, word count and maximal segments of each text with a lexicon match."""
    scores = lexicon.scores(words, view)
    n_matches = np.diff(np.flatnonzero(scores > 0).searchsorted(words.offsets))
    for text_index, (start, end) in enumerate(pairwise(words.offsets.tolist())):
        if n_matches[text_index]:
            segments = maximal_segments(scores[start:end])
            shifted_segments = [
                segment._replace(first=start + segment.first, last=start + segment.last)
                for segment in segments
            ]
            yield text_index, end - start, shifted_segments


def _combine_evidence(surprises: np.ndarray) -> float:
    """Return log1p of Fisher's sum of significant surprisals (-log p), or else of the largest."""
    significant = surprises[surprises >= -math.log(SIGNIFICANCE)]
    return math.log1p(max(significant.sum(), surprises.max(initial=0.0)))


def _out_of_fold_segments(
    labelled_df: DataFrame, lexicon: Lexicon | LexiconTable
) -> DataFrame:
    texts_df, get_lexicon = lexicon.bring_to(labelled_df)

    def score_segments(batches: Batches) -> Batches:
        for block in text_blocks(batches):
            block_lexicon = get_lexicon(block["entries"])
            for fold in range(N_FOLDS):
                fold_rows = block.filter(pc.equal(block["fold"], fold))
                words = split_on_punctuation(fold_rows["text"])
                scores = [[]] * len(fold_rows)
                for text_index, _, segments in _iter_text_segments(
                    words, block_lexicon, fold
                ):
                    scores[text_index] = [segment.score for segment in segments]
                yield pa.record_batch(
                    {
                        "toxic": fold_rows["toxic"],
                        "n_tokens": np.diff(words.offsets),
                        "scores": pa.array(scores, pa.list_(pa.float64())),
                    }
                )

    return map_batches(
        texts_df, score_segments, "toxic long, n_tokens long, scores array<double>"
    )


def _fit_platt_scaling(
    evidence: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling with a small L2 penalty.

    Two clean pseudo-observations keep the score below 0.5 when the input is empty.
    """
    features = np.stack([np.ones(len(evidence) + 1), np.append(evidence, 0)], axis=1)
    labels = np.append(labels, 0)
    weights = np.append(weights, 2)
    l2_penalty = 0.1
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - labels)) + l2_penalty * coefficients
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(np.abs(step).max(), 1)
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
