"""Look up the log-odds of each text's terms, using either a broadcast or a join.

A lexicon has several views (e.g. one per fold) that assign different log-odds to the same terms.
Each stored entry has a `term` and its `log_odds` per view, with 0 where a view omits the term.
Both strategies add an `entries` column to the texts and return a function that builds a `Lexicon`
from a batch of that column, so they produce identical scores.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.llm.arrays import flatten_lists, offsets_to_parent_indices
from somasift.llm.key_filter import BloomFilter
from somasift.llm.tasks import map_texts, ship_package, store
from somasift.llm.words import Words, split_on_punctuation
from somasift.operators.joins import join_lookup
from somasift.sources.scratch import scratch_folder, stage_scratch

STEM_BYTES = 5
# Stem keys use only these bits, which distinguishes them from word keys.
STEM_MASK = (1 << 40) - 1

_ENTRIES_SCHEMA = "array<struct<term: long, log_odds: array<double>>>"
# The Bloom filter selects a cell by a key's upper bits, so stem keys are spread over all 64 bits.
_SPREAD_BITS = 64 - STEM_MASK.bit_length()

LexiconFactory = Callable[[pa.Array], "Lexicon"]


def compute_term_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word key and stem key for each word."""
    return words.hashes(), words.hashes(STEM_BYTES) & STEM_MASK


@dataclass(frozen=True)
class Lexicon:
    """An in-memory lexicon, indexed as `log_odds[view, term]`.

    The last value in each view is the background log-odds (negative) used for unlisted terms.
    """

    terms: pd.Index
    log_odds: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table | pa.RecordBatch, backgrounds: np.ndarray) -> Lexicon:
        """Build a lexicon from entries (duplicates allowed) and each view's background log-odds."""
        terms, indices = np.unique(np.asarray(entries["term"]), return_index=True)
        log_odds = flatten_lists(entries["log_odds"])[0].reshape(-1, len(backgrounds))[
            indices
        ]
        by_term = np.vstack(
            [np.where(log_odds > 0, log_odds, backgrounds), backgrounds]
        )
        return cls(pd.Index(terms), by_term.T.copy())

    def scores(self, words: Words, view: int) -> np.ndarray:
        """Return each word's log-odds, falling back to its stem if the word is not listed."""
        log_odds = self.log_odds[view]
        by_word, by_stem = (
            log_odds[self.terms.get_indexer(keys)] for keys in compute_term_keys(words)
        )
        return np.where(by_word > 0, by_word, by_stem)

    def bring_to(self, texts: DataFrame) -> tuple[DataFrame, LexiconFactory]:
        """Broadcast the whole lexicon to avoid shuffling the texts. `entries` is left null."""
        sc = texts.sparkSession.sparkContext
        ship_package(sc)
        broadcast = sc.broadcast(self)
        return (
            texts.withColumn("entries", F.lit(None).cast(_ENTRIES_SCHEMA)),
            lambda _: broadcast.value,
        )


@dataclass(frozen=True)
class LexiconTable:
    """A lexicon of any size, backed by a materialized table of entries."""

    entries: DataFrame
    backgrounds: np.ndarray

    def collect(self) -> Lexicon:
        return Lexicon.of(self.entries.toArrow(), self.backgrounds)

    def bring_to(self, texts: DataFrame) -> tuple[DataFrame, LexiconFactory]:
        """Join each `text` with the entries for its terms (at most two per word).

        The join key is a hash of the text, so ids may be null or duplicated. A hash collision is
        harmless: the texts just receive each other's entries too. Frequent terms and texts are
        salted.
        """
        keyed_texts = texts.withColumn("text_key", F.xxhash64("text"))
        output_dir = scratch_folder(texts.sparkSession)
        backgrounds = self.backgrounds
        with stage_scratch():
            text_terms = store(self._wanted(keyed_texts.select("text_key", "text")))
            matched = join_lookup(
                text_terms, self.entries, ["term"], "inner", scout=text_terms
            )
            entries_agg = F.collect_set(F.struct("term", "log_odds")).alias("entries")
            per_text = store(matched.groupBy("text_key").agg(entries_agg), output_dir)

        def build_lexicon(entries: pa.Array) -> Lexicon:
            return Lexicon.of(
                pa.RecordBatch.from_struct_array(entries.flatten()), backgrounds
            )

        return (
            join_lookup(keyed_texts, per_text, ["text_key"], scout=keyed_texts).drop(
                "text_key"
            ),
            build_lexicon,
        )

    def _wanted(self, keyed_texts: DataFrame) -> DataFrame:
        """Return each text's distinct terms, using a Bloom filter to drop most unlisted ones."""
        spread_keys = self.entries.selectExpr(
            f"term ^ shiftleft(term, {_SPREAD_BITS}) AS key"
        )
        bloom_filter = BloomFilter.of(spread_keys, "key")

        def extract_terms(batch: pa.RecordBatch) -> dict:
            words = split_on_punctuation(batch["text"])
            terms = np.concatenate(compute_term_keys(words))
            keys = np.tile(
                np.asarray(batch["text_key"])[offsets_to_parent_indices(words.offsets)],
                2,
            )
            is_candidate = bloom_filter.may_hold(terms ^ terms << _SPREAD_BITS)
            pairs = pd.DataFrame(
                {"text_key": keys[is_candidate], "term": terms[is_candidate]}
            )
            return {
                name: column.to_numpy()
                for name, column in pairs.drop_duplicates().items()
            }

        return map_texts(keyed_texts, extract_terms, "text_key long, term long")
