"""Detect benchmark contamination in training documents, including reordered matches.

A seed is an n-gram of `min_match` words. Documents and benchmark items are joined on their seeds,
with a Bloom filter dropping non-benchmark seeds before the shuffle. Prefix filtering limits the
join to each item's rarer seeds, without which it cannot reach the coverage threshold, so common
phrases do not generate candidate pairs. Pairs with enough seed coverage are then verified by greedy
string tiling. Neither table has to fit on one machine.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.errors import ConfigError
from somasift.llm.arrays import (
    binary_column,
    combine_hashes,
    flatten_lists,
    list_column,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
)
from somasift.llm.corpus import Corpus, might_contain_doc_id, sanitize_text, exclude_ids
from somasift.llm.key_filter import BloomFilter
from somasift.llm.string_tiling import greedy_tiles
from somasift.llm.tasks import Batches, map_batches, map_texts, store
from somasift.llm.words import Words, shingle_hashes, split_on_punctuation
from somasift.operators.joins import join_lookup

_TILE = pa.struct(dict.fromkeys(("item_start", "doc_start", "length"), pa.int64()))


@dataclass(frozen=True)
class ContaminationRules:
    """Match thresholds: tiles of at least `min_match` words must cover `min_coverage` of an item."""

    min_match: int = 4
    min_coverage: float = 0.6

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ConfigError(
                "a tile needs a word, and coverage must be above 0 and at most 1"
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return `doc_id`, `item_id`, `coverage` and `tiles` for each item found in a document.

    `benchmark` has `item_id` and `text`. Text is tokenized into lowercase alphanumeric words. Each
    tile holds its zero-based word offsets in the item and the document, and its length.
    Texts that are null, empty or shorter than `min_match` words never match. Duplicate items count
    once, and items with a null id are included. See `Corpus` for how null and duplicate document
    ids are handled.
    """
    return _compute_contamination(Corpus.of(docs), benchmark, rules)


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return each document's `doc_id`, `contaminated`, `n_items` and best `find_contamination` row.

    Ties in `coverage` are broken by the smallest item id. Uncontaminated documents have coverage 0.
    """
    corpus = Corpus.of(docs)
    best_match = F.min(
        F.struct(-F.col("coverage"), "item_id", "coverage", "tiles")
    ).alias("best")
    matches = (
        _compute_contamination(corpus, benchmark, rules)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n"), best_match)
    )
    marked = corpus.rows.select("doc_id").join(matches, "doc_id", "left")
    return marked.selectExpr(
        "doc_id",
        "n IS NOT NULL AS contaminated",
        "coalesce(n, 0) AS n_items",
        "best.item_id",
        "coalesce(best.coverage, 0D) AS coverage",
        "best.tiles",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`. Rows with a null id are kept."""
    return exclude_ids(docs, find_contamination(docs, benchmark, rules))


def _compute_contamination(
    corpus: Corpus, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    items = _prepare_benchmark_items(benchmark, rules.min_match)
    pairs = store(_seeded_pairs(corpus, items, rules))

    def compute_tiles(block: pa.RecordBatch) -> dict:
        words = split_on_punctuation(block["text"])
        texts = np.split(words.hashes(), words.offsets[1:-1])
        patterns = [
            np.frombuffer(item, np.int64) for item in block["words"].to_pylist()
        ]
        tiles = [greedy_tiles(*pair, rules.min_match) for pair in zip(patterns, texts)]
        n_covered = np.array(
            [sum(tile.length for tile in pair_tiles) for pair_tiles in tiles]
        )
        return {
            "doc_id": block["doc_id"],
            "item_id": block["item_id"],
            "coverage": n_covered / [len(pattern) for pattern in patterns],
            "tiles": pa.array(tiles, pa.list_(_TILE)),
        }

    # Materialize between filtering and tiling; pipelining them would need two workers per task.
    candidates = store(corpus.rows.filter(might_contain_doc_id(pairs))).join(
        pairs, "doc_id"
    )
    joined = join_lookup(
        candidates, items.drop("seeds"), ["item"], "inner", scout=pairs
    )
    schema = (
        "doc_id long, item_id long, coverage double, "
        "tiles array<struct<item_start: long, doc_start: long, length: long>>"
    )
    return map_texts(joined, compute_tiles, schema).filter(
        F.col("coverage") >= rules.min_coverage
    )


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Deduplicate and tokenize items. `item` is a surrogate key, as ids may be null or repeated."""

    def tokenize_items(block: pa.RecordBatch) -> dict:
        words = split_on_punctuation(block["text"])
        return {
            "item": block["item"],
            "item_id": block["item_id"],
            "words": binary_column(words.hashes(), words.offsets),
            "seeds": list_column(*_compute_seed_hashes(words, min_match)),
        }

    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    keyed_items = items.withColumn("item", F.xxhash64("item_id", "text"))
    schema = "item long, item_id long, words binary, seeds array<long>"
    return store(map_texts(keyed_items, tokenize_items, schema))


def _seeded_pairs(
    corpus: Corpus, items: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return the (`doc_id`, `item`) pairs whose shared seeds meet the coverage threshold."""
    sized_items = items.selectExpr("item", "length(words) DIV 8 AS n_words", "seeds")
    item_seeds = store(
        sized_items.selectExpr("item", "n_words", "posexplode(seeds) AS (place, seed)")
    )
    seed_filter = BloomFilter.of(item_seeds, "seed")

    def filter_seeds(block: pa.RecordBatch) -> dict:
        seeds, offsets = _compute_seed_hashes(
            split_on_punctuation(block["text"]), rules.min_match
        )
        hit_indices = np.flatnonzero(seed_filter.may_hold(seeds))
        hit_lists = list_column(seeds[hit_indices], hit_indices.searchsorted(offsets))
        return {"doc_id": block["doc_id"], "hits": hit_lists}

    def filter_by_coverage(batches: Batches) -> Batches:
        for batch in batches:
            coverage = _count_covered_words(batch, rules.min_match) / np.asarray(
                batch["n_words"]
            )
            yield batch.select(["doc_id", "item"]).filter(
                coverage >= rules.min_coverage
            )

    filtered_docs = map_texts(
        corpus.rows, filter_seeds, "doc_id long, hits array<long>"
    ).filter("size(hits) > 0")
    doc_hits = store(filtered_docs.withColumn("hits", F.array_distinct("hits")))
    doc_seeds = doc_hits.selectExpr("doc_id", "explode(hits) AS seed")
    rare_seeds = store(
        _prune_frequent_seeds(item_seeds, doc_seeds.groupBy("seed").count(), rules)
    )
    seed_matches = join_lookup(
        doc_seeds, rare_seeds, ["seed"], "inner", scout=doc_seeds
    )
    pairs = store(seed_matches.select("doc_id", "item").distinct())
    with_hits = join_lookup(pairs, doc_hits, ["doc_id"], "inner", scout=pairs)
    joined = join_lookup(with_hits, sized_items, ["item"], "inner", scout=pairs)
    return map_batches(joined, filter_by_coverage, "doc_id long, item long")


def _prune_frequent_seeds(
    item_seeds: DataFrame, doc_frequencies: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Drop each item's most frequent seeds while their combined coverage is below the threshold."""
    seed_counts = store(
        join_lookup(item_seeds, doc_frequencies, ["seed"], "inner", scout=item_seeds)
    )
    word_positions = F.expr(f"explode(sequence(place, place + {rules.min_match - 1}))")
    per_word = seed_counts.withColumn("word", word_positions).groupBy(
        "item", "n_words", "word"
    )
    coverage_expr = "count(*) OVER (PARTITION BY item ORDER BY commonest DESC) / n_words AS coverage"
    cumulative = per_word.agg(F.max("count").alias("commonest")).selectExpr(
        "*", coverage_expr
    )
    qualifying = cumulative.filter(F.col("coverage") >= rules.min_coverage).groupBy(
        "item"
    )
    with_cutoff = join_lookup(
        seed_counts, qualifying.agg(F.max("commonest").alias("most")), ["item"], "inner"
    )
    return with_cutoff.filter("count <= most").select("seed", "item").distinct()


def _count_covered_words(pairs: pa.RecordBatch, min_match: int) -> np.ndarray:
    """For each pair, count the item words covered by `seeds` that are in the document's `hits`."""
    (seeds, offsets), (hits, hit_offsets) = flatten_lists(
        pairs["seeds"]
    ), flatten_lists(pairs["hits"])
    pair_indices = offsets_to_parent_indices(offsets)
    shared = np.flatnonzero(
        np.isin(
            combine_hashes(seeds, pair_indices),
            combine_hashes(hits, offsets_to_parent_indices(hit_offsets)),
        )
    )
    gaps = np.diff(shared + min_match * pair_indices[shared], prepend=-min_match)
    return np.bincount(pair_indices[shared], np.minimum(gaps, min_match), len(pairs))


def _compute_seed_hashes(words: Words, min_match: int) -> tuple[np.ndarray, np.ndarray]:
    counts = np.maximum(np.diff(words.offsets) - min_match + 1, 0)
    hashes = shingle_hashes(words.hashes(), min_match)
    return hashes[ranges(words.offsets[:-1], counts)], lengths_to_offsets(counts)
